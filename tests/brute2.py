"""More plain-Python versions of the queries (logs, runs, benchmarks, evaluation, storage, heads)."""

from __future__ import annotations

import datetime as dt
import fnmatch
import json
import math
import re
from collections import Counter, defaultdict

from brute import history, newest_file, points_by_file, record_value, unique_log

INF = float("inf")


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def latest_log(log):
    files = defaultdict(set)
    mtime = {}
    run_paths = defaultdict(set)
    for r in log:
        files[r["log_path"]].add(r["line_no"])
        mtime[r["log_path"]] = max(mtime.get(r["log_path"], r["file_mtime"]), r["file_mtime"])
        run_paths[r["run_id"]].add(r["log_path"])
    out = []
    for run, path in newest_file(log).items():
        out.append({"run_id": run, "log_path": path, "file_mtime": mtime[path], "files": len(run_paths[run]),
                    "lines": len(files[path])})
    return out


def total_steps(log):
    first = {}
    for r in sorted(unique_log(log), key=lambda r: r["line_no"]):
        m = re.search(r"Total steps = (\d+)", r["line"])
        if m and r["log_path"] not in first:
            first[r["log_path"]] = int(m.group(1))
    return first


def progress_table(log):
    steps = total_steps(log)
    out = []
    for path, pts in points_by_file(log).items():
        if path not in steps:
            continue
        for i, (ln, p, r) in enumerate(pts, 1):
            out.append({"log_path": path, "line_no": ln, "step": 5 * i, "loss": p,
                        "learning_rate": record_value(r["line"], "learning_rate"),
                        "pct": round_half_up(100 * 5 * i / steps[path], 1)})
    return out


def round_half_up(x, nd):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-nd), rounding=ROUND_HALF_UP))


def rate_eta(log):
    steps = total_steps(log)
    pts = points_by_file(log)
    runs = {r["log_path"]: r["run_id"] for r in log}
    out = []
    for path, run in runs.items():
        p = pts.get(path, [])
        n = len(p)
        rate = None
        if n >= 2:
            span = (p[-1][2]["written_at"] - p[0][2]["written_at"]).total_seconds()
            rate = span / (5 * n - 5)
        m = steps.get(path)
        eta = None if rate is None or m is None else (m - 5 * n) * rate
        out.append({"log_path": path, "run_id": run, "points": n, "sec_per_step": rate, "eta_seconds": eta})
    return out


def log_name_ts(log):
    out = {}
    for r in log:
        p = r["log_path"]
        mt = max(out[p]["_m"], r["file_mtime"]) if p in out else r["file_mtime"]
        m = re.search(r"training_(\d{8}_\d{6})[^/]*$", p)
        started = None
        if m:
            try:
                started = dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S").replace(tzinfo=mt.tzinfo)
            except ValueError:
                started = None
        out[p] = {"log_path": p, "started": started, "_m": mt}
    res = []
    for p, d in out.items():
        lag = None if d["started"] is None else int((d["_m"] - d["started"]).total_seconds())
        res.append({"log_path": p, "started": d["started"], "lag_seconds": lag})
    return res


def best_checkpoint(log):
    newest = newest_file(log)
    by_path = defaultdict(list)
    for r in unique_log(log):
        by_path[r["log_path"]].append(r)
    out = []
    for run, path in newest.items():
        npts, evals = 0, []
        for r in sorted(by_path[path], key=lambda r: r["line_no"]):
            m = re.search(r"'eval_loss':\s*'([\d.]+)'", r["line"])
            if m:
                try:
                    evals.append((float(m.group(1)), 5 * npts))
                except ValueError:
                    pass
            from brute import point_of
            if point_of(r["line"]) is not None:
                npts += 1
        if evals:
            b = min(evals)
            out.append({"run_id": run, "best_step": b[1], "best_eval_loss": b[0], "evals": len(evals)})
    return out


def lr_schedule_check(log, peak=2e-4, ratio=0.03, tol=0.05):
    steps = total_steps(log)
    recs = defaultdict(list)
    for r in unique_log(log):
        if re.search(r"'loss'\s*:", r["line"]):
            lr = record_value(r["line"], "learning_rate")
            if lr is not None:
                recs[r["log_path"]].append((r["line_no"], lr))
    out = []
    for path, rs in recs.items():
        if path not in steps:
            continue
        M = steps[path]
        W = max(1, math.floor(M * ratio))
        for i, (ln, lr) in enumerate(sorted(rs), 1):
            s = 5 * i
            if s <= W:
                exp = peak * s / W
            else:
                prog = 1.0 if M == W else min(1.0, (s - W) / (M - W))
                exp = 0.5 * peak * (1 + math.cos(math.pi * prog))
            if abs(lr - exp) > tol * peak:
                out.append({"log_path": path, "line_no": ln, "step": s, "learning_rate": lr, "expected": exp})
    return out


def log_summary_fallback(log, files):
    plan = {(h["study_id"], h["iteration"]) for h in _readable(files)}
    newest = {}
    for r in log:
        k = (r["study_id"], r["iteration"])
        cand = (r["file_mtime"], r["log_path"])
        if k not in newest or cand > newest[k]:
            newest[k] = cand
    pts = points_by_file(log)
    out = []
    for k in plan:
        if k in newest:
            p = pts.get(newest[k][1], [])
            out.append({"study_id": k[0], "iteration": k[1], "has_log": True, "n_points": len(p),
                        "final_loss": p[-1][1] if p else INF, "perplexity": math.exp(p[-1][1]) if p else INF})
        else:
            out.append({"study_id": k[0], "iteration": k[1], "has_log": False, "n_points": 0, "final_loss": INF, "perplexity": INF})
    return out


def _readable(files):
    out = []
    for f in files:
        try:
            obj = json.loads(f["body"])
        except Exception:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("iteration"), (int, float)) and not isinstance(obj.get("iteration"), bool):
            out.append({"study_id": f["study_id"], "iteration": int(obj["iteration"]), "obj": obj, "path": f["path"]})
    return out


def overfit(files, thr=1.5):
    out = []
    for h in history(files):
        t, v = h["train_loss"], h["val_loss"]
        ratio = v / t if finite(t) and finite(v) and t > 0 else None
        flag = ratio is not None and ratio > thr
        out.append({"study_id": h["study_id"], "iteration": h["iteration"], "train_loss": t, "val_loss": v, "ratio": ratio,
                    "overfitting": flag, "status": "no_data" if ratio is None else "overfit" if flag else "ok"})
    return out


def overfit_pattern(files):
    rows = overfit(files)
    flagged = {(r["study_id"], r["iteration"]) for r in rows if r["overfitting"]}
    out = []
    for r in rows:
        n = sum((r["study_id"], j) in flagged for j in range(r["iteration"] - 2, r["iteration"] + 1))
        out.append({"study_id": r["study_id"], "iteration": r["iteration"], "recent_flags": n, "pattern": n >= 2 and r["iteration"] > 1})
    return out


def best_by_perplexity(files):
    best = {}
    for h in _readable(files):
        o = h["obj"]
        p = (o.get("metrics") or {}).get("perplexity")
        if p is None:
            p = (o.get("train_metrics") or {}).get("perplexity")
        if p is None:
            continue
        k = (p, h["path"])
        if h["study_id"] not in best or k < best[h["study_id"]][0]:
            best[h["study_id"]] = (k, h)
    return [{"study_id": s, "path": h["path"], "iteration": h["iteration"], "perplexity": k[0]} for s, (k, h) in best.items()]


def _by_study(files):
    g = defaultdict(list)
    for h in history(files):
        g[h["study_id"]].append(h)
    for v in g.values():
        v.sort(key=lambda h: h["iteration"])
    return g


def improvement(files):
    def pct(n, o):
        if not (finite(n) and finite(o)) or n == 0 or o == 0:
            return None
        return round_half_up(100 * (n - o) / o, 1)
    out = []
    for s, hs in _by_study(files).items():
        for i, h in enumerate(hs):
            prev = hs[i - 1] if i else None
            out.append({"study_id": s, "iteration": h["iteration"],
                        "loss_vs_prev": pct(h["train_loss"], prev["train_loss"]) if prev else None,
                        "ppl_vs_prev": pct(h["perplexity"], prev["perplexity"]) if prev else None,
                        "loss_vs_first": pct(h["train_loss"], hs[0]["train_loss"]),
                        "ppl_vs_first": pct(h["perplexity"], hs[0]["perplexity"])})
    return out


def tune_perplexity(files):
    out = []
    for s, hs in _by_study(files).items():
        lr, r, steps = hs[0]["lr"], hs[0]["r"], hs[0]["steps"]
        for h in hs:
            P = INF if h["perplexity"] is None else h["perplexity"]
            i = h["iteration"]
            if P > 15 and lr > 1e-4:
                lr = lr / 2
            elif P < 8 and i % 3 == 0 and r < 32:
                r = r * 2
            if i % 3 == 0:
                steps = min(steps + 250, 1500)
            out.append({"study_id": s, "iteration": i, "next_learning_rate": lr, "next_lora_r": r, "next_max_steps": steps})
    return out


def tune_grid(files, lrs=(1e-4, 2e-4, 3e-4, 5e-4), steps_g=(250, 500, 750, 1000), ranks=(8, 16, 32)):
    out = []
    for s, hs in _by_study(files).items():
        lr, r, steps = hs[0]["lr"], hs[0]["r"], hs[0]["steps"]
        for h in hs:
            P = INF if h["perplexity"] is None else h["perplexity"]
            i = h["iteration"]
            if P > 15:
                if i % 2 == 0:
                    lower = [x for x in lrs if x < lr]
                    lr = max(lower) if lower else lr
                else:
                    higher = [x for x in steps_g if x > steps]
                    steps = min(higher) if higher else steps
            elif P < 10 and i % 3 == 0:
                higher = [x for x in ranks if x > r]
                r = min(higher) if higher else r
            out.append({"study_id": s, "iteration": i, "next_learning_rate": lr, "next_max_steps": steps, "next_lora_r": r})
    return out


def until_failure(files):
    out = []
    for s, hs in _by_study(files).items():
        for h in hs:
            if h["train_loss"] is None or h["train_loss"] == INF:
                break
            out.append({"study_id": s, "iteration": h["iteration"], "train_loss": h["train_loss"]})
    return out


# ---- benchmarks ------------------------------------------------------------------------------------------

COLS = ["run_id", "model", "suite", "category", "task_id", "success", "seconds", "cost", "finished_at"]


def distinct_reports(res):
    seen = {}
    for r in res:
        k = tuple(r[c] for c in COLS)
        if k not in seen or r["result_id"] < seen[k]["result_id"]:
            seen[k] = r
    return list(seen.values())


def latest(res):
    best = {}
    for r in res:
        k = (r["model"], r["suite"], r["task_id"])
        if k not in best or (r["finished_at"], r["result_id"]) > (best[k]["finished_at"], best[k]["result_id"]):
            best[k] = r
    return list(best.values())


def _rates(rows):
    s = [r["success"] for r in rows if r["success"] is not None]
    secs = [r["seconds"] for r in rows if r["seconds"] is not None]
    costs = [float(r["cost"]) for r in rows if r["cost"] is not None]
    return (sum(s) / len(s) if s else None, sum(secs) / len(secs) if secs else None, sum(costs) / len(costs) if costs else None)


def benchmark_ingest(res):
    rows = latest(distinct_reports(res))
    g = defaultdict(list)
    for r in rows:
        g[(r["model"], r["suite"], r["category"])].append(r)
        g[(r["model"], r["suite"], None)].append(r)
    out = []
    for (m, s, c), rs in g.items():
        sr, sec, cost = _rates(rs)
        out.append({"model": m, "suite": s, "category": c, "tasks": len(rs), "success_rate": sr, "avg_seconds": sec, "avg_cost": cost})
    return out


def bench_rollup(res):
    g = defaultdict(list)
    for r in res:
        g[(r["model"], r["suite"], r["category"], 0)].append(r)
        g[(r["model"], r["suite"], None, 1)].append(r)
        g[(r["model"], None, None, 2)].append(r)
    out = []
    for (m, s, c, lv), rs in g.items():
        sr, sec, cost = _rates(rs)
        out.append({"model": m, "suite": s, "category": c, "level": lv, "attempts": len(rs), "success_rate": sr,
                    "avg_seconds": sec, "avg_cost": cost})
    return out


def leaderboard(res, suite, k=10):
    rows = distinct_reports([r for r in res if r["suite"] == suite and r["success"] is not None])
    g = defaultdict(list)
    for r in rows:
        g[r["model"]].append(r["success"])
    scores = {m: (sum(v) / len(v), len(v)) for m, v in g.items()}
    distinct = sorted({s for s, _ in scores.values()}, reverse=True)
    out = []
    for m, (s, n) in scores.items():
        rank = distinct.index(s) + 1
        if rank <= k:
            out.append({"model": m, "score": s, "attempts": n, "rank": rank})
    return out


def weak_categories(res, k=3):
    g = defaultdict(lambda: [0, 0])
    for r in distinct_reports(res):
        if r["success"] is None:
            g[(r["model"], r["suite"], r["category"])]
            continue
        g[(r["model"], r["suite"], r["category"])][0] += not r["success"]
        g[(r["model"], r["suite"], r["category"])][1] += 1
    per = defaultdict(list)
    for (m, s, c), (f, a) in g.items():
        per[m].append((s, c, f, f / a if a else None))
    out = []
    for m, xs in per.items():
        xs.sort(key=lambda x: (-(x[3] if x[3] is not None else -1), -x[2], x[1], x[0]))
        for i, (s, c, f, fr) in enumerate(xs[:k], 1):
            out.append({"model": m, "rank": i, "suite": s, "category": c, "failures": f, "fail_rate": fr})
    return out


# ---- evaluation -----------------------------------------------------------------------------------------

def heldout_loss(scores, n=100):
    g = defaultdict(list)
    for s in scores:
        if finite(s["loss"]):
            g[(s["run_id"], s["iteration"], s["split"])].append((s["sample_id"], s["score_id"], s["loss"]))
    out = []
    for (r, i, sp), xs in g.items():
        xs = sorted(xs)[:n]
        m = sum(x[2] for x in xs) / len(xs)
        out.append({"run_id": r, "iteration": i, "split": sp, "samples": len(xs), "mean_loss": m, "perplexity": math.exp(m), "short": len(xs) < n})
    return out


def throughput(reqs):
    from brute import nearest_rank
    g = defaultdict(list)
    for q in reqs:
        if q["seconds"] is not None and q["seconds"] > 0:
            g[(q["run_id"], q["stage"])].append(q)
    out = []
    for (r, st), qs in g.items():
        tps = [q["new_tokens"] / q["seconds"] for q in qs]
        out.append({"run_id": r, "stage": st, "requests": len(qs), "tokens": sum(q["new_tokens"] for q in qs),
                    "tokens_per_second": sum(q["new_tokens"] for q in qs) / sum(q["seconds"] for q in qs),
                    "p50_tps": nearest_rank(tps, 50), "p90_tps": nearest_rank(tps, 90)})
    return out


def memory_report(gauges):
    keys = ["host", "run_id", "ts", "utilisation", "allocated_bytes", "reserved_bytes", "total_bytes"]
    uniq = {tuple(g[k] for k in keys): g for g in gauges}.values()
    per = defaultdict(list)
    for g in uniq:
        per[g["host"]].append(g)
    return [{"host": h, "samples": len(gs), "max_allocated_gb": max(g["allocated_bytes"] for g in gs) / 1e9,
             "max_reserved_gb": max(g["reserved_bytes"] for g in gs) / 1e9,
             "avg_reserved_gb": sum(g["reserved_bytes"] / 1e9 for g in gs) / len(gs),
             "total_gb": max(g["total_bytes"] for g in gs) / 1e9,
             "min_free_gb": min((g["total_bytes"] - g["reserved_bytes"]) / 1e9 for g in gs)} for h, gs in per.items()]


def prune_compare(reqs):
    g = defaultdict(lambda: [0, 0.0, []])
    for q in reqs:
        if q["seconds"] is not None and q["seconds"] > 0:
            x = g[(q["run_id"], q["stage"])]
            x[0] += q["new_tokens"]
            x[1] += q["seconds"]
            x[2].append(q["peak_mem_bytes"] / 1e9)
    out = []
    for run in {r for r, _ in g}:
        if (run, "tuned") in g and (run, "pruned") in g:
            t, p = g[(run, "tuned")], g[(run, "pruned")]
            tt, pt = t[0] / t[1], p[0] / p[1]
            tm, pm = sum(t[2]) / len(t[2]), sum(p[2]) / len(p[2])
            out.append({"run_id": run, "tuned_tps": tt, "pruned_tps": pt, "speed_gain_pct": 100 * (pt - tt) / tt if tt else None,
                        "mem_reduction_pct": 100 * (tm - pm) / tm})
    return out


# ---- storage and heads --------------------------------------------------------------------------------------

CK = re.compile(r"^checkpoint-(\d+)$")


def _split(path):
    folder = path.rsplit("/", 1)[0] if "/" in path else ""
    return folder, folder.rsplit("/", 1)[-1], folder.rsplit("/", 1)[0] if "/" in folder else ""


def kept_folders(files):
    folders = {}
    for f in files:
        folder, name, owner = _split(f["path"])
        m = CK.match(name)
        if m:
            t = folders.get((owner, folder), (None, int(m.group(1))))
            folders[(owner, folder)] = (f["modificationTime"] if t[0] is None else max(t[0], f["modificationTime"]), int(m.group(1)))
    best = {}
    for (owner, folder), (t, n) in folders.items():
        if owner not in best or (t, n) > best[owner][0]:
            best[owner] = ((t, n), folder)
    return {o: f for o, (_, f) in best.items()}


def retain_newest(files):
    kept = kept_folders(files)
    out = []
    for f in files:
        folder, name, owner = _split(f["path"])
        if CK.match(name) and kept[owner] != folder:
            out.append({"path": f["path"], "owner": owner, "checkpoint": name, "length": f["length"]})
    return out


def log_ranks(files):
    per = defaultdict(list)
    for f in files:
        if fnmatch.fnmatchcase(f["path"].rsplit("/", 1)[-1], "training_*.log"):
            per[f["dir"]].append(f)
    ranks = {}
    for d, fs in per.items():
        for i, f in enumerate(sorted(fs, key=lambda f: (f["modificationTime"], f["path"]), reverse=True), 1):
            ranks[f["path"]] = i
    return ranks


def retention_plan(files):
    kept = kept_folders(files)
    ranks = log_ranks(files)
    out = []
    for f in files:
        folder, name, owner = _split(f["path"])
        if CK.match(name):
            a, rule = ("keep" if kept[owner] == folder else "delete"), "checkpoint"
        elif f["path"] in ranks:
            a, rule = ("keep" if ranks[f["path"]] <= 3 else "delete"), "log"
        elif f["path"].split("/")[0] == "tasks":
            a, rule = "delete", "task"
        else:
            a, rule = "keep", "none"
        out.append({"path": f["path"], "action": a, "rule": rule})
    return out


def glob_match(glob, path):
    rx = "".join(".*" if t == "**" else "[^/]*" if t == "*" else re.escape(t) for t in re.findall(r"\*\*|\*|[^*]", glob))
    return re.fullmatch(rx, path) is not None


def retention_rules(files, rules=(("task_outputs", "tasks/**"), ("checkpoints", "**/checkpoint-*/**"))):
    return [{"path": f["path"], "rule": r, "length": f["length"]} for f in files for r, g in rules if glob_match(g, f["path"])]


def storage_by_dir(files):
    g = defaultdict(lambda: [0, 0])
    for f in files:
        t = f["path"].split("/")[0]
        g[t][0] += 1
        g[t][1] += f["length"]
    return [{"top": t, "files": a, "bytes": b, "gb": b / 2**30} for t, (a, b) in g.items()]


def count_by_pattern(files):
    g = defaultdict(lambda: [0, 0])
    for f in files:
        parts = f["path"].split("/")
        if any(p.startswith("checkpoint-") for p in parts):
            k = "checkpoint"
        elif fnmatch.fnmatchcase(parts[-1], "training_*.log"):
            k = "log"
        elif parts[0] == "tasks":
            k = "task"
        elif parts[0] == "merged":
            k = "merged"
        else:
            k = "other"
        g[k][0] += 1
        g[k][1] += f["length"]
    return [{"kind": k, "files": a, "bytes": b} for k, (a, b) in g.items()]


def file_sizes_mb(files):
    return [{"path": f["path"], "size_mb": round_half_up(f["length"] / 1048576, 2)} for f in files]


def dead_heads(heads):
    uniq = {(h["run_id"], h["stage"], h["layer"], h["head"]): h for h in heads}
    out = []
    for (r, s, l, hd), h in uniq.items():
        tau = 0.96 / math.sqrt(h["d_model"])
        dead = None if math.isnan(h["coupling"]) else h["coupling"] < tau
        out.append({"run_id": r, "stage": s, "layer": l, "head": hd, "tau": tau, "dead": dead})
    return out


def dead_heads_by_layer(heads):
    rows = [d for d in dead_heads(heads) if d["dead"] is not None]
    layer = defaultdict(lambda: [0, 0])
    total = defaultdict(lambda: [0, 0])
    for d in rows:
        layer[(d["run_id"], d["stage"], d["layer"])][0] += 1
        layer[(d["run_id"], d["stage"], d["layer"])][1] += d["dead"]
        total[(d["run_id"], d["stage"])][0] += 1
        total[(d["run_id"], d["stage"])][1] += d["dead"]
    out = []
    per = defaultdict(list)
    for (r, s, l), (n, dd) in layer.items():
        per[(r, s)].append((l, n, dd))
    for (r, s), ls in per.items():
        for i, (l, n, dd) in enumerate(sorted(ls, key=lambda x: (-x[2], x[0])), 1):
            out.append({"run_id": r, "stage": s, "layer": l, "heads": n, "dead_heads": dd, "dead_pct": 100 * dd / n, "layer_rank": i})
    for (r, s), (n, dd) in total.items():
        out.append({"run_id": r, "stage": s, "layer": None, "heads": n, "dead_heads": dd, "dead_pct": 100 * dd / n, "layer_rank": None})
    return out
