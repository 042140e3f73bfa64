"""Plain-Python versions of the queries, written straight from their definitions, used as test oracles
on small tables. They favour clarity over speed."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

ROLE_MAP = {"human": "user", "gpt": "assistant"}


def parse_object(raw):
    if raw is None or raw.strip() == "":
        return None
    try:
        v = json.loads(raw, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def turns_of(obj):
    conv = obj.get("conversations")
    return conv if isinstance(conv, list) else []


def readable_lines(lines):
    for r in lines:
        obj = parse_object(r["raw"])
        if obj is not None:
            yield r, turns_of(obj)


def text_value(t, key):
    v = t.get(key) if isinstance(t, dict) else None
    if v is None:
        return ""
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def n_tokens(turns):
    return sum(len(text_value(t, "value").split()) for t in turns)


def corrupt_lines(lines):
    out = []
    for r in lines:
        raw = r["raw"]
        if raw.strip() == "":
            reason = "empty"
        else:
            try:
                v = json.loads(raw, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
                reason = None if isinstance(v, dict) else "not_object"
            except Exception:
                reason = "invalid"
        if reason:
            out.append({"line_id": r["line_id"], "path": r["path"], "line_no": r["line_no"], "reason": reason})
    return out


def split_counts(lines):
    c = defaultdict(lambda: [0, 0])
    for r in lines:
        k = (r["dataset"], r["version"], r["split"])
        c[k][0] += 1
        c[k][1] += parse_object(r["raw"]) is not None
    return [{"dataset": k[0], "version": k[1], "split": k[2], "n_lines": v[0], "n_readable": v[1]} for k, v in c.items()]


def role_map(lines):
    out = []
    for r, turns in readable_lines(lines):
        for i, t in enumerate(turns):
            role = text_value(t, "from")
            out.append({"line_id": r["line_id"], "turn": i, "role": ROLE_MAP.get(role, role), "content": text_value(t, "value")})
    return out


def shape_profile(lines):
    letters = {"system": "s", "human": "h", "gpt": "g", "tool": "t"}
    c = Counter()
    for r, turns in readable_lines(lines):
        shape = "".join(letters.get(t.get("from") if isinstance(t, dict) else None, "x") for t in turns)
        c[(r["dataset"], shape)] += 1
    return [{"dataset": d, "shape": s, "conversations": n, "has_system_first": s.startswith("s"), "n_turns": len(s)}
            for (d, s), n in c.items()]


FENCE = re.compile(r"```([A-Za-z0-9+#-]*)\n(.*?)```", re.S)


def code_blocks(lines):
    out = []
    for r, turns in readable_lines(lines):
        for i, t in enumerate(turns):
            if t.get("from") != "gpt":
                continue
            for j, m in enumerate(FENCE.finditer(text_value(t, "value"))):
                out.append({"line_id": r["line_id"], "turn": i, "block_no": j, "lang": m.group(1), "code": m.group(2)})
    return out


def prefix_512(lines):
    out = []
    for r, turns in readable_lines(lines):
        items = []
        for t in turns:
            d = {}
            if t.get("from") is not None:
                d["from"] = text_value(t, "from")
            if t.get("value") is not None:
                d["value"] = text_value(t, "value")
            items.append(d)
        js = json.dumps(items, separators=(",", ":"), ensure_ascii=False)
        out.append({"line_id": r["line_id"], "prefix": js[:512], "n_chars": len(js)})
    return out


def render(turns, generation_prompt=False):
    msgs = [(ROLE_MAP.get(text_value(t, "from"), text_value(t, "from")), text_value(t, "value")) for t in turns]
    if not msgs:
        return ""
    prefix = ""
    if msgs[0][0] == "system":
        prefix = msgs[0][1].strip() + "\n\n"
        msgs = msgs[1:]
    out, used = [], False
    for role, content in msgs:
        head = ""
        if role == "user" and not used:
            head, used = prefix, True
        out.append(f"<start_of_turn>{'model' if role == 'assistant' else role}\n{head}{content.strip()}<end_of_turn>\n")
    text = "".join(out)
    return text + "<start_of_turn>model\n" if generation_prompt else text


def chat_render(lines, generation_prompt=False):
    return [{"line_id": r["line_id"], "text": render(t, generation_prompt)} for r, t in readable_lines(lines)]


def render_failures(lines):
    out = []
    for r, turns in readable_lines(lines):
        roles = [ROLE_MAP.get(text_value(t, "from"), text_value(t, "from")) for t in turns]
        if roles and roles[0] == "system":
            roles = roles[1:]
        if not roles:
            reason = "empty"
        elif any(x not in ("user", "assistant") for x in roles):
            reason = "other_role"
        elif any(x != ("user" if i % 2 == 0 else "assistant") for i, x in enumerate(roles)):
            reason = "bad_order"
        else:
            continue
        out.append({"line_id": r["line_id"], "dataset": r["dataset"], "reason": reason})
    return out


def tokenize_truncate(lines, max_tokens=2048):
    out = []
    for r, turns in readable_lines(lines):
        n = n_tokens(turns)
        out.append({"line_id": r["line_id"], "n_tokens": n, "n_kept": min(n, max_tokens), "truncated": n > max_tokens})
    return out


def nearest_rank(values, p):
    s = sorted(values)
    k = -(-len(s) * p // 100)
    return s[k - 1]


def truncation_stats(lines, max_tokens=2048):
    g = defaultdict(list)
    for r, turns in readable_lines(lines):
        g[(r["dataset"], r["version"], r["split"])].append(n_tokens(turns))
    out = []
    for (d, v, s), xs in g.items():
        tr = sum(x > max_tokens for x in xs)
        out.append({"dataset": d, "version": v, "split": s, "samples": len(xs), "truncated": tr, "truncated_rate": tr / len(xs),
                    "min_tokens": min(xs), "max_tokens": max(xs), "mean_tokens": sum(xs) / len(xs),
                    "p50_tokens": nearest_rank(xs, 50), "p90_tokens": nearest_rank(xs, 90)})
    return out


def conv_key(turns):
    return json.dumps([[t.get("from"), t.get("value")] if isinstance(t, dict) else [None, None] for t in turns])


def dup_audit(lines):
    g = defaultdict(list)
    for r, turns in readable_lines(lines):
        g[(r["dataset"], r["version"], conv_key(turns))].append(r["line_id"])
    return [{"dataset": d, "version": v, "first_line_id": min(ids), "copies": len(ids)}
            for (d, v, _), ids in g.items() if len(ids) >= 2]


def split_leak(lines):
    train = Counter()
    held = []
    for r, turns in readable_lines(lines):
        if r["version"] != 0:
            continue
        k = (r["dataset"], conv_key(turns))
        if r["split"] == "train":
            train[k] += 1
        elif r["split"] in ("valid", "test"):
            held.append((r, k))
    return [{"dataset": r["dataset"], "line_id": r["line_id"], "split": r["split"], "train_matches": train[k]}
            for r, k in held if train[k]]


def batch_padding(lines, dataset, version=0, batch_size=2, max_tokens=2048, multiple=8):
    g = defaultdict(list)
    for r, turns in readable_lines(lines):
        if r["dataset"] == dataset and r["version"] == version:
            g[r["split"]].append((r["line_id"], min(n_tokens(turns), max_tokens)))
    out = []
    for split, xs in g.items():
        xs.sort()
        for b in range(0, len(xs), batch_size):
            chunk = [n for _, n in xs[b:b + batch_size]]
            m = max(chunk)
            padded = -(-m // multiple) * multiple
            out.append({"split": split, "batch_no": b // batch_size, "samples": len(chunk), "max_len": m,
                        "padded_len": padded, "pad_tokens": sum(padded - n for n in chunk)})
    return out


def ngram_perplexity(lines, n=100):
    by = defaultdict(lambda: {"train": [], "valid": []})
    for r, turns in readable_lines(lines):
        if r["version"] == 0 and r["split"] in ("train", "valid"):
            toks = "\n".join(text_value(t, "value") for t in turns).split()
            by[r["dataset"]][r["split"]].append((r["line_id"], toks))
    out = []
    for d, parts in by.items():
        c = Counter(w for _, toks in parts["train"] for w in toks)
        if not c:
            continue
        T, V = sum(c.values()), len(c)
        valid = sorted((lid, toks) for lid, toks in parts["valid"] if toks)[:n]
        if not valid:
            continue
        losses = [sum(-math.log((c.get(w, 0) + 1) / (T + V + 1)) for w in toks) / len(toks) for _, toks in valid]
        m = sum(losses) / len(losses)
        out.append({"dataset": d, "samples": len(losses), "loss": m, "perplexity": math.exp(m)})
    return out


# ---- tool calls -------------------------------------------------------------------------------------

END = "\n \n<|im_end|>"


def calls_of(turns):
    calls = []
    for i, t in enumerate(turns):
        if not isinstance(t, dict) or t.get("from") != "gpt":
            continue
        v = text_value(t, "value")
        for seg in v.split("<tool_call>")[1:]:
            if seg.startswith("\n"):
                seg = seg[1:]
            e = seg.find(END)
            calls.append((i, e >= 0, seg[:e] if e >= 0 else seg))
    return calls


def parse_call(text):
    obj = parse_object(text.strip())
    if obj is None or not isinstance(obj.get("name"), str):
        return False, None, None
    args = obj.get("arguments")
    return True, obj["name"], None if args is None else json.dumps(args, separators=(",", ":"), ensure_ascii=False)


def tool_calls(lines):
    out = []
    for r, turns in readable_lines(lines):
        for no, (turn, closed, text) in enumerate(calls_of(turns)):
            valid, name, args = parse_call(text)
            out.append({"line_id": r["line_id"], "turn": turn, "call_no": no, "closed": closed, "valid": valid,
                        "name": name, "arguments": args, "dataset": r["dataset"]})
    return out


def tool_catalog_check(lines, catalog):
    cat = {c["name"]: c for c in catalog}
    out = []
    for c in tool_calls(lines):
        if not c["valid"]:
            continue
        args = json.loads(c["arguments"]) if c["arguments"] else None
        keys = list(args.keys()) if isinstance(args, dict) else []
        t = cat.get(c["name"])
        out.append({"line_id": c["line_id"], "call_no": c["call_no"], "name": c["name"], "known": t is not None,
                    "missing": None if t is None else [x for x in t["required"] if x not in keys],
                    "extra": None if t is None else sorted(set(k for k in keys if k not in dict(t["params"])))})
    return out


def call_result_pairs(lines):
    out = []
    for r, turns in readable_lines(lines):
        for no, (turn, closed, text) in enumerate(calls_of(turns)):
            _, cname, _ = parse_call(text)
            nxt = turns[turn + 1] if turn + 1 < len(turns) else None
            ans = text_value(nxt, "value") if isinstance(nxt, dict) and nxt.get("from") == "tool" else None
            res = parse_object(ans.strip()) if ans is not None else None
            rname = res.get("name") if res and isinstance(res.get("name"), str) else None
            code = res.get("exit_code") if res else None
            code = code if isinstance(code, int) and not isinstance(code, bool) else None
            content = res.get("content") if res else None
            chars = None if content is None else len(content if isinstance(content, str) else json.dumps(content, separators=(",", ":"), ensure_ascii=False))
            out.append({"line_id": r["line_id"], "call_no": no, "has_result": ans is not None, "result_name": rname,
                        "exit_code": code, "content_chars": chars,
                        "name_match": None if rname is None or cname is None else rname == cname})
    return out


def failure_recovery(lines):
    out = []
    for r, turns in readable_lines(lines):
        res = []
        for i, t in enumerate(turns):
            if isinstance(t, dict) and t.get("from") == "tool":
                o = parse_object(text_value(t, "value").strip())
                code = o.get("exit_code") if o else None
                if isinstance(code, int) and not isinstance(code, bool):
                    res.append((i, code))
        for i, code in res:
            if code != 0:
                later = [j for j, c in res if j > i and c == 0]
                rec = later[0] if later else None
                out.append({"line_id": r["line_id"], "turn": i, "exit_code": code, "recovered": rec is not None,
                            "recovery_turn": rec, "turns_to_recover": None if rec is None else rec - i})
    return out


def refusal_rate(lines, phrases=("i can't", "i cannot", "i won't", "i will not")):
    c = defaultdict(lambda: [0, 0])
    for r, turns in readable_lines(lines):
        gpt = [text_value(t, "value") for t in turns if isinstance(t, dict) and t.get("from") == "gpt"]
        refused = not any("<tool_call>" in v for v in gpt) and any(v.lower().lstrip().startswith(phrases) for v in gpt)
        c[r["dataset"]][0] += 1
        c[r["dataset"]][1] += refused
    return [{"dataset": d, "conversations": a, "refusals": b, "rate": b / a} for d, (a, b) in c.items()]


def tool_transitions(lines):
    c = Counter()
    for r, turns in readable_lines(lines):
        names = [n for v, n, _ in (parse_call(t) for _, _, t in calls_of(turns)) if v]
        for a, b in zip(names, names[1:]):
            c[(a, b)] += 1
    tot = Counter()
    for (a, _), n in c.items():
        tot[a] += n
    return [{"from_tool": a, "to_tool": b, "transitions": n, "share": n / tot[a]} for (a, b), n in c.items()]


# ---- logs ---------------------------------------------------------------------------------------------

LOSS = re.compile(r"'loss':\s*'([\d.]+)'")


def unique_log(log):
    seen = {}
    for r in log:
        seen.setdefault((r["log_path"], r["line_no"]), r)
    return list(seen.values())


def point_of(line):
    m = LOSS.search(line)
    if not m:
        return None
    try:
        return float(m.group(1))
    except ValueError:
        return None


def points_by_file(log):
    files = defaultdict(list)
    for r in unique_log(log):
        p = point_of(r["line"])
        if p is not None:
            files[r["log_path"]].append((r["line_no"], p, r))
    for v in files.values():
        v.sort(key=lambda x: x[0])
    return files


def log_loss_points(log):
    out = []
    for path, pts in points_by_file(log).items():
        for i, (ln, p, r) in enumerate(pts, 1):
            out.append({"run_id": r["run_id"], "log_path": path, "line_no": ln, "point_no": i, "loss": p})
    return out


def newest_file(log):
    best = {}
    for r in log:
        k = (r["file_mtime"], r["log_path"])
        if r["run_id"] not in best or k > best[r["run_id"]]:
            best[r["run_id"]] = k
    return {run: k[1] for run, k in best.items()}


def run_metrics(log):
    files = points_by_file(log)
    out = []
    for run, path in newest_file(log).items():
        pts = [p for _, p, _ in files.get(path, [])]
        if pts:
            last10 = pts[-10:]
            out.append({"run_id": run, "log_path": path, "n_points": len(pts), "final_loss": pts[-1],
                        "avg_last10": sum(last10) / len(last10), "perplexity": math.exp(pts[-1])})
        else:
            inf = float("inf")
            out.append({"run_id": run, "log_path": path, "n_points": 0, "final_loss": inf, "avg_last10": inf, "perplexity": inf})
    return out


def loss_trailing10(log):
    out = []
    for path, pts in points_by_file(log).items():
        for i, (ln, p, _) in enumerate(pts):
            w = [x for _, x, _ in pts[max(0, i - 9):i + 1]]
            out.append({"log_path": path, "line_no": ln, "loss": p, "trailing_mean": sum(w) / len(w), "window": len(w)})
    return out


def loss_spikes(log, factor=1.5):
    out = []
    for path, pts in points_by_file(log).items():
        for i, (ln, p, _) in enumerate(pts):
            prior = [x for _, x, _ in pts[max(0, i - 10):i]]
            if prior and p > factor * (sum(prior) / len(prior)):
                out.append({"log_path": path, "line_no": ln, "loss": p, "prior_mean": sum(prior) / len(prior),
                            "jump": p - pts[i - 1][1]})
    return out


NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def record_value(line, key):
    m = re.search(rf"'{key}':\s*'?([^',}}\s]*)", line)
    if not m or not NUM.match(m.group(1)):
        return None
    return float(m.group(1))


def log_records(log):
    out = []
    for r in unique_log(log):
        if re.search(r"'loss'\s*:", r["line"]):
            out.append({"run_id": r["run_id"], "log_path": r["log_path"], "line_no": r["line_no"],
                        **{k: record_value(r["line"], k) for k in ("loss", "grad_norm", "learning_rate", "epoch")}})
    return out


# ---- iteration summaries ---------------------------------------------------------------------------------

def history(files):
    best = {}
    for f in files:
        try:
            obj = json.loads(f["body"])
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        it = obj.get("iteration")
        if isinstance(it, bool) or not isinstance(it, (int, float)):
            continue
        key = (f["study_id"], int(it))
        rank = (f["modified"], f["path"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, obj, f)
    out = []
    for (study, it), (_, obj, f) in best.items():
        train = obj.get("train_metrics") or obj.get("metrics") or {}
        val = obj.get("val_metrics") or {}
        cfg = obj.get("config") or {}
        out.append({"study_id": study, "iteration": it, "train_loss": train.get("loss"), "val_loss": val.get("val_loss"),
                    "perplexity": (obj.get("metrics") or {}).get("perplexity") or (obj.get("train_metrics") or {}).get("perplexity"),
                    "lr": cfg.get("learning_rate"), "r": cfg.get("lora_r"), "steps": cfg.get("max_steps"),
                    "overfitting": (obj.get("overfitting") or {}).get("overfitting")})
    return out


def study_report(files):
    inf = float("inf")
    g = defaultdict(list)
    for h in history(files):
        g[h["study_id"]].append(h)
    out = []
    for s, hs in g.items():
        hs.sort(key=lambda h: h["iteration"])
        vals = [h for h in hs if h["val_loss"] is not None]
        if vals:
            b = min(vals, key=lambda h: (h["val_loss"], h["iteration"]))
            loss = b["val_loss"]
        else:
            b = min(hs, key=lambda h: (inf if h["train_loss"] is None else h["train_loss"], h["iteration"]))
            loss = inf if b["train_loss"] is None else b["train_loss"]
        last = hs[-1]["iteration"]
        out.append({"study_id": s, "n_iterations": len(hs), "last_iteration": last, "best_iteration": b["iteration"],
                    "best_loss": loss, "resume_iteration": last + 1})
    return out


def early_stop(files, patience=2):
    g = defaultdict(list)
    for h in history(files):
        g[h["study_id"]].append(h)
    out = []
    for s, hs in g.items():
        v = [h for h in sorted(hs, key=lambda h: h["iteration"]) if h["val_loss"] is not None]
        stop = None
        for j in range(patience, len(v)):
            recent = min(h["val_loss"] for h in v[j - patience + 1:j + 1])
            before = min(h["val_loss"] for h in v[:j - patience + 1])
            if recent >= before:
                stop = v[j]["iteration"]
                break
        out.append({"study_id": s, "val_points": len(v), "stop_iteration": stop})
    return out


def tune_loss(files):
    inf = float("inf")
    g = defaultdict(list)
    for h in history(files):
        g[h["study_id"]].append(h)
    out = []
    for s, hs in g.items():
        hs.sort(key=lambda h: h["iteration"])
        lr, r, steps = hs[0]["lr"], hs[0]["r"], hs[0]["steps"]
        for h in hs:
            L = inf if h["train_loss"] is None else h["train_loss"]
            i = h["iteration"]
            if L > 6 and lr > 5e-5:
                lr = max(5e-5, lr / 2)
            elif L < 3 and i % 3 == 0 and r < 32:
                r = r * 2
            if i % 3 == 0:
                steps = min(steps + 250, 1500)
            out.append({"study_id": s, "iteration": i, "next_learning_rate": lr, "next_lora_r": r, "next_max_steps": steps})
    return out


def augment_quantity(files):
    inf = float("inf")
    hs = history(files)
    flagged = {(h["study_id"], h["iteration"]) for h in hs if h["overfitting"] is True}
    out = []
    for h in hs:
        s, i = h["study_id"], h["iteration"]
        loss = inf if h["train_loss"] is None else h["train_loss"]
        pattern = i > 1 and sum((s, j) in flagged for j in (i - 2, i - 1, i)) >= 2
        q = 200 if i == 1 else 300 if loss > 5 else 250 if pattern else 500 if i % 3 == 0 else 150
        out.append({"study_id": s, "iteration": i, "loss": loss, "overfit_pattern": pattern, "quantity": q})
    return out
