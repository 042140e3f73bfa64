"""Remaining log, run, benchmark, evaluation, storage and head queries against plain-Python versions."""

from __future__ import annotations

import brute2 as b
from compare import assert_same, rows_of

from convlake.plans import evaluation as ev
from convlake.plans import runs as rn
from convlake.plans.common import first_value
from convlake.sources.tables import read_table


def test_latest_log(spark, base):
    assert_same(rn.latest_log(spark, base), b.latest_log(rows_of(base, "log_lines")),
                ["run_id", "log_path", "file_mtime", "files", "lines"])


def test_progress_rate_names(spark, base):
    log = rows_of(base, "log_lines")
    assert_same(rn.progress_table(spark, base), b.progress_table(log), ["log_path", "line_no", "step", "loss", "learning_rate", "pct"])
    assert_same(rn.rate_eta(spark, base), b.rate_eta(log), ["log_path", "run_id", "points", "sec_per_step", "eta_seconds"])
    assert_same(rn.log_name_ts(spark, base), b.log_name_ts(log), ["log_path", "started", "lag_seconds"])


def test_checkpoint_schedule_fallback(spark, base):
    log = rows_of(base, "log_lines")
    assert_same(rn.best_checkpoint(spark, base), b.best_checkpoint(log), ["run_id", "best_step", "best_eval_loss", "evals"])
    assert_same(rn.lr_schedule_check(spark, base), b.lr_schedule_check(log), ["log_path", "line_no", "step", "learning_rate", "expected"])
    assert_same(rn.log_summary_fallback(spark, base), b.log_summary_fallback(log, rows_of(base, "iteration_files")),
                ["study_id", "iteration", "has_log", "n_points", "final_loss", "perplexity"])


def test_iteration_queries(spark, base):
    files = rows_of(base, "iteration_files")
    assert_same(rn.overfit_check(spark, base), b.overfit(files),
                ["study_id", "iteration", "train_loss", "val_loss", "ratio", "overfitting", "status"])
    assert_same(rn.overfit_pattern(spark, base), b.overfit_pattern(files), ["study_id", "iteration", "recent_flags", "pattern"])
    assert_same(rn.best_by_perplexity(spark, base), b.best_by_perplexity(files), ["study_id", "path", "iteration", "perplexity"])
    assert_same(rn.improvement(spark, base), b.improvement(files),
                ["study_id", "iteration", "loss_vs_prev", "ppl_vs_prev", "loss_vs_first", "ppl_vs_first"])
    cols = ["study_id", "iteration", "next_learning_rate", "next_lora_r", "next_max_steps"]
    assert_same(rn.tune_perplexity(spark, base), b.tune_perplexity(files), cols)
    assert_same(rn.tune_grid(spark, base), b.tune_grid(files), cols)
    assert_same(rn.until_failure(spark, base), b.until_failure(files), ["study_id", "iteration", "train_loss"])


def test_benchmarks(spark, base):
    res = rows_of(base, "bench_results")
    cols = ["model", "suite", "category", "tasks", "success_rate", "avg_seconds", "avg_cost"]
    assert_same(ev.benchmark_ingest(spark, base), b.benchmark_ingest(res), cols)
    assert_same(ev.bench_rollup(spark, base), b.bench_rollup(res),
                ["model", "suite", "category", "level", "attempts", "success_rate", "avg_seconds", "avg_cost"])
    suite = first_value(read_table(spark, base, "bench_results"), "suite")
    assert_same(ev.leaderboard_topk(spark, base), b.leaderboard(res, suite), ["model", "score", "attempts", "rank"])
    assert_same(ev.weak_categories(spark, base), b.weak_categories(res), ["model", "rank", "suite", "category", "failures", "fail_rate"])


def test_evaluation(spark, base):
    assert_same(ev.heldout_loss(spark, base), b.heldout_loss(rows_of(base, "eval_scores")),
                ["run_id", "iteration", "split", "samples", "mean_loss", "perplexity", "short"])
    reqs = rows_of(base, "gen_requests")
    assert_same(ev.throughput(spark, base), b.throughput(reqs),
                ["run_id", "stage", "requests", "tokens", "tokens_per_second", "p50_tps", "p90_tps"])
    assert_same(ev.prune_compare(spark, base), b.prune_compare(reqs),
                ["run_id", "tuned_tps", "pruned_tps", "speed_gain_pct", "mem_reduction_pct"])
    assert_same(ev.memory_report(spark, base), b.memory_report(rows_of(base, "gauge_samples")),
                ["host", "samples", "max_allocated_gb", "max_reserved_gb", "avg_reserved_gb", "total_gb", "min_free_gb"])


def test_storage(spark, base):
    files = rows_of(base, "file_inventory")
    assert_same(ev.retention_plan(spark, base), b.retention_plan(files), ["path", "action", "rule"])
    assert_same(ev.retain_newest(spark, base), b.retain_newest(files), ["path", "owner", "checkpoint", "length"])
    ranks = b.log_ranks(files)
    assert_same(ev.retain_newest_k(spark, base), [{"path": p, "dir": p.rsplit("/", 1)[0], "rank": r} for p, r in ranks.items() if r > 3],
                ["path", "rank"])
    assert_same(ev.retention_rules(spark, base), b.retention_rules(files), ["path", "rule", "length"])
    assert_same(ev.storage_by_dir(spark, base), b.storage_by_dir(files), ["top", "files", "bytes", "gb"])
    assert_same(ev.count_by_pattern(spark, base), b.count_by_pattern(files), ["kind", "files", "bytes"])
    assert_same(ev.file_sizes_mb(spark, base), b.file_sizes_mb(files), ["path", "size_mb"])
    sizes = [r.bytes for r in ev.storage_by_dir(spark, base).collect()]
    assert sizes == sorted(sizes)


def test_heads(spark, base):
    heads = rows_of(base, "head_couplings")
    assert_same(ev.dead_heads(spark, base), b.dead_heads(heads), ["run_id", "stage", "layer", "head", "tau", "dead"])
    assert_same(ev.dead_heads_by_layer(spark, base), b.dead_heads_by_layer(heads),
                ["run_id", "stage", "layer", "heads", "dead_heads", "dead_pct", "layer_rank"])


def test_version_fallback(spark, base):
    from convlake.plans import corpus as cp

    lines = rows_of(base, "corpus_lines")
    train = {}
    has0 = set()
    for r in lines:
        if r["split"] == "train":
            train[(r["dataset"], r["version"])] = train.get((r["dataset"], r["version"]), 0) + 1
        if r["version"] == 0:
            has0.add(r["dataset"])
    want = []
    for d in {r["dataset"] for r in lines}:
        for k in [2, 5, 40]:
            rv = k - 1 if (d, k - 1) in train else 0 if d in has0 else None
            want.append({"dataset": d, "k": k, "read_version": rv, "fell_back": rv != k - 1, "lines": train.get((d, rv), 0)})
    assert_same(cp.version_fallback(spark, base, [2, 5, 40]), want, ["dataset", "k", "read_version", "fell_back", "lines"])


def test_quality_gates_and_compare(spark, base):
    import math

    scores = rows_of(base, "eval_scores")
    gauges = rows_of(base, "gauge_samples")
    last = {}
    for s in scores:
        last[s["run_id"]] = max(last.get(s["run_id"], s["iteration"]), s["iteration"])
    losses = {}
    for s in scores:
        if s["iteration"] == last[s["run_id"]] and b.finite(s["loss"]):
            losses.setdefault(s["run_id"], []).append(s["loss"])
    dev = {}
    for g in gauges:
        if g["run_id"] is not None:
            d = dev.setdefault(g["run_id"], [None, []])
            d[0] = g["allocated_bytes"] / 1e9 if d[0] is None else max(d[0], g["allocated_bytes"] / 1e9)
            if g["utilisation"] is not None:
                d[1].append(g["utilisation"])
    want = []
    for run in set(last) | set(dev):
        ppl = math.exp(sum(losses[run]) / len(losses[run])) if losses.get(run) else None
        mem, utils = dev.get(run, [None, []])
        util = sum(utils) / len(utils) if utils else None
        ok = ppl is not None and ppl < 15 and mem is not None and mem < 55 and util is not None and 85 <= util <= 95
        want.append({"run_id": run, "perplexity": ppl, "peak_mem_gb": mem, "avg_util": util, "passed": ok})
    assert_same(ev.quality_gates(spark, base), want, ["run_id", "perplexity", "peak_mem_gb", "avg_util", "passed"])

    res = rows_of(base, "bench_results")
    models = sorted({r["model"] for r in res})
    base_m, cand_m = models[0], models[-1]
    latest = b.latest([r for r in res if r["model"] in (base_m, cand_m)])
    cats = {}
    for r in latest:
        c = cats.setdefault((r["suite"], r["category"]), {base_m: [], cand_m: []})
        if r["success"] is not None:
            c[r["model"]].append(r["success"])
        else:
            c[r["model"]]
    want = []
    for (s, c), m in cats.items():
        br = sum(m[base_m]) / len(m[base_m]) if m[base_m] else None
        cr = sum(m[cand_m]) / len(m[cand_m]) if m[cand_m] else None
        want.append({"suite": s, "category": c, "base_rate": br, "cand_rate": cr,
                     "improvement_pct": 100 * (cr - br) / br if br and cr is not None else None})
    assert_same(ev.bench_compare(spark, base, base_m, cand_m), want, ["suite", "category", "base_rate", "cand_rate", "improvement_pct"])


def test_retention_rule_precedence(spark):
    from datetime import datetime

    from convlake.operators import storage

    t = datetime(2026, 1, 1)
    later = datetime(2026, 1, 2)
    # made-up listing: a log inside a checkpoint folder, logs under tasks/, tied times, an empty folder name
    rows = [
        ("outputs/s1/iter_1/checkpoint-5/training_20260101_000000.log", "outputs/s1/iter_1/checkpoint-5", t, 1),
        ("outputs/s1/iter_1/checkpoint-5/model.bin", "outputs/s1/iter_1/checkpoint-5", t, 10),
        ("outputs/s1/iter_1/checkpoint-10/model.bin", "outputs/s1/iter_1/checkpoint-10", t, 10),
        ("tasks/a/training_20260101_000000.log", "tasks/a", t, 2),
        ("tasks/a/result.json", "tasks/a", t, 3),
        *[(f"runs/s1/training_2026010{i}_000000.log", "runs/s1", later if i < 3 else t, 4) for i in range(1, 6)],
        ("merged/model.bin", "merged", t, 5),
    ]
    files = spark.createDataFrame(rows, "path string, dir string, modificationTime timestamp, length bigint")
    got = {r.path: (r.action, r.rule) for r in storage.retention_plan(files).collect()}
    want = {r["path"]: (r["action"], r["rule"]) for r in b.retention_plan(
        [dict(zip(["path", "dir", "modificationTime", "length"], x)) for x in rows])}
    assert got == want
    assert got["outputs/s1/iter_1/checkpoint-5/training_20260101_000000.log"] == ("delete", "checkpoint")
    assert got["tasks/a/training_20260101_000000.log"] == ("keep", "log")
