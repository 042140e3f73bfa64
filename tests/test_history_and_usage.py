"""History ingest, resume points, configuration roll-ups and tool usage against plain-Python versions."""

from __future__ import annotations

import brute3
from compare import assert_same, rows_of

from convlake.operators import runs
from convlake.plans import corpus as cp
from convlake.plans import evaluation as ev
from convlake.plans import runs as rn

HISTORY = ["study_id", "iteration", "ts", "learning_rate", "max_steps", "batch_size_per_device", "lora_r", "lora_alpha",
           "dataset_path", "train_loss", "train_avg_loss", "train_perplexity", "num_steps", "val_loss", "val_perplexity",
           "val_samples", "overfitting", "model_path"]


def test_history_ingest(spark, base):
    assert_same(rn.iteration_history_ingest(spark, base), brute3.history_full(rows_of(base, "iteration_files")), HISTORY)


def test_resume_point(spark, base):
    assert_same(rn.resume_point(spark, base), brute3.resume_point(rows_of(base, "iteration_files")),
                ["study_id", "last_iteration", "next_iteration", "learning_rate", "max_steps", "lora_r", "lora_alpha",
                 "dataset_path"])


def test_config_compare(spark, base):
    assert_same(rn.config_compare(spark, base), brute3.config_compare(rows_of(base, "iteration_files")),
                ["lora_r", "lora_alpha", "learning_rate", "iterations", "finite", "min_loss", "mean_loss", "studies"])


def test_val_schedule(spark, base):
    assert_same(rn.val_schedule(spark, base), brute3.val_schedule(rows_of(base, "iteration_files")),
                ["study_id", "iteration", "scheduled", "validated", "off_schedule"])


def test_standardize_nested(spark, base):
    assert_same(cp.standardize_nested(spark, base), brute3.standardize_nested(rows_of(base, "corpus_lines")),
                ["line_id", "messages"])


def test_first_n_valid(spark, base):
    lines = rows_of(base, "corpus_lines")
    dataset = min(r["dataset"] for r in lines)
    assert_same(cp.first_n_valid(spark, base), brute3.first_n_valid(lines, dataset), ["rank", "line_id", "preview"])


def test_distinct_estimate_within_five_percent(spark, base):
    exact = brute3.distinct_conversations(rows_of(base, "corpus_lines"))
    got = {(r.dataset, r.version): (r.lines, r.distinct_est) for r in cp.approx_distinct_conversations(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (lines, distinct) in exact.items():
        assert got[key][0] == lines
        assert abs(got[key][1] - distinct) <= 0.05 * distinct


def test_headroom(spark, base):
    used = sum(r["length"] for r in rows_of(base, "file_inventory"))
    cap = 10**12
    row = ev.headroom(spark, base, capacity_bytes=cap, min_free_gb=7.0).collect()
    assert len(row) == 1
    r = row[0]
    assert r.used_bytes == used
    assert abs(r.free_gb - (cap - used) / 1e9) < 1e-9
    assert abs(r.used_pct - 100.0 * used / cap) < 1e-9
    assert r.low == ((cap - used) / 1e9 < 7.0)


def test_corpus_prepare(spark, base):
    lines = rows_of(base, "corpus_lines")
    assert_same(cp.corpus_prepare(spark, base), brute3.corpus_prepare(lines),
                ["line_id", "split", "n_turns", "roles", "n_tokens", "truncated"])
    dataset = max(r["dataset"] for r in lines)
    assert_same(cp.corpus_prepare(spark, base, dataset=dataset, max_tokens=50),
                brute3.corpus_prepare(lines, max_tokens=50, dataset=dataset),
                ["line_id", "split", "n_turns", "roles", "n_tokens", "truncated"])


def test_history_reads_non_finite_metrics(spark):
    from datetime import datetime

    # made-up summary bodies: non-finite metrics, trailing text, a non-numeric iteration and a rerun
    bodies = [
        ("a", 1, '{"iteration": 1, "config": {"lora_r": 16}, "metrics": {"loss": Infinity, "perplexity": Infinity}}'),
        ("b", 2, '{"iteration": 2, "train_metrics": {"loss": 1.5}, "val_metrics": {"val_loss": NaN}}'),
        ("c", 3, '{"iteration": 3, "metrics": {"loss": 1.0}} trailing'),
        ("d", 4, '{"iteration": "4", "metrics": {"loss": 1.0}}'),
        ("e", 5, '{"iteration": 2, "train_metrics": {"loss": 1.25}}'),
    ]
    rows = [{"path": p, "study_id": 7, "modified": datetime(2026, 1, m), "body": b} for p, m, b in bodies]
    files = spark.createDataFrame(rows, "path string, study_id long, modified timestamp, body string")
    assert_same(runs.iteration_history(files), brute3.history_full(rows), HISTORY)
    got = {r.iteration: r.train_loss for r in runs.iteration_history(files).collect()}
    assert got == {1: float("inf"), 2: 1.25}
