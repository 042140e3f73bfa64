"""Iteration-summary operators against plain-Python versions of their definitions."""

from __future__ import annotations

import brute
from compare import assert_same, rows_of

from convlake.plans import runs as rn


def test_study_report(spark, base):
    assert_same(rn.study_report(spark, base), brute.study_report(rows_of(base, "iteration_files")),
                ["study_id", "n_iterations", "last_iteration", "best_iteration", "best_loss", "resume_iteration"])


def test_early_stop(spark, base):
    assert_same(rn.early_stop(spark, base), brute.early_stop(rows_of(base, "iteration_files")),
                ["study_id", "val_points", "stop_iteration"])


def test_tune_loss(spark, base):
    assert_same(rn.tune_loss(spark, base), brute.tune_loss(rows_of(base, "iteration_files")),
                ["study_id", "iteration", "next_learning_rate", "next_lora_r", "next_max_steps"])


def test_augment_quantity(spark, base):
    assert_same(rn.augment_quantity(spark, base), brute.augment_quantity(rows_of(base, "iteration_files")),
                ["study_id", "iteration", "loss", "overfit_pattern", "quantity"])


def test_history_keys_unique(spark, base):
    h = rn.iteration_history_ingest(spark, base)
    assert h.count() == h.select("study_id", "iteration").distinct().count() == len(brute.history(rows_of(base, "iteration_files")))


def test_config_changes(spark, base):
    import json

    from convlake.operators.runs import CONFIG_FIELDS

    hist = {}
    for f in rows_of(base, "iteration_files"):
        try:
            obj = json.loads(f["body"])
        except Exception:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("iteration"), (int, float)):
            key = (f["study_id"], int(obj["iteration"]))
            if key not in hist or (f["modified"], f["path"]) > hist[key][0]:
                hist[key] = ((f["modified"], f["path"]), obj.get("config") or {})
    want = []
    by = {}
    for (s, i), (_, cfg) in hist.items():
        by.setdefault(s, []).append((i, cfg))
    for s, its in by.items():
        its.sort()
        for (pi, pc), (i, c) in zip(its, its[1:]):
            for k in CONFIG_FIELDS:
                a, b = pc.get(k), c.get(k)
                if a != b:
                    want.append((s, i, k))
    got = sorted((r.study_id, r.iteration, r.field) for r in rn.config_changes(spark, base).collect())
    assert got == sorted(want)
