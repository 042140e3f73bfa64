"""Training-log operators against plain-Python versions of their definitions."""

from __future__ import annotations

import brute
from compare import assert_same, rows_of

from convlake.plans import runs as rn


def test_log_loss_points(spark, base):
    assert_same(rn.log_loss_points(spark, base), brute.log_loss_points(rows_of(base, "log_lines")),
                ["run_id", "log_path", "line_no", "point_no", "loss"])


def test_run_metrics(spark, base):
    assert_same(rn.run_metrics_from_logs(spark, base), brute.run_metrics(rows_of(base, "log_lines")),
                ["run_id", "log_path", "n_points", "final_loss", "avg_last10", "perplexity"])


def test_trailing10(spark, base):
    assert_same(rn.loss_trailing10(spark, base), brute.loss_trailing10(rows_of(base, "log_lines")),
                ["log_path", "line_no", "loss", "trailing_mean", "window"])


def test_loss_spikes(spark, base):
    assert_same(rn.loss_spikes(spark, base), brute.loss_spikes(rows_of(base, "log_lines")),
                ["log_path", "line_no", "loss", "prior_mean", "jump"])


def test_log_records(spark, base):
    assert_same(rn.log_records(spark, base), brute.log_records(rows_of(base, "log_lines")),
                ["run_id", "log_path", "line_no", "loss", "grad_norm", "learning_rate", "epoch"])


def test_tail5_is_end_of_points(spark, base):
    pts = brute.points_by_file(rows_of(base, "log_lines"))
    newest = brute.newest_file(rows_of(base, "log_lines"))
    want = []
    for run, path in newest.items():
        p = pts.get(path, [])
        for k, (ln, loss, _) in enumerate(reversed(p[-5:]), 1):
            want.append({"run_id": run, "from_end": k, "line_no": ln, "loss": loss})
    assert_same(rn.log_tail5(spark, base), want, ["run_id", "from_end", "line_no", "loss"])
