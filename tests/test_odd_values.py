"""Values that once stopped a query or were read wrongly. All rows are made up for the tests."""

from __future__ import annotations

import json
import time
from datetime import datetime

from pyspark.sql import functions as F

from convlake.functions.text import strip_ws
from convlake.operators import runs, workflow

LOG = "run_id long, study_id long, iteration int, log_path string, file_mtime timestamp, line_no long, line string"


def test_only_whole_log_names_give_training_time(spark):
    names = ["training_20250101_000000.log", "training_20250101_000000.log.1", "pretraining_20250101_000000.txt"]
    log = spark.createDataFrame([(1, 1, 1, f"runs/{n}", datetime(2025, 1, 1, 1), 1, "") for n in names], LOG)
    assert [r.logged_minutes for r in workflow.phase_budget(log, spark.createDataFrame([], "run_id long, stage string")).collect()] == [60.0]


def test_training_loss_falls_back_by_itself(spark):
    body = '{"iteration": 1, "train_metrics": {"perplexity": 3.0}, "metrics": {"loss": 2.0, "perplexity": 9.0}}'
    files = spark.createDataFrame([("p", 1, datetime(2025, 1, 1), body)], "path string, study_id long, modified timestamp, body string")
    assert [(r.train_loss, r.train_perplexity) for r in runs.history(files).collect()] == [(2.0, 3.0)]


def test_trimming_takes_linear_time(spark):
    texts = ["a" + " " * 1_000_000 + "b \n\t", "　 \n", " x\n \n", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws("t").alias("t"))
    begin = time.monotonic()
    assert [r.t for r in df.collect()] == [t.strip() for t in texts]
    assert time.monotonic() - begin < 20
