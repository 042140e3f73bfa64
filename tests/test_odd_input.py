"""Inputs that once stopped or distorted a query. All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest

from convlake.functions.jsonlines import with_conversation
from convlake.functions.text import strip_ws, token_count
from convlake.operators import bench


def corpus(spark, *conversations):
    return spark.createDataFrame([(i, json.dumps({"conversations": c})) for i, c in enumerate(conversations)], "line_id long, raw string")


def test_turns_beside_one_that_is_no_object(spark):
    turn = {"from": "human", "value": "hi"}
    rows = with_conversation(corpus(spark, [turn, 5, "text", turn], [turn], [None, turn])).orderBy("line_id").collect()
    assert [[t and t["value"] for t in r.conv] for r in rows] == [["hi", None, None, "hi"], ["hi"], [None, "hi"]]


def test_unicode_white_space(spark):
    text = "\u00a0one\u3000two three\u2003"
    row = spark.createDataFrame([(text,)], "t string").select(token_count("t").alias("n"), strip_ws("t").alias("s")).first()
    assert (row.n, row.s) == (3, text.strip())


def test_benchmarks_without_outcomes(spark):
    from datetime import datetime

    kind = "result_id long, run_id long, model string, suite string, category string, task_id long, success boolean, seconds double, cost decimal(12,4), finished_at timestamp"
    at = [datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(1, 1, "a", "s", "code", 1, None, None, None, at[0]), (2, 1, "b", "s", "code", 1, True, 1.0, None, at[0]),
                                  (3, 1, "b", "s", "code", 1, False, 1.0, None, at[1]), (4, 1, "b", "s", "code", 1, False, 1.0, None, at[1])], kind)
    assert [r.success_rate for r in bench.bench_rollup(rows).filter("model = 'a'").collect()] == [None] * 3
    assert [r.fail_rate for r in bench.weak_categories(rows).filter("model = 'a'").collect()] == [None]
    assert [(r.base_rate, r.cand_rate) for r in bench.bench_compare(rows, "a", "b").collect()] == [(None, 0.0)]
    assert [tuple(r)[:5] + tuple(r)[5:] for r in bench.failed_tasks(rows).collect()] == [("b", "s", 1, "code", at[1], 2, 1, True)]
