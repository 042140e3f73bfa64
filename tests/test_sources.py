"""File sources: JSON lines keep file order, listings skip contents, summary files feed the history."""

from __future__ import annotations

import json
import os
import tempfile

from compare import rows_of

from convlake.operators import runs
from convlake.sources.files import list_files, read_jsonl_lines, read_optional_json, read_summary_files


def test_jsonl_lines_keep_order(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    path = os.path.join(folder, "train.jsonl")
    # made-up conversation lines for the test, one of them deliberately broken
    lines = [json.dumps({"conversations": [{"from": "human", "value": f"question {i}"}]}) for i in range(50)]
    lines[7] = '{"conversations": [{"from": "human"'
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = read_jsonl_lines(spark, path, "made-up", "train", 0)
    got = [(r.line_no, r.raw) for r in df.orderBy("line_no").collect()]
    assert got == [(i + 1, x) for i, x in enumerate(lines)]


def test_jsonl_lines_of_a_file_in_many_blocks(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    files = {"a.jsonl": ["", *(str(i) * (i % 40) for i in range(900)), ""], "b.jsonl": ["only"], "c.jsonl": []}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(x + "\r\n" for x in lines))
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    saved = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    try:
        rows = read_jsonl_lines(spark, folder, "made-up", "train", 0).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    got = sorted((os.path.basename(r.path), r.line_no, r.raw) for r in rows)
    assert got == [(name, i + 1, x) for name, lines in files.items() for i, x in enumerate(lines)]
    assert len({r.line_id for r in rows}) == len(rows)


def test_list_files(spark):
    folder = tempfile.mkdtemp(prefix="listing-")
    os.makedirs(os.path.join(folder, "a", "checkpoint-5"))
    for rel, size in [("a/checkpoint-5/x.bin", 10), ("a/training_20260101_000000.log", 3), ("b.txt", 0)]:
        with open(os.path.join(folder, rel), "wb") as f:
            f.write(b"0" * size)
    def rel(p):
        return os.path.relpath(p.replace("file://", "").replace("file:", ""), folder)

    full = {rel(r.path): r.length for r in list_files(spark, folder, include_empty=True).collect()}
    assert full == {"a/checkpoint-5/x.bin": 10, "a/training_20260101_000000.log": 3, "b.txt": 0}
    scanned = {rel(r.path): r.length for r in list_files(spark, folder).collect()}
    assert scanned == {k: v for k, v in full.items() if v > 0}


def test_summary_files_round_trip(spark, base):
    folder = tempfile.mkdtemp(prefix="summaries-")
    rows = rows_of(base, "iteration_files")
    for r in rows:
        target = os.path.join(folder, f"s{r['study_id']}", os.path.basename(r["path"]))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if os.path.exists(target):
            continue
        with open(target, "w") as f:
            f.write(r["body"])
    read = read_summary_files(spark, folder)
    assert read.count() == len({(r["study_id"], os.path.basename(r["path"])) for r in rows})
    with_study = read.selectExpr("path", "CAST(regexp_extract(path, '/s([0-9]+)/', 1) AS BIGINT) AS study_id", "modified", "body")
    assert runs.history(with_study).count() > 0


def test_optional_json_missing_is_empty(spark):
    df = read_optional_json(spark, os.path.join(tempfile.mkdtemp(), "metrics.json"), "perplexity double, tokens_per_second double")
    assert df.count() == 0 and df.columns == ["perplexity", "tokens_per_second"]
