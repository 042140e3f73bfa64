"""Augmentation: allocation golden values, lookup fan-out, shuffle laws, next-version build and jobs."""

from __future__ import annotations

import json
import os
import tempfile

from compare import rows_of
from pyspark.sql import functions as F

from convlake.operators import augment as aug_ops
from convlake.plans import augment as aug
from convlake.plans import corpus as cp
from convlake.plans import jobs
from convlake.plans import runs as rn
from convlake.plans.common import first_value
from convlake.sources.tables import read_table


def test_balanced_golden(spark, base):
    mix = read_table(spark, base, "template_catalog").filter("in_mix").select("family", "key").distinct().count()
    for num, added in [(10, 0), (100, 88), (150, 132), (200, 198), (250, 242), (300, 286), (500, 484)]:
        rows = aug.augment_balanced(spark, base, num).collect()
        assert len(rows) == mix
        if mix == 22:
            assert {r.total_added for r in rows} == {added}
        assert all(r.copies == num // mix for r in rows)


def test_chain_golden(spark, base):
    # made-up study history: iterations 1..9 with low loss and no overfitting
    def body(i):
        return json.dumps({"iteration": i, "timestamp": "2026-01-01T00:00:00",
                           "config": {"learning_rate": 1e-4, "max_steps": 500, "batch_size_per_device": 2, "lora_r": 16, "lora_alpha": 32},
                           "metrics": {"loss": 2.0, "avg_loss": 2.1, "perplexity": 7.4, "num_steps": 100}})

    files = spark.createDataFrame(
        [(f"runs/s1/iterations_summary/iter_{i}.json", 1, None, body(i)) for i in range(1, 10)],
        "path string, study_id long, modified timestamp, body string")
    from convlake.operators.runs import augment_chain

    rows = sorted(augment_chain(files, 22, 3797).collect(), key=lambda r: r.iteration)
    assert [r.rows_after for r in rows] == [3995, 4127, 4611, 4743, 4875, 5359, 5491, 5623, 6107]


def test_template_lookup(spark, base):
    cat = read_table(spark, base, "template_catalog").select("family", "key").distinct().orderBy("family", "key").first()
    reqs = [(cat.family, cat.key, 3), ("nope", "nope", 2), (cat.family, cat.key, 0), (cat.family, cat.key, 1)]
    rows = aug.template_lookup(spark, base, reqs).collect()
    by = {}
    for r in rows:
        by.setdefault(r.req_no, []).append(r)
    assert sorted(r.copy_no for r in by[0]) == [1, 2, 3] and all(r.found for r in by[0])
    assert [(r.copy_no, r.found, r.turns) for r in by[1]] == [(0, False, None)]
    assert 2 not in by and len(by[3]) == 1


def test_seeded_shuffle_laws(spark, base):
    a = {r.line_id: r.position for r in aug.seeded_shuffle(spark, base, seed=7).collect()}
    lines = read_table(spark, base, "corpus_lines")
    ds = first_value(lines, "dataset")
    reordered = lines.repartition(5, "raw").orderBy(F.rand(3))
    b = {r.line_id: r.position for r in aug_ops.seeded_shuffle(reordered, ds, 0, 7).collect()}
    c = {r.line_id: r.position for r in aug.seeded_shuffle(spark, base, seed=8).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    assert len(a) == lines.filter((F.col("dataset") == ds) & (F.col("version") == 0)).count()
    assert len(a) < 4 or a != c


def test_corpus_augment_rows(spark, base):
    rows = aug.corpus_augment(spark, base, num_synthetic=100, seed=3).collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    synth = [r for r in rows if r.source_line_id is None]
    mix = read_table(spark, base, "template_catalog").filter("in_mix").select("family", "key").distinct().count()
    assert len(synth) == (100 // mix) * mix
    assert all(1 <= r.copy_no <= 100 // mix for r in synth)


def test_build_next_version_round_trip(spark, base):
    out = tempfile.mkdtemp(prefix="augment-")
    ds = first_value(read_table(spark, base, "corpus_lines"), "dataset")
    rows = jobs.build_next_version(spark, base, out, ds, 99, 50, seed=1).orderBy("position").collect()
    assert rows == aug.corpus_augment(spark, base, ds, 99, 50, seed=1).orderBy("position").collect()
    report = {r.origin: r.rows for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["total"] == len(rows) == report.get("original", 0) + report.get("synthetic", 0)
    files = sorted(os.path.join(out, "corpus", f) for f in os.listdir(os.path.join(out, "corpus")) if f.endswith(".json"))
    written = [json.loads(line)["conversations"] for f in files for line in open(f, encoding="utf-8")]
    templates = {(r["family"], r["key"]): r["turns"] for r in rows_of(base, "template_catalog")}
    assert len(written) == len(rows)
    for row, turns in zip(rows, written):  # the lines stand in the order of their positions
        assert row.family is None or turns == templates[row.family, row.key]


def test_history_merge_is_idempotent(spark, base):
    out = tempfile.mkdtemp(prefix="history-")
    first = jobs.ingest_history(spark, base, out).collect()
    second = jobs.ingest_history(spark, base, out).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second)) == sorted(map(repr, rn.iteration_history_ingest(spark, base).collect()))
    assert sorted(os.listdir(f"{out}/history")) == ["v=1", "v=2"]


def test_prepare_corpus_job(spark, base):
    out = tempfile.mkdtemp(prefix="prepare-")
    samples = jobs.prepare_corpus(spark, base, out)
    assert sorted(samples.collect()) == sorted(cp.corpus_prepare(spark, base).collect())
    report = spark.read.parquet(f"{out}/report").agg({"rows": "sum"}).first()[0]
    assert report + spark.read.parquet(f"{out}/quarantine").count() == read_table(spark, base, "corpus_lines").filter("version = 0").count()
