"""Positions, sums and percentiles within groups, compared with sorting in plain Python."""

from __future__ import annotations

import pytest


def tied_rows():
    """Made-up rows (group, value, id): nine tenths of a hot group share one value; a null group; a single row."""
    rows = [("hot", 0.0 if i % 10 else float(i % 70), i) for i in range(4000)]
    return rows + [(None, float(i % 5), i) for i in range(60)] + [("one", 3.5, 1)]


def test_number_within_spreads_ties(spark):
    from convlake.operators.ordering import number_within

    rows = tied_rows()
    df = spark.createDataFrame(rows, "g string, v double, id long").repartition(5)
    want = []
    for g in {r[0] for r in rows}:
        want += [(g or "", r[2], i + 1) for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1:]))]
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_within(df, ["g"], ["v", "id"])
        assert sorted((r.g or "", r.id, r.rn) for r in numbered.collect()) == sorted(want)
        parts = df.repartitionByRange("g", "v", "id").where("g = 'hot' AND v = 0").selectExpr("spark_partition_id() AS p")
        assert parts.distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    whole = number_within(df, [], ["v", "g", "id"], name="at").orderBy("at").collect()
    assert [r.at for r in whole] == list(range(1, len(rows) + 1))
    assert [(r.v, r.g or "", r.id) for r in whole] == sorted((v, g or "", i) for g, v, i in rows)


@pytest.mark.parametrize("accuracy", [2, 10, 10_000])
def test_nearest_rank_is_exact_for_any_sketch(spark, accuracy):
    from convlake.operators.ordering import nearest_rank

    rows = tied_rows() + [("spread", float(i * 37 % 1009), i) for i in range(1009)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    got = {r.g: (r.p1, r.p50, r.p90, r.p100) for r in nearest_rank(df, ["g"], "v", [1, 50, 90, 100], accuracy=accuracy).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(r[1] for r in rows if r[0] == g)
        assert got[g] == tuple(values[-(-p * len(values) // 100) - 1] for p in (1, 50, 90, 100))


def test_last_k_matches_sorting(spark):
    from convlake.operators.ordering import last_k

    # one hot group over many chunks, sparse keys, a null group and a group smaller than k
    rows = [("hot", i * 3, float(i)) for i in range(1, 2000)]
    rows += [("sparse", i * 1000, float(i)) for i in range(1, 40)]
    rows += [(None, i, float(i)) for i in range(1, 15)]
    rows += [("tiny", 5, 1.0), ("tiny", 9, 2.0)]
    df = spark.createDataFrame(rows, "g string, o long, v double")
    got = sorted((r.g or "", r.o, r.from_end) for r in last_k(df, ["g"], "o", 10, width=50).collect())
    want = []
    for g in {r[0] for r in rows}:
        keys = sorted((r[1] for r in rows if r[0] == g), reverse=True)[:10]
        want += [(g or "", o, i + 1) for i, o in enumerate(keys)]
    assert got == sorted(want)


def test_chunked_numbering_and_first_k(spark):
    from convlake.operators.ordering import first_k, number_by_chunks

    # a hot group over many chunks, sparse keys, a null group and a group smaller than k
    rows = [("hot", i * 3, float(i)) for i in range(1, 2000)]
    rows += [("sparse", i * 1000, float(i)) for i in range(1, 40)]
    rows += [(None, i, float(i)) for i in range(1, 15)]
    rows += [("tiny", 5, 1.0), ("tiny", 9, 2.0)]
    df = spark.createDataFrame(rows, "g string, o long, v double")
    want = []
    for g in {r[0] for r in rows}:
        keys = sorted(r[1] for r in rows if r[0] == g)
        want += [(g or "", o, i + 1) for i, o in enumerate(keys)]
    got = sorted((r.g or "", r.o, r.rn) for r in number_by_chunks(df, ["g"], "o", width=50).collect())
    assert got == sorted(want)
    got = sorted((r.g or "", r.o, r.rank) for r in first_k(df, ["g"], "o", 10, width=50).collect())
    assert got == sorted(w for w in want if w[2] <= 10)


def test_count_before_matches_scan(spark):
    from pyspark.sql import functions as F

    from convlake.operators.ordering import count_before

    # made-up rows: every third row flagged, one hot group over many chunks, a null group
    rows = [("hot", i * 2, i % 3 == 0) for i in range(1, 900)]
    rows += [(None, i * 700, i % 2 == 0) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "g string, o long, f boolean")
    got = sorted((r.g or "", r.o, r.n) for r in count_before(df, ["g"], "o", F.col("f"), "n", width=25).collect())
    want = []
    for g in {r[0] for r in rows}:
        seen = 0
        for _, o, f in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            want.append((g or "", o, seen))
            seen += f
    assert got == sorted(want)
