"""Streaming jobs: the final sink equals the batch answer, and a stop/restart with new and repeated rows
neither loses nor duplicates anything."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from compare import assert_same

from convlake.operators import logs
from convlake.plans import evaluation as ev
from convlake.plans import runs as rn
from convlake.sources.tables import read_table
from convlake.streaming import jobs as st


def _split_table(base: str, name: str, folder: str, parts: int = 2) -> list[str]:
    """Copy a table into a folder as several part files named like the table (name-<i>.parquet)."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    n = table.num_rows
    paths = []
    for i in range(parts):
        part = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(os.path.join(folder, f"{name}-{i}.parquet"))
        pq.write_table(part, paths[-1] + ".tmp")
    return paths


def _publish(path: str) -> None:
    os.rename(path + ".tmp", path)


def _split_by_time(base: str, folder: str) -> tuple[str, str]:
    """Two arrival files for the log table: rows written before the median time minus 12 hours, then the
    rest plus a resend of the last rows of the first file (late and repeated arrivals after a restart)."""
    import pyarrow.compute as pc

    table = pq.read_table(os.path.join(base, "log_lines.parquet"))
    ts = table.column("written_at")
    cut = pc.subtract(sorted(ts.to_pylist())[len(ts) // 2], __import__("datetime").timedelta(hours=12))
    early = pc.less(ts, pa_scalar(cut, ts.type))
    first = table.filter(early)
    second = table.filter(pc.invert(early))
    resend = first.sort_by([("written_at", "descending")]).slice(0, 200)
    import pyarrow as pa

    paths = []
    for i, part in enumerate([first, pa.concat_tables([second, resend])]):
        paths.append(os.path.join(folder, f"log_lines-{i}.parquet"))
        pq.write_table(part, paths[-1] + ".tmp")
    return paths[0], paths[1]


def pa_scalar(value, typ):
    import pyarrow as pa

    return pa.scalar(value, type=typ)


def test_log_monitor_restart(spark, base):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    first, second = _split_by_time(base, src)
    _publish(first)
    st.log_stream_monitor(spark, src, work)
    _publish(second)
    # the second file arrives after a stop; rows up to 12 hours late and resent rows must each appear once
    out = st.log_stream_monitor(spark, src, work)
    batch = logs.loss_points(read_table(spark, base, "log_lines"), "written_at")
    cols = ["run_id", "log_path", "line_no", "written_at", "loss"]
    assert_same(out, [r.asDict() for r in batch.select(*cols).collect()], cols)


def test_dedup_equals_batch(spark, base):
    out = st.stream_dedup(spark, base)
    want = logs.unique_lines(read_table(spark, base, "log_lines"), "run_id", "written_at", "line")
    cols = ["run_id", "log_path", "line_no", "written_at", "line"]
    assert_same(out, [r.asDict() for r in want.select(*cols).collect()], cols)


def test_windows_equal_batch(spark, base):
    from pyspark.sql import functions as F

    pts = logs.loss_points(read_table(spark, base, "log_lines"), "written_at")
    last = F.max_by("loss", F.struct("written_at", "log_path", "line_no"))
    tumbling = pts.groupBy("run_id", F.date_trunc("hour", "written_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("loss").alias("mean_loss"), F.min("loss").alias("min_loss"), last.alias("last_loss"))
    cols = ["run_id", "window_start", "points", "mean_loss", "min_loss", "last_loss"]
    assert_same(st.stream_loss_tumbling(spark, base), [r.asDict() for r in tumbling.collect()], cols)
    best = pts.groupBy("run_id").agg(
        F.min_by(F.struct("loss", "log_path", "line_no"), F.struct("loss", "written_at", "log_path", "line_no")).alias("b"),
        F.count(F.lit(1)).alias("points")).select("run_id", F.col("b.loss").alias("best_loss"),
                                                   F.col("b.log_path").alias("best_log_path"), F.col("b.line_no").alias("best_line_no"), "points")
    cols = ["run_id", "best_loss", "best_log_path", "best_line_no", "points"]
    assert_same(st.stream_best_so_far(spark, base), [r.asDict() for r in best.collect()], cols)


def test_sessions_equal_batch(spark, base):
    from datetime import timedelta

    lines = logs.unique_lines(read_table(spark, base, "log_lines"), "run_id", "written_at").collect()
    per = {}
    for r in lines:
        per.setdefault(r.run_id, []).append(r.written_at)
    gap = timedelta(minutes=30)
    want = []
    for run, ts in per.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev < gap:
                n += 1
            else:
                want.append({"run_id": run, "session_start": start, "session_end": prev + gap, "lines": n})
                start, n = t, 1
            prev = t
        want.append({"run_id": run, "session_start": start, "session_end": prev + gap, "lines": n})
    assert_same(st.stream_sessions(spark, base), want, ["run_id", "session_start", "session_end", "lines"])


def test_gauge_alerts_equal_batch(spark, base):
    from pyspark.sql import functions as F

    g = read_table(spark, base, "gauge_samples").select(*st.GAUGE_KEY).dropDuplicates()
    g = g.filter(F.col("run_id").isNotNull() & F.col("utilisation").isNotNull())
    agg = g.groupBy("host", F.date_trunc("minute", "ts").alias("window_start")).agg(
        F.avg("utilisation").alias("avg_util"), F.max(F.col("reserved_bytes") / 1e9).alias("max_reserved_gb"),
        F.count(F.lit(1)).alias("samples")).filter((F.col("avg_util") < 85) | (F.col("avg_util") > 95))
    cols = ["host", "window_start", "avg_util", "max_reserved_gb", "samples"]
    assert_same(st.gauge_stream_alerts(spark, base), [r.asDict() for r in agg.collect()], cols)


def test_retain_newest_stream_equals_batch(spark, base):
    from convlake.operators import storage

    want = storage.kept_checkpoints(storage.checkpoint_files(read_table(spark, base, "file_inventory")))
    cols = ["owner", "newest", "newest_time", "folders"]
    assert_same(st.stream_retain_newest(spark, base), [r.asDict() for r in want.collect()], cols)


def test_corpus_ingest_restart(spark, base):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    first, second = _split_table(base, "corpus_lines", src)
    _publish(first)
    st.stream_corpus_ingest(spark, src, work)
    _publish(second)
    out = st.stream_corpus_ingest(spark, src, work)
    counts = {(r.dataset, r.version, r.split): (r.n_lines, r.n_readable) for r in
              __import__("convlake.plans.corpus", fromlist=["x"]).split_counts(spark, base).collect()}
    got = {}
    for r in out.collect():
        k = (r.dataset, r.version, r.split)
        n, m = got.get(k, (0, 0))
        got[k] = (n + 1, m + bool(r.readable))
    assert got == counts
    assert out.count() == out.select("line_id").distinct().count()


def test_sliding_equals_batch(spark, base):
    from pyspark.sql import functions as F

    pts = logs.loss_points(read_table(spark, base, "log_lines"), "written_at")
    batch = pts.groupBy("run_id", F.window("written_at", "30 minutes", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("loss").alias("mean_loss")).select(
        "run_id", F.col("w.start").alias("window_start"), "points", "mean_loss")
    cols = ["run_id", "window_start", "points", "mean_loss"]
    assert_same(st.stream_loss_sliding(spark, base), [r.asDict() for r in batch.collect()], cols)


def test_rows_a_month_late_count(spark):
    """Log lines and samples made up for the test: each second delivery is a month older than the first."""
    from datetime import datetime, timedelta

    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    day = datetime(2025, 5, 1, 12)
    for n, start in enumerate([day, day - timedelta(days=30)]):
        log = f"runs/s1/iter_1/training_{start:%Y%m%d_%H%M%S}.log"
        lines = [(1, log, i, start + timedelta(minutes=30 * i), f"{{'loss': '{i + 1 + n}.5'}}") for i in range(3)]
        spark.createDataFrame([*lines, lines[0]], "run_id long, log_path string, line_no long, written_at timestamp, line string").coalesce(1).write.parquet(f"{src}/log_lines-{n}.parquet")
        gauges = [(f"h{n}", start, 1, 10.0, 1e9, 2e9, 3e9)] * 2 + [("h0", day, 1, 170.0 * n + 10, None, 2e9, 3e9)]
        spark.createDataFrame(gauges, "host string, ts timestamp, run_id long, utilisation double, allocated_bytes double, reserved_bytes double, total_bytes double").coalesce(1).write.parquet(f"{src}/gauge_samples-{n}.parquet")
        found = {name: getattr(st, name)(spark, src, f"{work}/{name}").collect() for name in (
            "log_stream_monitor", "stream_dedup", "stream_loss_tumbling", "stream_loss_sliding", "stream_sessions", "stream_best_so_far", "gauge_stream_alerts")}
        assert len(found["log_stream_monitor"]) == len(found["stream_dedup"]) == 3 * (n + 1)
        assert sum(r.points for r in found["stream_loss_tumbling"]) == 3 * (n + 1)
        assert sum(r.points for r in found["stream_loss_sliding"]) == 9 * (n + 1)
        assert [r.lines for r in found["stream_sessions"]] == [1] * 3 * (n + 1)  # a silence of exactly the gap ends a session
        assert [(r.best_loss, r.points) for r in found["stream_best_so_far"]] == [(1.5, 3 * (n + 1))]
    # h0: 10, 10 and 180 in one minute make an average under the range; h1 has only its own minute
    assert sorted((r.host, r.samples) for r in found["gauge_stream_alerts"]) == [("h0", 3), ("h1", 1)]


def test_logs_without_a_date_count_once_after_a_restart(spark):
    """Log lines made up for the test; the second delivery repeats the first and adds a line between and one after."""
    from datetime import datetime, timedelta

    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    for n, numbers in enumerate([[1, 3], [1, 2, 3, 4]]):
        lines = [(1, "run.log", i, datetime(2025, 5, 1) + timedelta(minutes=25 * i), f"{{'loss': '{i}.5'}}") for i in numbers]
        spark.createDataFrame(lines, "run_id long, log_path string, line_no long, written_at timestamp, line string").coalesce(1).write.parquet(f"{src}/log_lines-{n}.parquet")
        found = {name: getattr(st, name)(spark, src, f"{work}/{name}").collect() for name in (
            "log_stream_monitor", "stream_dedup", "stream_loss_tumbling", "stream_loss_sliding", "stream_sessions", "stream_best_so_far")}
        assert len(found["log_stream_monitor"]) == len(found["stream_dedup"]) == len(numbers)
        assert sum(r.points for r in found["stream_loss_tumbling"]) == len(numbers)
        assert sum(r.points for r in found["stream_loss_sliding"]) == 3 * len(numbers)
        assert [(r.best_loss, r.points) for r in found["stream_best_so_far"]] == [(1.5, len(numbers))]
        assert [r.lines for r in found["stream_sessions"]] == ([4] if n else [1, 1])  # the late line joins two sessions


def test_a_batch_of_many_days_is_stored_in_few_files(spark):
    """Log lines made up for the test: 20 days with 40 loss points each."""
    from datetime import datetime, timedelta
    from pathlib import Path

    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    days = [datetime(2025, 5, 1) + timedelta(days=n) for n in range(20)]
    lines = [(n, f"runs/s{n}/training_{day:%Y%m%d_%H%M%S}.log", i, day + timedelta(minutes=i), f"{{'loss': '{i}.5'}}") for n, day in enumerate(days) for i in range(40)]
    spark.createDataFrame(lines, "run_id long, log_path string, line_no long, written_at timestamp, line string").write.parquet(f"{src}/log_lines.parquet")
    assert st.log_stream_monitor(spark, src, work).count() == len(lines)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for stored in ("rows", "covered"):
        assert len(days) <= len(list(Path(work, stored).rglob("*.parquet"))) < len(days) + tasks


def test_superseded_in_any_order(spark):
    """A listing made up for the test, delivered with the newest folder first."""
    from datetime import datetime

    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    for n, step in enumerate([30, 10, 20]):
        spark.createDataFrame([(f"out/a/checkpoint-{step}/w", f"out/a/checkpoint-{step}", datetime(2025, 1, step), 5)], "path string, dir string, modificationTime timestamp, length long").write.parquet(f"{src}/file_inventory-{n}.parquet")
        found = st.superseded_checkpoints(spark, src, work).collect()
    assert {(r.checkpoint, r.superseded_by, r.bytes) for r in found} == {(f"out/a/checkpoint-{k}", "out/a/checkpoint-30", 5) for k in (10, 20)}
