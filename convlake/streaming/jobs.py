"""Structured Streaming jobs over growing tables.

Each micro-batch drops the rows it repeats and those that are stored already, and stores what is new. Which stored rows could
be meant is known from the stretches that each earlier batch covers, such as the line numbers of a log: lines that go on where
a log had ended are compared with nothing. A row counts however late it comes, and no state has to be kept for it.

Windows, sessions and best values are stored as the contribution of each batch, from its new rows alone. Readers add the
contributions up, so a batch never reads old results, however long the job has been running.

Every job takes a ``work`` folder that holds its checkpoints, rows and results; running a job again with the same
folder resumes where it stopped. Without one, a fresh folder under spark.checkpoint.dir is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convlake.functions import logs as pat
from convlake.functions.jsonlines import with_conversation
from convlake.operators.storage import checkpoint_files, kept_checkpoints
from convlake.session import fresh_dir
from convlake.sources.tables import stream_table
from convlake.streaming.sinks import BatchTable, ChangelogSink, run_available

LOG_KEY = ["log_path", "line_no"]
# All rows and the new ones -> the results of whatever the new ones touch.
Results = Callable[[DataFrame, DataFrame], DataFrame]


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return work.rstrip("/") if work else fresh_dir(spark, label)


def _log_day() -> Column:
    """The day in a log's name; all copies of a line share it. (An empty name of a part would be read back as null.)"""
    day = F.regexp_extract("log_path", r"(\d{8})_\d{6}", 1)
    return F.when(day == "", "undated").otherwise(day)


def follow(source: DataFrame, work: str, key: list[str], part: Column, results: dict[ChangelogSink, Results] | None = None,
           series: str = "log_path", position: str = "line_no") -> DataFrame:
    """Store each distinct row of a stream once and keep the results up to date; returns all stored rows.

    Copies of a row share its part, series and position. Only batches whose positions in a series overlap with the new ones
    are searched for copies.
    """
    spark = source.sparkSession
    table = BatchTable(spark, f"{work}/rows", source.schema)
    covered = BatchTable(spark, f"{work}/covered", source.select(series, F.col(position).alias("low"), F.col(position).alias("high")).schema)

    def stretches(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", series).agg(F.min(position).alias("low"), F.max(position).alias("high"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(key).withColumn("part", part).persist()
        parts = [r["part"] for r in new.select("part").distinct().collect()]  # days, not rows
        earlier = covered.read().filter((F.col("batch") < batch_id) & F.col("part").isin(parts)).alias("old")
        overlap = earlier.join(stretches(new).alias("new"), ["part", series]).filter("old.low <= new.high and new.low <= old.high")
        batches = [r["batch"] for r in overlap.select("batch").distinct().collect()]
        unseen = new
        if batches:
            before = table.read().filter(F.col("part").isin(parts) & F.col("batch").isin(batches)).select(F.struct(*key).alias("_key"))
            unseen = new.withColumn("_key", F.struct(*key)).join(before, "_key", "left_anti").drop("_key")
        # In ranges, a part has few files however many tasks there are, and several tasks write a large part.
        table.write(unseen.repartitionByRange("part", series, position), batch_id)
        new.unpersist()
        stored = table.read().filter(F.col("batch") <= batch_id)
        added = stored.filter(F.col("batch") == batch_id)
        covered.write(stretches(added).repartitionByRange("part", series), batch_id)
        for sink, result in (results or {}).items():
            sink.write(result(stored, added), batch_id)

    run_available(source.writeStream.foreachBatch(on_batch), f"{work}/_checkpoints/rows")
    return table.read().drop("batch", "part")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "log_lines").select("run_id", *LOG_KEY, "written_at", "line")


def _points(spark: SparkSession, base: str) -> DataFrame:
    """Only lines with a loss go any further; most of a log is something else."""
    return _lines(spark, base).withColumn("loss", pat.loss_point("line")).filter(F.col("loss").isNotNull()).drop("line")


def stream_dedup(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each line of each log once."""
    rows = follow(_lines(spark, base), _work(spark, work, "stream_dedup"), LOG_KEY, _log_day())
    return rows.select("run_id", "log_path", "line_no", "written_at", "line")


def log_stream_monitor(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each loss point once, resuming from the checkpoint after a stop."""
    rows = follow(_points(spark, base), _work(spark, work, "log_stream_monitor"), LOG_KEY, _log_day())
    return rows.select("run_id", "log_path", "line_no", "written_at", "loss")


def _windows(spark: SparkSession, base: str, work: str, length: str, slide: str) -> DataFrame:
    """Loss points in each run's windows, added up over the batches."""
    latest = "struct<written_at: timestamp, log_path: string, line_no: bigint>"
    sink = ChangelogSink(spark, f"{work}/windows", f"run_id bigint, window_start timestamp, points bigint, total double, least double, last double, last_at {latest}", ["run_id", "window_start"])

    def share(_: DataFrame, new: DataFrame) -> DataFrame:
        at = F.struct("written_at", "log_path", "line_no")
        return new.groupBy("run_id", F.window("written_at", length, slide).alias("w")).agg(
            F.count(F.lit(1)).alias("points"), F.sum("loss").alias("total"), F.min("loss").alias("least"), F.max_by("loss", at).alias("last"), F.max(at).alias("last_at")
        ).withColumn("window_start", F.col("w.start")).drop("w")

    follow(_points(spark, base), work, LOG_KEY, _log_day(), {sink: share})
    return sink.written().groupBy("run_id", "window_start").agg(
        F.sum("points").alias("points"), (F.sum("total") / F.sum("points")).alias("mean_loss"), F.min("least").alias("min_loss"), F.max_by("last", "last_at").alias("last_loss"))


def stream_loss_tumbling(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    return _windows(spark, base, _work(spark, work, "stream_loss_tumbling"), "1 hour", "1 hour")


def stream_loss_sliding(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    return _windows(spark, base, _work(spark, work, "stream_loss_sliding"), "30 minutes", "10 minutes").drop("min_loss", "last_loss")


def join_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Spans of time (run_id, first, last, lines) joined wherever one begins within the gap after those before it."""
    before = Window.partitionBy("run_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") >= F.max("last").over(before) + F.expr(f"interval {gap_minutes} minutes"), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("no", F.sum("starts").over(Window.partitionBy("run_id").orderBy("first", "last")))
    return numbered.groupBy("run_id", "no").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines")).drop("no")


def stream_sessions(spark: SparkSession, base: str, work: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each run's lines, closed by a silence of at least the gap.

    Each batch stores the sessions of its own lines. Reading joins those that touch, so a late line may still join two. Lines
    are summed up per minute first: the ordered part of a run grows with its duration and not its lines.
    """
    work = _work(spark, work, "stream_sessions")
    sink = ChangelogSink(spark, f"{work}/sessions", "run_id bigint, first timestamp, last timestamp, lines bigint", ["run_id"])

    def share(_: DataFrame, new: DataFrame) -> DataFrame:
        minutes = new.groupBy("run_id", F.date_trunc("minute", "written_at").alias("minute")).agg(
            F.min("written_at").alias("first"), F.max("written_at").alias("last"), F.count(F.lit(1)).alias("lines"))
        return join_spans(minutes.drop("minute"), gap_minutes)

    follow(_lines(spark, base).drop("line"), work, LOG_KEY, _log_day(), {sink: share})
    gap = F.expr(f"interval {gap_minutes} minutes")
    return join_spans(sink.written(), gap_minutes).select("run_id", F.col("first").alias("session_start"), (F.col("last") + gap).alias("session_end"), "lines")


def stream_best_so_far(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The lowest loss of each run, found among the lowest of each batch."""
    work = _work(spark, work, "stream_best_so_far")
    best = F.struct("loss", "written_at", "log_path", "line_no")
    sink = ChangelogSink(spark, f"{work}/best", "run_id bigint, best struct<loss: double, written_at: timestamp, log_path: string, line_no: bigint>, points bigint", ["run_id"])
    follow(_points(spark, base), work, LOG_KEY, _log_day(),
           {sink: lambda _, new: new.groupBy("run_id").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("points"))})
    return sink.written().groupBy("run_id").agg(F.min("best").alias("b"), F.sum("points").alias("points")).select(
        "run_id", F.col("b.loss").alias("best_loss"), F.col("b.log_path").alias("best_log_path"), F.col("b.line_no").alias("best_line_no"), "points")


GAUGE_KEY = ["host", "ts", "run_id", "utilisation", "allocated_bytes", "reserved_bytes", "total_bytes"]


def gauge_stream_alerts(spark: SparkSession, base: str, work: str | None = None, low: float = 85.0, high: float = 95.0) -> DataFrame:
    """Minutes of a host, during runs, whose average utilisation is outside [low, high].

    The sink gets alerts only, and a minute that late readings have brought back into the range is written once more as
    closed.
    """
    work = _work(spark, work, "gauge_stream_alerts")
    keys = ["host", "window_start"]
    sink = ChangelogSink(spark, f"{work}/alerts", "host string, window_start timestamp, avg_util double, max_reserved_gb double, samples bigint, open boolean", keys)
    source = stream_table(spark, base, "gauge_samples").select(*GAUGE_KEY).filter(F.col("run_id").isNotNull() & F.col("utilisation").isNotNull())

    def result(stored: DataFrame, new: DataFrame) -> DataFrame:
        minute = F.date_trunc("minute", "ts").alias("window_start")
        days = stored.join(new.select("part").distinct(), "part", "left_semi").select("*", minute)
        rows = days.join(new.select("host", minute).distinct(), keys, "left_semi").groupBy(*keys).agg(
            F.avg("utilisation").alias("avg_util"), F.max(F.col("reserved_bytes") / 1e9).alias("max_reserved_gb"), F.count(F.lit(1)).alias("samples"))
        rows = rows.withColumn("open", (F.col("avg_util") < low) | (F.col("avg_util") > high))
        batch_id = new.select("batch").first()
        was_open = sink.current(batch_id["batch"] if batch_id else 0).filter("open").select(*keys)
        return rows.filter("open").unionByName(rows.filter(~F.col("open")).join(was_open, keys, "left_semi"))

    follow(source, work, GAUGE_KEY, F.date_format("ts", "yyyyMMdd"), {sink: result}, "host", "ts")
    return sink.current().filter("open").drop("open")


def _follow_checkpoints(spark: SparkSession, base: str, work: str) -> tuple[ChangelogSink, ChangelogSink]:
    """Keep, for each owner, its newest checkpoint folder and the folders that this one supersedes."""
    newest = ChangelogSink(spark, f"{work}/newest", "owner string, newest string, newest_time timestamp, folders bigint", ["owner"])
    old = ChangelogSink(spark, f"{work}/superseded", "owner string, checkpoint string, last_saved timestamp, files bigint, bytes bigint, superseded_by string", ["owner"])
    source = checkpoint_files(stream_table(spark, base, "file_inventory")).select("path", "modificationTime", "length", "folder", "checkpoint", "_n", "owner")

    def touched(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.join(new.select("part", "owner").distinct(), ["part", "owner"], "left_semi")

    def kept(stored: DataFrame, new: DataFrame) -> DataFrame:
        return kept_checkpoints(touched(stored, new)).select("owner", "newest", "newest_time", "folders")

    def superseded(stored: DataFrame, new: DataFrame) -> DataFrame:
        files = touched(stored, new)
        folders = files.groupBy("owner", F.col("folder").alias("checkpoint")).agg(
            F.max("modificationTime").alias("last_saved"), F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        return folders.join(kept_checkpoints(files).select("owner", F.col("kept_folder").alias("superseded_by")), "owner").filter("checkpoint <> superseded_by")

    follow(source, work, ["path", "modificationTime", "length"], F.pmod(F.xxhash64("owner"), F.lit(64)).cast("string"), {newest: kept, old: superseded}, "owner", "modificationTime")
    return newest, old


def stream_retain_newest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Current newest checkpoint folder per owner as listings arrive; ``superseded`` beside it has the others."""
    return _follow_checkpoints(spark, base, _work(spark, work, "stream_retain_newest"))[0].current()


def superseded_checkpoints(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Checkpoint folders that are not their owner's newest: candidates for deletion. Nothing is deleted."""
    return _follow_checkpoints(spark, base, _work(spark, work, "superseded_checkpoints"))[1].current()


def stream_corpus_ingest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Route streamed corpus lines: readable ones to ``prepared`` (by dataset and version), the rest to
    ``quarantine``; ``status`` lists every line once. Each batch writes its own folders (idempotent)."""
    work = _work(spark, work, "stream_corpus_ingest")
    src = stream_table(spark, base, "corpus_lines")

    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = with_conversation(batch).withColumn("n_turns", F.when(F.col("readable"), F.size("conv")).cast("int"))
        parsed = parsed.persist()
        parsed.filter("readable").select("line_id", "dataset", "split", "version", "line_no", "conv").write.mode(
            "overwrite").partitionBy("dataset", "version").parquet(f"{work}/prepared/batch={batch_id}")
        parsed.filter(~F.col("readable")).select("line_id", "path", "line_no", "raw").write.mode("overwrite").parquet(
            f"{work}/quarantine/batch={batch_id}")
        parsed.select("line_id", "dataset", "split", "version", "readable", "n_turns").write.mode("overwrite").parquet(
            f"{work}/status/batch={batch_id}")
        parsed.unpersist()

    run_available(src.writeStream.foreachBatch(route), f"{work}/_checkpoints/ingest")
    return spark.read.option("basePath", f"{work}/status").parquet(f"{work}/status/batch=*").drop("batch")
