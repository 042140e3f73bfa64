"""File sources and sinks: JSON lines, summary files, log text, file listings and versioned tables."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convlake.session import fresh_dir, materialize

LISTING_BATCH = 100_000
CORPUS_LINE_COLUMNS = ["line_id", "path", "dataset", "split", "version", "line_no", "raw"]


def read_jsonl_lines(spark: SparkSession, paths: list[str] | str, dataset: str, split: str, version: int,
                     first_id: int = 0) -> DataFrame:
    """Raw JSON-lines files as ``corpus_lines`` rows, keeping each line's position within its file.

    Spark reads large files in blocks, and the lines of a block in order. They are written out once with their place
    in it, and the lines of earlier blocks shift them. So a file may be larger than the memory of any task.
    """
    text = materialize(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), "value"))
    blocks = text.groupBy("path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("path", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    lines = text.join(shifts, ["path", "_block"]).withColumn("pos", (F.col("_at") + F.col("_shift")).cast("int"))
    return lines.select(
        (F.lit(first_id) + F.xxhash64("path", "pos")).alias("line_id"), "path", F.lit(dataset).alias("dataset"),
        F.lit(split).alias("split"), F.lit(int(version)).alias("version"), (F.col("pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("raw"),
    )


def write_conversations_jsonl(rows: DataFrame, path: str, order: list[str]) -> None:
    """Write ``{"conversations": [...]}`` lines from the column ``turns``, range-partitioned and sorted on ``order`` so
    that part files concatenate in order. Overwrites the target folder."""
    out = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("turns").alias("conversations"))
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def list_files(spark: SparkSession, folder: str, glob: str = "*", include_empty: bool = False) -> DataFrame:
    """File listing (path, dir, modificationTime, length) of a folder tree; file contents are never read.

    The default uses the binaryFile source with its content column pruned. Spark's file scans skip
    zero-length files, so ``include_empty`` lists the tree through the Hadoop FileSystem instead (paths,
    sizes and times only, the metadata Spark's own file index also gathers on the driver).
    """
    if include_empty:
        return _hadoop_listing(spark, folder, glob)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder)
        .select("path", "modificationTime", "length")
    )
    return listing.withColumn("dir", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).select(
        "path", "dir", "modificationTime", "length"
    )


def _hadoop_listing(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    import fnmatch
    from datetime import datetime, timezone

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def found():
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            p = st.getPath().toString()
            if fnmatch.fnmatchcase(p.rsplit("/", 1)[-1], glob):
                yield p, datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc), int(st.getLen())

    # written in batches, so that the driver never holds the whole listing
    at, rows, schema = fresh_dir(spark, "listing"), found(), "path string, modificationTime timestamp, length long"
    size = LISTING_BATCH
    while size == LISTING_BATCH:
        batch = list(islice(rows, LISTING_BATCH))
        spark.createDataFrame(batch, schema).write.mode("append").parquet(at)
        size = len(batch)
    return spark.read.schema(schema).parquet(at).withColumn("dir", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).select("path", "dir", "modificationTime", "length")


def read_summary_files(spark: SparkSession, folder: str, glob: str = "iter_*.json") -> DataFrame:
    """Iteration summary files as rows (path, modified, body), each file read whole."""
    df = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
                     F.col("value").alias("body"))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of a file or folder, and the file system that it is on."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _snapshots(spark: SparkSession, root: str) -> dict[int, bool]:
    """The ``v=<n>`` folders of a versioned table, each with whether it is complete."""
    at, fs = _file_system(spark, root)
    if not fs.exists(at):
        return {}
    found = [s.getPath() for s in fs.listStatus(at)]
    return {int(p.getName()[2:]): fs.exists(p.suffix("/_SUCCESS")) for p in found
            if p.getName().startswith("v=") and p.getName()[2:].isdigit()}


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot of a versioned table folder, or None when there is none."""
    complete = [v for v, whole in _snapshots(spark, root).items() if whole]
    return spark.read.parquet(f"{root}/v={max(complete)}") if complete else None


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write the next ``v=<n>`` snapshot; readers only see complete snapshots (with _SUCCESS)."""
    path = f"{root}/v={max(_snapshots(df.sparkSession, root), default=0) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_optional_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A JSON file or folder with a fixed schema; a typed empty DataFrame when the path does not exist
    (a benchmark that wrote no metrics file, for example)."""
    at, fs = _file_system(spark, path)
    if not fs.exists(at):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("multiLine", "true").json(path)
