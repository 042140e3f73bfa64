"""Restart-safe streaming sinks.

Every micro-batch writes its own ``batch=<id>`` folder with overwrite, so a batch that is replayed after a failure
replaces its own output instead of duplicating it. Reading needs the columns, as a table may have no rows yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on whatever file system the path belongs to, unless it exists."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


class BatchTable:
    """Rows by the batch that wrote them, and within it by the column ``part``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = T.StructType([f for f in schema.fields if f.name not in ("part", "batch")]).add("batch", "long").add("part", "string")
        make_folder(spark, self.root)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/batch={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.root)


class ChangelogSink:
    """Results by key; those of the newest batch that has a key hold for it."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys
        make_folder(spark, self.root)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def written(self) -> DataFrame:
        """The rows of all batches, for results that add up."""
        return self.spark.read.schema(f"{self.schema}, batch long").parquet(self.root).drop("batch")

    def current(self, before: int | None = None) -> DataFrame:
        """All rows that hold, or those that held before a batch."""
        rows = self.spark.read.schema(f"{self.schema}, batch long").parquet(self.root)
        if before is not None:
            rows = rows.filter(F.col("batch") < before)
        latest = F.max("batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_latest", latest).filter(F.col("batch") == F.col("_latest")).drop("_latest", "batch")


def run_available(query_builder, checkpoint: str):
    """Start a query with Trigger.AvailableNow on its checkpoint and wait until it has caught up."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
