"""Access to the named input tables of a data folder (one parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters push into the parquet scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table with the schema taken from the batch reader.

    A glob is used so that both a single parquet file and a folder of growing part files work.
    """
    pattern = f"{base.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)
