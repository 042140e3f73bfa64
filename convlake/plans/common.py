"""Shared pieces of the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_value(df: DataFrame, column: str):
    """Least value of a column (one aggregate row); used to pick a default dataset parameter."""
    row = df.agg(F.min(column).alias("v")).first()
    return None if row is None else row["v"]
