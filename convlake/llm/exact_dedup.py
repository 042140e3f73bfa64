"""Exact de-duplication of texts with DataFrame operations only.

Copies are combined in three steps, each comparing the whole text and not only its digest:

1. within a task, before anything is sent (Spark's partial aggregation),
2. within one of several salted groups of a digest, so that a text with very many copies is spread over tasks,
3. over the winners of the salted groups.

Rows whose text is null count as rows with an empty text. Among equal texts the row with the largest id stays; rows
without an id lose to all others. If the largest id occurs on several copies, one of them stays. An empty table
gives an empty result. Other columns may have any names and types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.frequent_keys import add_values

#: Groups into which the copies of one text are dealt before they meet.
SALTS = 32


def text_digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _winners(df: DataFrame, text: str, id_col: str, digest, carried: Column | None = None) -> DataFrame:
    """One row per distinct text: d (digest), t (text), keep (largest id), n (copies), row (what the winner carries)."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(digest(F.col(text)).alias("d"), body.alias("t"), F.col(id_col).alias("keep"), F.lit(1).cast("long").alias("n"),
                     (F.spark_partition_id() % SALTS).alias("salt"), *([carried.alias("row")] if carried is not None else []))
    best = [F.max_by("row", F.struct(F.col("keep").isNotNull(), "keep")).alias("row")] if carried is not None else []
    combine = [*best, F.max("keep").alias("keep"), F.sum("n").alias("n")]
    return rows.groupBy("d", "t", "salt").agg(*combine).groupBy("d", "t").agg(*combine)


def duplicate_groups(df: DataFrame, text: str = "text", id_col: str = "doc_id", digest=text_digest) -> DataFrame:
    """One row per input row: its id, keep_id (id of the row that stays), group_size (rows with this text),
    kept and text_sha256 (the digest).

    A row finds its group by two independent hashes of its text. The texts themselves have been compared by then; should
    two different ones agree in both hashes, the job stops rather than mix them up. The rows of a
    very frequent text do not meet in one task.
    """
    keys = [F.col("d"), F.xxhash64("t").alias("x")]
    same = F.when(F.count("*") == 1, F.max("keep")).otherwise(F.raise_error(F.lit("two texts share both hashes")).cast("long"))
    groups = _winners(df, text, id_col, digest).groupBy(*keys).agg(same.alias("keep"), F.max("n").alias("n"))
    rows = df.select(F.col(id_col).alias("id"), digest(F.col(text)).alias("d"), F.coalesce(F.col(text), F.lit("")).alias("t")).select("id", *keys)
    return add_values(rows, groups.withColumn("times", F.col("n")), ["d", "x"], "times", df.count(), ["id"]).select(
        F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.col("d").alias("text_sha256"))


def drop_duplicates(df: DataFrame, text: str = "text", id_col: str = "doc_id", digest=text_digest) -> DataFrame:
    """The rows that stay, with their columns; the text travels once, as the key that is compared."""
    others = F.struct(F.col(text).isNull().alias("was_null"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)
                                                                if c != text], F.lit(0).alias("end"))
    kept = _winners(df, text, id_col, digest, others)
    return kept.select(*[F.when(~F.col("row.was_null"), F.col("t")).alias(c) if c == text else F.col(f"row.c{i}").alias(c)
                         for i, c in enumerate(df.columns)])


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
