"""Left joins in which some keys hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if more than one row in so many has it; there are never more frequent keys than this.
SHARE = 1000


def add_values(rows: DataFrame, values: DataFrame, keys: list[str], times: str, total: int, spread: list[str]) -> DataFrame:
    """`rows` with the other columns of `values`, which are null where the keys are null or unknown.

    `values` has one row for each combination of keys and says in column `times` how many of the `total` rows have it.
    Frequent keys are broadcast. Their rows, and those without a key, need no partner from the shuffled join, so they are
    dealt over its tasks by a hash of the columns `spread`. The last key must be a 64-bit integer.
    """
    key, others = keys[-1], [c for c in values.columns if c not in keys]
    frequent = F.col(times) * SHARE > total
    known = values.where(frequent).select(*keys, F.struct(*others).alias("value_of_frequent"))
    rest = values.where(~frequent).select(*keys[:-1], F.col(key).alias("spread_key"), F.struct(*others).alias("value_of_rest"))
    dealt = rows.join(F.broadcast(known), keys, "left").withColumn(
        "spread_key", F.when(F.col("value_of_frequent").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(F.xxhash64(*spread)))
    value = F.when(F.col(key).isNotNull(), F.coalesce("value_of_frequent", "value_of_rest"))
    return dealt.join(rest, [*keys[:-1], "spread_key"], "left").select(*rows.columns, *[value[c].alias(c) for c in others if c != times])
