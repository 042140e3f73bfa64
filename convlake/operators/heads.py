"""Attention-head coupling analysis: dead heads below tau = 0.96 / sqrt(d_model)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEAD_KEY = ["run_id", "stage", "layer", "head"]
TAU_SCALE = 0.96  # dead-head threshold numerator


def unique_heads(heads: DataFrame) -> DataFrame:
    """Rows repeating a (run_id, stage, layer, head) key are copies; keep one."""
    return heads.dropDuplicates(HEAD_KEY)


def dead_heads(heads: DataFrame) -> DataFrame:
    h = unique_heads(heads).withColumn("tau", F.lit(TAU_SCALE) / F.sqrt(F.col("d_model")))
    dead = F.when(~F.isnan("coupling"), F.col("coupling") < F.col("tau"))
    return h.select(*HEAD_KEY, "tau", dead.alias("dead"))


def dead_heads_by_layer(heads: DataFrame) -> DataFrame:
    d = dead_heads(heads).filter(F.col("dead").isNotNull())
    rolled = d.rollup("run_id", "stage", "layer").agg(
        F.count(F.lit(1)).alias("heads"), F.count(F.when(F.col("dead"), 1)).alias("dead_heads"), F.grouping_id().alias("_g")
    ).filter(F.col("_g") <= 1)
    rolled = rolled.withColumn("dead_pct", 100.0 * F.col("dead_heads") / F.col("heads"))
    w = Window.partitionBy("run_id", "stage", "_g").orderBy(F.desc("dead_heads"), F.asc("layer"))
    rank = F.when(F.col("_g") == 0, F.row_number().over(w)).cast("int")
    return rolled.select("run_id", "stage", "layer", "heads", "dead_heads", "dead_pct", rank.alias("layer_rank"))


# Reference SQL (DuckDB dialect) over head_couplings. NaN is also tested through its text form, since
# DuckDB's isnan() does not report every stored NaN.
DEAD_HEADS_SQL = """
WITH h AS (SELECT DISTINCT ON (run_id, stage, layer, head) * FROM head_couplings)
SELECT run_id, stage, layer, head, 0.96 / sqrt(d_model) AS tau,
       CASE WHEN isnan(coupling) OR lower(coupling::VARCHAR) LIKE '%nan%' THEN NULL ELSE coupling < 0.96 / sqrt(d_model) END AS dead
FROM h
"""

DEAD_HEADS_BY_LAYER_SQL = """
WITH h AS (SELECT DISTINCT ON (run_id, stage, layer, head) * FROM head_couplings),
d AS (SELECT run_id, stage, layer, coupling < 0.96 / sqrt(d_model) AS dead FROM h WHERE NOT (isnan(coupling) OR lower(coupling::VARCHAR) LIKE '%nan%')),
per_layer AS (
  SELECT run_id, stage, layer, count(*) AS heads, count(*) FILTER (WHERE dead) AS dead_heads FROM d GROUP BY ALL)
SELECT run_id, stage, layer, heads, dead_heads, 100.0 * dead_heads / heads AS dead_pct,
       (row_number() OVER (PARTITION BY run_id, stage ORDER BY dead_heads DESC, layer))::INTEGER AS layer_rank
FROM per_layer
UNION ALL
SELECT run_id, stage, NULL, count(*), count(*) FILTER (WHERE dead), 100.0 * count(*) FILTER (WHERE dead) / count(*), NULL
FROM d GROUP BY run_id, stage
"""
