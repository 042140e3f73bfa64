"""Benchmark result roll-ups over ``bench_results`` (result_id, run_id, model, suite, category, task_id,
success, seconds, cost, finished_at). Model popularity is skewed; everything here is an aggregation with
map-side partial aggregation, and windows only run over per-model aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


REPORT_COLUMNS = ["run_id", "model", "suite", "category", "task_id", "success", "seconds", "cost", "finished_at"]


def distinct_reports(results: DataFrame) -> DataFrame:
    """Rows equal in all columns but result_id count once (the least result_id is kept)."""
    return results.groupBy(*REPORT_COLUMNS).agg(F.min("result_id").alias("result_id"))


def latest_attempts(results: DataFrame) -> DataFrame:
    """Per (model, suite, task_id) the attempt with the greatest finished_at, ties to the greatest result_id."""
    cols = [c for c in results.columns if c not in ("model", "suite", "task_id")]
    pick = F.max_by(F.struct(*cols), F.struct("finished_at", "result_id"))
    return results.groupBy("model", "suite", "task_id").agg(pick.alias("a")).select("model", "suite", "task_id", "a.*")


def _rates():
    return [
        F.try_divide(F.count(F.when(F.col("success"), 1)), F.count("success")).alias("success_rate"),
        F.avg("seconds").alias("avg_seconds"),
        F.avg(F.col("cost").cast("double")).alias("avg_cost"),
    ]


def benchmark_rollup(results: DataFrame) -> DataFrame:
    """Latest attempt per task, rolled up per (model, suite, category) and per (model, suite)."""
    latest = latest_attempts(distinct_reports(results))
    rolled = latest.rollup("model", "suite", "category").agg(
        F.count(F.lit(1)).alias("tasks"), *_rates(), F.grouping_id().alias("_g")
    )
    return rolled.filter(F.col("_g") <= 1).select("model", "suite", "category", "tasks", "success_rate", "avg_seconds", "avg_cost")


def bench_rollup(results: DataFrame) -> DataFrame:
    """All attempts (copies included) at levels model+suite+category (0), model+suite (1), model (2)."""
    rolled = results.rollup("model", "suite", "category").agg(
        F.count(F.lit(1)).alias("attempts"), *_rates(), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2)
    return rolled.withColumn("level", level.cast("int")).filter(F.col("level").isNotNull()).select(
        "model", "suite", "category", "level", "attempts", "success_rate", "avg_seconds", "avg_cost"
    )


def leaderboard_topk(results: DataFrame, suite: str, k: int = 10) -> DataFrame:
    rows = distinct_reports(results.filter((F.col("suite") == suite) & F.col("success").isNotNull()))
    scores = rows.groupBy("model").agg(
        (F.count(F.when(F.col("success"), 1)) / F.count(F.lit(1))).alias("score"), F.count(F.lit(1)).alias("attempts")
    )
    ranked = scores.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("score"))).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def bench_compare(results: DataFrame, baseline: str, candidate: str) -> DataFrame:
    latest = latest_attempts(results.filter(F.col("model").isin(baseline, candidate)))

    def rate(m):
        return F.try_divide(F.count(F.when((F.col("model") == m) & F.col("success"), 1)), F.count(F.when(F.col("model") == m, F.col("success"))))

    agg = latest.groupBy("suite", "category").agg(rate(baseline).alias("base_rate"), rate(candidate).alias("cand_rate"))
    b, c = F.col("base_rate"), F.col("cand_rate")
    return agg.withColumn("improvement_pct", F.when(b.isNotNull() & (b != 0), 100.0 * (c - b) / b))


def weak_categories(results: DataFrame, k: int = 3) -> DataFrame:
    rows = distinct_reports(results)
    per = rows.groupBy("model", "suite", "category").agg(
        F.count(F.when(~F.col("success"), 1)).alias("failures"), F.count("success").alias("_att")
    ).withColumn("fail_rate", F.try_divide("failures", "_att"))
    w = Window.partitionBy("model").orderBy(F.desc_nulls_last("fail_rate"), F.desc("failures"), F.asc("category"), F.asc("suite"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("model", "rank", "suite", "category", "failures", "fail_rate")


def failed_tasks(results: DataFrame) -> DataFrame:
    """Tasks that a model's latest attempt has failed, with the number of attempts and failures, and whether an earlier
    attempt had succeeded. Repeated reports count once; attempts without an outcome don't count."""
    rows = results.filter(F.col("success").isNotNull())
    rows = rows.groupBy(*[c for c in results.columns if c != "result_id"]).agg(F.max("result_id").alias("result_id"))
    latest = F.max_by(F.struct("success", "category", "finished_at"), F.struct("finished_at", "result_id"))
    tasks = rows.groupBy("model", "suite", "task_id").agg(latest.alias("a"), F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("success")).alias("failures"))
    return tasks.filter(~F.col("a.success")).select("model", "suite", "task_id", F.col("a.category").alias("category"), F.col("a.finished_at").alias("failed_at"),
                                                    "attempts", "failures", (F.col("failures") < F.col("attempts")).alias("regressed"))


# Benchmark category each template family trains (our own mapping, used to weight augmentation).
FAMILY_CATEGORY = {
    "one_shot": "code",
    "topic": "code",
    "agent_task": "productivity",
    "tool_chain": "productivity",
    "edge": "safety",
    "skill": "creative",
    "function": "search",
}


def augment_performance(templates: DataFrame, results: DataFrame, num_synthetic: int = 200) -> DataFrame:
    """Split num_synthetic over the mixed templates in proportion to the failure rate of their category.

    Shares are floored and the remainder goes one row each to the largest fractional parts (ties by
    family and key), so the copies add up to num_synthetic whenever any category has failures.
    """
    mix = templates.filter("in_mix").select("family", "key").distinct()
    mapping = F.create_map(*[x for kv in FAMILY_CATEGORY.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    mix = mix.withColumn("category", mapping[F.col("family")])
    rates = distinct_reports(results).groupBy("category").agg(
        F.try_divide(F.count(F.when(~F.col("success"), 1)), F.count("success")).alias("fail_rate")
    )
    j = rates.join(mix, "category", "right").withColumn("_w", F.coalesce("fail_rate", F.lit(0.0)))
    total = Window.partitionBy(F.lit(1))
    share = F.when(F.sum("_w").over(total) > 0, F.lit(float(num_synthetic)) * F.col("_w") / F.sum("_w").over(total)).otherwise(0.0)
    j = j.withColumn("_share", share).withColumn("_base", F.floor("_share").cast("long"))
    left = (F.lit(num_synthetic) - F.sum("_base").over(total)).cast("long")
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc(F.col("_share") - F.col("_base")), "family", "key")
    j = j.withColumn("_extra", F.when((F.sum("_w").over(total) > 0) & (F.row_number().over(order) <= left), 1).otherwise(0))
    return j.select("family", "key", "category", "fail_rate", (F.col("_base") + F.col("_extra")).cast("long").alias("copies"))


# Reference SQL (DuckDB dialect) over bench_results.
BENCH_ROLLUP_SQL = """
SELECT model, suite, category, (CASE WHEN grouping(suite) = 1 THEN 2 WHEN grouping(category) = 1 THEN 1 ELSE 0 END)::INTEGER AS level,
       count(*) AS attempts, avg(success::INTEGER) AS success_rate, avg(seconds) AS avg_seconds,
       CAST(avg(cost) AS DOUBLE) AS avg_cost
FROM bench_results GROUP BY GROUPING SETS ((model, suite, category), (model, suite), (model))
"""

BENCHMARK_INGEST_SQL = """
WITH d AS (
  SELECT run_id, model, suite, category, task_id, success, seconds, cost, finished_at, min(result_id) AS result_id
  FROM bench_results GROUP BY ALL),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY model, suite, task_id ORDER BY finished_at DESC, result_id DESC) = 1)
SELECT model, suite, category, count(*) AS tasks, avg(success::INTEGER) AS success_rate, avg(seconds) AS avg_seconds,
       CAST(avg(cost) AS DOUBLE) AS avg_cost
FROM l GROUP BY GROUPING SETS ((model, suite, category), (model, suite))
"""

# Reference SQL for the leaderboard of the alphabetically first suite, k = 10.
LEADERBOARD_TOPK_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, suite, category, task_id, success, seconds, cost, finished_at FROM bench_results
           WHERE success IS NOT NULL AND suite = (SELECT min(suite) FROM bench_results)),
s AS (SELECT model, avg(success::INTEGER) AS score, count(*) AS attempts FROM d GROUP BY model),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM s)
SELECT model, score, attempts, rank FROM r WHERE rank <= 10
"""

WEAK_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, suite, category, task_id, success, seconds, cost, finished_at FROM bench_results
           WHERE success IS NOT NULL),
c AS (SELECT model, suite, category, count(*) FILTER (WHERE NOT success) AS failures, count(*) AS attempts
      FROM d GROUP BY model, suite, category),
r AS (SELECT *, failures / attempts AS fail_rate,
             row_number() OVER (PARTITION BY model ORDER BY failures / attempts DESC, failures DESC, category) AS rank FROM c)
SELECT model, CAST(rank AS INTEGER) AS rank, suite, category, failures, fail_rate FROM r WHERE rank <= 3
"""

# Reference SQL for the default pair: the most-attempted reference model (no run) against the most-attempted
# tuned model, ties to the greater name.
BENCH_COMPARE_SQL = """
WITH cnt AS (SELECT model, run_id IS NULL AS ref, count(*) AS n FROM bench_results GROUP BY model, run_id IS NULL),
pick AS (SELECT ref, arg_max(model, (n, model)) AS m FROM cnt GROUP BY ref),
l AS (SELECT * FROM bench_results WHERE model IN (SELECT m FROM pick)
      QUALIFY row_number() OVER (PARTITION BY model, suite, task_id ORDER BY finished_at DESC, result_id DESC) = 1),
r AS (SELECT suite, category,
             count(*) FILTER (WHERE model = (SELECT m FROM pick WHERE ref) AND success)
               / nullif(count(success) FILTER (WHERE model = (SELECT m FROM pick WHERE ref)), 0) AS base_rate,
             count(*) FILTER (WHERE model = (SELECT m FROM pick WHERE NOT ref) AND success)
               / nullif(count(success) FILTER (WHERE model = (SELECT m FROM pick WHERE NOT ref)), 0) AS cand_rate
      FROM l GROUP BY suite, category)
SELECT suite, category, base_rate, cand_rate,
       CASE WHEN base_rate IS NOT NULL AND base_rate <> 0 THEN 100.0 * (cand_rate - base_rate) / base_rate END AS improvement_pct
FROM r
"""
