"""Table-level jobs over benchmark results, scores, gauges, generation requests, files and heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.operators import bench, corpus, evaluate, heads, runs, storage, workflow
from convlake.plans.common import first_value
from convlake.sources.tables import read_table


def benchmark_ingest(spark: SparkSession, base: str) -> DataFrame:
    return bench.benchmark_rollup(read_table(spark, base, "bench_results"))


def bench_rollup(spark: SparkSession, base: str) -> DataFrame:
    return bench.bench_rollup(read_table(spark, base, "bench_results"))


def leaderboard_topk(spark: SparkSession, base: str, suite: str | None = None, k: int = 10) -> DataFrame:
    r = read_table(spark, base, "bench_results")
    return bench.leaderboard_topk(r, suite or first_value(r, "suite"), k)


def _two_models(results: DataFrame) -> tuple[str, str]:
    """Default pair: the most-attempted reference model (no run) as baseline, the most-attempted tuned one as candidate."""
    counts = results.groupBy("model", F.col("run_id").isNull().alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("ref").agg(F.max_by("model", F.struct("n", F.col("model"))).alias("m")).collect()
    pick = {r["ref"]: r["m"] for r in best}
    return pick.get(True), pick.get(False)


def bench_compare(spark: SparkSession, base: str, baseline: str | None = None, candidate: str | None = None) -> DataFrame:
    r = read_table(spark, base, "bench_results")
    if baseline is None or candidate is None:
        b, c = _two_models(r)
        baseline, candidate = baseline or b, candidate or c
    return bench.bench_compare(r, baseline, candidate)


def failed_tasks(spark: SparkSession, base: str) -> DataFrame:
    return bench.failed_tasks(read_table(spark, base, "bench_results"))


def weak_categories(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return bench.weak_categories(read_table(spark, base, "bench_results"), k)


def augment_performance(spark: SparkSession, base: str, num_synthetic: int = 200) -> DataFrame:
    return bench.augment_performance(read_table(spark, base, "template_catalog"), read_table(spark, base, "bench_results"),
                                     num_synthetic)


def heldout_loss(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return evaluate.heldout_loss(read_table(spark, base, "eval_scores"), n)


def throughput(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.throughput(read_table(spark, base, "gen_requests"))


def memory_report(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.memory_report(read_table(spark, base, "gauge_samples"))


def quality_gates(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.quality_gates(read_table(spark, base, "eval_scores"), read_table(spark, base, "gauge_samples"))


def prune_compare(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.prune_compare(read_table(spark, base, "gen_requests"))


def next_action(spark: SparkSession, base: str) -> DataFrame:
    """Run ids are tied to (study, iteration) through the training logs they wrote."""
    keys = read_table(spark, base, "log_lines").select("run_id", "study_id", "iteration").distinct()
    hist = runs.history(read_table(spark, base, "iteration_files"))
    return evaluate.next_action(keys, hist, read_table(spark, base, "head_couplings"), prune_degradation(spark, base),
                                read_table(spark, base, "bench_results"))


def _files(spark, base):
    return read_table(spark, base, "file_inventory")


def retention_plan(spark: SparkSession, base: str) -> DataFrame:
    return storage.retention_plan(_files(spark, base)).select("path", "action", "rule")


def freed_by_rule(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes the retention plan would delete, per deciding rule (checkpoint, log, task)."""
    return storage.freed_by_rule(storage.retention_plan(_files(spark, base)))


def retain_newest(spark: SparkSession, base: str) -> DataFrame:
    return storage.retain_newest(_files(spark, base))


def retain_newest_k(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return storage.retain_newest_k(_files(spark, base), k)


def retention_rules(spark: SparkSession, base: str) -> DataFrame:
    return storage.retention_rules(_files(spark, base))


def storage_by_dir(spark: SparkSession, base: str) -> DataFrame:
    return storage.storage_by_dir(_files(spark, base))


def count_by_pattern(spark: SparkSession, base: str) -> DataFrame:
    return storage.count_by_pattern(_files(spark, base))


def file_sizes_mb(spark: SparkSession, base: str) -> DataFrame:
    return storage.file_sizes_mb(_files(spark, base))


DEFAULT_CAPACITY_BYTES = 10**12  # a 1 TB work disk unless the caller gives its size


def headroom(spark: SparkSession, base: str, capacity_bytes: int = DEFAULT_CAPACITY_BYTES, min_free_gb: float = 7.0) -> DataFrame:
    return storage.headroom(_files(spark, base), capacity_bytes, min_free_gb)


def dead_heads(spark: SparkSession, base: str) -> DataFrame:
    return heads.dead_heads(read_table(spark, base, "head_couplings"))


def dead_heads_by_layer(spark: SparkSession, base: str) -> DataFrame:
    return heads.dead_heads_by_layer(read_table(spark, base, "head_couplings"))


def phase_budget(spark: SparkSession, base: str) -> DataFrame:
    return workflow.phase_budget(read_table(spark, base, "log_lines"), read_table(spark, base, "gen_requests"))


def leak_free_loss(spark: SparkSession, base: str) -> DataFrame:
    """Held-out loss with and without the samples that training has seen."""
    scores = read_table(spark, base, "eval_scores")
    leaked = corpus.leaked_samples(read_table(spark, base, "corpus_lines"), scores.select(F.col("sample_id").alias("line_id")))
    return evaluate.leak_free_loss(scores, leaked)


def prune_degradation(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.prune_degradation(read_table(spark, base, "stage_scores"))
