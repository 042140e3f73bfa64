"""Table-level jobs over training logs and iteration summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.operators import logs, runs
from convlake.sources.tables import read_table


def _log(spark, base):
    return read_table(spark, base, "log_lines")


def _files(spark, base):
    return read_table(spark, base, "iteration_files")


def latest_log(spark: SparkSession, base: str) -> DataFrame:
    return logs.latest_log(_log(spark, base))


def log_loss_points(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_loss_points(_log(spark, base))


def log_records(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_records(_log(spark, base))


def loss_trailing10(spark: SparkSession, base: str) -> DataFrame:
    return logs.loss_trailing10(_log(spark, base))


def log_tail5(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_tail5(_log(spark, base))


def progress_table(spark: SparkSession, base: str) -> DataFrame:
    return logs.progress_table(_log(spark, base))


def rate_eta(spark: SparkSession, base: str) -> DataFrame:
    return logs.rate_eta(_log(spark, base))


def loss_spikes(spark: SparkSession, base: str) -> DataFrame:
    return logs.loss_spikes(_log(spark, base))


def lr_schedule_check(spark: SparkSession, base: str, peak_lr: float = 2e-4) -> DataFrame:
    return logs.lr_schedule_check(_log(spark, base), peak_lr)


def log_name_ts(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_name_ts(_log(spark, base))


def best_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    return logs.best_checkpoint(_log(spark, base))


def run_metrics_from_logs(spark: SparkSession, base: str) -> DataFrame:
    return logs.run_metrics(_log(spark, base))


def log_summary_fallback(spark: SparkSession, base: str) -> DataFrame:
    plan = runs.readable_summaries(_files(spark, base)).select("study_id", "iteration")
    return logs.log_summary_fallback(_log(spark, base), plan)


def iteration_history_ingest(spark: SparkSession, base: str) -> DataFrame:
    return runs.iteration_history(_files(spark, base))


def study_report(spark: SparkSession, base: str) -> DataFrame:
    return runs.study_report(_files(spark, base))


def resume_point(spark: SparkSession, base: str) -> DataFrame:
    return runs.resume_point(_files(spark, base))


def overfit_check(spark: SparkSession, base: str) -> DataFrame:
    return runs.overfit_check(_files(spark, base))


def overfit_pattern(spark: SparkSession, base: str) -> DataFrame:
    return runs.overfit_pattern(_files(spark, base))


def early_stop(spark: SparkSession, base: str) -> DataFrame:
    return runs.early_stop(_files(spark, base))


def best_by_perplexity(spark: SparkSession, base: str) -> DataFrame:
    return runs.best_by_perplexity(_files(spark, base))


def improvement(spark: SparkSession, base: str) -> DataFrame:
    return runs.improvement(_files(spark, base))


def config_compare(spark: SparkSession, base: str) -> DataFrame:
    return runs.config_compare(_files(spark, base))


def tune_loss(spark: SparkSession, base: str) -> DataFrame:
    return runs.tune_loss(_files(spark, base))


def tune_perplexity(spark: SparkSession, base: str) -> DataFrame:
    return runs.tune_perplexity(_files(spark, base))


def tune_grid(spark: SparkSession, base: str) -> DataFrame:
    return runs.tune_grid(_files(spark, base))


def until_failure(spark: SparkSession, base: str) -> DataFrame:
    return runs.until_failure(_files(spark, base))


def val_schedule(spark: SparkSession, base: str) -> DataFrame:
    return runs.val_schedule(_files(spark, base))


def augment_quantity(spark: SparkSession, base: str) -> DataFrame:
    return runs.augment_quantity(_files(spark, base))


def augment_chain(spark: SparkSession, base: str, base_rows: int = 3797) -> DataFrame:
    """Uses the number of in-mix templates of the template catalog."""
    mix = read_table(spark, base, "template_catalog").filter(F.col("in_mix")).select("family", "key").distinct().count()
    return runs.augment_chain(_files(spark, base), mix, base_rows)


def config_changes(spark: SparkSession, base: str) -> DataFrame:
    return runs.config_changes(_files(spark, base))
