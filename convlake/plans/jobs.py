"""Batch jobs that write their results, with quarantine tables and reports beside them.

Every job takes (spark, base folder of tables) and writes below ``out_dir`` only, by default a new folder of the shared
work folder. It returns its main result as read back from there. Running a job again on the same tables and folder leaves
the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.operators import augment, bench, chat, corpus, logs, runs, storage
from convlake.plans.augment import next_version
from convlake.plans.common import first_value
from convlake.session import fresh_dir
from convlake.sources.files import latest_snapshot, write_conversations_jsonl, write_snapshot
from convlake.sources.tables import read_table


def _parquet(df: DataFrame, path: str, *by: str) -> DataFrame:
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _json(df: DataFrame, path: str, *by: str) -> DataFrame:
    """JSON lines in which fields without a value are written too."""
    df.write.mode("overwrite").partitionBy(*by).option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path).select(df.columns)


def prepare_corpus(spark: SparkSession, base: str, out_dir: str | None = None, dataset: str | None = None, version: int = 0,
                   max_tokens: int = 2048) -> DataFrame:
    """Training samples of a version of one dataset or of all, partitioned by split; unreadable lines go to quarantine."""
    out = out_dir or fresh_dir(spark, "prepared")
    lines = read_table(spark, base, "corpus_lines").filter(F.col("version") == version)
    if dataset is not None:
        lines = lines.filter(F.col("dataset") == dataset)
    samples = _parquet(chat.prepare_samples(lines, max_tokens), f"{out}/samples", "split")
    _parquet(corpus.corrupt_lines(lines).select("line_id", "path", "reason"), f"{out}/quarantine")
    _parquet(samples.groupBy("split").agg(F.count("*").alias("rows")), f"{out}/report")
    return samples


def build_next_version(spark: SparkSession, base: str, out_dir: str | None = None, dataset: str | None = None, k: int | None = None,
                       num_synthetic: int = 200, seed: int = 42) -> DataFrame:
    """Version k of a dataset (by default the first dataset and its next version) as shuffled JSON lines.

    Returns the origin of each line and its position. Only these are numbered; the conversations are sorted once, when
    they are written.
    """
    out = out_dir or fresh_dir(spark, "augmented")
    lines = read_table(spark, base, "corpus_lines")
    dataset = dataset or first_value(lines, "dataset")
    k = k or next_version(lines, dataset)
    rows, bad, _ = augment.next_version_rows(lines, read_table(spark, base, "template_catalog"), dataset, k, num_synthetic)
    keyed = augment.with_shuffle_key(rows, [F.col(c) for c in augment.ROW_ORIGIN], seed)
    write_conversations_jsonl(keyed, f"{out}/corpus", ["_h", "_id"])
    _parquet(bad, f"{out}/quarantine")
    origins = _parquet(augment.shuffled_origins(rows, seed).select(*augment.ROW_ORIGIN, "position"), f"{out}/origins")
    _parquet(augment.augment_report(origins), f"{out}/report")
    return origins


def append_general_pairs(spark: SparkSession, base: str, out_dir: str | None = None, source: str = "general-qa") -> DataFrame:
    """Add the instruction pairs of ``source`` to the newest train version of every other dataset, against drift.

    The pairs are written as JSON lines in a part of their own for each version. Lines already stored are not touched, and
    another run replaces that part, so it appends nothing twice. Returns all train lines of the extended versions.
    """
    out = out_dir or fresh_dir(spark, "appended")
    lines = read_table(spark, base, "corpus_lines")
    added = _json(augment.pairs_to_append(lines, source), f"{out}/corpus", "dataset", "version")
    extended = augment.extended_lines(lines, added, source)
    new = F.count(F.when(F.col("appended"), 1))
    _parquet(extended.groupBy("dataset").agg((F.count("*") - new).alias("existing"), new.alias("appended"), F.count("*").alias("total")), f"{out}/report")
    return extended


def turns_to_corpus(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The table with one row per chat turn as JSON lines of whole conversations; turns without a number go to quarantine."""
    out = out_dir or fresh_dir(spark, "conversations")
    turns = read_table(spark, base, "conversations")
    _parquet(corpus.turns_without_place(turns), f"{out}/quarantine")
    return _json(corpus.turns_to_conversations(turns), f"{out}/corpus")


def training_text(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The text that training sees for each line, and a list of the lines that do not render."""
    out = out_dir or fresh_dir(spark, "training-text")
    texts = _parquet(chat.training_text(read_table(spark, base, "corpus_lines")), f"{out}/texts")
    _parquet(texts.filter(~F.col("rendered")).select("line_id"), f"{out}/not_rendered")
    return texts


def summarise_runs(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Metrics of every run's newest log as JSON; runs without loss points are marked failed there."""
    metrics = logs.run_metrics(read_table(spark, base, "log_lines"))
    summary = _json(metrics.withColumn("failed", F.col("n_points") == 0), f"{out_dir or fresh_dir(spark, 'runs')}/run_summaries")
    return summary.select(metrics.columns)


def summarise_iterations(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The summary that closes each run, with its validation and overfitting check, as JSON for the next iteration."""
    summaries = logs.iteration_summaries(read_table(spark, base, "log_lines"), read_table(spark, base, "eval_scores"))
    return _json(summaries, f"{out_dir or fresh_dir(spark, 'iterations')}/iteration_summaries")


def ingest_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge readable summaries into a versioned history table on (study_id, iteration).

    The new snapshot is the old one plus the new rows, keeping per key the row with the greatest
    (modified, path); unreadable files are listed in a quarantine table.
    """
    out = out_dir or fresh_dir(spark, "history")
    files = read_table(spark, base, "iteration_files")
    _parquet(runs.unreadable_summaries(files), f"{out}/quarantine")
    new = runs.history(files).select(*runs.HISTORY_COLUMNS, "modified", "path")
    old = latest_snapshot(spark, f"{out}/history")
    merged = runs.latest_per_iteration(new if old is None else old.unionByName(new))
    return spark.read.parquet(write_snapshot(merged, f"{out}/history")).select(*runs.HISTORY_COLUMNS)


def write_study_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _parquet(runs.study_report(read_table(spark, base, "iteration_files")), f"{out_dir or fresh_dir(spark, 'studies')}/study_report")


def ingest_benchmarks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The latest attempt at each task, and their roll-up."""
    out = out_dir or fresh_dir(spark, "benchmarks")
    attempts = _parquet(bench.latest_attempts(bench.distinct_reports(read_table(spark, base, "bench_results"))), f"{out}/attempts")
    return _parquet(bench.benchmark_rollup(attempts), f"{out}/rollup")


def plan_retention(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The keep/delete plan, and the bytes that each rule would free. No listed file is touched."""
    out = out_dir or fresh_dir(spark, "retention")
    plan = _parquet(storage.retention_plan(read_table(spark, base, "file_inventory")), f"{out}/plan")
    _parquet(storage.freed_by_rule(plan), f"{out}/freed")
    return plan.select("path", "action", "rule")


def plan_best_and_newest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which checkpoint folders to keep: each run output's newest and its best by evaluation loss. No folder is touched."""
    evaluated = logs.evaluations(read_table(spark, base, "log_lines"), ["study_id", "iteration"])
    owner = F.concat(F.lit("outputs/s"), "study_id", F.lit("/iter_"), "iteration")
    plan = storage.retain_best_and_newest(read_table(spark, base, "file_inventory"), evaluated.select(owner.alias("owner"), "step", "eval_loss"))
    return _parquet(plan, f"{out_dir or fresh_dir(spark, 'checkpoints')}/plan")


def write_release_manifest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The files of each study's best model, and the studies whose best model has none. Nothing is copied or deleted."""
    out = out_dir or fresh_dir(spark, "release")
    summaries = read_table(spark, base, "iteration_files")
    models = storage.best_models(runs.history(summaries), runs.study_report(summaries))
    manifest = _parquet(storage.release_manifest(read_table(spark, base, "file_inventory"), models), f"{out}/manifest")
    _parquet(models.join(manifest, "study_id", "left_anti"), f"{out}/without_files")
    return manifest
