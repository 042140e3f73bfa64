"""Table-level augmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.operators import augment
from convlake.plans.common import first_value
from convlake.sources.tables import read_table


def template_lookup(spark: SparkSession, base: str, requests: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Default requests: two copies of every catalog template, one request with zero copies and one miss."""
    cat = read_table(spark, base, "template_catalog")
    if requests is None:
        keys = [(r["family"], r["key"]) for r in cat.select("family", "key").distinct().orderBy("family", "key").collect()]
        requests = [(f, k, 2) for f, k in keys]
        if keys:
            requests.append((keys[0][0], keys[0][1], 0))
        requests.append(("unknown_family", "unknown_key", 1))
    return augment.template_lookup(cat, requests)


def augment_balanced(spark: SparkSession, base: str, num_synthetic: int = 200) -> DataFrame:
    return augment.augment_balanced(read_table(spark, base, "template_catalog"), num_synthetic)


def seeded_shuffle(spark: SparkSession, base: str, dataset: str | None = None, version: int = 0, seed: int = 42) -> DataFrame:
    lines = read_table(spark, base, "corpus_lines")
    return augment.seeded_shuffle(lines, dataset or first_value(lines, "dataset"), version, seed)


def _next_version(spark: SparkSession, base: str, num_synthetic: int, dataset: str | None = None, k: int | None = None) -> DataFrame:
    """Rows of the next version (default: one above the greatest stored version of the dataset)."""
    lines = read_table(spark, base, "corpus_lines")
    dataset = dataset or first_value(lines, "dataset")
    k = k or next_version(lines, dataset)
    return augment.next_version_rows(lines, read_table(spark, base, "template_catalog"), dataset, k, num_synthetic)[0]


def next_version(lines: DataFrame, dataset: str) -> int:
    return int(lines.filter(F.col("dataset") == dataset).agg(F.max("version").alias("v")).first()["v"] or 0) + 1


def corpus_augment(spark: SparkSession, base: str, dataset: str | None = None, k: int | None = None,
                   num_synthetic: int = 200, seed: int = 42) -> DataFrame:
    """Origin and position of each row of the next version."""
    rows = augment.shuffled_origins(_next_version(spark, base, num_synthetic, dataset, k), seed)
    return rows.select(*augment.ROW_ORIGIN, "position")


def general_mix(spark: SparkSession, base: str, num_examples: int = 100, seed: int = 42) -> DataFrame:
    return augment.general_mix(read_table(spark, base, "corpus_lines"), num_examples, seed)


def augment_report(spark: SparkSession, base: str, num_synthetic: int = 200) -> DataFrame:
    """Counts of the version corpus_augment builds by default."""
    return augment.augment_report(_next_version(spark, base, num_synthetic))


def template_balance(spark: SparkSession, base: str) -> DataFrame:
    return augment.template_balance(read_table(spark, base, "corpus_lines"), read_table(spark, base, "template_catalog"))
