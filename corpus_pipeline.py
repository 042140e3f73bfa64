"""Preparation of a text corpus in stages: each takes the documents that the one before has kept.

`run(spark, folder)` applies all stages to the table `documents` of a folder. Between stages the documents are written to
the shared work folder, so that a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from convlake.session import fresh_dir
from convlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the languages that the corpus names, at least for a good part; short ones need less. If it names none,
    those with any letters."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.is_known(F.col("text"), model))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not hold items of the table `benchmark`."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their packed token ids, n_tokens, and whether decoding gives the text back."""
    ranks = bpe.read_ranks()
    coded = bpe.encode_texts(docs, ranks)
    same = bpe.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "decodes": same})


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        at = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.mode("overwrite").parquet(at)
        docs = spark.read.parquet(at)
    return docs
