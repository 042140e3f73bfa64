"""Table-level corpus jobs: each takes (spark, base folder of tables) and returns its result DataFrame.

Jobs with a dataset parameter default to the alphabetically first dataset of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.operators import chat, corpus, tokens
from convlake.plans.common import first_value
from convlake.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_lines")


def split_counts(spark: SparkSession, base: str) -> DataFrame:
    return corpus.split_counts(_lines(spark, base))


def corrupt_lines(spark: SparkSession, base: str) -> DataFrame:
    return corpus.corrupt_lines(_lines(spark, base))


def role_map(spark: SparkSession, base: str) -> DataFrame:
    return chat.role_map(_lines(spark, base))


def standardize_nested(spark: SparkSession, base: str) -> DataFrame:
    return chat.standardize_nested(_lines(spark, base))


def shape_profile(spark: SparkSession, base: str) -> DataFrame:
    return corpus.shape_profile(_lines(spark, base))


def code_blocks(spark: SparkSession, base: str) -> DataFrame:
    return corpus.code_blocks(_lines(spark, base))


def prefix_512(spark: SparkSession, base: str) -> DataFrame:
    return corpus.prefix_512(_lines(spark, base))


def first_n_valid(spark: SparkSession, base: str, dataset: str | None = None, split: str = "train", n: int = 100) -> DataFrame:
    lines = _lines(spark, base)
    return corpus.first_n_valid(lines, dataset or first_value(lines, "dataset"), split, n)


def chat_render(spark: SparkSession, base: str, generation_prompt: bool = False) -> DataFrame:
    return chat.chat_render(_lines(spark, base), generation_prompt)


def chat_render_prompt(spark: SparkSession, base: str) -> DataFrame:
    """Rendering that ends with the generation prompt, as used when sampling from a model."""
    return chat.chat_render(_lines(spark, base), True)


def render_failures(spark: SparkSession, base: str) -> DataFrame:
    return chat.render_failures(_lines(spark, base))


def training_text(spark: SparkSession, base: str) -> DataFrame:
    return chat.training_text(_lines(spark, base))


def tokenize_truncate(spark: SparkSession, base: str, max_tokens: int = 2048) -> DataFrame:
    return tokens.tokenize_truncate(_lines(spark, base), max_tokens)


def truncation_stats(spark: SparkSession, base: str, max_tokens: int = 2048) -> DataFrame:
    return tokens.truncation_stats(_lines(spark, base), max_tokens)


def approx_token_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return tokens.approx_token_quantiles(_lines(spark, base))


def batch_padding(spark: SparkSession, base: str, dataset: str | None = None, version: int = 0) -> DataFrame:
    lines = _lines(spark, base)
    return tokens.batch_padding(lines, dataset or first_value(lines, "dataset"), version)


def label_mask(spark: SparkSession, base: str) -> DataFrame:
    return tokens.label_mask(_lines(spark, base))


def epoch_accounting(spark: SparkSession, base: str) -> DataFrame:
    return tokens.epoch_accounting(_lines(spark, base))


def dup_audit(spark: SparkSession, base: str) -> DataFrame:
    return corpus.dup_audit(_lines(spark, base))


def split_leak(spark: SparkSession, base: str) -> DataFrame:
    return corpus.split_leak(_lines(spark, base))


def approx_distinct_conversations(spark: SparkSession, base: str) -> DataFrame:
    return corpus.approx_distinct_conversations(_lines(spark, base))


def bigram_perplexity(spark: SparkSession, base: str) -> DataFrame:
    return tokens.bigram_perplexity(read_table(spark, base, "corpus_lines"))


def ngram_perplexity(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return tokens.ngram_perplexity(_lines(spark, base), n)


def corpus_growth(spark: SparkSession, base: str) -> DataFrame:
    return corpus.corpus_growth(_lines(spark, base))


def version_fallback(spark: SparkSession, base: str, versions: list[int] | None = None) -> DataFrame:
    """Wanted versions default to 1 .. (greatest stored version + 2), so the last one falls back."""
    lines = _lines(spark, base)
    if versions is None:
        top = lines.agg(F.max("version").alias("v")).first()["v"] or 0
        versions = list(range(1, int(top) + 3))
    return corpus.version_fallback(lines, versions)


def corpus_prepare(spark: SparkSession, base: str, dataset: str | None = None, version: int = 0, max_tokens: int = 2048) -> DataFrame:
    """Prepared samples of a dataset version (all datasets by default, version 0)."""
    from convlake.operators.chat import prepare_samples

    lines = _lines(spark, base).filter(F.col("version") == version)
    if dataset is not None:
        lines = lines.filter(F.col("dataset") == dataset)
    return prepare_samples(lines, max_tokens)
