"""The operators over whole tables of a folder, each with its usual parameters: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convlake.llm import (bpe, decontaminate, exact_dedup, language_id, language_model, main_text, near_dedup, repeats, token_alignment,
                          toxicity, url_rules, word_bpe)
from convlake.sources.tables import read_table


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several folds, dealt by a checksum of its id. Missing ids count as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    found = language_id.predict(F.col("text"), language_id.train(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of BPE tokens of each document, with digests of the packed ids and of the text decoded from them."""
    ranks = bpe.read_ranks()
    coded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("decoded"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a model of six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 7, 2)
    corpus = documents.where(~held_out)
    scored = language_model.score(documents, corpus, language_model.train(corpus), keep=held_out)
    return scored.select("doc_id", F.col("keep").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.train(documents.where(~held_out), read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, with a digest of the words that stay."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its site."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = main_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document together, with a digest of the groups."""
    found = token_alignment.align(read_table(spark, folder, "documents"), token_alignment.read_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document by a vocabulary of lower-case words, with digests of ids and decoded tokens."""
    vocabulary = word_bpe.read_vocabulary()
    coded = word_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(word_bpe.decode(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))
