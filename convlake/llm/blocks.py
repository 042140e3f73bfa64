"""Blocks of documents that ask each other about the names they hold.

Some questions about a name (a word, a run of words) need all documents: how often does it occur, does it occur
elsewhere? Rather than a row for each name and document, a block of documents sends one row per bucket of names, with the
distinct names of the block packed in sorted order. A task that has all rows of a bucket answers each of them with packed
values in the same order. As a block finds the same names again when it reads its texts for the answer, the answers need
no names. The texts are dealt into blocks once; Spark reuses that exchange for every question.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text per block; a block is held in memory by one task. A longer text is a block with others by chance only.
BLOCK_BYTES = 12 << 20
QUESTION = "bucket long, block long, packed binary"
ANSWER = "kind int, block long, bucket long, answer binary"


def deal(df: DataFrame, text: str, *columns: Column) -> tuple[DataFrame, int]:
    """The columns and the text (null: empty) with the number of their block, and how many blocks there are."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // BLOCK_BYTES))
    rows = df.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = F.xxhash64(*[c for c in rows.columns if c != "text"], F.length("text"), F.substring("text", 1, 64))
    return rows.select(F.pmod(key, F.lit(n)).alias("block"), "*").repartition(n, "block"), n


def by_bucket(names: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket with any of the names, the places of its names, in the order of the names."""
    bucket = names % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True]) if len(names) else np.zeros(1, int)
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(bucket[order[a]]), order[a:b]


def ask(dealt: DataFrame, names_of: Callable[..., tuple[np.ndarray, dict[str, np.ndarray]]], buckets: int, answers: DataFrame | None = None) -> DataFrame:
    """A row for each block and bucket. names_of gets a block, and its earlier answers if there are any; it gives the
    block's distinct names in order, and arrays that go with them."""

    def question(block: pa.Table, *more: pa.Table) -> pa.Table:
        names, others = names_of(block, *more)
        rows = [(k, b"".join([len(at).to_bytes(8, "little"), names[at].tobytes(), *(v[at].tobytes() for v in others.values())])) for k, at in by_bucket(names, buckets)]
        number = block["block"][0].as_py() if len(block) else 0
        return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([number] * len(rows), pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "block", "packed"])

    if answers is None:
        return dealt.groupBy("block").applyInArrow(lambda block: question(block), QUESTION)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda block, got: question(block, got), QUESTION)


def unpack(packed: bytes, *kinds: str) -> list[np.ndarray]:
    """The names of a question and the arrays that go with them."""
    n, at, out = int.from_bytes(packed[:8], "little"), 8, []
    for kind in ("<u8", *kinds):
        out.append(np.frombuffer(packed, kind, n, at))
        at += out[-1].nbytes
    return out


def answers_of(table: pa.Table, kind: int) -> dict[int, bytes]:
    """The answers of one kind that a block has got, by bucket."""
    return {b: a for k, b, a in zip(table["kind"].to_pylist(), table["bucket"].to_pylist(), table["answer"].to_pylist()) if k == kind}


def align(names: np.ndarray, buckets: int, answers: dict[int, bytes], kind: str) -> np.ndarray:
    """The answer to each of the names; kind "bits" stands for packed truth values."""
    out = np.zeros(len(names), bool if kind == "bits" else kind)
    for k, at in by_bucket(names, buckets):
        got = answers[k]
        out[at] = np.unpackbits(np.frombuffer(got, np.uint8), count=len(at)).astype(bool) if kind == "bits" else np.frombuffer(got, kind)
    return out
