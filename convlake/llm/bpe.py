"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into overlapping chunks, which are split into pre-tokens in parallel. In the overlap of two chunks both
see the same characters; from the first pre-token boundary that they have in common they agree for good, so the chunks
are stitched there. The spans between these points are then encoded on their own, again in parallel, and give exactly
the ids of the whole text. Most texts are a single chunk and need no stitching. Decoding joins the bytes of the tokens.

Ids are packed as little-endian unsigned 32-bit integers in a binary column. A null or empty text has no ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.words import pieces, tidy

#: The split pattern published with the vocabulary: contractions, letters, numbers, other signs and white space.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for the regex package, whose \\s also has four control characters that are not white space in Unicode.
_BOUNDARIES = regex.compile(PRETOKEN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
#: White space that the encoder's own matcher would not survive, as it goes back and forth in it.
_LONG_SPACE = regex.compile(r"\p{White_Space}{4096,}")
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 1 << 10


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The vocabulary file's content, from `folder` or the folder that TOKENIZER_DIR names. It is read on the driver and
    travels with the tasks, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PRETOKEN, mergeable_ranks=table, special_tokens={})


def token_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of a text. Long white space is a pre-token of its own, apart from its last character if text follows."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 4096 else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def _each(f: Callable, values: pa.Array) -> pa.Array:
    """f of each value as binary; null and empty values give nothing. Only a piece at a time is held as Python objects."""
    return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array([f(v) if v else b"" for v in part.to_pylist()], pa.binary()) for _, part in pieces(values))])


def encode(text: Column, ranks: bytes) -> Column:
    """Packed ids of each text, encoded in one piece."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        return tidy(_each(lambda t: np.array(token_ids(t, encoding), "<u4").tobytes(), batch) for batch in batches)

    return run(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed ids stand for. They are the UTF-8 text if the ids are those of a whole text."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_bytes = _encoding(ranks).decode_bytes
        return tidy(_each(lambda x: to_bytes(np.frombuffer(x, "<u4").tolist()), batch) for batch in batches)

    return run(ids)


def boundaries(text: str) -> list[int]:
    """Where pre-tokens begin, apart from those after white space: what follows white space may change how far back
    the space before it is split, so that only the other boundaries can be cut at."""
    return [m.start() for m in _BOUNDARIES.finditer(text) if m.start() and not text[m.start() - 1].isspace()]


def cut(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str]]:
    """Overlapping chunks of a text, each with its position."""
    for start in range(0, max(1, len(text) - overlap), chunk):
        yield start, text[start : start + chunk + overlap]


def stitch(chunks: list[tuple[int, str, list[int]]]) -> Iterator[str]:
    """Spans that can be encoded alone and join to the whole text, from chunks in order with their boundaries
    (counted from the start of each chunk).

    If two chunks share no boundary in their overlap, as in a word longer than that, they stay one span.
    """
    start, text, marks = chunks[0]
    for at, more, own in chunks[1:]:
        own_set = {m + at for m in own}
        meet = next((m + start for m in marks if m + start >= at and m + start in own_set), None)
        if meet is None:
            text += more[start + len(text) - at :]
            marks = [*(m for m in marks if m + start < at), *(m + at - start for m in own if m + at > start + len(text) - len(more))]
            continue
        yield text[: meet - start]
        start, text, marks = meet, more[meet - at :], [m + at - meet for m in own if m + at > meet]
    yield text


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Add the packed ids of each text to its row, replacing a column of that name.

    Texts of more than one chunk are cut, split, stitched and encoded as rows of their own. One text's ids come together
    in one task at the end, as its characters did when it was read.
    """
    length = F.coalesce(F.length(text), F.lit(0))
    short = df.where(length <= chunk).withColumn(ids, encode(F.col(text), ranks))
    others = [c for c in df.columns if c not in (ids, text)]

    @F.arrow_udf("array<struct<at: int, part: string>>")
    def chunks(texts: pa.Array) -> pa.Array:
        return pa.array([[{"at": at, "part": part} for at, part in cut(t, chunk, overlap)] for t in texts.to_pylist()],
                        pa.list_(pa.struct([("at", pa.int32()), ("part", pa.string())])))

    @F.arrow_udf("array<int>")
    def marks(parts: pa.Array) -> pa.Array:
        return pa.array([boundaries(p) for p in parts.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<string>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([list(stitch([(c["at"], c["part"], c["marks"]) for c in t])) for t in texts.to_pylist()], pa.list_(pa.string()))

    # a row is known by its place in the table and its text, as ids may be missing or repeated
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], F.lit(0).alias("end"))
    cut_up = (df.where(length > chunk).select(F.xxhash64(text).alias("x"), F.monotonically_increasing_id().alias("k"), row.alias("row"), chunks(F.col(text)).alias("c"))
              .select("x", "k", "row", F.explode("c").alias("c")))
    split = cut_up.repartition("x", "k", "c.at").select("x", "k", "row", "c.at", "c.part", marks(F.col("c.part")).alias("marks"))
    whole = split.groupBy("x", "k").agg(F.first("row").alias("row"), F.array_sort(F.collect_list(F.struct("at", "part", "marks"))).alias("c"))
    spanned = whole.select("x", "k", "row", F.posexplode(spans(F.col("c"))).alias("no", "span")).repartition("x", "k", "no")
    coded = spanned.withColumn("ids", encode(F.col("span"), ranks)).groupBy("x", "k").agg(
        F.first("row").alias("row"), F.array_sort(F.collect_list(F.struct("no", "span", "ids"))).alias("s"))

    @F.arrow_udf("binary")
    def joined(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(p) for p in parts.to_pylist()], pa.binary())

    long = coded.select(*[F.concat_ws("", "s.span").alias(text) if c == text else F.col(f"row.c{others.index(c)}").alias(c)
                          for c in df.columns if c != ids], joined(F.col("s.ids")).alias(ids))
    return short.unionByName(long)
