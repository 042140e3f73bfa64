"""BPE encoding and decoding with a vocabulary of lower-case words and their ends.

White space always ends a token here, so that most texts are encoded word by word, each distinct word of a batch once. What
may grow without limit is text that no white space splits: a base64 blob, a script without spaces, one letter a million times.
Such text is cut anywhere, its parts are encoded in parallel, and their ids are joined as a tree: the text around a cut is
encoded once more, in a window that grows until it has a token in common with each side. Up to the first of these tokens
the left side is right, from the second on the right side, and the window's tokens lie between them. That is exact, because a
sequence of BPE tokens is the encoding of its text if this holds for each two neighbours.

Ids are packed as little-endian unsigned 32-bit integers in a binary column. A null or empty text has no ids, nor has one of
white space only. The vocabulary's special tokens count where a text spells them out. Rows keep their columns, whatever their
names; repeated rows and missing ids do not matter. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convlake.llm.words import pieces, tidy, utf8

VOCABULARY_FILE = "word_bpe_49k.json"
#: Characters of a part, and the characters on each side of a cut that are encoded again at first.
PART, WINDOW = 1 << 15, 1 << 6
#: Text whose distinct words are gathered, and words encoded at a time.
TOGETHER, WORDS = 1 << 23, 1 << 14
WHITE = " \t\n\v\f\r"
#: Tokens end between white space (8) and anything else, and between an ASCII letter (1) and one of these signs (2).
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[ord(c) for c in ",.;:?!"]] = 2
_KIND[[ord(c) for c in WHITE]] = 8
_IS_CUT = np.isin(np.arange(17), [1 + 2, 8, 8 + 1, 8 + 2])


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The vocabulary file's content, from `folder` or the folder that TOKENIZER_DIR names. It is read on the driver and
    travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    found = Tokenizer.from_str(vocabulary)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=2)
def _spellings(vocabulary: str) -> pa.Array:
    tokenizer = _tokenizer(vocabulary)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.large_string())


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first[i], first[i] + 1, ... of slices with the given sizes, one slice after the other."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(int(size.sum()))


def encode_words(texts: pa.Array, vocabulary: str) -> pa.Array:
    """Packed ids of each text. It is cut where a token must end, and each distinct piece is encoded once."""
    data, at = utf8(texts)
    kind, is_cut = _KIND[data], np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _IS_CUT[kind[1:] + kind[:-1]]
    is_cut[at] = True
    cuts = np.flatnonzero(is_cut)
    units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    size, flat, encode = np.zeros(len(units.dictionary), np.int64), [np.zeros(0, "<u4")], _tokenizer(vocabulary).encode_batch_fast
    for a in range(0, len(size), WORDS):  # few at a time, as their encodings take much more memory than their ids
        found = [e.ids for e in encode(units.dictionary.slice(a, WORDS).to_pylist(), add_special_tokens=False)]
        size[a : a + WORDS] = list(map(len, found))
        flat.append(np.fromiter(chain.from_iterable(found), "<u4", int(size[a : a + WORDS].sum())))
    which = units.indices.to_numpy()
    ids = np.concatenate(flat)[ragged((np.cumsum(size) - size)[which], size[which])]
    ends = np.r_[0, np.cumsum(size[which])][np.searchsorted(cuts, at)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])


@dataclass
class Coded:
    """A text with its token ids and the characters that each token spans."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str, vocabulary: str) -> Coded:
        found = _tokenizer(vocabulary).encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        return cls(text, np.array(found.ids, np.int64), spans[:, 0], spans[:, 1])

    def cut(self, first: int, last: int) -> Coded:
        return Coded(self.text, self.ids[first:last], self.starts[first:last], self.ends[first:last])

    def own(self) -> np.ndarray:
        """Tokens that share no character with a neighbour; those that spell part of a character do."""
        apart = self.starts[1:] >= self.ends[:-1]
        return np.r_[True, apart] & np.r_[apart, True] if len(self.ids) else np.zeros(0, bool)


def _common(a: Coded, b: Coded, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of a that b also has, b beginning `shift` characters after a: their numbers in both."""
    at, own = np.flatnonzero(a.own()), np.flatnonzero(b.own())
    where = np.searchsorted(b.starts[own] + shift, a.starts[at])
    at, where = at[where < len(own)], own[where[where < len(own)]]
    same = (b.starts[where] + shift == a.starts[at]) & (b.ends[where] + shift == a.ends[at]) & (b.ids[where] == a.ids[at])
    return at[same], where[same]


def concatenate(left: Coded, right: Coded, vocabulary: str, window: int = WINDOW) -> Coded:
    """The encoding of both texts as one."""
    edge, text = len(left.text), left.text + right.text
    while True:
        low, high = max(0, edge - window), min(len(text), edge + window)
        again = Coded.of(text[low:high], vocabulary)
        # before the cut by one token at least, as the cut may have changed the last ones
        a, b = (0, 0) if low == 0 else next(((i + 1, j + 1) for i, j in zip(*(x[::-1] for x in _common(left, again, low))) if again.ends[j] + low < edge), (None, None))
        c, d = (len(again.ids), len(right.ids)) if high == len(text) else next(
            ((i, j) for i, j in zip(*_common(again, right, edge - low)) if again.starts[i] + low > edge), (None, None))
        if b is not None and c is not None:
            parts = [(left.cut(0, a), 0), (again.cut(b, c), low), (right.cut(d, len(right.ids)), edge)]
            return Coded(text, *(np.concatenate(x) for x in zip(*((p.ids, p.starts + by, p.ends + by) for p, by in parts))))
        window *= 2


def join_tree(parts: list[Coded], vocabulary: str, window: int = WINDOW) -> Coded:
    """Neighbours are joined first, then pairs of them, and so on."""
    while len(parts) > 1:
        parts = [concatenate(*parts[i : i + 2], vocabulary, window) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def cut(text: str, size: int = PART) -> Iterator[tuple[bool, str]]:
    """Parts of a text, each with whether it goes on where white space does not end the one before."""
    start, inside = 0, False
    while start < len(text):
        end = start + size
        at = max(text.rfind(c, start + 1, end + 1) for c in WHITE) if end < len(text) else end
        yield inside, text[start : at if at > 0 else end]
        start, inside = (at, False) if at > 0 else (end, True)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", size: int = PART, window: int = WINDOW) -> DataFrame:
    """Add the packed ids of each text to its row, replacing a column of that name.

    Texts longer than a part are encoded as rows of their own, one for each part. One text's ids come together in one task at
    the end, as its characters did when it was read.
    """
    others = [c for c in df.columns if c not in (ids, text)]
    spans = pa.struct([("ids", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())])

    @F.arrow_udf("binary")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tidy(pa.concat_arrays([pa.array([], pa.binary()), *(encode_words(part, vocabulary) for _, part in pieces(batch, TOGETHER))]) for batch in batches)

    @F.arrow_udf("array<struct<inside: boolean, joins: boolean, part: string>>")
    def parts(texts: pa.Array) -> pa.Array:
        found = [list(cut(t, size)) for t in texts.to_pylist()]
        return pa.array([[{"inside": inside, "joins": inside or after, "part": part} for (inside, part), after in zip(p, [*(i for i, _ in p[1:]), False])] for p in found],
                        pa.list_(pa.struct([("inside", pa.bool_()), ("joins", pa.bool_()), ("part", pa.string())])))

    @F.arrow_udf("struct<ids: binary, starts: binary, ends: binary>")
    def apart(texts: pa.Array) -> pa.Array:
        found = (Coded.of(t, vocabulary) if t else None for t in texts.to_pylist())
        return pa.array([c and {k: getattr(c, k).astype("<u4").tobytes() for k in ("ids", "starts", "ends")} for c in found], spans)

    @F.arrow_udf("binary")
    def joined(texts: pa.Array) -> pa.Array:
        def join(rows: list[dict]) -> Iterator[bytes]:
            for i, r in enumerate(rows):
                if not r["joins"]:
                    yield r["ids"]
                elif not r["inside"]:
                    run = [r, *takewhile(lambda more: more["inside"], rows[i + 1 :])]
                    coded = [Coded(x["part"], *(np.frombuffer(x["c"][k], "<u4").astype(np.int64) for k in ("ids", "starts", "ends"))) for x in run]
                    yield join_tree(coded, vocabulary, window).ids.astype("<u4").tobytes()

        return pa.array([b"".join(join(rows.as_py())) for rows in texts], pa.binary())

    length = F.coalesce(F.length(text), F.lit(0))
    short = df.where(length <= size).withColumn(ids, whole(F.col(text)))
    # a row is known by its place in the table and its text, as ids may be missing or repeated
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], F.lit(0).alias("end"))
    cut_up = (df.where(length > size).select(F.xxhash64(text).alias("x"), F.monotonically_increasing_id().alias("k"), row.alias("row"), parts(F.col(text)).alias("p"))
              .select("x", "k", "row", F.posexplode("p").alias("no", "p")).repartition("x", "k", "no"))
    coded = cut_up.select("x", "k", "row", "no", "p.*", whole(F.when(~F.col("p.joins"), F.col("p.part"))).alias("ids"), apart(F.when(F.col("p.joins"), F.col("p.part"))).alias("c"))
    together = coded.groupBy("x", "k").agg(F.first("row").alias("row"), F.array_sort(F.collect_list(F.struct("no", "inside", "joins", "part", "ids", "c"))).alias("s"))
    long = together.select(*[F.concat_ws("", "s.part").alias(text) if c == text else F.col(f"row.c{others.index(c)}").alias(c)
                             for c in df.columns if c != ids], joined(F.col("s")).alias(ids))
    return short.unionByName(long)


def decode(ids: Column, vocabulary: str) -> Column:
    """The tokens that packed ids stand for, special ones too, separated by single spaces."""

    def spell(packed: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64)
        ends = np.r_[0, np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False).astype(np.int64) // 4)]
        tokens = pa.LargeListArray.from_arrays(pa.array(ends), _spellings(vocabulary).take(pa.array(values)))
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).cast(pa.string())

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tidy(pa.concat_arrays([pa.array([], pa.string()), *(spell(pc.fill_null(part, b"")) for _, part in pieces(batch))]) for batch in batches)

    return run(ids)
