"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers read a space and the text. The places where a token of each ends cut the text into groups, the smallest spans
that both spell in whole tokens. Two tokens are linked if the bytes that they span overlap. Such links tell which token of one
vocabulary stands for which of the other, for instance to carry over embeddings or to distil one model into another.

Ends are matched by galloping intersection: each end of the shorter list is looked up in the longer one by steps that double,
from where its run of neighbours begins, and then by halving the last step. Equal ends give the groups, and the ranks of
neighbouring ends in the other list give the tokens that overlap.

Neither tokenizer joins letters across a single space, so each distinct word of a block of texts is encoded and aligned once. A
block then consists of its texts as word numbers, its words as group numbers, and its distinct groups. How many texts hold a pair of linked tokens
is counted over the whole corpus by Spark: blocks send their distinct pairs, not their links, and get the counts of these back.

A null or empty text has no tokens, nor has one that a tokenizer does not spell exactly (as with U+2581, which stands for a
space in one of the vocabularies). Repeated rows count as texts of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convlake.llm.bpe import PRETOKEN
from convlake.llm.word_bpe import ragged
from convlake.llm.words import pieces, tidy, utf8

BYTE_FILES, PIECE_FILE = ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"), "piece_bpe_32k.model"
NOTHING = pa.scalar("", pa.large_string())
#: Ends of the shorter list that begin their search at one place.
RUN = 16
#: Words beyond this length go to the slower of two equal byte-level tokenizers, whose matcher needs no stack.
LONG_WORD = 1 << 12
#: Text per block; distinct words encoded, and words of texts counted, at a time.
BLOCK_BYTES, WORDS, COUNTED = 1 << 23, 1 << 14, 1 << 17
#: A space between two visible ASCII characters begins a token in both vocabularies.
_VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes, bytes]:
    """The vocabulary files, from `folder` or the folder that TOKENIZER_DIR names. They travel with the tasks."""

    def read(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()

    return read(BYTE_FILES[0]), read(BYTE_FILES[1]), read(PIECE_FILE)


@dataclass
class Spelling:
    """The bytes of each token of a vocabulary."""

    data: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.first[ids], self.size[ids])]


class Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, vocabularies: tuple[bytes, bytes, bytes]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabularies[1].splitlines())}
        self.short = tiktoken.Encoding("byte-bpe", pat_str=PRETOKEN, mergeable_ranks=table, special_tokens={})
        self.vocabulary = vocabularies[0]
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[2])
        spelled = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            spelled[rank] = token
        self.a = Spelling.of(spelled)
        self.b = Spelling.of([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                              for i in range(len(self.pieces)) for p in [self.pieces.id_to_piece(i)]])

    @cached_property
    def long(self) -> Tokenizer:
        found = Tokenizer.from_buffer(self.vocabulary)
        found.encode_special_tokens = True
        return found

    def encode_a(self, words: list[str]) -> list[list[int]]:
        return [self.short.encode_ordinary(w) if len(w) < LONG_WORD else self.long.encode(w, add_special_tokens=False).ids for w in words]

    def encode_b(self, words: list[str]) -> list[list[int]]:
        """This tokenizer adds the space before each text itself."""
        return self.pieces.encode([w[1:] for w in words], num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(vocabularies: tuple[bytes, bytes, bytes]) -> Tokenizers:
    return Tokenizers(vocabularies)


def gallop(wanted: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For each value of the shorter ordered list the place in the longer one of the first value not below it."""
    low = np.repeat(np.searchsorted(found, wanted[::RUN]), RUN)[: len(wanted)]  # where the run begins
    high, step = low.copy(), 1
    ahead = np.flatnonzero(found[np.minimum(high, len(found) - 1)] < wanted)
    while len(ahead):  # steps that double, until they reach the value
        low[ahead] = high[ahead] + 1
        high[ahead] += step
        step *= 2
        ahead = ahead[(high[ahead] < len(found)) & (found[np.minimum(high[ahead], len(found) - 1)] < wanted[ahead])]
    high = np.minimum(high, len(found))
    while len(between := np.flatnonzero(low < high)):  # the last step, halved
        middle = (low[between] + high[between]) // 2
        below = found[middle] < wanted[between]
        low[between[below]], high[between[~below]] = middle[below] + 1, middle[~below]
    return low


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of two lists of token ends over the same bytes: the tokens of both that end together, and all pairs of tokens that
    overlap, each as places in a and in b."""
    if len(a) > len(b):
        b_ends, a_ends, b_linked, a_linked = overlaps(b, a)
        return a_ends, b_ends, a_linked, b_linked
    at = gallop(a, b)
    same = b[at] == a
    first = np.r_[0, (at + same)[:-1]] if len(a) else at  # a token begins after the last one that ended before it
    count = at - first + 1
    return np.flatnonzero(same), at[same], np.repeat(np.arange(len(a)), count), ragged(first, count)


@dataclass
class Lists:
    """Lists of numbers, one after the other."""

    values: np.ndarray
    size: np.ndarray

    def __post_init__(self):
        self.first = np.cumsum(self.size) - self.size

    def of(self, which: np.ndarray) -> np.ndarray:
        return self.values[ragged(self.first[which], self.size[which])]

    def sums(self, of_value: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(of_value[self.values])][np.r_[self.first, len(self.values)]])

    def arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.r_[self.first, len(self.values)].astype(np.int32)), pa.array(self.values.astype(np.uint32)))

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> Lists:
        lists = lists.combine_chunks()
        return cls(lists.values.to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy()))


def encode_words(words: pa.Array, encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and how many each has."""
    flat, size = [np.zeros(0, np.int64)], np.zeros(len(words), np.int64)
    for at in range(0, len(words), WORDS):
        ids = encode(words.slice(at, WORDS).to_pylist())
        size[at : at + WORDS] = list(map(len, ids))
        flat.append(np.fromiter(chain.from_iterable(ids), np.int64, int(size[at : at + WORDS].sum())))
    return np.concatenate(flat), size


def spelled_by(ids: np.ndarray, size: np.ndarray, spelling: Spelling, words: pa.Array) -> np.ndarray:
    """Whether the bytes of each word's tokens are those of the word."""
    source, at = utf8(words)
    owner = np.repeat(np.arange(len(words)), size)
    right = np.bincount(owner, spelling.size[ids], len(words)).astype(np.int64) == np.diff(at)
    length = np.where(right, np.diff(at), 0)
    wrong = spelling.spell(ids[right[owner]]) != source[ragged(at[:-1], length)]
    right[np.repeat(np.arange(len(words)), length)[wrong]] = False
    return right


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of texts with a space before each: word numbers, where each text begins in them, and the distinct words."""
    data, at = utf8(pc.binary_join_element_wise(NOTHING, pc.fill_null(texts.cast(pa.large_string()), NOTHING), pa.scalar(" ", pa.large_string())))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-2] = (data[1:-1] == 32) & _VISIBLE[data[:-2]] & _VISIBLE[data[2:]]
    is_cut[at] = True
    cuts = np.flatnonzero(is_cut)
    coded = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), np.searchsorted(cuts, at), coded.dictionary


def group_names(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> pa.Array:
    """Each group as its ids, ``a1,a2|b1``. Some are written at a time, as Python's strings take more memory than Arrow's."""
    found = [pa.array([], pa.string())]
    for at in range(0, len(cut_a) - 1, WORDS):
        i, k = cut_a[at : at + WORDS + 1].tolist(), cut_b[at : at + WORDS + 1].tolist()
        of_a, of_b = list(map(str, a[i[0] : i[-1]].tolist())), list(map(str, b[k[0] : k[-1]].tolist()))
        found.append(pa.array([f"{','.join(of_a[p - i[0] : q - i[0]])}|{','.join(of_b[r - k[0] : s - k[0]])}" for p, q, r, s in zip(i, i[1:], k, k[1:])], pa.string()))
    return pa.concat_arrays(found)


def texts_with_pair(word: np.ndarray, first: np.ndarray, words: Lists, links: Lists, n_pairs: int) -> np.ndarray:
    """How many texts hold each pair, from the words of the texts, the groups of the words and the pairs of the groups. Some
    texts are counted at a time."""
    n, a = np.zeros(n_pairs, np.int64), 0
    while a < len(first) - 1:
        b = max(a + 1, int(np.searchsorted(first, first[a] + COUNTED, side="right")) - 1)
        text, held = np.repeat(np.arange(b - a), np.diff(first[a : b + 1])), word[first[a] : first[b]]
        for inner, size in ((words, len(links.size)), (links, n_pairs)):
            text, held = np.divmod(np.unique(np.repeat(text, inner.size[held]) * max(1, size) + inner.of(held)), max(1, size))
        n += np.bincount(held, minlength=n_pairs)
        a = b
    return n


def pack(columns: dict) -> bytes:
    table, out = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def align_block(texts: pa.Array, tok: Tokenizers) -> tuple[list[bytes], bytes, bytes, bytes]:
    """For each text its packed word numbers (none if it has no tokens), and the tables of words, groups and pairs."""
    word, first, words = words_of(texts)
    (a, n_a), (b, n_b) = encode_words(words, tok.encode_a), encode_words(words, tok.encode_b)
    spelled = spelled_by(a, n_a, tok.a, words) & spelled_by(b, n_b, tok.b, words)
    a, b = a[np.repeat(spelled, n_a)], b[np.repeat(spelled, n_b)]
    end_a, end_b, x, y = overlaps(np.cumsum(tok.a.size[a]), np.cumsum(tok.b.size[b]))
    cut_a, cut_b = np.r_[0, end_a + 1], np.r_[0, end_b + 1]
    group = group_names(a, b, cut_a, cut_b).dictionary_encode()
    number = group.indices.to_numpy().astype(np.int64)
    shown = np.zeros(len(group.dictionary), np.int64)
    shown[number[::-1]] = np.arange(len(number))[::-1]  # where each distinct group occurs first
    n_groups = np.bincount(np.repeat(np.arange(len(words)), n_a * spelled)[end_a], minlength=len(words))
    pairs, pair = np.unique(a[x] << 32 | b[y], return_inverse=True)
    links = Lists(pair, np.bincount(np.searchsorted(end_a, x), minlength=len(end_a)))  # links are in the order of the groups
    of_word, of_group = Lists(number, n_groups), Lists(links.of(shown), links.size[shown])
    whole = np.logical_and.reduceat(spelled[word], first[:-1]) if len(first) > 1 else np.zeros(0, bool)
    n = texts_with_pair(word[np.repeat(whole, np.diff(first))], np.r_[0, np.cumsum(np.diff(first) * whole)], of_word, of_group, len(pairs))
    numbers = word.astype("<u4")
    return ([numbers[i:j].tobytes() if w else b"" for i, j, w in zip(first, first[1:], whole)], pack({"groups": of_word.arrow()}),
            pack({"name": group.dictionary, "n_a": np.diff(cut_a)[shown], "n_b": np.diff(cut_b)[shown], "pairs": of_group.arrow()}), pack({"pair": pairs, "n": n}))


def align(df: DataFrame, vocabularies: tuple[bytes, bytes, bytes], text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each row its id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum, and groups (the ids of each group, in order).

    A pair of tokens counts for as many texts as hold it linked. n_best are the links whose count is the highest that their
    first token has with any, ties included; count_sum is the sum of the counts over all links.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in pieces(batch.column("text"), BLOCK_BYTES):
                words, *tables = align_block(texts, _tokenizers(vocabularies))
                ids, number = batch.column("id").slice(at, len(texts)), number + 1
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids)), ids, pa.array(words, pa.binary()), *[pa.nulls(len(ids), pa.binary())] * 3], names=names)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.nulls(1, ids.type), pa.nulls(1, pa.binary()), *(pa.array([t], pa.binary()) for t in tables)], names=names)

    names = ["block", "id", "words", "word_table", "group_table", "pair_table"]
    # both uses below read all columns, so that Spark encodes and sends the blocks once
    blocks = rows.mapInArrow(lambda batches: tidy(code(batches)), f"block long, id {kind}, words binary, word_table binary, group_table binary, pair_table binary").repartition("block")

    def unpack(block: pa.Table, name: str) -> pa.Table:
        return pa.ipc.open_stream(block[name].drop_null()[0].as_buffer()).read_all().combine_chunks()

    def pairs_of(block: pa.Table) -> pa.Table:
        found = unpack(block, "pair_table")
        pair = found["pair"].to_numpy()
        return pa.table([pa.array(np.full(len(pair), block["block"][0].as_py())), pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)), found["n"]],
                        names=["block", "a", "b", "n"])

    def result(block: pa.Table, counts: pa.Table) -> pa.Table:
        words, table, block = Lists.from_arrow(unpack(block, "word_table")["groups"]), unpack(block, "group_table"), block.filter(pc.is_valid(block["words"]))
        order = np.argsort(counts["a"].to_numpy().astype(np.int64) << 32 | counts["b"].to_numpy())  # as the block numbers its pairs
        pairs = Lists.from_arrow(table["pairs"])
        packed = block["words"].to_pylist()
        texts = Lists(np.frombuffer(b"".join(packed), "<u4").astype(np.int64), np.fromiter((len(p) // 4 for p in packed), np.int64, len(packed)))
        of_group = [table["n_a"].to_numpy(), table["n_b"].to_numpy(), np.ones(len(table), np.int64), pairs.size,
                    *(pairs.sums(counts[c].to_numpy().astype(np.int64)[order]) for c in ("best", "n"))]
        semicolon = pa.scalar(";", pa.large_string())
        in_words = pa.LargeListArray.from_arrays(pa.array(np.r_[words.first, len(words.values)]), table["name"].combine_chunks().cast(pa.large_string()).take(pa.array(words.values)))
        in_texts = pa.LargeListArray.from_arrays(pa.array(np.r_[texts.first, len(texts.values)]), pc.binary_join(in_words, semicolon).take(pa.array(texts.values)))
        return pa.table([block["id"], *(pa.array(texts.sums(words.sums(x))) for x in of_group), pc.binary_join(in_texts, semicolon).cast(pa.string())],
                        names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    pairs = blocks.groupBy("block").applyInArrow(pairs_of, "block long, a int, b int, n long")
    counted = pairs.withColumn("n", F.sum("n").over(Window.partitionBy("a", "b")))
    counted = counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))
    out = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        result, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return out.withColumnRenamed("id", id_col)
