"""Removal of repeated passages by recompression.

Two rounds of pair compression turn the words of all texts into longer symbols. Whether neighbours become a pair depends
only on a bit of their names, so equal passages are cut alike except near their ends, wherever they occur, and symbols of
the second round begin at least every four words. (Equal neighbours have equal bits; a run of one word stays a row of
equal symbols.) The ten words around the start of such a symbol get a name, and documents that share one of these names
may share a passage. Only there are the windows themselves named and compared.

That loses nothing: of the four places 5 to 8 words into a window of 13, one begins a symbol, in every occurrence of the
window, and the ten words around it lie within the window.

Names are 64-bit hashes. Rows without an id count as the last of all. Null and empty texts have no words. An empty table
gives an empty result. Rows with equal ids are one document, so they do not remove each other's passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlake.llm.blocks import ANSWER, align, answers_of, ask, deal, unpack
from convlake.llm.words import Words, mix, run_owner, runs, words

#: Words of a window, and how the places where a symbol must begin and the words named around it lie in it.
WINDOW, BEFORE, AROUND = 13, 5, 10
_LAST = np.iinfo(np.int64).max


def compress(names: np.ndarray, round_no: int) -> tuple[np.ndarray, np.ndarray]:
    """One round of pair compression: the places where symbols begin, and the names of the new symbols."""
    side = mix(names ^ np.uint64(round_no)) & np.uint64(1)
    second = np.zeros(len(names), bool)  # of a pair: left neighbours have side 0, right ones 1, so pairs cannot overlap
    second[1:] = (side[:-1] == 0) & (side[1:] == 1)
    starts = np.flatnonzero(~second)
    out = names[starts].copy()
    paired = np.flatnonzero(second)
    out[np.searchsorted(starts, paired - 1)] = mix(names[paired - 1] * np.uint64(3) + names[paired])
    return starts, out


def symbol_starts(names: np.ndarray) -> np.ndarray:
    """Where the symbols of the second round begin."""
    first, symbols = compress(names, 1)
    second, _ = compress(symbols, 2)
    return first[second]


class _Block:
    """The words of a block of documents, with the names that it shares with others."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        self.words: Words = words(table["text"])
        self.owner = run_owner(self.words.at, WINDOW)
        near = run_owner(self.words.at, AROUND)
        at = symbol_starts(self.words.names) if len(self.words.names) else np.zeros(0, np.int64)
        at = at[(at >= BEFORE) & (at - BEFORE < len(near))]
        self.places = at[near[at - BEFORE] >= 0]
        self.around = runs(self.words.names, AROUND)[self.places - BEFORE]
        self.around_owner = self.ids[near[self.places - BEFORE]]

    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct names around symbol starts, and whether several documents of this block have them."""
        order = np.argsort(self.around, kind="stable")
        names, ids = self.around[order], self.around_owner[order]
        first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else np.zeros(0, int)
        many = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first) if len(first) else np.zeros(0, bool)
        return names[first], many

    def windows(self, names: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The places of all windows around shared names; their distinct names; the smallest id that has each in this
        block; and for each place the number of its name."""
        hit = self.places[shared[np.searchsorted(names, self.around)]] if len(names) else self.places
        wanted = np.zeros(len(self.owner) + WINDOW, bool)
        for back in range(BEFORE, WINDOW - AROUND + BEFORE + 1):
            wanted[hit[hit >= back] - back] = True
        at = np.flatnonzero(wanted[: len(self.owner)] & (self.owner >= 0))
        found, which = np.unique(runs(self.words.names, WINDOW)[at], return_inverse=True)
        least = np.full(len(found), _LAST)
        np.minimum.at(least, which, self.ids[self.owner[at]])
        return at, found, least, which


def _elsewhere(questions: pa.Table) -> pa.Table:
    """For each symbol name of each block: whether another document has it."""
    asked = [unpack(p, "u1") for p in questions["packed"].to_pylist()]
    every = np.concatenate([names for names, _ in asked])
    _, which, count = np.unique(every, return_inverse=True, return_counts=True)
    answer = np.split(count[which] > 1, np.cumsum([len(names) for names, _ in asked])[:-1])
    return _answers(0, questions, [np.packbits(a | (many > 0)).tobytes() for a, (_, many) in zip(answer, asked)])


def _earlier(questions: pa.Table) -> pa.Table:
    """For each window of each block: whether a document with a smaller id than any of the block has it."""
    asked = [unpack(p, "<i8") for p in questions["packed"].to_pylist()]
    every, ids = np.concatenate([a[0] for a in asked]), np.concatenate([a[1] for a in asked])
    found, which = np.unique(every, return_inverse=True)
    least = np.full(len(found), _LAST)
    np.minimum.at(least, which, ids)
    answer = np.split(least[which] < ids, np.cumsum([len(a[0]) for a in asked])[:-1])
    return _answers(1, questions, [np.packbits(a).tobytes() for a in answer])


def _answers(kind: int, questions: pa.Table, answers: list[bytes]) -> pa.Table:
    return pa.table([pa.array([kind] * len(answers), pa.int32()), questions["block"], questions["bucket"], pa.array(answers, pa.binary())], names=["kind", "block", "bucket", "answer"])


def remove_repeats(df: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each document: its id, n_words, n_removed, and the text of the words that stay, joined by single spaces.

    A word goes if it lies in a run of 13 words that also occurs in a document with a smaller id, even if that
    occurrence goes as well.
    """
    dealt, n = deal(df, text, F.coalesce(F.col(id_col), F.lit(_LAST)).cast("long").alias("id"), F.col(id_col).isNull().alias("no_id"))

    def symbols(table: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        names, many = _Block(table).symbols()
        return names, {"many": many.astype(np.uint8)}

    def shared_windows(block: _Block, answers: pa.Table):
        names, _ = block.symbols()
        return block.windows(names, align(names, n, answers_of(answers, 0), "bits"))

    def windows(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        _, found, least, _ = shared_windows(_Block(table), answers)
        return found, {"least": least}

    def kept(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        at, found, least, which = shared_windows(block, answers)
        earlier = align(found, n, answers_of(answers, 1), "bits")
        gone = at[earlier[which] | (block.ids[block.owner[at]] > least[which])]
        w = block.words
        edge = np.zeros(len(w.names) + WINDOW + 1, np.int32)
        np.add.at(edge, gone, 1)
        np.add.at(edge, gone + WINDOW, -1)
        removed = np.cumsum(edge)[: len(w.names)] > 0
        before = np.r_[0, np.cumsum(removed)]
        texts = []
        for a, b in zip(w.at[:-1], w.at[1:]):
            stay = np.flatnonzero(~removed[a:b]) + a
            texts.append(b" ".join([w.data[s:e].tobytes() for s, e in zip(w.starts[stay].tolist(), w.ends[stay].tolist())]).decode())
        ids = pa.array(block.ids, mask=table["no_id"].to_numpy())
        return pa.table([ids, pa.array(np.diff(w.at)), pa.array(before[w.at[1:]] - before[w.at[:-1]]), pa.array(texts, pa.string())], names=["id", "n_words", "n_removed", "text"])

    elsewhere = ask(dealt, symbols, n).groupBy("bucket").applyInArrow(_elsewhere, ANSWER)
    earlier = ask(dealt, windows, n, elsewhere).groupBy("bucket").applyInArrow(_earlier, ANSWER)
    out = dealt.groupBy("block").cogroup(elsewhere.unionByName(earlier).groupBy("block")).applyInArrow(kept, "id long, n_words long, n_removed long, text string")
    return out.withColumnRenamed("id", id_col).withColumnRenamed("text", text)


REPEATS_SQL = """
WITH w AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+') AS words FROM documents),
s AS (SELECT doc_id, unnest(range(1, len(words) - 11)) AS p, words FROM w),
r AS (SELECT doc_id, p, doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[p:p + 12], ' ')) AS gone FROM s),
g AS (SELECT doc_id, list(p) AS gone FROM r WHERE gone GROUP BY doc_id),
k AS (SELECT doc_id, words, list_filter(range(1, len(words) + 1), lambda i: len(list_filter(coalesce(gone, []), lambda g: i BETWEEN g AND g + 12)) = 0) AS kept
      FROM w LEFT JOIN g USING (doc_id))
SELECT doc_id, len(words) AS n_words, len(words) - len(kept) AS n_removed,
       sha256(array_to_string(list_transform(kept, lambda i: words[i]), ' ')) AS kept_sha256
FROM k
"""
