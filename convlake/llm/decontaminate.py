"""Benchmark decontamination by greedy string tiling.

Documents and test items are joined on runs of `least` words that they share. For each such pair the longest match
between words not yet used is found and marked, again and again, until no match of `least` words is left. The marked
part of the test item is its coverage. As matches may come in any order, passages whose parts were moved around are
found as well.

Words are compared in lower case and without ASCII signs. In scripts that put no spaces between words, such as Chinese,
Japanese and Thai, each character counts as a word, and their own signs are left out as well. An item with fewer than `least`
words is found where all of its words stand in a row. An item without words is never found. Null or empty texts have no
leaks. An item that occurs twice is reported twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.words import Words, pieces, run_owner, runs, tidy, words

#: A tile has at least this many words; an item counts as leaked from this coverage on.
LEAST_WORDS, LEAST_COVERAGE = 5, 0.6
#: Test items are sent to the tasks in parts of about this size; each part is one pass over the documents.
PART_BYTES = 32 << 20


#: Characters of scripts without spaces between words, and signs used with them.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
SIGNS = r"\x{3000}-\x{3003}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF5F}-\x{FF65}"


def _names(texts: pa.Array):
    texts = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(texts, f"[{UNSPACED}{SIGNS}]")).as_py():
        texts = pc.replace_substring_regex(pc.replace_substring_regex(texts, f"[{SIGNS}]+", " "), f"([{UNSPACED}])", r" \1 ")
    return words(texts, lower=True, plain=True)


@dataclass
class TestItems:
    """Items with their word names, and an index from the name of each run of `least` words to items and places."""

    ids: pa.Array
    names: np.ndarray
    at: np.ndarray
    least: int

    def __post_init__(self) -> None:
        owner = run_owner(self.at, self.least)
        place = np.flatnonzero(owner >= 0)
        seeds = runs(self.names, self.least)[place]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.seed_item, self.seed_at = seeds[order], owner[place][order], place[order]
        #: items too short for a run, by their number of words: the names of the whole items in order, and the items
        size, self.short = np.diff(self.at), {}
        for k in range(1, self.least):
            if len(items := np.flatnonzero(size == k)):
                whole = runs(self.names, k)[self.at[items]]
                self.short[k] = whole[order := np.argsort(whole, kind="stable")], items[order]
        #: most runs of a document are ruled out by their lowest bits alone
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.seeds & np.uint64(len(self.maybe) - 1)).astype(np.int64)] = True


def read_items(benchmark: DataFrame, text: str = "text", item_id: str = "item_id", least: int = LEAST_WORDS) -> Iterator[TestItems]:
    """The test items in parts of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    for k in range(parts):
        part = benchmark.where(F.col(text).isNotNull() & (F.pmod(F.xxhash64(text), F.lit(parts)) == k)).select(item_id, text).toArrow()
        named = _names(part.column(1).combine_chunks())
        yield TestItems(part.column(0).combine_chunks(), named.names, named.at, least)


def _longest(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, least: int, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The greatest length at which unmarked runs of a and b have a name in common (0 if under `least`), and where
    such runs begin in each."""
    found = (0, np.zeros(0, np.int64), np.zeros(0, np.int64))
    while least <= most:
        k = (least + most + 1) // 2
        in_a, in_b = (np.flatnonzero(np.convolve(f, np.ones(k, int), "valid") == k) if len(f) >= k else np.zeros(0, np.int64) for f in (free_a, free_b))
        names_a, names_b = runs(a, k)[in_a], runs(b, k)[in_b]
        shared = np.intersect1d(names_a, names_b)
        if len(shared):
            found, least = (k, in_a[np.isin(names_a, shared)], in_b[np.isin(names_b, shared)]), k + 1
        else:
            most = k - 1
    return found


def tiles(document: np.ndarray, item: np.ndarray, least: int, usable: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word names: (place in document, place in item, length), longest first."""
    free_d = np.ones(len(document), int) if usable is None else usable.astype(int)
    free_i = np.ones(len(item), int)
    out, most = [], min(len(document), len(item))
    while True:
        length, in_d, in_i = _longest(document, item, free_d, free_i, least, most)
        if not length:
            return out
        names_d, names_i = runs(document, length), runs(item, length)
        for i in in_i:
            if not free_i[i : i + length].all():
                continue
            for d in in_d[names_d[in_d] == names_i[i]]:
                if free_d[d : d + length].all():
                    free_d[d : d + length] = free_i[i : i + length] = 0
                    out.append((int(d), int(i), length))
                    break
        most = length


def short_leaks(named: Words, items: TestItems) -> Iterator[tuple[int, int]]:
    """Texts and the short items whose words stand in a row in them."""
    for k, (whole, numbers) in items.short.items():
        names, owner = runs(named.names, k), run_owner(named.at, k)
        near = np.flatnonzero((owner >= 0) & np.isin(names, whole))
        first = np.searchsorted(whole, names[near], "left")
        count = np.searchsorted(whole, names[near], "right") - first
        found = np.unique(np.repeat(owner[near], count) * len(items.ids) + numbers[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())])
        yield from zip(*(x.tolist() for x in np.divmod(found, len(items.ids))))


def leaks(text: Column, items: TestItems, coverage: float = LEAST_COVERAGE, short: bool = True) -> Column:
    """For each text, an array of the items it leaks: number of the item, its coverage and the number of tiles. Without `short`,
    items of fewer words than a tile are passed over."""

    def found(part: pa.Array) -> Iterator[list[dict]]:
        named = _names(part)
        owner = run_owner(named.at, items.least)
        names = runs(named.names, items.least)
        near = np.flatnonzero(items.maybe[(names & np.uint64(len(items.maybe) - 1)).astype(np.int64)] & (owner >= 0))
        first = np.searchsorted(items.seeds, names[near], "left")
        count = np.searchsorted(items.seeds, names[near], "right") - first
        # one entry for each pair of equal runs
        doc_run = np.repeat(near, count)
        seed = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        pair = owner[doc_run] * len(items.ids) + items.seed_item[seed]
        order = np.argsort(pair, kind="stable")
        pair, doc_run, seed = pair[order], doc_run[order], seed[order]
        cuts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1], True]) if len(pair) else [0]
        hits: list[list[dict]] = [[] for _ in range(len(part))]
        for d, i in short_leaks(named, items) if short else ():
            hits[d].append({"item": i, "coverage": 1.0, "tiles": 1})
        for a, b in zip(cuts[:-1], cuts[1:]):
            d, i = divmod(int(pair[a]), len(items.ids))
            size = int(items.at[i + 1] - items.at[i])
            reach = np.zeros(size, bool)
            for j in range(items.least):
                reach[items.seed_at[seed[a:b]] - items.at[i] + j] = True
            if reach.sum() < coverage * size:
                continue  # no tile can lie outside the shared runs
            low, high = int(doc_run[a:b].min()), int(doc_run[a:b].max()) + items.least
            usable = np.zeros(high - low, bool)
            for j in range(items.least):
                usable[doc_run[a:b] - low + j] = True
            marked = tiles(named.names[low:high], items.names[items.at[i] : items.at[i + 1]], items.least, usable)
            covered = sum(t[2] for t in marked) / size
            if covered >= coverage:
                hits[d].append({"item": i, "coverage": covered, "tiles": len(marked)})
        yield from hits

    kind = pa.list_(pa.struct([("item", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int64())]))

    @F.arrow_udf("array<struct<item: long, coverage: double, tiles: long>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tidy(pa.array([h for _, part in pieces(batch) for h in found(part)], kind) for batch in batches)

    return run(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id", item_id: str = "item_id",
               coverage: float = LEAST_COVERAGE, least: int = LEAST_WORDS) -> DataFrame:
    """A row for each document and test item that it leaks: both ids, the item's coverage and the number of tiles."""
    out = documents.select(F.col(id_col), F.lit(None).cast(benchmark.schema[item_id].dataType).alias(item_id), F.lit(0.0).alias("coverage"), F.lit(0).cast("long").alias("tiles")).where("false")
    for items in read_items(benchmark, item_id=item_id, least=least):
        names = documents.sparkSession.createDataFrame(pa.table({"item": range(len(items.ids)), item_id: items.ids}))
        hits = documents.select(F.col(id_col), F.explode(leaks(F.col(text), items, coverage)).alias("leak"))
        out = out.unionByName(hits.select(id_col, "leak.*").join(F.broadcast(names), "item").drop("item"))
    return out


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", coverage: float = LEAST_COVERAGE,
               least: int = LEAST_WORDS, short: bool = False) -> DataFrame:
    """The documents that leak no test item, with their columns. Items of fewer than `least` words drop a document only with
    `short`: a few words in a row occur in many clean texts."""
    for items in read_items(benchmark, item_id=item_id, least=least):
        documents = documents.where(F.size(leaks(F.col(text), items, coverage, short)) == 0)
    return documents
