"""Near-duplicate detection with HyperMinHash signatures.

A document is the set of its runs of five words. Each run's hash picks one of 128 buckets, and each bucket keeps the
smallest hash as its number of leading zeros and its next ten bits. Documents whose registers agree in one of 32 bands of
four become candidates. Within a group of candidates the share of equal registers, corrected for registers that agree by
chance, estimates the similarity; likely pairs are then verified on the full sets.

Sets of few runs leave most buckets empty. Their registers each take the smallest hash of the whole set instead, every
register by a hash function of its own; they are banded in two ways and verified without an estimate.

Work grows with the documents, not with the pairs: equal sets count as one; a band links each of its documents to one of
them, never all to all; and groups of candidates are compared in cells of bounded size, in which a document is left alone
once it is linked. A large group is first compared within its parts, a few of its documents being in every part. Only what
that leaves outside the largest set of connected documents then meets all parts, so no link is lost to a group's size. A
pair of similarity 0.75 with many runs shares no band once in 190,000 times; its link is then found only through others.
With few runs that happens less than once in a million times.

Documents without words are linked with nothing. Sets are told apart by 64-bit names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.frequent_keys import add_values
from convlake.llm.words import mix, pieces, runs, tidy, words
from convlake.session import fresh_dir

SHINGLE = 5
REGISTERS, BAND = 128, 4
MANTISSA = 10
#: Sets up to this size get a hash function for each register.
FEW = 32
#: Shingles of the documents in one cell, and in one half of it if a group needs several.
CELL = 1 << 20
#: Documents of a large group that are compared with all its parts at first, about.
SHARED = 16
#: Bits of the filter that spares most texts the way to the candidates; a power of two.
FILTER_BITS = 1 << 24


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and where each text's begin. Shorter texts have one of all words."""
    w = words(texts, lower=True)
    names = runs(w.names, SHINGLE)
    sets = [np.unique(names[a : b - SHINGLE + 1]) if b - a >= SHINGLE else runs(w.names[a:b], int(b - a)) if b > a else names[:0] for a, b in zip(w.at[:-1], w.at[1:])]
    return np.concatenate([*sets, names[:0]]), np.cumsum([0, *map(len, sets)])


def register(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of 57-bit hashes, packed in 16 bits."""
    part, exponent = np.frexp(hashes.astype(np.float64))
    return ((57 - exponent) * (1 << MANTISSA) + np.clip((2 * part - 1) * (1 << MANTISSA), 0, (1 << MANTISSA) - 1)).astype(np.uint16)


def signatures(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of registers for each set. An empty bucket takes the register of a bucket drawn by its number alone, so that
    small sets stay comparable."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    least = np.full((len(at) - 1) * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, owner * REGISTERS + (shingles % np.uint64(REGISTERS)).astype(np.int64), shingles // np.uint64(REGISTERS))
    least = least.reshape(-1, REGISTERS)
    filled = least != np.iinfo(np.uint64).max
    out = np.where(filled, register(least), 0).astype(np.uint16)
    todo, draw = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)), 0
    have, own, missing = filled[todo], out[todo], ~filled[todo]
    while missing.any():
        draw += 1
        donor = (mix(np.arange(REGISTERS, dtype=np.uint64) + np.uint64(draw * REGISTERS)) % np.uint64(REGISTERS)).astype(np.int64)
        take = missing & have[:, donor]
        own[take] = own[:, donor][take]
        missing &= ~take
        if draw % 16 == 0:  # go on with the sets that still miss some
            out[todo] = own
            left = missing.any(axis=1)
            todo, have, own, missing = todo[left], have[left], own[left], missing[left]
    out[todo] = own
    return out


def signatures_of_few(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of registers for each set, none of them empty; register i keeps the smallest product with the i-th factor."""
    factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([register(np.minimum.reduceat(shingles * f, at[:-1]) >> np.uint64(7)) for f in factors], axis=1)


def band_keys(shingles: np.ndarray, at: np.ndarray, percent: int) -> list[bytes]:
    """The bands of each set as 64-bit keys. Two sets that may be similar both have the keys for few shingles, or both those
    for many; sizes between have both."""
    def keys(registers: np.ndarray, first: int) -> np.ndarray:
        rows = np.ascontiguousarray(registers).view(np.uint64)  # four registers are 64 bits
        return mix(mix(rows) + np.arange(first, first + rows.shape[1], dtype=np.uint64))

    size, width = np.diff(at), REGISTERS // BAND
    out = [b""] * len(size)
    for i, row in zip(np.flatnonzero(size > FEW), keys(signatures(shingles, at)[size > FEW], 0)):
        out[i] = row.tobytes()
    few = (size > 0) & (percent * size <= 100 * FEW)
    if few.any():
        registers = signatures_of_few(shingles[np.repeat(few, size)], np.r_[0, np.cumsum(size[few])])
        crossed = registers.reshape(-1, BAND, width).transpose(0, 2, 1).reshape(-1, REGISTERS)
        for i, row in zip(np.flatnonzero(few), np.hstack([keys(registers, width), keys(crossed, 2 * width)])):
            out[i] += row.tobytes()
    return out


@lru_cache(maxsize=4096)
def chance(log_a: int, log_b: int) -> float:
    """How likely the registers of two unrelated sets of about 2^log_a and 2^log_b shingles agree."""
    edges = np.concatenate([2.0 ** -(z + 1) * (1 + np.arange(1 << MANTISSA) / (1 << MANTISSA)) for z in range(40)])
    width = np.repeat(2.0 ** -(np.arange(40) + 1) / (1 << MANTISSA), 1 << MANTISSA)
    a, b = (max(1.0, 2.0**k / REGISTERS) for k in (log_a, log_b))
    return float(np.sum(((1 - edges) ** a - np.maximum(0, 1 - edges - width) ** a) * ((1 - edges) ** b - np.maximum(0, 1 - edges - width) ** b)))


def estimate(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one signature with many, without the registers that agree by chance."""
    equal = (many == one).mean(axis=1)
    logs = np.log2(np.maximum(sizes, 1)).astype(int)
    by_log = {k: chance(int(np.log2(max(size, 1))), int(k)) for k in np.unique(logs)}
    expected = np.array([by_log[k] for k in logs])
    return (equal - expected) / (1 - expected)


def link(nodes: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, percent: int, slack: float = 0.22) -> list[tuple[int, int]]:
    """Links that join all documents of a cell that similar pairs connect; not every such pair is among them.

    Starting anywhere, a document is compared with those not reached yet. Pairs whose estimate is `slack` (over five
    standard deviations) below the threshold are passed over, the others are verified. Documents with few shingles are
    compared through an index of the cell's shingles, without an estimate.
    """
    sizes = np.array([len(s) for s in sets])
    flat, at = np.concatenate(sets), np.cumsum([0, *sizes])
    _, number = np.unique(flat, return_inverse=True)
    mark = np.zeros(len(number) + 1, bool)
    few = percent * sizes <= 100 * FEW
    holders = np.repeat(np.arange(len(nodes)), sizes)[np.argsort(number, kind="stable")]
    begin = np.r_[0, np.cumsum(np.bincount(number))]
    left, out = np.arange(len(nodes)), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            one = queue.pop()
            fits = (100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one]))
            near = np.flatnonzero(fits)
            own = number[at[one] : at[one + 1]]
            if few[one]:
                shared = np.bincount(np.concatenate([holders[begin[x] : begin[x + 1]] for x in own]), minlength=len(nodes))
                both = shared[left[near]]
                linked = near[100 * both >= percent * (sizes[one] + sizes[left[near]] - both)]
                out += [(int(nodes[one]), int(nodes[x])) for x in left[linked]]
                queue += left[linked].tolist()
                left = np.delete(left, linked)
                continue
            near = near[estimate(registers[one], registers[left[near]], int(sizes[one]), sizes[left[near]]) >= percent / 100 - slack] if len(near) else near
            if not len(near):
                continue
            mark[own] = True
            both = np.array([np.count_nonzero(mark[number[at[x] : at[x + 1]]]) for x in left[near]])
            mark[own] = False
            linked = near[100 * both >= percent * (sizes[one] + sizes[left[near]] - both)]
            out += [(int(nodes[one]), int(nodes[x])) for x in left[linked]]
            queue += left[linked].tolist()
            left = np.delete(left, linked)
    return out


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a small table to the shared work folder and go on from there: later steps then know its size, and a lost
    executor costs only the current step."""
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filter(wanted: DataFrame, column: str, tested: Column) -> Column:
    """False only where `tested` is not in the column. The filter has FILTER_BITS however many values there are; with very
    many it lets more rows pass."""
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    filled = wanted.select(F.floor(place / 64).alias("at"), F.lit(1).cast("long").alias("one"), (place % 64).cast("int").alias("bit"))
    found = filled.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toPandas()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["at"]] = found.bits

    @F.arrow_udf("boolean")
    def may_have(values: pa.Array) -> pa.Array:
        at = values.to_numpy(zero_copy_only=False).astype(np.int64) % FILTER_BITS
        return pa.array((bits[at // 64] >> (at % 64)) & 1 != 0)

    return may_have(tested)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with, from links (a, b) of integers: columns node and root.

    Rounds of two steps draw all neighbours of a node to the smallest of them: first the larger neighbours, then the
    others. They end when nothing changes; the number of rounds grows with the logarithm of the longest path.
    """
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, size = None, links.count()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("times"))
        larger = add_values(both, least, ["a"], "times", 2 * size, ["a", "b"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = _stored(larger.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, size = now, now[0]


def _grouped(df: DataFrame, text: str, id_col: str, percent: int) -> DataFrame:
    """For each row id, x (a hash of its text), n (shingles), component_id, and stays: whether it is the first row of its
    component by id and x."""
    def signed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n, node, keys = [], [], []
            for _, part in pieces(batch):
                shingles, at = shingle_sets(part)
                sums = np.r_[np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(97)))]
                n.append(np.diff(at))
                node.append(mix(sums[at[1:]] - sums[at[:-1]]).astype(np.int64))
                keys += band_keys(shingles, at, percent)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(n)), pa.array(np.concatenate(node)), pa.array(keys, pa.binary())], ["n", "node", "keys"])

    @F.arrow_udf("n long, node long, keys binary")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tidy(signed_batches(batches))

    @F.arrow_udf("array<long>")
    def bands(keys: pa.Array) -> pa.Array:
        keys = keys.to_pylist()
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(k) // 8 for k in keys])], pa.int32()), pa.array(np.frombuffer(b"".join(keys), np.int64)))

    signed = _stored(df.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("x"), sign(F.col(text)).alias("s")).select("id", "x", "s.*"), "signatures")
    sets = signed.where("n > 0").groupBy("node").agg(F.min("keys").alias("keys"), F.min(F.struct("id", "x")).alias("row"), F.first("n").alias("n"))
    keyed = sets.select("node", F.explode(bands(F.col("keys"))).alias("key"))
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1")
    group = components(keyed.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    group = group.union(group.select(F.col("root").alias("node"), "root").distinct())

    def compare(cell: pa.Table) -> pa.Table:
        shingles, at = shingle_sets(cell["text"].combine_chunks())
        pairs = link(cell["node"].to_numpy(), [shingles[a:b] for a, b in zip(at[:-1], at[1:])], signatures(shingles, at), percent)
        return pa.table([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("x"), F.col(text).alias("text"))

    def links_in(cells: DataFrame) -> DataFrame:
        """Links found in cells, from the documents of each: root, node, row and `cells`, an array of (i, j)."""
        wanted = cells.select("root", "node", "cells", F.col("row.id").alias("own_id"), F.col("row.x").alias("own_x"))
        found = texts.where(_filter(wanted, "own_x", F.col("x"))).join(wanted, (F.col("x") == F.col("own_x")) & F.col("id").eqNullSafe(F.col("own_id")))
        return found.select("root", F.explode("cells").alias("cell"), "node", "text").groupBy("root", "cell").applyInArrow(compare, "a long, b long")

    # the parts of each group, with some of its documents in all of them
    members = _stored(group.join(sets.drop("keys"), "node"), "candidates")
    count = members.count()
    groups = members.groupBy("root").agg(F.ceil(F.sum("n") / CELL).cast("int").alias("parts"), F.count("*").alias("size"), F.count("*").alias("times"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    shared = F.pmod(F.xxhash64("node", F.lit(1)), F.greatest(F.ceil(F.col("size") / SHARED), 4 * F.col("parts"))) == 0
    dealt = _stored(add_values(members, groups, ["root"], "times", count, ["node"]).withColumn("part", part), "parts")
    everywhere = F.expr("transform(sequence(0, parts - 1), i -> struct(i, -1 as j))")
    links = links_in(dealt.withColumn("cells", F.when(shared, everywhere).otherwise(F.array(F.struct(F.col("part").alias("i"), F.lit(-1).alias("j"))))))
    linked = components(links)

    large = dealt.where("parts > 1")
    if not large.isEmpty():
        # what is outside the largest connected set of its group meets all parts
        large = _stored(large.join(linked.withColumnRenamed("root", "found"), "node", "left").withColumn("found", F.coalesce("found", "node")), "large")
        sums = large.groupBy("root", "found").agg(F.sum("n").alias("n"), F.count("*").alias("times"))
        rests = sums.groupBy("root").agg(F.max_by("found", F.struct("n", "found")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / CELL).cast("int").alias("rests"),
                                         F.sum("times").alias("times"))
        met = add_values(large, rests, ["root"], "times", large.count(), ["node"]).where("rests > 0")
        with_rests = "transform(sequence(0, rests - 1), j -> struct(part as i, j))"
        with_parts = "transform(sequence(0, parts - 1), i -> struct(i, cast(pmod(xxhash64(node, 2), rests) as int) as j))"
        cells = F.when(F.col("found") == F.col("main"), F.expr(with_rests)).otherwise(F.array_union(F.expr(with_rests), F.expr(with_parts)))
        linked = components(links_in(met.withColumn("cells", cells)).union(linked.select("node", "root")))

    rooted = signed.select("id", "x", "n", "node").join(linked, "node", "left").select("id", "x", "n", F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("root"))
    first_row = rooted.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "x")).alias("first"), F.count("*").alias("times"))
    rooted = add_values(rooted, first_row, ["root"], "times", signed.count(), ["id", "x"])
    alone = F.col("n") == 0
    return rooted.select(
        "id", "x", "n", F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("x") == F.col("first.x")))).alias("stays"))


def near_duplicates(df: DataFrame, text: str = "text", id_col: str = "doc_id", percent: int = 75) -> DataFrame:
    """For each row its id, n_shingles, component_id (the smallest id among all documents that links lead to, itself
    included) and kept (whether that is its own).

    Two documents are linked if 100 times the shingles that they share are at least `percent` times those that either has.
    Rows without an id are linked as well; their component has no id if none of its rows has one.
    """
    return _grouped(df, text, id_col, percent).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(df: DataFrame, text: str = "text", id_col: str = "doc_id", percent: int = 75) -> DataFrame:
    """The first document of each component, by id, with its columns. Texts without words all stay. If the table repeats
    this very row, its repetitions stay too; they are exact duplicates."""
    stay = _grouped(df, text, id_col, percent).where("stays").select(F.col("id").alias("id_that_stays"), F.col("x").alias("text_that_stays"))
    return df.join(stay.distinct(), F.col(id_col).eqNullSafe(F.col("id_that_stays")) & (F.xxhash64(text) == F.col("text_that_stays")), "left_semi")
