"""The prefix trie of a corpus of conversations: what they share from their beginning, and how much that saves.

Each distinct sequence of first turns is a node; the conversations that begin with it are its members. The trie shows which
openings repeat, and how many tokens need no second pass if a model's state is kept for each node.

Every turn becomes a digest of its role and text, and a conversation the row of its digests. These paths are sorted over many
tasks, so that the members of a node stand next to each other. A node spans several of these shards only if it is a prefix of
a splitter, the path at which a shard begins. The trie of the splitters is the skeleton. As each shard knows its own first and
last path, the skeleton reaches it as two numbers: how many turns it shares with the shards before and after it.

Each shard reads its paths in order and finishes all other nodes by itself. For skeleton nodes it gives partial sums, which
are added up in the order of the shards. Copies of one conversation are sorted by id, so they may lie in many shards.

Turns without a number come first; turns of a conversation with equal numbers are put in order by their digests. Null roles and
texts count as empty. Turns without a conversation are left out. Equal rows are turns of their own. An empty table has no
nodes. A conversation is one row of 24 bytes a turn. Other columns may have any names.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlake.session import materialize

#: Turns of a shard. A shard's nodes are held in memory by one task.
SHARD_TURNS = 1 << 19
DIGEST = 16
NODE = "conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, parent_conv_id long"
#: A node of a shard, or its part of a skeleton node: its number in the shard and its parent's, whether these are in the skeleton,
#: whether the node begins in this shard, the bytes of its last text, and the ids of conversations that end at a skeleton node.
PART = f"shard int, no int, parent int, skeleton boolean, below_skeleton boolean, begins boolean, size long, ids binary, {NODE}"
_NUMBERS = ["conv", "parent", "depth", "members", "children", "leaves", "saved", "size"]


def paths(turns: DataFrame, conversations: DataFrame | None, conv: str, order: str, role: str, text: str) -> DataFrame:
    """One row per conversation: conv_id, path (its digests, in order) and sizes (UTF-8 bytes of the texts)."""
    role_text = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    digest = F.substring(F.sha2(F.concat(F.length(role_text[0]).cast("string"), F.lit(" "), *role_text).cast("binary"), 256), 1, 2 * DIGEST)
    turn = F.struct(F.col(order).alias("at"), digest.alias("d"), F.octet_length(role_text[1]).cast("long").alias("n"))
    rows = turns.select(F.col(conv).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("t"))
    return found.select("conv_id", F.unhex(F.array_join("t.d", "")).alias("path"), F.col("t.n").alias("sizes"))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths have in common."""
    if a is None or b is None:
        return 0
    short = min(len(a), len(b))
    if a[:short] == b[:short]:
        return short // DIGEST
    return int(np.argmax(np.frombuffer(a, np.uint8, short) != np.frombuffer(b, np.uint8, short))) // DIGEST


class Trie:
    """Nodes of a sorted run of conversations, numbered as they begin; those along the latest path are open."""

    def __init__(self):
        self.of = {name: array("q") for name in _NUMBERS}
        self.ends: dict[int, bytearray] = {}
        self.open: list[int] = []
        self.path: bytes | None = None

    def begin(self, size: int) -> None:
        parent = self.open[-1] if self.open else -1
        self.open.append(len(self.of["conv"]))
        for name, value in zip(_NUMBERS, (1 << 62, parent, len(self.open) - 1, 0, 0, 0, 0, size)):
            self.of[name].append(value)

    def add(self, conv_id: int, path: bytes, sizes: list[int], kept: int) -> None:
        """The next conversation. Nodes up to number `kept` do not report to their parents."""
        if self.path is None:
            self.begin(0)
        common = shared_turns(self.path, path)
        self.close(common, kept)
        for size in sizes[common:]:
            self.begin(size)
        self.path, end = path, self.open[-1]
        self.of["members"][end] += 1
        self.of["conv"][end] = min(self.of["conv"][end], conv_id)
        self.ends.setdefault(end, bytearray()).extend(b"%d," % conv_id)

    def close(self, depth: int, kept: int = -1) -> None:
        """End all open nodes below a depth."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            if node > kept:
                report(self.of, node, self.open[-1] if self.open else -1)


def report(of: dict, node: int, parent: int) -> None:
    """Finish a node's sums and add them to its parent's."""
    of["saved"][node] += (of["members"][node] - 1) * of["size"][node]
    of["leaves"][node] = of["leaves"][node] if of["children"][node] else 1
    if parent >= 0:
        of["children"][parent] += 1
        for name in ("members", "leaves", "saved"):
            of[name][parent] += of[name][node]
        of["conv"][parent] = min(of["conv"][parent], of["conv"][node])


def _shard_rows(trie: Trie, shard: int, before: int, first: bool) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard. Skeleton nodes are those of its first path, as far as the shard before has them, and the open ones."""
    of, n = {name: np.frombuffer(values, np.int64) for name, values in trie.of.items()}, len(trie.of["conv"])
    skeleton = np.zeros(n, bool)
    skeleton[: before + 1] = skeleton[trie.open] = True
    begins, nobody = np.arange(n) > (-1 if first else before), hashlib.sha256().hexdigest()
    for a in range(0, n, 1 << 15):
        at = slice(a, min(n, a + (1 << 15)))
        ids = [bytes(trie.ends.get(i, b""))[:-1] for i in range(at.start, at.stop)]
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(np.full(len(ids), shard, np.int32)), "no": np.arange(at.start, at.stop, dtype=np.int32), "parent": of["parent"][at].astype(np.int32),
            "skeleton": pa.array(skeleton[at]), "below_skeleton": pa.array(skeleton[of["parent"][at]]), "begins": pa.array(begins[at]), "size": of["size"][at],
            "ids": pa.array([x if s else None for x, s in zip(ids, skeleton[at])], pa.binary()),
            "conv_id": of["conv"][at], "depth": of["depth"][at].astype(np.int32), "n_convs": of["members"][at], "n_children": of["children"][at],
            "n_leaves": of["leaves"][at], "saved_tokens": of["saved"][at],
            "ends": pa.array([None if s else hashlib.sha256(x).hexdigest() if x else nobody for x, s in zip(ids, skeleton[at])], pa.string()),
            "parent_conv_id": of["conv"][of["parent"][at]]})


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole sums of skeleton nodes, once for each part. Parts come in the order of the shards, and parents first."""
    trie, digests, parts = Trie(), [], []
    for batch in batches:
        for r in batch.to_pylist():
            if r["begins"]:
                trie.close(r["depth"] - 1)
                trie.begin(r["size"])
                digests.append(hashlib.sha256())
            node = trie.open[r["depth"]]
            if r["ids"]:
                digests[node].update(b"," * (node in trie.ends) + r["ids"])
                trie.ends[node] = bytearray()
            for name, column in (("members", "n_convs"), ("children", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens")):
                trie.of[name][node] += r[column]
            trie.of["conv"][node] = min(trie.of["conv"][node], r["conv_id"])
            parts.append((r["shard"], r["no"], node, r["begins"]))
    trie.close(-1)
    if parts:
        shard, no, node, begins = (np.array(x) for x in zip(*parts))
        of = {name: np.frombuffer(values, np.int64) for name, values in trie.of.items()}
        parent = of["parent"][node]
        yield pa.RecordBatch.from_pydict({
            "shard": shard.astype(np.int32), "no": no.astype(np.int32), "begins": pa.array(begins), "conv_id": of["conv"][node], "depth": of["depth"][node].astype(np.int32),
            "n_convs": of["members"][node], "n_children": of["children"][node], "n_leaves": of["leaves"][node], "saved_tokens": of["saved"][node],
            "ends": pa.array([digests[i].hexdigest() for i in node]), "parent_conv_id": pa.array(of["conv"][parent], mask=parent < 0)})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth, n_convs, n_children, n_leaves (nodes without children below it, or
    itself), saved_tokens, ends, and parent_conv_id (null for the root).

    saved_tokens adds up, over the node and all below it, the UTF-8 bytes of the last text for each member but one. ends is the
    SHA-256 of the ids of conversations that end at the node, ascending and separated by commas. `conversations` may list ids,
    to name those without any turns.
    """
    found = materialize(paths(turns, conversations, conv, order, role, text))
    n = max(1, -(-(found.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) // shard_turns))
    shards = materialize(found.repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id")).withColumn("shard", F.spark_partition_id())

    # two numbers for each shard, whatever the paths hold
    in_common = F.udf(lambda a, b: shared_turns(a, b), "int")
    by_shard = Window.orderBy("shard")
    splitters = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    skeleton = splitters.select("shard", in_common(F.lag("last").over(by_shard), "first").alias("before"), in_common("last", F.lead("first").over(by_shard)).alias("after"))
    shared = {r.shard: (r.before, r.after) for r in skeleton.collect()}
    first_shard = min(shared, default=0)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, shard, before, after = Trie(), 0, 0, 0
        for batch in batches:
            for conv_id, path, sizes, shard in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "path", "sizes", "shard"))):
                before, after = shared[shard]
                trie.add(conv_id, path, sizes, before)  # nodes of the first path have their depths as numbers
        if trie.open:
            trie.close(after, before)
            yield from _shard_rows(trie, shard, before, shard == first_shard)

    nodes = materialize(shards.mapInArrow(finish, PART))
    parts = nodes.where("skeleton").repartition(1).sortWithinPartitions("shard", "no")
    whole = materialize(parts.mapInArrow(add_up, f"shard int, no int, begins boolean, {NODE}"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    parents = whole.select("shard", F.col("no").alias("parent"), F.col("conv_id").alias("of_parent"))
    below = nodes.where("not skeleton and below_skeleton").drop("parent_conv_id").join(parents, ["shard", "parent"]).withColumnRenamed("of_parent", "parent_conv_id")
    return nodes.where("not skeleton and not below_skeleton").select(columns).unionByName(below.select(columns)).unionByName(whole.where("begins").select(columns))
