"""Order-dependent helpers that stay distributed when one group holds a large share of the rows.

A plain ``row_number().over(partitionBy(g).orderBy(o))`` sends each group to a single task. Here rows are sorted
by range over all tasks, or cut into chunks of an integer key, and the row counts of the earlier parts of a group,
a small table, shift the positions inside each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_WIDTH_KEY = "convlake.chunk.width"
DEFAULT_CHUNK_WIDTH = 10_000


def chunk_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(CHUNK_WIDTH_KEY, str(DEFAULT_CHUNK_WIDTH)))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on keys with null-safe equality, keeping the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "rn") -> DataFrame:
    """Add ``name``: 1-based position of each row inside its group in the given order.

    The order must be unique within a group, so that the numbering is deterministic. Rows are range-partitioned and
    sorted by group and the whole order, so neither a large group nor many rows with the same first value end up in
    one task. The sorted rows are written once: their positions must not change while the parts are counted.
    """
    from convlake.session import materialize

    group = list(group)
    by = [*group, *order]
    rows = materialize(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_at", 33))  # the upper bits are the number of the partition
    parts = rows.groupBy(*group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.withColumn("_shift", F.coalesce(F.sum("_c").over(before), F.lit(0)) - F.col("_first") + 1).drop("_first", "_c")
    out = _join_on_keys(rows, shifts, [*group, "_part"], "inner")
    return out.withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def sum_before(df: DataFrame, group: Sequence[str], order: str, amount: Column, name: str,
               width: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount``, an integer, over the rows of the same group that come earlier by ``order``.

    ``order`` must be an integer column unique within a group (a line number, say). Rows are cut into chunks
    of ``width`` consecutive order values, so a chunk holds at most ``width`` rows and is summed in its own
    window partition. The amounts of earlier chunks are summed over a small table of per-chunk sums. Nothing
    has to be written out first: both sums read the same shuffle.
    """
    group = list(group)
    width = width or chunk_width(df)
    keyed = df.withColumn("_chunk", F.floor(F.col(order) / width).cast("long")).withColumn("_a", amount)
    sums = keyed.groupBy(*group, "_chunk").agg(F.sum("_a").alias("_c"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    inside = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.coalesce(F.sum("_a").over(inside), F.lit(0)))
    out = _join_on_keys(local, offsets, [*group, "_chunk"], "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_chunk", "_a", "_local", "_offset")


def count_before(df: DataFrame, group: Sequence[str], order: str, flag: Column, name: str,
                 width: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of the same group come earlier by ``order`` and satisfy ``flag``; see ``sum_before``."""
    return sum_before(df, group, order, F.when(flag, 1).otherwise(0), name, width)


def number_by_chunks(df: DataFrame, group: Sequence[str], order: str, name: str = "rn",
                     width: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in its group by ``order``, an integer column unique within
    the group (a line number, say); ``count_before`` of every row, plus one. Unlike ``number_within`` nothing
    has to be written out first.
    """
    return count_before(df, group, order, F.lit(True), name, width).withColumn(name, F.col(name) + 1)


def _edge_k(df: DataFrame, group: list[str], order: str, k: int, name: str, width: int | None,
            from_end: bool) -> DataFrame:
    width = width or chunk_width(df)
    keyed = df.withColumn("_chunk", F.floor(F.col(order) / width).cast("long"))
    counts = keyed.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_c"))
    toward = F.desc("_chunk") if from_end else F.asc("_chunk")
    ahead = Window.partitionBy(*group).orderBy(toward).rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("_ahead", F.coalesce(F.sum("_c").over(ahead), F.lit(0))).filter(
        F.col("_ahead") < k).select(*group, "_chunk")
    edge = _join_on_keys(keyed, needed, [*group, "_chunk"], "left_semi")
    position = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(order) if from_end else F.asc(order)))
    return edge.withColumn(name, position.cast("int")).filter(F.col(name) <= k).drop("_chunk")


def last_k(df: DataFrame, group: Sequence[str], order: str, k: int, name: str = "from_end",
           width: int | None = None) -> DataFrame:
    """The last ``k`` rows of each group by ``order``, with ``name`` = 1 for the last row, 2 for the one before...

    ``order`` must be an integer column that is unique within a group (a line number, say). Groups are cut
    into chunks of ``width`` consecutive order values, so a chunk holds at most ``width`` rows. A small table
    of rows per chunk, summed from the end of each group, names the chunks that can hold the last k rows (at
    most k of them per group); only those rows are numbered. No window partition therefore holds more than
    k x width rows, however large the group, and no intermediate result has to be written out.
    """
    return _edge_k(df, list(group), order, k, name, width, from_end=True)


def first_k(df: DataFrame, group: Sequence[str], order: str, k: int, name: str = "rank",
            width: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with ``name`` = 1, 2, ...; the mirror of ``last_k``."""
    return _edge_k(df, list(group), order, k, name, width, from_end=False)


def bounded_frame(
    df: DataFrame,
    group: Sequence[str],
    position: str,
    reach: int,
    aggregates: dict[str, tuple[Column, tuple[int, int]]],
) -> DataFrame:
    """Window aggregates over frames that reach back at most ``reach`` rows.

    ``position`` must number the rows of each group 1, 2, 3, ... (see ``number_within``). Rows are cut
    into blocks of ``reach`` positions and every row is also copied into the next block, so any frame
    ``(start, end)`` with ``-reach <= start <= end <= 0`` lies inside one block of at most 2 x reach rows.
    Each window partition is therefore bounded however large the group is.
    ``aggregates`` maps an output name to (window-free aggregate expression, (start, end)).
    """
    group = list(group)
    block = F.floor((F.col(position) - 1) / reach).cast("long")
    own = df.withColumn("_block", block).withColumn("_own", F.lit(True))
    prev = df.withColumn("_block", block + 1).withColumn("_own", F.lit(False))
    out = own.unionByName(prev)
    base = Window.partitionBy(*group, "_block").orderBy(position)
    for out_name, (agg, frame) in aggregates.items():
        out = out.withColumn(out_name, agg.over(base.rowsBetween(*frame)))
    return out.filter("_own").drop("_block", "_own")


def nearest_rank(df: DataFrame, group: Sequence[str], value: str, percents: Sequence[int], prefix: str = "p",
                 accuracy: int = 10_000) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest value with at least p% of the group at or below it.

    A sketch proposes a narrow range of values around each percentile. Exact counts tell whether its rank,
    ceil(p * n / 100), lies below, in or above that range, and only the rows of that part are counted by value. So the
    sketch decides how many values have to be sorted, never the result. Returns group columns plus ``{prefix}{p}``
    per percent.
    """
    group, percents = list(group), [int(p) for p in percents]
    rows = df.select(*group, value)
    shares = [min(max(p / 100 + side / accuracy, 0.0), 1.0) for p in percents for side in (-2, 2)]
    sketch = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, shares, accuracy).alias("_q"))
    ranges = sketch.select(*group, F.inline(F.array(*[
        F.struct(F.lit(p).alias("_p"), F.floor((F.col("_n") * p + 99) / 100).cast("long").alias("_k"),
                 F.col("_q")[2 * i].alias("_lo"), F.col("_q")[2 * i + 1].alias("_hi"))
        for i, p in enumerate(percents)])))
    placed = _join_on_keys(rows, ranges, group, "inner").withColumn(
        "_part", F.when(F.col(value) < F.col("_lo"), 0).when(F.col(value) <= F.col("_hi"), 1).otherwise(2))
    counts = placed.groupBy(*group, "_p", "_part").agg(F.first("_k").alias("_k"), F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group, "_p").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("_k") - F.coalesce(F.sum("_c").over(before), F.lit(0))
    wanted = counts.withColumn("_rest", rest).filter((F.col("_rest") > 0) & (F.col("_rest") <= F.col("_c"))).drop("_k", "_c")
    hist = _join_on_keys(placed, wanted, [*group, "_p", "_part"], "inner").groupBy(*group, "_p", "_rest", value).agg(
        F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = hist.withColumn("_cum", F.sum("_c").over(upto)).filter(F.col("_cum") >= F.col("_rest"))
    return hits.groupBy(*group).agg(*[F.min(F.when(F.col("_p") == p, F.col(value))).alias(f"{prefix}{p}") for p in percents])


def nearest_rank_from_counts(
    hist: DataFrame,
    group: Sequence[str],
    value: str,
    count: str,
    percents: Sequence[int],
    prefix: str = "p",
) -> DataFrame:
    """Nearest-rank percentiles per group from a histogram: one row per (group, value) with its row count.

    Meant for values with few distinct values per group (token counts, say): the histogram is built with
    map-side partial aggregation, and each window partition holds one group's distinct values rather than
    its rows. The percentile is the least value whose running count reaches ceil(p * n / 100).
    """
    group = list(group)
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cum = hist.withColumn("_cum", F.sum(count).over(upto)).withColumn("_n", F.sum(count).over(whole))
    picks = [
        F.min(F.when(F.col("_cum") >= F.floor((F.col("_n") * int(p) + 99) / 100), F.col(value))).alias(f"{prefix}{int(p)}")
        for p in percents
    ]
    return cum.groupBy(*group).agg(*picks)
