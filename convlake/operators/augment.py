"""Synthetic augmentation: template lookup and fan-out, balanced allocation, seeded shuffle, the next dataset
version, and the general-instruction mix.

Every synthetic copy is a row produced by ``explode(sequence(1, copies))`` next to its template, never a driver-side
loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlake.functions.jsonlines import STRICT_JSON, readable_conversations, with_conversation
from convlake.operators.corpus import conversation_digest, digested_lines
from convlake.operators.ordering import number_within

TEMPLATE_KEY = ["family", "key"]


def unique_templates(templates: DataFrame) -> DataFrame:
    """Rows repeating a (family, key) are copies; keep one."""
    return templates.dropDuplicates(TEMPLATE_KEY)


def template_lookup(templates: DataFrame, requests: list[tuple[str, str, int]]) -> DataFrame:
    """One row per requested copy of a matching template; a miss gives one row with found false."""
    spark = templates.sparkSession
    req = spark.createDataFrame(
        [(i, f, k, int(c)) for i, (f, k, c) in enumerate(requests)], "req_no int, family string, key string, copies int"
    )
    cat = unique_templates(templates).select(*TEMPLATE_KEY, "turns")
    j = req.join(cat, TEMPLATE_KEY, "left").withColumn("found", F.col("turns").isNotNull())
    copies = F.when(F.col("found"), F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies"))).otherwise(F.array().cast("array<int>"))) \
        .otherwise(F.when(F.col("copies") > 0, F.array(F.lit(0))).otherwise(F.array().cast("array<int>")))
    return j.select("req_no", "family", "key", F.explode(copies).alias("copy_no"), "found", "turns").select(
        "req_no", "family", "key", F.col("copy_no").cast("int"), "found", "turns"
    )


def mix_templates(templates: DataFrame) -> DataFrame:
    return unique_templates(templates).filter("in_mix")


def augment_balanced(templates: DataFrame, num_synthetic: int) -> DataFrame:
    """floor(num_synthetic / c) copies of each of the c mixed templates; the remainder is dropped."""
    mix = mix_templates(templates).select(*TEMPLATE_KEY)
    c = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    each = F.floor(F.lit(num_synthetic) / c).cast("long")
    return mix.select(*TEMPLATE_KEY, each.alias("copies"), (each * c).cast("long").alias("total_added"))


def with_shuffle_key(df: DataFrame, identity: list, seed: int) -> DataFrame:
    """Add the columns _h and _id; sorting by them is a permutation that depends on row contents and seed alone."""
    return df.withColumns({"_h": F.xxhash64(F.lit(int(seed)), *identity), "_id": F.to_json(F.struct(*identity))})


def shuffle_positions(df: DataFrame, identity: list, seed: int, name: str = "position") -> DataFrame:
    """Seeded permutation 0..n-1: rows ordered by a 64-bit hash of (seed, identity), identity breaking ties.

    Depends only on row contents and seed, never on input order or partitioning; numbered with the
    skew-safe ``number_within``, so no single task holds the whole set.
    """
    out = number_within(with_shuffle_key(df, identity, seed), [], ["_h", "_id"], name=name)
    return out.withColumn(name, F.col(name) - 1).drop("_h", "_id")


def seeded_shuffle(corpus: DataFrame, dataset: str, version: int, seed: int) -> DataFrame:
    lines = corpus.filter((F.col("dataset") == dataset) & (F.col("version") == version)).select("line_id")
    return shuffle_positions(lines, [F.col("line_id")], seed).select("line_id", "position")


def base_version(corpus: DataFrame, dataset: str, k: int) -> int:
    """Greatest stored version below k of the dataset's train lines, or 0 when there is none."""
    row = corpus.filter((F.col("dataset") == dataset) & (F.col("split") == "train") & (F.col("version") < k)).agg(
        F.max("version").alias("v")
    ).first()
    return int(row["v"]) if row is not None and row["v"] is not None else 0


ROW_ORIGIN = ["source_line_id", *TEMPLATE_KEY, "copy_no"]  # tells the rows of a built version apart


def next_version_rows(corpus: DataFrame, templates: DataFrame, dataset: str, k: int, num_synthetic: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows of version k, in no order yet: readable base train lines plus balanced template copies.

    Returns (rows with turns, unreadable base lines, the version read as base).
    """
    v = base_version(corpus, dataset, k)
    src = corpus.filter((F.col("dataset") == dataset) & (F.col("split") == "train") & (F.col("version") == v))
    parsed = with_conversation(src.select("line_id", "path", "line_no", "raw"))
    bad = parsed.filter(~F.col("readable")).select("line_id", "path", "line_no")
    base = parsed.filter("readable").select(
        F.col("line_id").alias("source_line_id"), F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("int").alias("copy_no"), F.col("conv").alias("turns"),
    )
    alloc = augment_balanced(templates, num_synthetic)
    cat = mix_templates(templates).select(*TEMPLATE_KEY, "turns").join(alloc, TEMPLATE_KEY)
    synth = cat.select(
        F.lit(None).cast("long").alias("source_line_id"), *TEMPLATE_KEY,
        F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))).otherwise(
            F.array().cast("array<int>"))).alias("copy_no"),
        "turns",
    )
    return base.unionByName(synth), bad, v


def shuffled_origins(rows: DataFrame, seed: int) -> DataFrame:
    """Where each row of a built version comes from and its position; the conversations themselves are not moved."""
    return shuffle_positions(rows.select(*ROW_ORIGIN), [F.col(c) for c in ROW_ORIGIN], seed)


def general_pairs(corpus: DataFrame) -> DataFrame:
    """Readable base train lines that are a plain instruction pair: one human turn then one gpt turn, no tools,
    and neither side blank (a pair without an answer teaches nothing)."""
    lines = readable_conversations(corpus.filter((F.col("split") == "train") & (F.col("version") == 0)), "line_id", "dataset")
    instruction = F.coalesce(F.get(F.col("conv"), 0)["value"], F.lit(""))
    response = F.coalesce(F.get(F.col("conv"), 1)["value"], F.lit(""))
    pair = (F.size("conv") == 2) & (F.get(F.col("conv"), 0)["from"] == "human") & (F.get(F.col("conv"), 1)["from"] == "gpt")
    plain = ~response.contains("<tool_call>")
    filled = instruction.rlike(r"(?U)\S") & response.rlike(r"(?U)\S")
    return lines.filter(pair & plain & filled).select(
        "line_id", "dataset", instruction.alias("instruction"), response.alias("response")
    )


def general_mix(corpus: DataFrame, num_examples: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of at most num_examples general instruction pairs, in shuffled order, to append."""
    pairs = general_pairs(corpus).withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col("line_id")))
    picked = pairs.orderBy("_h", "line_id").limit(num_examples)
    return number_within(picked, [], ["_h", "line_id"], name="position").select(
        (F.col("position") - 1).alias("position"), F.col("line_id").alias("source_line_id"),
        F.col("dataset").alias("source_dataset"), "instruction", "response",
    )


def instruction_pairs(corpus: DataFrame, source: str) -> DataFrame:
    """The distinct plain pairs of a dataset's base train lines: one human turn, then one gpt turn, both with text.

    Equal pairs count once, as the one with the least line_id. Values that are not JSON strings make no pair.
    """
    base = (F.col("dataset") == source) & (F.col("split") == "train") & (F.col("version") == 0)
    lines = with_conversation(corpus.filter(base).select("line_id", "raw")).filter("readable")
    typed = "array<struct<conversations: array<struct<value: variant>>>>"
    values = F.get(F.from_json(F.concat(F.lit("["), "raw", F.lit("]")), typed, STRICT_JSON), 0)["conversations"]

    def is_text(i: int) -> Column:
        return F.schema_of_variant(F.get(values, i)["value"]) == "STRING"

    first, second = F.get(F.col("conv"), 0), F.get(F.col("conv"), 1)
    pair = (F.size("conv") == 2) & (first["from"] == "human") & (second["from"] == "gpt")
    return lines.filter(pair).filter(is_text(0) & is_text(1)).groupBy(
        first["value"].alias("instruction"), second["value"].alias("response")).agg(F.min("line_id").alias("line_id"))


def newest_train_versions(corpus: DataFrame, but: str) -> DataFrame:
    """The greatest version with train lines of every dataset but one."""
    return corpus.filter((F.col("split") == "train") & (F.col("dataset") != but)).groupBy("dataset").agg(F.max("version").alias("version"))


def pairs_to_append(corpus: DataFrame, source: str) -> DataFrame:
    """Each pair of ``source`` once for the newest train version of every other dataset: dataset, version, line_id and
    conversations."""
    targets = newest_train_versions(corpus, source).agg(F.collect_list(F.struct("dataset", "version"))).scalar()  # one per dataset
    turns = F.array(F.struct(F.lit("human").alias("from"), F.col("instruction").alias("value")),
                    F.struct(F.lit("gpt").alias("from"), F.col("response").alias("value")))
    return instruction_pairs(corpus, source).select("line_id", turns.alias("conversations"), F.explode(targets).alias("to")).select(
        "to.dataset", "to.version", "line_id", "conversations")


def extended_lines(corpus: DataFrame, appended: DataFrame, source: str) -> DataFrame:
    """The train lines of every extended version: those already there, and those appended."""
    there = corpus.filter(F.col("split") == "train").join(newest_train_versions(corpus, source), ["dataset", "version"], "left_semi")
    columns = ["dataset", "version", "line_id"]
    return there.select(*columns, F.lit(False).alias("appended")).union(appended.select(*columns, F.lit(True)))


def template_balance(corpus: DataFrame, templates: DataFrame) -> DataFrame:
    """Copies of every template among the readable train lines of each dataset version, and their share.

    Lines are reduced to one count per version and template before anything is put together, so the work after the scan
    depends on the catalog alone.
    """
    catalog = unique_templates(templates).select(*TEMPLATE_KEY, "in_mix", conversation_digest("turns").alias("digest"))
    lines = digested_lines(corpus.filter(F.col("split") == "train"), "dataset", "version")
    known = catalog.select(F.col("digest").alias("template")).distinct()
    counts = lines.join(known, F.col("digest") == F.col("template"), "left").groupBy("dataset", "version", "template").agg(F.count("*").alias("n"))
    versions = counts.groupBy("dataset", "version").agg(
        F.sum("n").alias("lines"), F.map_from_entries(F.collect_list(F.when(F.col("template").isNotNull(), F.struct("template", "n")))).alias("copies"))
    every = catalog.agg(F.collect_list(F.struct(*catalog.columns))).scalar()
    copies = F.coalesce(F.try_element_at("copies", F.col("t.digest")), F.lit(0))
    return versions.withColumn("t", F.explode(every)).select(
        "dataset", "version", "t.family", "t.key", "t.in_mix", copies.alias("copies"), (copies / F.col("lines")).alias("share"))


def augment_report(rows: DataFrame) -> DataFrame:
    """Original, synthetic and total row counts of a built version (total as the roll-up row)."""
    origin = F.when(F.col("source_line_id").isNotNull(), F.lit("original")).otherwise(F.lit("synthetic"))
    rolled = rows.select(origin.alias("origin")).rollup("origin").agg(F.count(F.lit(1)).alias("rows"))
    return rolled.select(F.coalesce(F.col("origin"), F.lit("total")).alias("origin"), "rows")


# Reference SQL (DuckDB dialect) for 200 synthetic rows; copies of a (family, key) count as one template.
AUGMENT_BALANCED_SQL = """
WITH m AS (SELECT DISTINCT family, key FROM template_catalog WHERE in_mix), c AS (SELECT count(*) AS c FROM m)
SELECT family, key, CAST(200 // c AS BIGINT) AS copies, CAST((200 // c) * c AS BIGINT) AS total_added FROM m, c
"""

# Reference SQL for the default requests: two copies of every catalog template in (family, key) order, then one
# zero-copy request for the first template and one request for an unknown template.
TEMPLATE_LOOKUP_SQL = """
WITH t AS (SELECT family, key, any_value(turns) AS turns FROM template_catalog GROUP BY family, key),
req AS (SELECT CAST(row_number() OVER (ORDER BY family, key) - 1 AS INTEGER) AS req_no, family, key, 2 AS copies FROM t
        UNION ALL
        SELECT CAST((SELECT count(*) FROM t) AS INTEGER), family, key, 0 FROM (SELECT family, key FROM t ORDER BY family, key LIMIT 1)
        UNION ALL
        SELECT CAST((SELECT count(*) FROM t) + 1 AS INTEGER), 'unknown_family', 'unknown_key', 1),
x AS (SELECT r.req_no, r.family, r.key, t.turns,
             unnest(CASE WHEN t.family IS NOT NULL THEN range(1, r.copies + 1)
                         WHEN r.copies > 0 THEN [CAST(0 AS BIGINT)] ELSE CAST([] AS BIGINT[]) END) AS copy_no
      FROM req r LEFT JOIN t ON t.family = r.family AND t.key = r.key)
SELECT req_no, family, key, CAST(copy_no AS INTEGER) AS copy_no, turns IS NOT NULL AS found, turns FROM x
"""
