"""Token accounting: truncation, length distribution, batch padding, labels, epochs and a unigram scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convlake.functions.jsonlines import readable_conversations
from convlake.functions.text import conversation_text, conversation_tokens, tokens
from convlake.operators.ordering import first_k, nearest_rank_from_counts, number_by_chunks, sum_before

IGNORE_INDEX = -100  # label value a causal-LM loss skips


def token_counts(corpus: DataFrame, *keep: str) -> DataFrame:
    """Readable lines with ``n_tokens`` over all turn values."""
    return readable_conversations(corpus, *keep).withColumn("n_tokens", conversation_tokens(F.col("conv")).cast("int"))


def tokenize_truncate(corpus: DataFrame, max_tokens: int = 2048) -> DataFrame:
    return token_counts(corpus, "line_id").select(
        "line_id",
        "n_tokens",
        F.least(F.col("n_tokens"), F.lit(max_tokens)).cast("int").alias("n_kept"),
        (F.col("n_tokens") > max_tokens).alias("truncated"),
    )


def truncation_stats(corpus: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Per (dataset, version, split): truncation count and rate, min/max/mean and nearest-rank p50/p90.

    Everything is derived from one histogram of token counts per split (rows per distinct count), so the
    samples themselves are aggregated once, map-side, and never sorted or numbered.
    """
    keys = ["dataset", "version", "split"]
    hist = token_counts(corpus, *keys).groupBy(*keys, "n_tokens").agg(F.count(F.lit(1)).alias("_c"))
    over = F.col("n_tokens") > max_tokens
    samples = F.sum("_c")
    stats = hist.groupBy(*keys).agg(
        samples.alias("samples"),
        F.coalesce(F.sum(F.when(over, F.col("_c"))), F.lit(0)).alias("truncated"),
        F.min("n_tokens").cast("int").alias("min_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        (F.sum(F.col("n_tokens") * F.col("_c")) / samples).alias("mean_tokens"),
    )
    pct = nearest_rank_from_counts(hist, keys, "n_tokens", "_c", [50, 90])
    return stats.join(pct, keys, "left").select(
        *keys, "samples", "truncated", (F.col("truncated") / F.col("samples")).alias("truncated_rate"),
        "min_tokens", "max_tokens", "mean_tokens",
        F.col("p50").cast("int").alias("p50_tokens"), F.col("p90").cast("int").alias("p90_tokens"),
    )


def approx_token_quantiles(corpus: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy) with exact sample counts."""
    counted = token_counts(corpus, "dataset", "version", "split")
    agg = counted.groupBy("dataset", "version", "split").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("n_tokens", list(qs), accuracy).alias("_vals"),
    )
    return agg.select(
        "dataset", "version", "split",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_vals").alias("v"))).alias("z"),
        "samples",
    ).select("dataset", "version", "split", F.col("z.q").alias("q"), F.col("z.v").cast("int").alias("value"), "samples")


def _batches(corpus: DataFrame, dataset: str, version: int, batch_size: int, max_tokens: int) -> DataFrame:
    lines = token_counts(
        corpus.filter((F.col("dataset") == dataset) & (F.col("version") == version)), "line_id", "split"
    ).withColumn("n", F.least(F.col("n_tokens"), F.lit(max_tokens)))
    numbered = number_by_chunks(lines, ["split"], "line_id", name="_pos")
    return numbered.withColumn("batch_no", F.floor((F.col("_pos") - 1) / batch_size).cast("long"))


def batch_padding(
    corpus: DataFrame, dataset: str, version: int = 0, batch_size: int = 2, max_tokens: int = 2048, multiple: int = 8
) -> DataFrame:
    """Per (split, batch): samples, longest sample, padded length (next multiple) and pad tokens."""
    b = _batches(corpus, dataset, version, batch_size, max_tokens)
    agg = b.groupBy("split", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("samples"), F.max("n").cast("int").alias("max_len"),
        F.sum("n").alias("_sum"),
    )
    padded = (F.ceil(F.col("max_len") / multiple) * multiple).cast("int")
    return agg.select(
        "split", "batch_no", "samples", "max_len", padded.alias("padded_len"),
        (F.col("samples") * padded - F.col("_sum")).cast("long").alias("pad_tokens"),
    )


def label_mask(corpus: DataFrame, batch_size: int = 2, max_tokens: int = 2048, multiple: int = 8,
               vocab_size: int = 1 << 20, pad_id: int = 0) -> DataFrame:
    """Causal-LM training samples of every readable line: token ids, labels and attention mask, padded by batch.

    A line with more than ``max_tokens`` tokens gives several samples (``chunk_no`` 0, 1, ...), so that no token is lost.
    Samples are batched by line and chunk within their dataset version and split. Token ids are hashes of the token text
    (ids 1..vocab_size), so no vocabulary has to be built. Labels copy the ids and put IGNORE_INDEX on padding.
    """
    keys = ["dataset", "version", "split"]
    chunks = F.greatest(F.ceil(F.col("n_tokens") / max_tokens), F.lit(1)).cast("int")
    lines = sum_before(token_counts(corpus, "line_id", *keys).withColumn("_chunks", chunks), keys, "line_id", F.col("_chunks"), "_before")
    ids = F.transform(tokens(conversation_text(F.col("conv"))), lambda w: (F.pmod(F.xxhash64(w), F.lit(vocab_size)) + 1).cast("int"))
    # as the single element of an array, the ids are made once and not once for each chunk
    cut = F.transform(F.array(ids), lambda all_ids: F.transform(
        F.sequence(F.lit(0), F.col("_chunks") - 1), lambda i: F.slice(all_ids, i * max_tokens + 1, F.lit(max_tokens))))
    samples = lines.select("line_id", *keys, "_before", F.posexplode(cut[0]).alias("chunk_no", "_ids")).withColumn(
        "batch_no", F.floor((F.col("_before") + F.col("chunk_no")) / batch_size).cast("long"))
    # a batch holds at most batch_size rows, so this window partition is tiny and needs no join back
    in_batch = Window.partitionBy(*keys, "batch_no")
    padded = samples.withColumn("padded_len", (F.ceil(F.max(F.size("_ids")).over(in_batch) / multiple) * multiple).cast("int"))
    fill = F.col("padded_len") - F.size("_ids")
    return padded.select(
        "line_id", "chunk_no", *keys, "batch_no", F.size("_ids").alias("n_tokens"), "padded_len",
        F.concat("_ids", F.array_repeat(F.lit(pad_id), fill)).alias("input_ids"),
        F.concat("_ids", F.array_repeat(F.lit(IGNORE_INDEX), fill)).alias("labels"),
        F.concat(F.array_repeat(F.lit(1), F.size("_ids")), F.array_repeat(F.lit(0), fill)).alias("attention_mask"),
    )


def epoch_accounting(
    corpus: DataFrame, batch_per_device: int = 2, accumulation: int = 4, max_steps: int = 500, warmup_ratio: float = 0.03
) -> DataFrame:
    """Optimiser steps per epoch of each train set and the warm-up steps of the configuration."""
    eff = batch_per_device * accumulation
    rows = corpus.filter(F.col("split") == "train").groupBy("dataset", "version").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(
        "dataset", "version", "rows",
        F.lit(eff).cast("int").alias("effective_batch"),
        F.ceil(F.col("rows") / eff).cast("long").alias("steps_per_epoch"),
        (F.lit(float(max_steps * eff)) / F.col("rows")).alias("epochs"),
        F.ceil(F.lit(max_steps) * F.lit(warmup_ratio)).cast("int").alias("warmup_steps"),
    )


def ngram_perplexity(corpus: DataFrame, n: int = 100) -> DataFrame:
    """Add-one unigram model from each dataset's base train split, scored on its first n valid lines.

    Token counts are aggregated map-side before the shuffle; the scoring join is on (dataset, token),
    with AQE free to broadcast the count table when it turns out small and to split a hot word's partition.
    """
    base = readable_conversations(corpus.filter(F.col("version") == 0), "dataset", "split", "line_id")
    toks = base.select("dataset", "split", "line_id", F.explode(tokens(conversation_text(F.col("conv")))).alias("w"))
    counts = toks.filter(F.col("split") == "train").groupBy("dataset", "w").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("dataset").agg(F.sum("c").alias("T"), F.count(F.lit(1)).alias("V"))
    valid = base.filter(F.col("split") == "valid").withColumn(
        "_nt", F.size(tokens(conversation_text(F.col("conv"))))
    ).filter(F.col("_nt") > 0).select("dataset", "line_id")
    first = first_k(valid, ["dataset"], "line_id", n, name="_rank")
    # held-out tokens are counted per (line, token) first, so a frequent word reaches the join once per line
    held = (
        toks.filter(F.col("split") == "valid")
        .join(first.select("dataset", "line_id"), ["dataset", "line_id"], "left_semi")
        .groupBy("dataset", "line_id", "w").agg(F.count(F.lit(1)).alias("k"))
    )
    scored = (
        held.join(counts, ["dataset", "w"], "left")
        .join(totals, "dataset", "inner")
        .withColumn("nll", -F.log((F.coalesce(F.col("c"), F.lit(0)) + 1) / (F.col("T") + F.col("V") + 1)))
    )
    per_line = scored.groupBy("dataset", "line_id").agg((F.sum(F.col("nll") * F.col("k")) / F.sum("k")).alias("line_loss"))
    return per_line.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("line_loss").alias("loss")
    ).withColumn("perplexity", F.exp("loss"))


DISCOUNT = 0.75  # taken from each count for words that were not seen in a place


def bigram_model(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Counts of an interpolated Kneser-Ney model from pairs of neighbouring words (dataset, v, w): of each pair, of what follows
    v, of how many words come before w, and of all."""
    seen = pairs.groupBy("dataset", "v", "w").agg(F.count(F.lit(1)).alias("c"))
    after = seen.groupBy("dataset", "v").agg(F.sum("c").alias("c_v"), F.count(F.lit(1)).alias("n_v"))
    before = seen.groupBy("dataset", "w").agg(F.count(F.lit(1)).alias("m_w"))
    return seen, after, before, before.groupBy("dataset").agg(F.sum("m_w").alias("pairs"), F.count(F.lit(1)).alias("words"))


def bigram_probability(pairs: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Distinct pairs with p, the probability of w after v. All words together and one unknown word share a total of 1."""
    seen, after, before, total = model
    found = pairs.join(total, "dataset").join(seen, ["dataset", "v", "w"], "left").join(after, ["dataset", "v"], "left").join(before, ["dataset", "w"], "left")

    def left_of(count: str):
        return F.greatest(F.coalesce(F.col(count), F.lit(0)) - DISCOUNT, F.lit(0.0))

    anywhere = (left_of("m_w") + DISCOUNT * F.col("words") / (F.col("words") + 1)) / F.col("pairs")
    p = F.when(F.col("c_v").isNull(), anywhere).otherwise((left_of("c") + DISCOUNT * F.col("n_v") * anywhere) / F.col("c_v"))
    return found.select("dataset", "v", "w", p.alias("p"))


def bigram_perplexity(corpus: DataFrame) -> DataFrame:
    """Loss and perplexity of all held-out conversations under a word-order model of their dataset's train lines.

    Each distinct pair of held-out words is looked up once, however many lines have it.
    """
    base = readable_conversations(corpus.filter(F.col("version") == 0), "dataset", "split", "line_id")
    words = base.select("dataset", "split", "line_id", tokens(conversation_text(F.col("conv"))).alias("t"))
    # an empty word, which no text has, stands before the first one
    pair = F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0)))).alias("v"), F.col("t").alias("w")))
    pairs = words.where(F.size("t") > 0).select("dataset", "split", "line_id", pair.alias("p")).select("dataset", "split", "line_id", "p.v", "p.w")
    held = pairs.where("split <> 'train'").groupBy("dataset", "split", "line_id", "v", "w").agg(F.count(F.lit(1)).alias("k"))
    known = bigram_probability(held.select("dataset", "v", "w").distinct(), bigram_model(pairs.where("split = 'train'")))
    lines = held.join(known, ["dataset", "v", "w"]).groupBy("dataset", "split", "line_id").agg((F.sum(-F.log("p") * F.col("k")) / F.sum("k")).alias("loss"))
    return lines.groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("samples"), F.avg("loss").alias("loss")).withColumn("perplexity", F.exp("loss"))


# Reference SQL (DuckDB dialect) over corpus_lines.
EPOCH_ACCOUNTING_SQL = """
SELECT dataset, version, count(*) AS rows, 8 AS effective_batch, ceil(count(*) / 8)::BIGINT AS steps_per_epoch,
       500.0 * 8 / count(*) AS epochs, 15 AS warmup_steps
FROM corpus_lines WHERE split = 'train' GROUP BY ALL
"""

# Reference SQL for N = 100, every dataset; tokens use Java's white-space class as the library does.
NGRAM_PERPLEXITY_SQL = r"""
WITH rd AS (SELECT line_id, dataset, split, json_extract(raw, '$.conversations') AS conv FROM corpus_lines
            WHERE version = 0
              AND coalesce(CASE WHEN json_valid(raw) THEN json_type(TRY_CAST(raw AS JSON)) = 'OBJECT' END, false)),
tn AS (SELECT line_id, i, json_extract_string(conv, '$[' || i || '].value') AS v
       FROM (SELECT *, unnest(range(CAST(json_array_length(conv) AS BIGINT))) AS i FROM rd WHERE json_type(conv) = 'ARRAY')),
txt AS (SELECT rd.line_id, rd.dataset, rd.split, coalesce(string_agg(coalesce(tn.v, ''), chr(10) ORDER BY tn.i), '') AS text
        FROM rd LEFT JOIN tn USING (line_id) GROUP BY rd.line_id, rd.dataset, rd.split),
tok AS (SELECT line_id, dataset, split, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS w FROM txt),
cnt AS (SELECT dataset, w, count(*) AS cw FROM tok WHERE split = 'train' GROUP BY dataset, w),
tot AS (SELECT dataset, sum(cw) AS t, count(*) AS v FROM cnt GROUP BY dataset),
vl AS (SELECT DISTINCT line_id, dataset FROM tok WHERE split = 'valid'),
firstn AS (SELECT * FROM vl QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY line_id) <= 100),
sc AS (SELECT tok.dataset, tok.line_id, avg(-ln((coalesce(cnt.cw, 0) + 1) / (tot.t + tot.v + 1))) AS ll
       FROM tok JOIN firstn USING (dataset, line_id) LEFT JOIN cnt USING (dataset, w) JOIN tot USING (dataset)
       WHERE tok.split = 'valid' GROUP BY tok.dataset, tok.line_id)
SELECT dataset, count(*) AS samples, avg(ll) AS loss, exp(avg(ll)) AS perplexity FROM sc GROUP BY dataset
"""

# Reference SQL for the alphabetically first dataset, version 0, batches of 2, max_tokens 2048, multiple 8.
BATCH_PADDING_SQL = r"""
WITH rd AS (SELECT line_id, split, json_extract(raw, '$.conversations') AS conv FROM corpus_lines
            WHERE version = 0 AND dataset = (SELECT min(dataset) FROM corpus_lines)
              AND coalesce(CASE WHEN json_valid(raw) THEN json_type(TRY_CAST(raw AS JSON)) = 'OBJECT' END, false)),
tn AS (SELECT line_id, json_extract_string(conv, '$[' || i || '].value') AS v
       FROM (SELECT *, unnest(range(CAST(json_array_length(conv) AS BIGINT))) AS i FROM rd WHERE json_type(conv) = 'ARRAY')),
n AS (SELECT rd.line_id, rd.split,
             least(coalesce(sum(len(regexp_extract_all(coalesce(tn.v, ''), '[^ \t\n\x0B\f\r]+'))), 0), 2048) AS n
      FROM rd LEFT JOIN tn USING (line_id) GROUP BY rd.line_id, rd.split),
b AS (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY line_id) - 1) // 2 AS batch_no FROM n),
g AS (SELECT split, batch_no, count(*) AS samples, max(n) AS max_len, sum(n) AS total FROM b GROUP BY split, batch_no)
SELECT split, CAST(batch_no AS BIGINT) AS batch_no, CAST(samples AS INTEGER) AS samples, CAST(max_len AS INTEGER) AS max_len,
       CAST(ceil(max_len / 8) * 8 AS INTEGER) AS padded_len, CAST(samples * ceil(max_len / 8) * 8 - total AS BIGINT) AS pad_tokens
FROM g
"""
