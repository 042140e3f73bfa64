"""Run and iteration analytics over per-iteration summary files (``iteration_files``: path, study_id,
modified, body).

Summary bodies come in several shapes (``metrics`` or ``train_metrics``/``val_metrics``/``overfitting``,
optional ``model_path``); one nullable superset schema reads them all. Studies hold a bounded number of
iterations, so per-study windows and folds stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlake.functions.jsonlines import is_single_value

INF = float("inf")
METRICS = "struct<loss: double, avg_loss: double, perplexity: double, num_steps: bigint>"
SUMMARY_SCHEMA = (
    "struct<iteration: variant, timestamp: string, "
    "config: struct<learning_rate: double, max_steps: int, batch_size_per_device: int, lora_r: int, "
    "lora_alpha: int, dataset_path: string>, "
    f"metrics: {METRICS}, train_metrics: {METRICS}, "
    "val_metrics: struct<val_loss: double, val_perplexity: double, num_samples: int>, "
    "overfitting: struct<overfitting: boolean, message: string>, model_path: string, run_name: string>"
)
# Summary files write non-finite metrics as bare Infinity / NaN; they are read as such.
SUMMARY_JSON = {"allowNonNumericNumbers": "true"}
NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def parse_summaries(files: DataFrame) -> DataFrame:
    """Every file with ``readable`` (one JSON object with a numeric iteration) and the parsed body ``s``."""
    wrapped = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{SUMMARY_SCHEMA}>", SUMMARY_JSON)
    parsed = files.withColumn("_arr", wrapped).withColumn("_s0", F.get(F.col("_arr"), 0))
    s = F.col("_s0")
    it_type = F.schema_of_variant(s["iteration"])
    numeric = it_type.isin(*NUMERIC_TYPES) | it_type.startswith("DECIMAL")
    single = is_single_value(F.col("body"), SUMMARY_JSON)
    readable = F.coalesce((F.size("_arr") == 1) & s.isNotNull() & numeric & single, F.lit(False))
    return (
        parsed.withColumn("readable", readable)
        .withColumn("s", F.when(F.col("readable"), s))
        .withColumn("iteration", F.when(F.col("readable"), F.variant_get(s["iteration"], "$", "double").cast("int")))
        .drop("_arr", "_s0")
    )


def unreadable_summaries(files: DataFrame) -> DataFrame:
    return parse_summaries(files).filter(~F.col("readable")).select("path", "study_id", "modified")


def readable_summaries(files: DataFrame) -> DataFrame:
    return parse_summaries(files).filter("readable")


def _flat(p: DataFrame) -> DataFrame:
    s = F.col("s")

    def train(name: str) -> Column:
        return F.coalesce(s["train_metrics"][name], s["metrics"][name])

    return p.select(
        "study_id",
        "iteration",
        "path",
        "modified",
        F.try_to_timestamp(s["timestamp"]).alias("ts"),
        s["config"]["learning_rate"].alias("learning_rate"),
        s["config"]["max_steps"].alias("max_steps"),
        s["config"]["batch_size_per_device"].alias("batch_size_per_device"),
        s["config"]["lora_r"].alias("lora_r"),
        s["config"]["lora_alpha"].alias("lora_alpha"),
        s["config"]["dataset_path"].alias("dataset_path"),
        train("loss").alias("train_loss"),
        train("avg_loss").alias("train_avg_loss"),
        train("perplexity").alias("train_perplexity"),
        train("num_steps").alias("num_steps"),
        s["val_metrics"]["val_loss"].alias("val_loss"),
        s["val_metrics"]["val_perplexity"].alias("val_perplexity"),
        s["val_metrics"]["num_samples"].alias("val_samples"),
        s["overfitting"]["overfitting"].alias("overfitting"),
        s["model_path"].alias("model_path"),
        F.coalesce(s["metrics"]["perplexity"], s["train_metrics"]["perplexity"]).alias("perplexity"),
    )


HISTORY_COLUMNS = [
    "study_id", "iteration", "ts", "learning_rate", "max_steps", "batch_size_per_device", "lora_r", "lora_alpha",
    "dataset_path", "train_loss", "train_avg_loss", "train_perplexity", "num_steps", "val_loss", "val_perplexity",
    "val_samples", "overfitting", "model_path",
]


def latest_per_iteration(rows: DataFrame) -> DataFrame:
    """One row per (study_id, iteration): greatest modified, then greatest path."""
    cols = [c for c in rows.columns if c not in ("study_id", "iteration")]
    pick = F.max_by(F.struct(*cols), F.struct("modified", "path"))
    return rows.groupBy("study_id", "iteration").agg(pick.alias("_w")).select("study_id", "iteration", "_w.*")


def summary_losses(files: DataFrame) -> DataFrame:
    """Each readable summary with its validation loss; also for streams."""
    return _flat(readable_summaries(files)).select("study_id", "iteration", "modified", "path", "val_loss")


def history(files: DataFrame) -> DataFrame:
    """Typed history: one row per (study_id, iteration), plus path, modified and perplexity."""
    return latest_per_iteration(_flat(readable_summaries(files)))


def iteration_history(files: DataFrame) -> DataFrame:
    return history(files).select(*HISTORY_COLUMNS)


def _loss_or_inf(c: str = "train_loss") -> Column:
    return F.coalesce(F.col(c), F.lit(INF))


def study_report(files: DataFrame) -> DataFrame:
    """Per study: iterations, last, best (validation loss if any, else train loss; lower iteration on ties)."""
    h = history(files)
    has_val = F.col("val_loss").isNotNull()
    per = h.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_iterations"),
        F.max("iteration").alias("last_iteration"),
        F.min_by(F.struct("iteration", F.col("val_loss").alias("v")), F.when(has_val, F.struct("val_loss", "iteration"))).alias("_bv"),
        F.min_by(F.struct("iteration", _loss_or_inf().alias("v")), F.struct(_loss_or_inf(), F.col("iteration"))).alias("_bt"),
        F.count(F.when(has_val, 1)).alias("_nv"),
    )
    best = F.when(F.col("_nv") > 0, F.col("_bv")).otherwise(F.col("_bt"))
    return per.select(
        "study_id", "n_iterations", "last_iteration",
        best["iteration"].alias("best_iteration"), best["v"].alias("best_loss"),
        (F.col("last_iteration") + 1).alias("resume_iteration"),
    )


def resume_point(files: DataFrame) -> DataFrame:
    h = history(files)
    last = F.max_by(F.struct("iteration", "learning_rate", "max_steps", "lora_r", "lora_alpha", "dataset_path"),
                    F.col("iteration"))
    return h.groupBy("study_id").agg(last.alias("l")).select(
        "study_id", F.col("l.iteration").alias("last_iteration"), (F.col("l.iteration") + 1).alias("next_iteration"),
        "l.learning_rate", "l.max_steps", "l.lora_r", "l.lora_alpha", "l.dataset_path",
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def with_overfit(h: DataFrame, threshold: float = 1.5) -> DataFrame:
    tl, vl = F.col("train_loss"), F.col("val_loss")
    ratio = F.when(_finite(tl) & _finite(vl) & (tl > 0), vl / tl)
    return h.withColumn("ratio", ratio).withColumn("flagged", F.coalesce(F.col("ratio") > threshold, F.lit(False)))


def overfit_check(files: DataFrame, threshold: float = 1.5) -> DataFrame:
    h = with_overfit(history(files), threshold)
    status = F.when(F.col("ratio").isNull(), F.lit("no_data")).when(F.col("flagged"), F.lit("overfit")).otherwise(F.lit("ok"))
    return h.select("study_id", "iteration", "train_loss", "val_loss", "ratio", F.col("flagged").alias("overfitting"),
                    status.alias("status"))


def _recent_flags(h: DataFrame, flag: Column) -> Column:
    w = Window.partitionBy("study_id").orderBy("iteration").rangeBetween(-2, 0)
    return F.sum(F.when(flag, 1).otherwise(0)).over(w).cast("int")


def overfit_pattern(files: DataFrame, threshold: float = 1.5) -> DataFrame:
    h = with_overfit(history(files), threshold)
    h = h.withColumn("recent_flags", _recent_flags(h, F.col("flagged")))
    return h.select("study_id", "iteration", "recent_flags",
                    ((F.col("recent_flags") >= 2) & (F.col("iteration") > 1)).alias("pattern"))


def early_stop(files: DataFrame, patience: int = 2) -> DataFrame:
    """First validation point j >= patience whose last ``patience`` values do not improve on the best before."""
    h = history(files)
    studies = h.select("study_id").distinct()
    v = h.filter(F.col("val_loss").isNotNull())
    w = Window.partitionBy("study_id").orderBy("iteration")
    v = v.withColumn("j", F.row_number().over(w) - 1)
    v = v.withColumn("recent", F.min("val_loss").over(w.rowsBetween(-(patience - 1), 0)))
    v = v.withColumn("best_before", F.min("val_loss").over(w.rowsBetween(Window.unboundedPreceding, -patience)))
    stop = (F.col("j") >= patience) & (F.col("recent") >= F.col("best_before"))
    agg = v.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("val_points"), F.min(F.when(stop, F.col("iteration"))).alias("stop_iteration")
    )
    return studies.join(agg, "study_id", "left").select(
        "study_id", F.coalesce("val_points", F.lit(0)).cast("long").alias("val_points"), "stop_iteration"
    )


def best_by_perplexity(files: DataFrame) -> DataFrame:
    """Least perplexity over all readable files (no per-iteration merge); first path in text order wins ties."""
    p = _flat(readable_summaries(files)).filter(F.col("perplexity").isNotNull())
    best = F.min_by(F.struct("path", "iteration", "perplexity"), F.struct("perplexity", "path"))
    return p.groupBy("study_id").agg(best.alias("b")).select("study_id", "b.path", "b.iteration", "b.perplexity")


def improvement(files: DataFrame) -> DataFrame:
    h = history(files).withColumn("ppl", F.coalesce("train_perplexity", "perplexity"))
    w = Window.partitionBy("study_id").orderBy("iteration")
    first = Window.partitionBy("study_id").orderBy("iteration").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    h = (h.withColumn("_pl", F.lag("train_loss").over(w)).withColumn("_pp", F.lag("ppl").over(w))
         .withColumn("_fl", F.first("train_loss").over(first)).withColumn("_fp", F.first("ppl").over(first)))

    def pct(new: str, old: str) -> Column:
        n, o = F.col(new), F.col(old)
        ok = _finite(n) & _finite(o) & (n != 0) & (o != 0)
        return F.when(ok, F.round(100.0 * (n - o) / o, 1))

    return h.select("study_id", "iteration", pct("train_loss", "_pl").alias("loss_vs_prev"),
                    pct("ppl", "_pp").alias("ppl_vs_prev"), pct("train_loss", "_fl").alias("loss_vs_first"),
                    pct("ppl", "_fp").alias("ppl_vs_first"))


def config_compare(files: DataFrame) -> DataFrame:
    h = history(files)
    fin = F.when(_finite(F.col("train_loss")), F.col("train_loss"))
    return h.groupBy("lora_r", "lora_alpha", "learning_rate").agg(
        F.count(F.lit(1)).alias("iterations"), F.count(fin).alias("finite"), F.min(fin).alias("min_loss"),
        F.avg(fin).alias("mean_loss"), F.countDistinct("study_id").alias("studies"),
    )


def until_failure(files: DataFrame) -> DataFrame:
    h = history(files)
    failed = F.col("train_loss").isNull() | (F.col("train_loss") == F.lit(INF))
    first_fail = h.groupBy("study_id").agg(F.min(F.when(failed, F.col("iteration"))).alias("_ff"))
    return h.join(first_fail, "study_id").filter(F.col("_ff").isNull() | (F.col("iteration") < F.col("_ff"))).select(
        "study_id", "iteration", "train_loss"
    )


def val_schedule(files: DataFrame, interval: int = 3) -> DataFrame:
    h = history(files)
    sched = (F.col("iteration") % interval) == 0
    val = F.col("val_loss").isNotNull()
    return h.select("study_id", "iteration", sched.alias("scheduled"), val.alias("validated"), (sched != val).alias("off_schedule"))


def augment_quantity(files: DataFrame) -> DataFrame:
    """Synthetic rows the loop requests after each iteration (first matching rule)."""
    h = history(files).withColumn("loss", _loss_or_inf())
    flagged = F.coalesce(F.col("overfitting"), F.lit(False))
    h = h.withColumn("recent", _recent_flags(h, flagged))
    pattern = (F.col("recent") >= 2) & (F.col("iteration") > 1)
    q = (F.when(F.col("iteration") == 1, 200).when(F.col("loss") > 5, 300).when(pattern, 250)
         .when(F.col("iteration") % 3 == 0, 500).otherwise(150))
    return h.select("study_id", "iteration", "loss", pattern.alias("overfit_pattern"), q.cast("int").alias("quantity"))


def augment_chain(files: DataFrame, mix_templates: int, base_rows: int = 3797) -> DataFrame:
    """Corpus size per iteration when each adds floor(quantity / templates) copies of every mixed template."""
    q = augment_quantity(files)
    added = (F.floor(F.col("quantity") / mix_templates) * mix_templates).cast("long")
    w = Window.partitionBy("study_id").orderBy("iteration")
    q = q.withColumn("added", added).withColumn(
        "rows_after", (F.lit(base_rows) + F.sum("added").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("long")
    )
    q = q.withColumn("rows_before", (F.col("rows_after") - F.col("added")).cast("long"))
    return q.select("study_id", "iteration", "rows_before", "added", "rows_after",
                    (100.0 * F.col("added") / F.col("rows_before")).alias("growth_pct"))


# ---- tuning policies, replayed per study as a fold over its ordered history ----------------------------

def _replay(h: DataFrame, metric: Column, step) -> DataFrame:
    """Fold ``step(state, row) -> state`` over each study's iterations; emit the state after each row.

    The study's history (bounded by the loop's iteration count) is gathered into one sorted array.
    """
    rows = h.select("study_id", F.struct("iteration", metric.alias("m"), "learning_rate", "lora_r", "max_steps").alias("r"))
    per = rows.groupBy("study_id").agg(F.array_sort(F.collect_list("r")).alias("rs"))
    first = F.get(F.col("rs"), 0)
    init = F.struct(
        first["learning_rate"].alias("lr"), first["lora_r"].alias("r"), first["max_steps"].alias("steps"),
        F.array().cast("array<struct<iteration:int,lr:double,r:int,steps:int>>").alias("out"),
    )

    def merge(acc, row):
        nxt = step(acc, row)
        rec = F.struct(row["iteration"].alias("iteration"), nxt["lr"].alias("lr"), nxt["r"].alias("r"), nxt["steps"].alias("steps"))
        return F.struct(nxt["lr"].alias("lr"), nxt["r"].alias("r"), nxt["steps"].alias("steps"),
                        F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = per.select("study_id", F.aggregate("rs", init, merge)["out"].alias("out"))
    return folded.select("study_id", F.explode("out").alias("o")).select(
        "study_id", F.col("o.iteration").alias("iteration"), F.col("o.lr").alias("next_learning_rate"),
        F.col("o.r").alias("next_lora_r"), F.col("o.steps").alias("next_max_steps"),
    )


def _steps_rule(acc, row):
    return F.when(row["iteration"] % 3 == 0, F.least(acc["steps"] + 250, F.lit(1500))).otherwise(acc["steps"])


def tune_loss(files: DataFrame) -> DataFrame:
    h = history(files)

    def step(acc, row):
        L, i, lr, r = row["m"], row["iteration"], acc["lr"], acc["r"]
        cut = (L > 6) & (lr > 5e-5)
        grow = (L < 3) & (i % 3 == 0) & (r < 32)
        new_lr = F.when(cut, F.greatest(F.lit(5e-5), lr / 2)).otherwise(lr)
        new_r = F.when(~cut & grow, r * 2).otherwise(r)
        return F.struct(new_lr.alias("lr"), new_r.cast("int").alias("r"), _steps_rule(acc, row).cast("int").alias("steps"))

    return _replay(h, _loss_or_inf(), step).select("study_id", "iteration", "next_learning_rate", "next_lora_r", "next_max_steps")


def tune_perplexity(files: DataFrame) -> DataFrame:
    h = history(files)
    ppl = F.coalesce(F.col("perplexity"), F.lit(INF))

    def step(acc, row):
        P, i, lr, r = row["m"], row["iteration"], acc["lr"], acc["r"]
        cut = (P > 15) & (lr > 1e-4)
        grow = (P < 8) & (i % 3 == 0) & (r < 32)
        new_lr = F.when(cut, lr / 2).otherwise(lr)
        new_r = F.when(~cut & grow, r * 2).otherwise(r)
        return F.struct(new_lr.alias("lr"), new_r.cast("int").alias("r"), _steps_rule(acc, row).cast("int").alias("steps"))

    return _replay(h, ppl, step).select("study_id", "iteration", "next_learning_rate", "next_lora_r", "next_max_steps")


# Grid of the grid policy: learning rates, step budgets and LoRA ranks the loop may move between.
GRID_LEARNING_RATE = [1e-4, 2e-4, 3e-4, 5e-4]
GRID_MAX_STEPS = [250, 500, 750, 1000]
GRID_LORA_R = [8, 16, 32]


def tune_grid(files: DataFrame, learning_rates=None, max_steps=None, lora_r=None) -> DataFrame:
    h = history(files)
    ppl = F.coalesce(F.col("perplexity"), F.lit(INF))
    lrs = F.array(*[F.lit(float(x)) for x in (learning_rates or GRID_LEARNING_RATE)])
    steps = F.array(*[F.lit(int(x)) for x in (max_steps or GRID_MAX_STEPS)])
    ranks = F.array(*[F.lit(int(x)) for x in (lora_r or GRID_LORA_R)])

    def step(acc, row):
        P, i, lr, r, s = row["m"], row["iteration"], acc["lr"], acc["r"], acc["steps"]
        high = P > 15
        lower_lr = F.coalesce(F.array_max(F.filter(lrs, lambda x: x < lr)), lr)
        higher_steps = F.coalesce(F.array_min(F.filter(steps, lambda x: x > s)), s)
        higher_r = F.coalesce(F.array_min(F.filter(ranks, lambda x: x > r)), r)
        even = i % 2 == 0
        new_lr = F.when(high & even, lower_lr).otherwise(lr)
        new_s = F.when(high & ~even, higher_steps).otherwise(s)
        new_r = F.when(~high & (P < 10) & (i % 3 == 0), higher_r).otherwise(r)
        return F.struct(new_lr.alias("lr"), new_r.cast("int").alias("r"), new_s.cast("int").alias("steps"))

    return _replay(h, ppl, step).select("study_id", "iteration", "next_learning_rate", "next_max_steps", "next_lora_r")


CONFIG_FIELDS = ["learning_rate", "max_steps", "batch_size_per_device", "lora_r", "lora_alpha", "dataset_path"]


def config_changes(files: DataFrame) -> DataFrame:
    """What changed in the run configuration from one iteration to the next, one row per changed field."""
    h = history(files)
    pairs = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in CONFIG_FIELDS)
    long = h.selectExpr("study_id", "iteration", f"stack({len(CONFIG_FIELDS)}, {pairs}) AS (field, value)")
    w = Window.partitionBy("study_id", "field").orderBy("iteration")
    long = long.withColumn("old_value", F.lag("value").over(w)).withColumn("_prev_it", F.lag("iteration").over(w))
    changed = F.col("_prev_it").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("value"))
    return long.filter(changed).select("study_id", "iteration", F.col("_prev_it").alias("previous_iteration"), "field",
                                       "old_value", F.col("value").alias("new_value"))


# Reference SQL (DuckDB dialect). The history: readable bodies (one JSON object with a numeric iteration), the
# latest file per (study_id, iteration) by modified then path, and the typed fields of that file.
def _json_number(doc: str, path: str, sql_type: str, kinds: str = "'UBIGINT', 'BIGINT', 'DOUBLE'") -> str:
    return f"CASE WHEN json_type({doc}, '{path}') IN ({kinds}) THEN CAST(json_extract({doc}, '{path}') AS {sql_type}) END"


_INTS = "'UBIGINT', 'BIGINT'"
_HISTORY_CTE = f"""
j AS (SELECT path, study_id, modified, TRY_CAST(body AS JSON) AS b FROM iteration_files WHERE json_valid(body)),
r AS (SELECT *, CAST(CAST(json_extract(b, '$.iteration') AS DOUBLE) AS INTEGER) AS iteration FROM j
      WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.iteration') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
l AS (SELECT *, CASE WHEN json_type(b, '$.train_metrics') = 'OBJECT' THEN json_extract(b, '$.train_metrics')
                     ELSE json_extract(b, '$.metrics') END AS tm
      FROM r QUALIFY row_number() OVER (PARTITION BY study_id, iteration ORDER BY modified DESC, path DESC) = 1),
h AS (SELECT study_id, iteration, TRY_CAST(json_extract_string(b, '$.timestamp') AS TIMESTAMP) AS ts,
             {_json_number("b", "$.config.learning_rate", "DOUBLE")} AS learning_rate,
             {_json_number("b", "$.config.max_steps", "INTEGER", _INTS)} AS max_steps,
             {_json_number("b", "$.config.batch_size_per_device", "INTEGER", _INTS)} AS batch_size_per_device,
             {_json_number("b", "$.config.lora_r", "INTEGER", _INTS)} AS lora_r,
             {_json_number("b", "$.config.lora_alpha", "INTEGER", _INTS)} AS lora_alpha,
             json_extract_string(b, '$.config.dataset_path') AS dataset_path,
             {_json_number("tm", "$.loss", "DOUBLE")} AS train_loss,
             {_json_number("tm", "$.avg_loss", "DOUBLE")} AS train_avg_loss,
             {_json_number("tm", "$.perplexity", "DOUBLE")} AS train_perplexity,
             {_json_number("tm", "$.num_steps", "BIGINT", _INTS)} AS num_steps,
             {_json_number("b", "$.val_metrics.val_loss", "DOUBLE")} AS val_loss,
             {_json_number("b", "$.val_metrics.val_perplexity", "DOUBLE")} AS val_perplexity,
             {_json_number("b", "$.val_metrics.num_samples", "INTEGER", _INTS)} AS val_samples,
             CASE WHEN json_type(b, '$.overfitting.overfitting') = 'BOOLEAN'
                  THEN CAST(json_extract(b, '$.overfitting.overfitting') AS BOOLEAN) END AS overfitting,
             json_extract_string(b, '$.model_path') AS model_path
      FROM l)"""

ITERATION_HISTORY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT * FROM h
"""

STUDY_REPORT_SQL = f"""
WITH {_HISTORY_CTE},
s AS (SELECT study_id, count(*) AS n_iterations, max(iteration) AS last_iteration, count(val_loss) AS nv,
             arg_min(iteration, (val_loss, iteration)) FILTER (WHERE val_loss IS NOT NULL) AS bv_it,
             min(val_loss) AS bv,
             arg_min(iteration, (coalesce(train_loss, 'inf'::DOUBLE), iteration)) AS bt_it,
             min(coalesce(train_loss, 'inf'::DOUBLE)) AS bt
      FROM h GROUP BY study_id)
SELECT study_id, n_iterations, last_iteration, CASE WHEN nv > 0 THEN bv_it ELSE bt_it END AS best_iteration,
       CASE WHEN nv > 0 THEN bv ELSE bt END AS best_loss, last_iteration + 1 AS resume_iteration
FROM s
"""

RESUME_POINT_SQL = f"""
WITH {_HISTORY_CTE}
SELECT study_id, iteration AS last_iteration, iteration + 1 AS next_iteration, learning_rate, max_steps, lora_r,
       lora_alpha, dataset_path
FROM h QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY iteration DESC) = 1
"""

OVERFIT_CHECK_SQL = f"""
WITH {_HISTORY_CTE},
o AS (SELECT *, CASE WHEN isfinite(train_loss) AND isfinite(val_loss) AND train_loss > 0 THEN val_loss / train_loss END
                AS ratio FROM h)
SELECT study_id, iteration, train_loss, val_loss, ratio, coalesce(ratio > 1.5, false) AS overfitting,
       CASE WHEN ratio IS NULL THEN 'no_data' WHEN ratio > 1.5 THEN 'overfit' ELSE 'ok' END AS status
FROM o
"""

VAL_SCHEDULE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT study_id, iteration, iteration % 3 = 0 AS scheduled, val_loss IS NOT NULL AS validated,
       (iteration % 3 = 0) <> (val_loss IS NOT NULL) AS off_schedule
FROM h
"""

CONFIG_COMPARE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT lora_r, lora_alpha, learning_rate, count(*) AS iterations, count(*) FILTER (WHERE isfinite(train_loss)) AS finite,
       min(train_loss) FILTER (WHERE isfinite(train_loss)) AS min_loss,
       avg(train_loss) FILTER (WHERE isfinite(train_loss)) AS mean_loss, count(DISTINCT study_id) AS studies
FROM h GROUP BY lora_r, lora_alpha, learning_rate
"""


def _pct_change(new: str, old: str) -> str:
    """round(100 x (new - old) / old, 1), rounding the shortest decimal form half up; null unless both finite, old <> 0."""
    x = f"100 * ({new} - {old}) / {old}"
    rounded = f"CAST(round(coalesce(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {x}), 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({new}) AND isfinite({old}) AND {old} <> 0 THEN {rounded} END"


OVERFIT_PATTERN_SQL = f"""
WITH {_HISTORY_CTE},
o AS (SELECT study_id, iteration,
             coalesce(CASE WHEN isfinite(train_loss) AND isfinite(val_loss) AND train_loss > 0
                           THEN val_loss / train_loss > 1.5 END, false) AS flag FROM h)
SELECT a.study_id, a.iteration, CAST(count(b.iteration) AS INTEGER) AS recent_flags,
       count(b.iteration) >= 2 AND a.iteration > 1 AS pattern
FROM o a LEFT JOIN o b ON b.study_id = a.study_id AND b.iteration BETWEEN a.iteration - 2 AND a.iteration AND b.flag
GROUP BY a.study_id, a.iteration
"""

UNTIL_FAILURE_SQL = f"""
WITH {_HISTORY_CTE},
f AS (SELECT study_id, min(iteration) FILTER (WHERE train_loss IS NULL OR train_loss = 'inf'::DOUBLE) AS first_fail
      FROM h GROUP BY study_id)
SELECT h.study_id, h.iteration, h.train_loss FROM h JOIN f USING (study_id)
WHERE f.first_fail IS NULL OR h.iteration < f.first_fail
"""

IMPROVEMENT_SQL = f"""
WITH {_HISTORY_CTE},
x AS (SELECT h.study_id, h.iteration, h.train_loss AS loss,
             coalesce({_json_number("l.b", "$.train_metrics.perplexity", "DOUBLE")},
                      {_json_number("l.b", "$.metrics.perplexity", "DOUBLE")}) AS ppl
      FROM h JOIN l USING (study_id, iteration)),
y AS (SELECT *, lag(loss) OVER w AS pl, lag(ppl) OVER w AS pp, first_value(loss) OVER w AS fl, first_value(ppl) OVER w AS fp
      FROM x WINDOW w AS (PARTITION BY study_id ORDER BY iteration))
SELECT study_id, iteration, {_pct_change("loss", "pl")} AS loss_vs_prev, {_pct_change("ppl", "pp")} AS ppl_vs_prev,
       {_pct_change("loss", "fl")} AS loss_vs_first, {_pct_change("ppl", "fp")} AS ppl_vs_first
FROM y
"""

BEST_BY_PERPLEXITY_SQL = f"""
WITH {_HISTORY_CTE},
p AS (SELECT study_id, path, iteration,
             coalesce({_json_number("b", "$.metrics.perplexity", "DOUBLE")},
                      {_json_number("b", "$.train_metrics.perplexity", "DOUBLE")}) AS perplexity FROM r)
SELECT study_id, path, iteration, perplexity FROM p WHERE perplexity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY perplexity, path) = 1
"""

EARLY_STOP_SQL = f"""
WITH {_HISTORY_CTE},
v AS (SELECT study_id, iteration, val_loss, row_number() OVER (PARTITION BY study_id ORDER BY iteration) - 1 AS j
      FROM h WHERE val_loss IS NOT NULL),
m AS (SELECT *, min(val_loss) OVER (PARTITION BY study_id ORDER BY j ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS recent,
             min(val_loss) OVER (PARTITION BY study_id ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS best_before
      FROM v)
SELECT s.study_id, count(m.j) AS val_points,
       arg_min(m.iteration, m.j) FILTER (WHERE m.j >= 2 AND m.recent >= m.best_before) AS stop_iteration
FROM (SELECT DISTINCT study_id FROM h) s LEFT JOIN m USING (study_id) GROUP BY s.study_id
"""
