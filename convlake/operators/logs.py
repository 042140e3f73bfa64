"""Training-log analytics over ``log_lines`` (run_id, study_id, iteration, log_path, file_mtime, line_no,
written_at, line).

Lines are de-duplicated on (log_path, line_no) first; points are numbered per file in bounded chunks of line
numbers (``number_by_chunks``), so a run that writes a large share of all lines is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlake.functions import logs as pat
from convlake.operators.ordering import bounded_frame, count_before, last_k, number_by_chunks

INF = float("inf")
STEPS_PER_POINT = 5  # the trainer logs one record every 5 optimiser steps


def unique_lines(log: DataFrame, *cols: str) -> DataFrame:
    """One row per (log_path, line_no); repeated rows are exact copies."""
    keep = list(dict.fromkeys(["log_path", "line_no", *cols]))
    return log.select(*keep).dropDuplicates(["log_path", "line_no"])


def loss_points(log: DataFrame, *cols: str) -> DataFrame:
    """Loss points (run_id, log_path, line_no, loss, + cols) without numbering, one per (log_path, line_no).

    Repeated rows are exact copies, so the pattern is matched before copies are dropped: only metric lines,
    not progress bars and tracebacks, reach the de-duplicating shuffle.
    """
    keep = list(dict.fromkeys(["log_path", "line_no", "run_id", *cols]))
    candidates = log.filter(pat.may_hold_loss("line"))
    points = candidates.withColumn("loss", pat.loss_point("line")).filter(F.col("loss").isNotNull()).select(*keep, "loss")
    return points.dropDuplicates(["log_path", "line_no"])


def numbered_points(log: DataFrame, *cols: str) -> DataFrame:
    """Loss points with point_no counted from 1 within each file in line_no order."""
    return number_by_chunks(loss_points(log, *cols), ["log_path"], "line_no", name="point_no")


def log_loss_points(log: DataFrame) -> DataFrame:
    return numbered_points(log).select("run_id", "log_path", "line_no", "point_no", "loss")


def file_table(log: DataFrame) -> DataFrame:
    """One row per file: run_id, study_id, iteration, log_path, file_mtime, distinct lines."""
    return log.groupBy("run_id", "study_id", "iteration", "log_path").agg(
        F.max("file_mtime").alias("file_mtime"), F.countDistinct("line_no").alias("lines")
    )


def newest_files(files: DataFrame, by: list[str]) -> DataFrame:
    """Newest file per key: greatest file_mtime, ties to the greatest log_path; plus the file count."""
    newest = F.max_by(F.struct("log_path", "file_mtime", "lines"), F.struct("file_mtime", "log_path"))
    return files.groupBy(*by).agg(newest.alias("n"), F.count(F.lit(1)).alias("files")).select(
        *by, "n.log_path", "n.file_mtime", "files", "n.lines"
    )


def newest_paths(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Newest file per key (default run_id): greatest file_mtime, ties to the greatest log_path."""
    by = by or ["run_id"]
    files = log.groupBy(*by, "log_path").agg(F.max("file_mtime").alias("file_mtime"))
    return files.groupBy(*by).agg(F.max_by("log_path", F.struct("file_mtime", "log_path")).alias("log_path"))


def latest_log(log: DataFrame) -> DataFrame:
    return newest_files(file_table(log), ["run_id"]).select("run_id", "log_path", "file_mtime", "files", "lines")


def newest_file_points(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newest file per run, loss points of those files). The newest-file table has one row per run."""
    newest = newest_paths(log)
    return newest, loss_points(log).join(newest.select("log_path"), "log_path", "left_semi")


def run_metrics(log: DataFrame) -> DataFrame:
    """Per run: newest file, point count, final loss, mean of the last <= 10 points, perplexity (inf if none)."""
    newest, pts = newest_file_points(log)
    per_file = pts.groupBy("log_path").agg(
        F.count(F.lit(1)).alias("n_points"), F.max_by("loss", "line_no").alias("final_loss")
    )
    last10 = last_k(pts, ["log_path"], "line_no", 10).groupBy("log_path").agg(F.avg("loss").alias("avg_last10"))
    inf = F.lit(INF)
    return (
        newest.join(per_file, "log_path", "left")
        .join(last10, "log_path", "left")
        .select(
            "run_id",
            "log_path",
            F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
            F.coalesce("final_loss", inf).alias("final_loss"),
            F.coalesce("avg_last10", inf).alias("avg_last10"),
            F.coalesce(F.exp("final_loss"), inf).alias("perplexity"),
        )
    )


def iteration_summaries(log: DataFrame, scores: DataFrame, every: int = 3, threshold: float = 1.5) -> DataFrame:
    """Summary of every run: the metrics of its newest log, and on every third iteration its validation loss over all
    finite scores and whether that shows overfitting."""
    newest = log.groupBy("run_id").agg(F.max_by(F.struct("study_id", "iteration"), F.struct("file_mtime", "log_path")).alias("of"))
    finite = F.abs("loss") < INF  # false for NaN too, which is greater than any number
    valid = scores.filter((F.col("split") == "valid") & finite).groupBy("run_id", "iteration").agg(
        F.count("*").alias("n"), F.avg("loss").alias("mean"))
    checked = F.col("iteration") % every == 0
    loss, val_loss = F.col("final_loss"), F.coalesce("mean", F.lit(INF))
    overfitting = checked & (loss < INF) & (val_loss < INF) & (val_loss > threshold * loss)
    return run_metrics(log).join(newest.select("run_id", "of.*"), "run_id").join(valid, ["run_id", "iteration"], "left").select(
        "run_id", "study_id", "iteration", loss.alias("loss"), F.col("avg_last10").alias("avg_loss"), "perplexity",
        F.col("n_points").alias("num_steps"), F.when(checked, val_loss).alias("val_loss"),
        F.when(checked, F.exp(val_loss)).alias("val_perplexity"), F.when(checked, F.coalesce("n", F.lit(0))).alias("num_samples"),
        F.coalesce(overfitting, F.lit(False)).alias("overfitting"))


def log_records(log: DataFrame) -> DataFrame:
    lines = unique_lines(log.filter(pat.is_record("line")), "run_id", "line")
    return lines.select(
        "run_id",
        "log_path",
        "line_no",
        *[pat.record_value("line", k).alias(k) for k in ("loss", "grad_norm", "learning_rate", "epoch")],
    )


def loss_trailing10(log: DataFrame) -> DataFrame:
    pts = numbered_points(log)
    out = bounded_frame(
        pts, ["log_path"], "point_no", 10,
        {"trailing_mean": (F.avg("loss"), (-9, 0)), "window": (F.count(F.lit(1)), (-9, 0))},
    )
    return out.select("log_path", "line_no", "loss", "trailing_mean", F.col("window").cast("int"))


def log_tail5(log: DataFrame) -> DataFrame:
    _, pts = newest_file_points(log)
    return last_k(pts, ["log_path"], "line_no", 5).select("run_id", "from_end", "line_no", "loss")


def file_total_steps(log: DataFrame) -> DataFrame:
    """max_steps per file from its first 'Total steps = N' line."""
    lines = unique_lines(log.withColumn("_m", pat.total_steps("line")).filter(F.col("_m").isNotNull()), "_m")
    return lines.groupBy("log_path").agg(F.min_by("_m", "line_no").alias("max_steps"))


def progress_table(log: DataFrame) -> DataFrame:
    pts = numbered_points(log, "line")
    steps = file_total_steps(log)
    j = pts.join(steps, "log_path", "inner")
    step = (F.col("point_no") * STEPS_PER_POINT).cast("long")
    return j.select(
        "log_path",
        "line_no",
        step.alias("step"),
        "loss",
        pat.record_value("line", "learning_rate").alias("learning_rate"),
        F.round(F.try_divide(100.0 * step, F.col("max_steps")), 1).alias("pct"),
    )


def rate_eta(log: DataFrame) -> DataFrame:
    """Seconds per step between the first and last point of each file, and the time left to max_steps."""
    files = unique_lines(log, "run_id").groupBy("log_path").agg(F.first("run_id").alias("run_id"))
    pts = loss_points(log, "written_at")
    agg = pts.groupBy("log_path").agg(
        F.count(F.lit(1)).alias("points"),
        F.min_by("written_at", "line_no").alias("_t0"),
        F.max_by("written_at", "line_no").alias("_t1"),
    )
    steps = file_total_steps(log)
    j = files.join(agg, "log_path", "left").join(steps, "log_path", "left")
    points = F.coalesce(F.col("points"), F.lit(0))
    span = (F.unix_micros("_t1") - F.unix_micros("_t0")) / 1e6
    rate = F.when(points >= 2, span / ((points - 1) * STEPS_PER_POINT))
    eta = (F.col("max_steps") - points * STEPS_PER_POINT) * rate
    return j.select("log_path", "run_id", points.cast("long").alias("points"), rate.alias("sec_per_step"),
                    eta.alias("eta_seconds"))


def loss_spikes(log: DataFrame, factor: float = 1.5) -> DataFrame:
    pts = numbered_points(log)
    out = bounded_frame(
        pts, ["log_path"], "point_no", 10,
        {
            "prior_mean": (F.avg("loss"), (-10, -1)),
            "_prior_n": (F.count(F.lit(1)), (-10, -1)),
            "_prev": (F.first("loss"), (-1, -1)),
        },
    )
    return out.filter((F.col("_prior_n") >= 1) & (F.col("loss") > factor * F.col("prior_mean"))).select(
        "log_path", "line_no", "loss", "prior_mean", (F.col("loss") - F.col("_prev")).alias("jump")
    )


def lr_schedule_check(log: DataFrame, peak_lr: float = 2e-4, warmup_ratio: float = 0.03, rel_tol: float = 0.05) -> DataFrame:
    """Logged learning rates against linear warm-up then cosine decay; rows off by more than rel_tol x peak."""
    recs = log_records(log).filter(F.col("learning_rate").isNotNull())
    numbered = number_by_chunks(recs, ["log_path"], "line_no", name="_rec")
    steps = file_total_steps(log)
    j = numbered.join(steps, "log_path", "inner")
    m = F.col("max_steps")
    w = F.greatest(F.lit(1), F.floor(m * warmup_ratio)).cast("long")
    step = (F.col("_rec") * STEPS_PER_POINT).cast("long")
    progress = F.least(F.lit(1.0), F.coalesce(F.try_divide(step - w, m - w), F.lit(1.0)))
    expected = F.when(step <= w, peak_lr * step / w).otherwise(0.5 * peak_lr * (1 + F.cos(F.pi() * progress)))
    return (
        j.withColumn("step", step)
        .withColumn("expected", expected)
        .filter(F.abs(F.col("learning_rate") - F.col("expected")) > rel_tol * peak_lr)
        .select("log_path", "line_no", "step", "learning_rate", "expected")
    )


def file_starts(log: DataFrame, *keep: str) -> DataFrame:
    """Each log file with its last change and the start (UTC) that its name gives, null if it gives none or no valid time."""
    text = F.regexp_extract("log_path", pat.LOG_NAME_TS, 1)
    started = F.when(text != "", F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyyMMdd_HHmmssxx")))
    return log.groupBy(*keep, "log_path").agg(F.max("file_mtime").alias("file_mtime")).withColumn("started", started)


def log_name_ts(log: DataFrame) -> DataFrame:
    lag = (F.unix_micros("file_mtime") - F.unix_micros("started")) / 1000000
    return file_starts(log).select("log_path", "started", lag.cast("long").alias("lag_seconds"))


def evaluations(log: DataFrame, by: list[str]) -> DataFrame:
    """Evaluation lines of the newest file per key, each at step 5 x (loss points before it)."""
    newest = newest_paths(log, by)
    marked = log.filter(F.col("line").contains("loss'")).select(
        *by, "log_path", "line_no", pat.loss_point("line").alias("loss"), pat.eval_loss("line").alias("eval_loss")
    ).filter(F.col("loss").isNotNull() | F.col("eval_loss").isNotNull())
    marked = unique_lines(marked, *by, "loss", "eval_loss").join(newest.select("log_path"), "log_path", "left_semi")
    counted = count_before(marked, ["log_path"], "line_no", F.col("loss").isNotNull(), name="_points_before")
    return counted.filter(F.col("eval_loss").isNotNull()).withColumn("step", (F.col("_points_before") * STEPS_PER_POINT).cast("long"))


def best_checkpoint(log: DataFrame) -> DataFrame:
    """The evaluated step with the lowest evaluation loss in each run's newest file."""
    best = F.min_by(F.struct("step", "eval_loss"), F.struct("eval_loss", "step"))
    return evaluations(log, ["run_id"]).groupBy("run_id").agg(best.alias("b"), F.count(F.lit(1)).alias("evals")).select(
        "run_id", F.col("b.step").alias("best_step"), F.col("b.eval_loss").alias("best_eval_loss"), "evals"
    )


def log_summary_fallback(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Summary for every planned run (study_id, iteration); +inf loss and perplexity without log or points."""
    newest = newest_paths(log, ["study_id", "iteration"])
    pts = loss_points(log).join(newest.select("log_path"), "log_path", "left_semi")
    per_file = pts.groupBy("log_path").agg(
        F.count(F.lit(1)).alias("n_points"), F.max_by("loss", "line_no").alias("final_loss")
    )
    inf = F.lit(INF)
    return (
        runs.select("study_id", "iteration").distinct()
        .join(newest, ["study_id", "iteration"], "left")
        .join(per_file, "log_path", "left")
        .select(
            "study_id",
            "iteration",
            F.col("log_path").isNotNull().alias("has_log"),
            F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
            F.coalesce("final_loss", inf).alias("final_loss"),
            F.coalesce(F.exp("final_loss"), inf).alias("perplexity"),
        )
    )


# Reference SQL (DuckDB dialect) over log_lines.
LOG_LOSS_POINTS_SQL = """
WITH u AS (SELECT DISTINCT ON (log_path, line_no) run_id, log_path, line_no, line FROM log_lines),
p AS (
  SELECT run_id, log_path, line_no, regexp_extract(line, '''loss'':\\s*''([0-9.]+)''', 1) AS txt FROM u),
q AS (SELECT run_id, log_path, line_no, TRY_CAST(txt AS DOUBLE) AS loss FROM p
      WHERE regexp_matches(txt, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$'))
SELECT run_id, log_path, line_no, row_number() OVER (PARTITION BY log_path ORDER BY line_no) AS point_no, loss
FROM q WHERE loss IS NOT NULL
"""

LATEST_LOG_SQL = """
WITH f AS (SELECT run_id, log_path, CAST(max(file_mtime) AS TIMESTAMP) AS file_mtime, count(DISTINCT line_no) AS lines
           FROM log_lines GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS files FROM f)
SELECT run_id, log_path, file_mtime, files, lines FROM r
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY file_mtime DESC, log_path DESC) = 1
"""

LOG_NAME_TS_SQL = """
WITH f AS (SELECT log_path, max(file_mtime) AS file_mtime FROM log_lines GROUP BY log_path),
t AS (SELECT *, try_strptime(nullif(regexp_extract(log_path, 'training_([0-9]{8}_[0-9]{6})[^/]*$', 1), ''), '%Y%m%d_%H%M%S') AS s FROM f)
SELECT log_path, s AS started, CAST(trunc(epoch(file_mtime) - epoch(s)) AS BIGINT) AS lag_seconds FROM t
"""

# Loss points of every file as a DuckDB common table expression: copies dropped, first 'loss' match only.
_POINTS_CTE = """
u AS (SELECT DISTINCT ON (log_path, line_no) run_id, log_path, line_no, written_at, line FROM log_lines),
m AS (SELECT run_id, log_path, line_no, written_at, regexp_extract(line, '''loss'':\\s*''([0-9.]+)''', 1) AS txt FROM u),
p AS (SELECT run_id, log_path, line_no, written_at, CAST(txt AS DOUBLE) AS loss FROM m
      WHERE regexp_matches(txt, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$'))"""

# Newest file per run: greatest file_mtime, ties to the greatest path.
_NEWEST_CTE = """
f AS (SELECT run_id, log_path, max(file_mtime) AS mt FROM log_lines GROUP BY run_id, log_path),
newest AS (SELECT run_id, log_path FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mt DESC, log_path DESC) = 1)"""

RUN_METRICS_SQL = f"""
WITH {_POINTS_CTE}, {_NEWEST_CTE},
q AS (SELECT p.*, row_number() OVER (PARTITION BY log_path ORDER BY line_no DESC) AS from_end FROM p
      WHERE log_path IN (SELECT log_path FROM newest))
SELECT n.run_id, n.log_path, count(q.loss) AS n_points,
       coalesce(max(q.loss) FILTER (WHERE q.from_end = 1), 'inf'::DOUBLE) AS final_loss,
       coalesce(avg(q.loss) FILTER (WHERE q.from_end <= 10), 'inf'::DOUBLE) AS avg_last10,
       coalesce(exp(max(q.loss) FILTER (WHERE q.from_end = 1)), 'inf'::DOUBLE) AS perplexity
FROM newest n LEFT JOIN q ON q.log_path = n.log_path
GROUP BY n.run_id, n.log_path
"""

LOG_TAIL5_SQL = f"""
WITH {_POINTS_CTE}, {_NEWEST_CTE},
q AS (SELECT p.*, row_number() OVER (PARTITION BY log_path ORDER BY line_no DESC) AS from_end FROM p
      WHERE log_path IN (SELECT log_path FROM newest))
SELECT n.run_id, CAST(q.from_end AS INTEGER) AS from_end, q.line_no, q.loss
FROM q JOIN newest n ON q.log_path = n.log_path WHERE q.from_end <= 5
"""

LOSS_TRAILING10_SQL = f"""
WITH {_POINTS_CTE}
SELECT log_path, line_no, loss, avg(loss) OVER w AS trailing_mean, CAST(count(*) OVER w AS INTEGER) AS "window"
FROM p WINDOW w AS (PARTITION BY log_path ORDER BY line_no ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

LOSS_SPIKES_SQL = f"""
WITH {_POINTS_CTE},
s AS (SELECT log_path, line_no, loss,
             avg(loss) OVER (PARTITION BY log_path ORDER BY line_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS prior_mean,
             lag(loss) OVER (PARTITION BY log_path ORDER BY line_no) AS prev
      FROM p)
SELECT log_path, line_no, loss, prior_mean, loss - prev AS jump FROM s
WHERE prior_mean IS NOT NULL AND loss > 1.5 * prior_mean
"""

RATE_ETA_SQL = f"""
WITH {_POINTS_CTE},
files AS (SELECT log_path, any_value(run_id) AS run_id FROM log_lines GROUP BY log_path),
steps AS (SELECT log_path, arg_min(CAST(v AS BIGINT), line_no) AS max_steps
          FROM (SELECT log_path, line_no, regexp_extract(line, 'Total steps = ([0-9]+)', 1) AS v FROM u) WHERE v <> ''
          GROUP BY log_path),
agg AS (SELECT log_path, count(*) AS points, arg_min(written_at, line_no) AS t0, arg_max(written_at, line_no) AS t1
        FROM p GROUP BY log_path),
r AS (SELECT files.log_path, files.run_id, coalesce(agg.points, 0) AS points, steps.max_steps,
             CASE WHEN agg.points >= 2 THEN (epoch_us(t1) - epoch_us(t0)) / 1e6 / ((agg.points - 1) * 5) END AS sec_per_step
      FROM files LEFT JOIN agg USING (log_path) LEFT JOIN steps USING (log_path))
SELECT log_path, run_id, points, sec_per_step, (max_steps - points * 5) * sec_per_step AS eta_seconds FROM r
"""

# A record value: after 'key': and optional white space, quoted or not, a decimal with optional sign and exponent.
_RECORD_VALUE = """CASE WHEN regexp_matches(regexp_extract(line, '''{key}'':\\s*''?([^'',}}\\s]*)', 1),
                  '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(regexp_extract(line, '''{key}'':\\s*''?([^'',}}\\s]*)', 1) AS DOUBLE) END"""

LOG_RECORDS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_path, line_no) run_id, log_path, line_no, line FROM log_lines)
SELECT run_id, log_path, line_no, {_RECORD_VALUE.format(key="loss")} AS loss,
       {_RECORD_VALUE.format(key="grad_norm")} AS grad_norm,
       {_RECORD_VALUE.format(key="learning_rate")} AS learning_rate, {_RECORD_VALUE.format(key="epoch")} AS epoch
FROM u WHERE regexp_matches(line, '''loss''\\s*:')
"""

PROGRESS_TABLE_SQL = f"""
WITH {_POINTS_CTE},
steps AS (SELECT log_path, arg_min(CAST(v AS BIGINT), line_no) AS max_steps
          FROM (SELECT log_path, line_no, regexp_extract(line, 'Total steps = ([0-9]+)', 1) AS v FROM u) WHERE v <> ''
          GROUP BY log_path),
n AS (SELECT p.log_path, p.line_no, p.loss, 5 * row_number() OVER (PARTITION BY p.log_path ORDER BY p.line_no) AS step,
             u.line FROM p JOIN u USING (log_path, line_no))
SELECT n.log_path, n.line_no, n.step, n.loss,
       {_RECORD_VALUE.format(key="learning_rate")} AS learning_rate,
       CAST(round(CAST(CAST(100.0 * n.step / steps.max_steps AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pct
FROM n JOIN steps USING (log_path)
"""

BEST_CHECKPOINT_SQL = f"""
WITH {_POINTS_CTE}, {_NEWEST_CTE},
e AS (SELECT run_id, log_path, line_no, regexp_extract(line, '''eval_loss'':\\s*''([0-9.]+)''', 1) AS txt FROM u),
ev AS (SELECT run_id, log_path, line_no, CAST(txt AS DOUBLE) AS eval_loss FROM e
       WHERE regexp_matches(txt, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') AND log_path IN (SELECT log_path FROM newest)),
st AS (SELECT ev.run_id, ev.eval_loss,
              5 * (SELECT count(*) FROM p WHERE p.log_path = ev.log_path AND p.line_no < ev.line_no) AS step FROM ev)
SELECT run_id, arg_min(step, (eval_loss, step)) AS best_step, min(eval_loss) AS best_eval_loss, count(*) AS evals
FROM st GROUP BY run_id
"""

LOG_SUMMARY_FALLBACK_SQL = f"""
WITH {_POINTS_CTE},
j AS (SELECT study_id, TRY_CAST(body AS JSON) AS b FROM iteration_files WHERE json_valid(body)),
pl AS (SELECT DISTINCT study_id, CAST(CAST(json_extract(b, '$.iteration') AS DOUBLE) AS INTEGER) AS iteration FROM j
       WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.iteration') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
nf AS (SELECT study_id, iteration, log_path FROM (
         SELECT study_id, iteration, log_path, max(file_mtime) AS mt FROM log_lines GROUP BY study_id, iteration, log_path)
       QUALIFY row_number() OVER (PARTITION BY study_id, iteration ORDER BY mt DESC, log_path DESC) = 1),
pf AS (SELECT log_path, count(*) AS n, arg_max(loss, line_no) AS final FROM p GROUP BY log_path)
SELECT pl.study_id, pl.iteration, nf.log_path IS NOT NULL AS has_log, coalesce(pf.n, 0) AS n_points,
       coalesce(pf.final, 'inf'::DOUBLE) AS final_loss, coalesce(exp(pf.final), 'inf'::DOUBLE) AS perplexity
FROM pl LEFT JOIN nf ON nf.study_id = pl.study_id AND nf.iteration = pl.iteration LEFT JOIN pf ON pf.log_path = nf.log_path
"""

# Reference SQL with peak_lr 2e-4, warmup_ratio 0.03 and rel_tol 0.05.
LR_SCHEDULE_CHECK_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_path, line_no) log_path, line_no, line FROM log_lines),
rec AS (SELECT log_path, line_no, {_RECORD_VALUE.format(key="learning_rate")} AS lr FROM u
        WHERE regexp_matches(line, '''loss''\\s*:')),
num AS (SELECT log_path, line_no, lr, 5 * row_number() OVER (PARTITION BY log_path ORDER BY line_no) AS step FROM rec
        WHERE lr IS NOT NULL),
steps AS (SELECT log_path, arg_min(CAST(v AS BIGINT), line_no) AS m
          FROM (SELECT log_path, line_no, regexp_extract(line, 'Total steps = ([0-9]+)', 1) AS v FROM u) WHERE v <> ''
          GROUP BY log_path),
x AS (SELECT num.*, steps.m, greatest(1, CAST(floor(steps.m * 0.03) AS BIGINT)) AS w FROM num JOIN steps USING (log_path)),
e AS (SELECT *, CASE WHEN step <= w THEN 2e-4 * step / w
                     ELSE 0.5 * 2e-4 * (1 + cos(pi() * CASE WHEN m - w = 0 THEN 1.0 ELSE least(1.0, (step - w) / (m - w)) END))
                END AS expected FROM x)
SELECT log_path, line_no, step, lr AS learning_rate, expected FROM e WHERE abs(lr - expected) > 0.05 * 2e-4
"""
