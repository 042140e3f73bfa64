"""File-inventory operators (path, dir, modificationTime, length): retention plans, storage reports and
disk headroom. Plans only; nothing is deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlake.functions import paths
from convlake.operators.ordering import number_within



def best_models(history: DataFrame, report: DataFrame) -> DataFrame:
    """The output folder of each study's best iteration: the one its summary names, else the usual one."""
    usual = F.concat(F.lit("outputs/s"), "study_id", F.lit("/iter_"), "iteration")
    return history.join(report.select("study_id", F.col("best_iteration").alias("iteration")), ["study_id", "iteration"]).select(
        "study_id", "iteration", F.coalesce("model_path", usual).alias("folder"))


def release_manifest(files: DataFrame, models: DataFrame) -> DataFrame:
    """Files of each model: those in its folder, or, if there are none, those of its newest checkpoint folder."""
    number = r"/checkpoint-([0-9]+)\z"
    steps = F.regexp_replace(F.regexp_extract("dir", number, 1), "^0+", "")
    folders = files.groupBy("dir").agg(F.max("modificationTime").alias("newest"))
    places = folders.select("dir", F.lit(True).alias("own"), F.col("dir").alias("folder"), F.lit(None).cast("timestamp").alias("newest"), F.lit("").alias("steps")).union(
        folders.filter(F.col("dir").rlike(number)).select("dir", F.lit(False), F.regexp_replace("dir", number, ""), "newest", steps))
    rank = F.struct("own", "newest", F.length("steps"), "steps", "dir")
    chosen = models.join(places, "folder").groupBy("study_id", "iteration").agg(F.max_by("dir", rank).alias("dir"))
    return files.join(chosen, "dir").select("study_id", "iteration", "dir", "path", "length")


def checkpoint_files(files: DataFrame) -> DataFrame:
    """Files directly inside a checkpoint-N folder, with folder, checkpoint name, N and owner (its parent)."""
    folder = paths.parent("path")
    return (
        files.withColumn("folder", folder)
        .withColumn("checkpoint", paths.name(F.col("folder")))
        .filter(F.col("checkpoint").rlike(paths.CHECKPOINT_FOLDER))
        .withColumn("_n", F.regexp_extract("checkpoint", paths.CHECKPOINT_FOLDER, 1).cast("decimal(38,0)"))
        .withColumn("owner", paths.parent(F.col("folder")))
    )


def kept_checkpoints(ckpt: DataFrame) -> DataFrame:
    """Per owner the folder whose newest file is newest, ties to the greatest N."""
    folders = ckpt.groupBy("owner", "folder", "checkpoint", "_n").agg(F.max("modificationTime").alias("folder_time"))
    pick = F.max_by(F.struct("folder", "checkpoint", "folder_time"), F.struct("folder_time", "_n"))
    return folders.groupBy("owner").agg(pick.alias("k"), F.count(F.lit(1)).alias("folders")).select(
        "owner", F.col("k.folder").alias("kept_folder"), F.col("k.checkpoint").alias("newest"),
        F.col("k.folder_time").alias("newest_time"), "folders",
    )


def retain_best_and_newest(files: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Each checkpoint folder with whether it is its owner's newest, holds its best model, and is therefore kept.

    ``evaluations`` has owner, step and eval_loss. An evaluation scores the checkpoint saved last before it: the steps saved
    by a run are few, so each evaluation looks its step up among them, and no run's evaluations have to be sorted.
    """
    name = paths.name("dir")
    number = F.regexp_replace(F.regexp_extract(name, paths.CHECKPOINT_FOLDER, 1), "^0+(?=.)", "")
    order = F.struct(F.length(number).alias("digits"), number.alias("n"), F.col("dir"))  # numbers of any length in order
    folders = files.where(name.rlike(paths.CHECKPOINT_FOLDER)).groupBy(paths.parent("dir").alias("owner"), order.alias("at")).agg(
        F.sum("length").alias("bytes"), F.max("modificationTime").alias("saved"))
    saved = folders.groupBy("owner").agg(F.collect_list("at").alias("steps"), F.max_by("at", F.struct("saved", "at")).alias("newest_at"))
    step = F.col("step").cast("string")
    last = F.array_max(F.filter("steps", lambda s: F.struct(s["digits"], s["n"]) <= F.struct(F.length(step), step)))
    scores = evaluations.join(saved, "owner").groupBy("owner", last.alias("at")).agg(F.min("eval_loss").alias("eval_loss")).where("at is not null")
    best = scores.groupBy("owner").agg(F.min_by("at", F.struct("eval_loss", "at")).alias("best_at"))
    plan = folders.join(saved.drop("steps"), "owner").join(scores, ["owner", "at"], "left").join(best, "owner", "left")
    newest, is_best = F.col("at") == F.col("newest_at"), F.coalesce(F.col("at") == F.col("best_at"), F.lit(False))
    return plan.select("owner", F.col("at.dir").alias("checkpoint"), "bytes", "eval_loss", newest.alias("newest"), is_best.alias("best"), (newest | is_best).alias("keep"))


def retain_newest(files: DataFrame) -> DataFrame:
    ckpt = checkpoint_files(files)
    kept = kept_checkpoints(ckpt).select("owner", "kept_folder")
    return ckpt.join(kept, "owner").filter(F.col("folder") != F.col("kept_folder")).select(
        "path", "owner", "checkpoint", "length"
    )


def ranked_logs(files: DataFrame) -> DataFrame:
    """training_*.log files ranked per dir, newest first (ties by path, descending)."""
    logs = files.filter(paths.name("path").rlike(paths.LOG_NAME))
    ranked = number_within(logs, ["dir"], [F.desc("modificationTime"), F.desc("path")], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def retain_newest_k(files: DataFrame, k: int = 3) -> DataFrame:
    return ranked_logs(files).filter(F.col("rank") > k).select("path", "dir", "rank")


def retention_plan(files: DataFrame, keep_logs: int = 3) -> DataFrame:
    """keep/delete for every file, decided by the first rule that applies: checkpoint, log, task, none.

    The rules split the listing into disjoint sets (checkpoint files; other training logs; the rest), each
    decided on its own and unioned, so no file is joined back to the listing by path. Only the per-owner
    table of kept folders (one row per run output) is joined, on the owner.
    """
    in_ckpt = paths.name(paths.parent("path")).rlike(paths.CHECKPOINT_FOLDER)
    ckpt = checkpoint_files(files)
    kept = kept_checkpoints(ckpt).select("owner", "kept_folder")
    ck = ckpt.join(kept, "owner").select(
        "path", F.when(F.col("folder") == F.col("kept_folder"), "keep").otherwise("delete").alias("action"),
        F.lit("checkpoint").alias("rule"), "length",
    )
    lg = ranked_logs(files).filter(~in_ckpt).select(
        "path", F.when(F.col("rank") <= keep_logs, "keep").otherwise("delete").alias("action"), F.lit("log").alias("rule"),
        "length",
    )
    task = paths.top("path") == "tasks"
    rest = files.filter(~in_ckpt & ~paths.name("path").rlike(paths.LOG_NAME)).select(
        "path", F.when(task, "delete").otherwise("keep").alias("action"), F.when(task, "task").otherwise("none").alias("rule"),
        "length",
    )
    return ck.unionByName(lg).unionByName(rest)


DEFAULT_RULES = (("task_outputs", "tasks/**"), ("checkpoints", "**/checkpoint-*/**"))


def retention_rules(files: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(path, rule) for every rule whose glob matches the full path; each rule is a compiled literal regex."""
    hits = F.array(*[F.when(F.col("path").rlike(paths.glob_to_regex(g)), F.lit(r)) for r, g in rules])
    return files.select("path", "length", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("rule")).select(
        "path", "rule", "length"
    )


#: Files are spread over so many groups to meet the patterns that begin with a wildcard.
ANYWHERE = 64


def match_patterns(files: DataFrame, patterns: DataFrame) -> DataFrame:
    """(path, pattern, length) for each pattern of a table that matches a file's whole path.

    ``**`` stands for any characters, ``*`` for any but ``/``, and everything else for itself. A pattern begins with whole
    folder names, which lead to its place in the tree of folders. Each file meets only the patterns at the folders
    above it, so that the work does not grow with the number of patterns elsewhere.
    """
    folder = F.regexp_extract("pattern", r"(?s)\A((?:[^*/]*/)*)", 1)
    literal = F.replace("pattern", F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    anything = F.replace(literal, F.lit("**"), F.lit("\\E.{0,}\\Q"))
    regex = F.concat(F.lit("(?s)\\A\\Q"), F.replace(anything, F.lit("*"), F.lit("\\E[^/]{0,}\\Q")), F.lit("\\E\\z"))
    rules = patterns.select("pattern").where("pattern is not null").distinct().select("pattern", folder.alias("folder"), regex.alias("regex"))
    groups = F.when(F.col("folder") == "", F.sequence(F.lit(0), F.lit(ANYWHERE - 1))).otherwise(F.array(F.lit(0)))
    names = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names) - 1), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(names, 1, n), "/"), F.lit("/"))))
    placed = files.select("path", "length", F.explode(above).alias("folder")).withColumn(
        "group", F.when(F.col("folder") == "", F.pmod(F.xxhash64("path"), F.lit(ANYWHERE)).cast("int")).otherwise(0))
    met = placed.join(rules.withColumn("group", F.explode(groups)), ["folder", "group"])
    return met.where(F.expr("path rlike regex")).select("path", "pattern", "length")


def storage_by_dir(files: DataFrame) -> DataFrame:
    agg = files.groupBy(paths.top("path").alias("top")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )
    return agg.withColumn("gb", F.col("bytes") / float(1 << 30)).orderBy("bytes", "top")


def count_by_pattern(files: DataFrame) -> DataFrame:
    t = paths.top("path")
    kind = (
        F.when(F.col("path").rlike(r"(^|/)checkpoint-"), "checkpoint")
        .when(paths.name("path").rlike(paths.LOG_NAME), "log")
        .when(t == "tasks", "task")
        .when(t == "merged", "merged")
        .otherwise("other")
    )
    return files.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))


def file_sizes_mb(files: DataFrame) -> DataFrame:
    return files.select("path", F.round(F.col("length") / 1048576.0, 2).alias("size_mb"))


def headroom(files: DataFrame, capacity_bytes: int, min_free_gb: float = 7.0) -> DataFrame:
    used = files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("used_bytes"))
    free = (F.lit(capacity_bytes) - F.col("used_bytes")) / 1e9
    return used.select("used_bytes", free.alias("free_gb"), (100.0 * F.col("used_bytes") / capacity_bytes).alias("used_pct"),
                       (free < min_free_gb).alias("low"))


def freed_by_rule(plan: DataFrame) -> DataFrame:
    """Bytes a retention plan would free, per deciding rule."""
    return plan.filter(F.col("action") == "delete").groupBy("rule").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )


# Reference SQL (DuckDB dialect) over the file_inventory table, used to check the operators above.
FILE_SIZES_MB_SQL = """
SELECT path, round(length / 1048576.0, 2) AS size_mb FROM file_inventory
"""

STORAGE_BY_DIR_SQL = """
SELECT regexp_extract(path, '^([^/]*)', 1) AS top, count(*) AS files, sum(length)::BIGINT AS bytes,
       sum(length) / 1073741824.0 AS gb
FROM file_inventory GROUP BY 1
"""

COUNT_BY_PATTERN_SQL = """
SELECT CASE WHEN regexp_matches(path, '(^|/)checkpoint-') THEN 'checkpoint'
            WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^training_.*\\.log$') THEN 'log'
            WHEN regexp_extract(path, '^([^/]*)', 1) = 'tasks' THEN 'task'
            WHEN regexp_extract(path, '^([^/]*)', 1) = 'merged' THEN 'merged'
            ELSE 'other' END AS kind,
       count(*) AS files, sum(length)::BIGINT AS bytes
FROM file_inventory GROUP BY 1
"""

RETAIN_NEWEST_K_SQL = """
WITH logs AS (
  SELECT path, dir, row_number() OVER (PARTITION BY dir ORDER BY modificationTime DESC, path DESC) AS rank
  FROM file_inventory WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^training_.*\\.log$'))
SELECT path, dir, rank::INTEGER AS rank FROM logs WHERE rank > 3
"""

RETAIN_NEWEST_SQL = """
WITH c AS (SELECT path, length, modificationTime, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM file_inventory),
k AS (SELECT *, regexp_extract(folder, '([^/]*)$', 1) AS checkpoint, regexp_extract(folder, '^(.*)/[^/]*$', 1) AS owner FROM c),
ck AS (SELECT *, CAST(regexp_extract(checkpoint, '^checkpoint-([0-9]+)$', 1) AS DECIMAL(38, 0)) AS n FROM k
       WHERE regexp_matches(checkpoint, '^checkpoint-([0-9]+)$')),
fo AS (SELECT owner, folder, n, max(modificationTime) AS t FROM ck GROUP BY owner, folder, n),
kept AS (SELECT owner, folder FROM fo QUALIFY row_number() OVER (PARTITION BY owner ORDER BY t DESC, n DESC) = 1)
SELECT ck.path, ck.owner, ck.checkpoint, ck.length FROM ck JOIN kept USING (owner) WHERE ck.folder <> kept.folder
"""

# Reference SQL with a capacity of 10^12 bytes and a 7 GB minimum.
HEADROOM_SQL = """
SELECT CAST(sum(length) AS BIGINT) AS used_bytes, (1e12 - sum(length)) / 1e9 AS free_gb,
       100.0 * sum(length) / 1e12 AS used_pct, (1e12 - sum(length)) / 1e9 < 7.0 AS low
FROM file_inventory
"""

# Reference SQL for the default rules: tasks/** and **/checkpoint-*/** as anchored regular expressions.
RETENTION_RULES_SQL = """
SELECT path, 'task_outputs' AS rule, length FROM file_inventory WHERE regexp_matches(path, '^tasks/.*$')
UNION ALL
SELECT path, 'checkpoints' AS rule, length FROM file_inventory WHERE regexp_matches(path, '^.*/checkpoint-[^/]*/.*$')
"""

# Reference SQL: the retention plan's deletions with their deciding rule, then files and bytes per rule.
FREED_BY_RULE_SQL = """
WITH f AS (SELECT path, dir, modificationTime, length, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
                  regexp_extract(path, '([^/]*)$', 1) AS name FROM file_inventory),
g AS (SELECT *, regexp_extract(folder, '([^/]*)$', 1) AS checkpoint, regexp_extract(folder, '^(.*)/[^/]*$', 1) AS owner,
             regexp_matches(regexp_extract(folder, '([^/]*)$', 1), '^checkpoint-([0-9]+)$') AS is_ckpt,
             regexp_matches(name, '^training_.*\\.log$') AS is_log FROM f),
ck AS (SELECT *, CAST(regexp_extract(checkpoint, '^checkpoint-([0-9]+)$', 1) AS DECIMAL(38, 0)) AS n FROM g WHERE is_ckpt),
fo AS (SELECT owner, folder, n, max(modificationTime) AS t FROM ck GROUP BY owner, folder, n),
kept AS (SELECT owner, folder AS kept_folder FROM fo QUALIFY row_number() OVER (PARTITION BY owner ORDER BY t DESC, n DESC) = 1),
logs AS (SELECT *, row_number() OVER (PARTITION BY dir ORDER BY modificationTime DESC, path DESC) AS rank FROM g WHERE is_log),
d AS (SELECT 'checkpoint' AS rule, length FROM ck JOIN kept USING (owner) WHERE folder <> kept_folder
      UNION ALL SELECT 'log', length FROM logs WHERE rank > 3 AND NOT is_ckpt
      UNION ALL SELECT 'task', length FROM g WHERE NOT is_ckpt AND NOT is_log AND regexp_extract(path, '^([^/]*)', 1) = 'tasks')
SELECT rule, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes FROM d GROUP BY rule
"""
