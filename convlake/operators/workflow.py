"""Workflow time budget: the planned minutes of each study's phases beside the training time that its logs show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlake.operators.logs import file_starts

# Planned minutes of a phase: least, most.
ONCE = {"training": (20, 30), "evaluation": (5, 5), "head analysis": (5, 10), "pruning": (5, 5), "evaluation after pruning": (5, 5)}
FURTHER_ITERATION = {"training": (20, 30), "evaluation": (5, 5)}
RECOVERY = (10, 10)
TRAINING_LOG = r"(^|/)training_[0-9]{8}_[0-9]{6}\.log\z"


def phase_budget(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Per study of the log: its runs, how many of them were recovered, the planned minutes of required and optional
    phases, and the minutes from the start in each log file's name to its last change.

    Required phases count once; each further run and each recovery is optional. Files whose name gives no start add 0.
    """
    pairs = log.select("study_id", "run_id").distinct()
    recovered = requests.filter(F.col("stage") == "recovered").select("run_id", F.lit(1).alias("_r")).distinct()
    runs = pairs.join(recovered, "run_id", "left").groupBy("study_id").agg(F.count(F.lit(1)).alias("runs"), F.count("_r").alias("recoveries"))
    logged = F.when(F.col("log_path").rlike(TRAINING_LOG), F.unix_micros("file_mtime") - F.unix_micros("started"))
    minutes = file_starts(log, "study_id").groupBy("study_id").agg((F.coalesce(F.sum(logged), F.lit(0)) / 6e7).alias("logged_minutes"))

    def planned(side: int) -> tuple:
        once, further = (sum(m[side] for m in phases.values()) for phases in (ONCE, FURTHER_ITERATION))
        return F.lit(once).cast("long"), (F.col("runs") - 1) * further + F.col("recoveries") * RECOVERY[side]

    (required_min, optional_min), (required_max, optional_max) = planned(0), planned(1)
    return runs.join(minutes, "study_id").select(
        "study_id", "runs", "recoveries", required_min.alias("required_min"), required_max.alias("required_max"),
        optional_min.alias("optional_min"), optional_max.alias("optional_max"), "logged_minutes")
