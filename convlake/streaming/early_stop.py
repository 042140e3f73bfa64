"""Live early stopping of tuning studies.

Spark keeps each study's validation losses as state, one entry per iteration. Every summary that arrives may change the
study's signal: raise it, move it, or take it back when a late or corrected summary shows an improvement after all.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from convlake.operators.runs import summary_losses
from convlake.session import fresh_dir
from convlake.sources.tables import stream_table
from convlake.streaming.sinks import ChangelogSink, run_available

SIGNAL = "study_id long, val_points long, stop_iteration int, best_iteration int, best_val_loss double"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stop_signal(points: list[tuple[int, float]], patience: int) -> tuple[int | None, int | None, float | None]:
    """Where a study stops, and its best iteration up to there with its loss. Points are (iteration, loss) in order."""
    size = [(math.isnan(loss), loss) for _, loss in points]  # NaN counts as the largest loss
    before, stop = None, None
    for j in range(patience, len(points)):
        before = size[j - patience] if before is None else min(before, size[j - patience])
        if min(size[j - patience + 1 : j + 1]) >= before:
            stop = j
            break
    upto = range(len(points) if stop is None else stop + 1)
    best = min(upto, key=lambda j: size[j], default=None)
    return None if stop is None else points[stop][0], *((None, None) if best is None else points[best])


# Spark sets up the state in a process of its own, which may not find this library: the code travels with the query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EarlyStop(StatefulProcessor):
    """Of several summaries for an iteration, the one modified last counts, then the one with the greatest path."""

    def __init__(self, patience: int):
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.losses = handle.getMapState("losses", "iteration int", "modified long, path string, val_loss double")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for r in rows:
            at, new = (r.iteration,), (r.modified, r.path, r.val_loss)
            if not self.losses.containsKey(at) or tuple(self.losses.getValue(at))[:2] < new[:2]:
                self.losses.updateValue(at, new)
        points = sorted((k[0], v[2]) for k, v in self.losses.iterator() if v[2] is not None)
        stop, best, loss = stop_signal(points, self.patience)
        yield Row(study_id=key[0], val_points=len(points), stop_iteration=stop, best_iteration=best, best_val_loss=loss)


def live_early_stop(spark: SparkSession, base: str, work: str | None = None, patience: int = 2, files_per_batch: int | None = None) -> DataFrame:
    """The current signal of each study: stop_iteration is the first at which the last `patience` validations brought no
    improvement, null while the study should go on. Running it again with the same ``work`` folder resumes."""
    work = work.rstrip("/") if work else fresh_dir(spark, "live_early_stop")
    sink = ChangelogSink(spark, f"{work}/signals", SIGNAL, ["study_id"])
    summaries = summary_losses(stream_table(spark, base, "iteration_files", files_per_batch)).withColumn("modified", F.unix_micros("modified"))
    signals = summaries.groupBy("study_id").transformWithState(
        EarlyStop(patience), SIGNAL, "Update", "None")
    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only one that holds this kind of state
    try:
        run_available(signals.writeStream.outputMode("update").foreachBatch(sink.write), f"{work}/_checkpoints/signals")
    finally:
        spark.conf.set(PROVIDER, provider)
    return sink.current()
