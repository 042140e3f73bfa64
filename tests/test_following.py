"""Growing log files and live early stopping, with files and summaries made up for the tests."""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timedelta

from convlake.operators import runs
from convlake.sources.growing_files import GrowingFilesReader
from convlake.streaming.early_stop import live_early_stop, stop_signal
from convlake.streaming.log_files import follow_log_files

LINES = ["{'loss': '4.5', 'epoch': '0.1'}\r", "", "{'eval_loss': '3.1'}", "{'loss': '1.2.3'}", "é ü", "{'loss': '0.25'} {'loss': '9'}", "step " * 30, "{'loss':   '.5'}"]


def plain_points(path: str, content: bytes) -> set[tuple]:
    out, at = set(), 0
    for no, line in enumerate(content.split(b"\n")[:-1], 1):
        loss = {0: 4.5, 5: 0.25, 7: 0.5}.get(LINES.index(line.decode()))
        out |= {(path, no, at, loss)} if loss else set()
        at += len(line) + 1
    return out


def test_each_loss_point_once_while_files_grow(spark):
    draw, logs, work = random.Random(4), tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="work-")
    whole = {f"s1/iter_{k}/run.log": "".join(f"{draw.choice(LINES)}\n" for _ in range(60)).encode() for k in range(3)} | {"s1/other.txt": b"{'loss': '1'}\n"}
    for share in (0, 0.31, 0.32, 0.9, 1):  # most of these end inside a line
        for n, (path, content) in enumerate(whole.items()):
            if n != 1 or share > 0.5:  # one file appears later
                os.makedirs(os.path.dirname(f"{logs}/{path}"), exist_ok=True)
                with open(f"{logs}/{path}", "wb") as file:
                    file.write(content[: int(len(content) * share)])
        found = follow_log_files(spark, logs, work, stretch=150).collect()
        want = {p for path, content in whole.items() if path.endswith(".log") and os.path.exists(f"{logs}/{path}") for p in plain_points(path, content[: int(len(content) * share)])}
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_short_files_share_a_task():
    start, end = {"a.log": 10}, {"a.log": 30, **{f"b{k}.log": 20 for k in range(8)}, "long.log": 250}
    tasks = [t.stretches for t in GrowingFilesReader("/logs", ".log", 100).partitions(start, end)]
    assert [sum(s.end - s.first for s in t) for t in tasks] == [100, 80, 100, 100, 50]
    read = {path: sorted((s.first, s.end) for t in tasks for s in t if s.path == path) for path in end}
    assert read == {"a.log": [(10, 30)], **{f"b{k}.log": [(0, 20)] for k in range(8)}, "long.log": [(0, 100), (100, 200), (200, 250)]}


def test_early_stop_in_any_order(spark):
    draw, src, work = random.Random(8), tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    rows = []
    for study in range(12):
        for i in [*range(9), 3]:  # one iteration is summarised twice
            loss = draw.choice([None, "Infinity", draw.randint(1, 6), draw.randint(1, 6)])
            body = f'{{"iteration": {i}, "val_metrics": {{"val_loss": {json.dumps(loss) if loss != "Infinity" else loss}}}}}'
            rows.append((f"runs/s{study}/{len(rows)}.json", study, datetime(2025, 1, 1) + timedelta(minutes=draw.randint(0, 99)), body))
    rows.append(("runs/s99/1.json", 99, datetime(2025, 1, 1), '{"iteration": 1'))
    draw.shuffle(rows)
    schema = "path string, study_id long, modified timestamp, body string"
    for n in range(2):
        spark.createDataFrame(rows[n::2], schema).coalesce(1).write.parquet(f"{src}/iteration_files-{n}.parquet")
        found = {r.study_id: r for r in live_early_stop(spark, src, work).collect()}
    files = spark.createDataFrame(rows, schema)
    want = {r.study_id: (r.val_points, r.stop_iteration) for r in runs.early_stop(files).collect()}
    assert {k: (r.val_points, r.stop_iteration) for k, r in found.items()} == want
    losses = {(r.study_id, r.iteration): r.val_loss for r in runs.history(files).collect() if r.val_loss is not None}
    for study, r in found.items():
        least = min(((v, i) for (s, i), v in losses.items() if s == study and (r.stop_iteration is None or i <= r.stop_iteration)), default=(None, None))
        assert (r.best_val_loss, r.best_iteration) == least


def test_stop_signal():
    assert stop_signal([], 2) == (None, None, None)
    assert stop_signal([(1, 5.0), (4, 4.0), (7, 4.5), (9, 4.0), (12, 1.0)], 2) == (9, 4, 4.0)
    assert stop_signal([(1, float("nan")), (2, float("inf"))], 1) == (None, 2, float("inf"))
