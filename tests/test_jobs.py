"""Jobs that write their results, and the queries on training data and model stages, against plain-Python versions."""

from __future__ import annotations

import json
import math
import re
import tempfile
from collections import Counter, defaultdict
from datetime import datetime
from glob import glob

import brute
import pytest
from compare import assert_same, rows_of

from convlake.operators import augment, storage
from convlake.plans import augment as aug
from convlake.plans import evaluation as ev
from convlake.plans import jobs
from convlake.plans import runs as rn


def same_rows(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(a.columns).collect()))


def identity(turns) -> str:
    fields = [{k: brute.text_value(t, k) if isinstance(t, dict) and t.get(k) is not None else None for k in ("from", "value")} for t in turns]
    return json.dumps(fields)


def finite(x) -> bool:
    return x is not None and math.isfinite(x)


def mean(xs):
    return math.fsum(xs) / len(xs) if xs else None


@pytest.mark.parametrize("job, plain", [
    (jobs.summarise_runs, rn.run_metrics_from_logs), (jobs.write_study_report, rn.study_report),
    (jobs.ingest_benchmarks, ev.benchmark_ingest), (jobs.plan_retention, ev.retention_plan)])
def test_jobs_return_what_they_wrote(spark, base, job, plain):
    out = tempfile.mkdtemp(prefix="jobs-")
    assert same_rows(plain(spark, base), job(spark, base, out))
    assert same_rows(plain(spark, base), job(spark, base, out))  # once more into the same folder


def test_training_text(spark, base):
    want = []
    for row, turns in brute.readable_lines(rows_of(base, "corpus_lines")):
        names = {"human": "user", "gpt": "assistant"}
        msgs = [(names.get(brute.text_value(t, "from"), brute.text_value(t, "from")), brute.text_value(t, "value").strip()) for t in turns]
        system = msgs.pop(0)[1] + "\n\n" if msgs and msgs[0][0] == "system" else ""
        good = bool(msgs) and all(r == ("user", "assistant")[i % 2] for i, (r, _) in enumerate(msgs))
        text = "".join(f"<start_of_turn>{'user' if r == 'user' else 'model'}\n{system if i == 0 else ''}{c}<end_of_turn>\n" for i, (r, c) in enumerate(msgs))
        want.append({"line_id": row["line_id"], "text": text if good else "", "rendered": good})
    out = tempfile.mkdtemp(prefix="texts-")
    assert_same(jobs.training_text(spark, base, out), want, ["line_id", "text", "rendered"])
    assert spark.read.parquet(f"{out}/not_rendered").count() == sum(not r["rendered"] for r in want)


def test_turns_to_corpus(spark, base):
    places = defaultdict(set)
    names = {"user": "human", "assistant": "gpt"}
    turns = rows_of(base, "conversations")
    for r in turns:
        if r["turn"] is not None:
            places[r["conv_id"]].add((r["turn"], names.get(r["role"], r["role"] or ""), r["text"] or ""))
    want = [{"conv_id": c, "conversations": [{"from": f, "value": v} for _, f, v in sorted(t)], "n_turns": len(t)} for c, t in places.items()]
    out = tempfile.mkdtemp(prefix="turns-")
    assert_same(jobs.turns_to_corpus(spark, base, out), want, ["conv_id", "conversations", "n_turns"])
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(r["turn"] is None for r in turns)


def test_append_general_pairs(spark, base):
    lines = rows_of(base, "corpus_lines")
    pairs = {}
    for r, turns in brute.readable_lines(lines):
        if (r["dataset"], r["split"], r["version"]) == ("general-qa", "train", 0) and len(turns) == 2 and all(isinstance(t, dict) for t in turns):
            texts = tuple(t.get("value") for t in turns)
            if [t.get("from") for t in turns] == ["human", "gpt"] and all(isinstance(x, str) for x in texts):
                pairs[texts] = min(r["line_id"], pairs.get(texts, r["line_id"]))
    newest = {}
    for r in lines:
        if r["split"] == "train" and r["dataset"] != "general-qa":
            newest[r["dataset"]] = max(r["version"], newest.get(r["dataset"], 0))
    want = [{**r, "appended": False} for r in lines if r["split"] == "train" and newest.get(r["dataset"]) == r["version"]]
    want += [{"dataset": d, "version": v, "line_id": i, "appended": True} for d, v in newest.items() for i in pairs.values()]
    out = tempfile.mkdtemp(prefix="append-")
    for _ in range(2):  # the second run appends nothing more
        assert_same(jobs.append_general_pairs(spark, base, out), want, ["dataset", "version", "line_id", "appended"])
    written = [json.loads(line) for f in glob(f"{out}/corpus/*/*/*.json") for line in open(f, encoding="utf-8")]
    assert Counter(tuple(t["value"] for t in w["conversations"]) for w in written) == {p: len(newest) for p in pairs if newest}


def test_pairs_need_two_texts(spark):
    # made-up lines: a number is no text, equal pairs count once, and case matters
    raws = ['{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}'] * 2 + [
        '{"conversations": [{"from": "human", "value": "A"}, {"from": "gpt", "value": "b"}]}',
        '{"conversations": [{"from": "human", "value": 1}, {"from": "gpt", "value": "b"}]}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt"}]}', '{"conversations": [3, 4]}', '{}', 'x']
    lines = spark.createDataFrame([(i, "q", "train", 0, r) for i, r in enumerate(raws)], "line_id long, dataset string, split string, version int, raw string")
    assert sorted(r.line_id for r in augment.instruction_pairs(lines, "q").collect()) == [0, 2]


def test_template_balance(spark, base):
    templates = {(t["family"], t["key"]): t for t in rows_of(base, "template_catalog")}
    counts = defaultdict(Counter)
    for r, turns in brute.readable_lines(rows_of(base, "corpus_lines")):
        if r["split"] == "train":
            counts[r["dataset"], r["version"]][identity(turns)] += 1
    want = [{"dataset": d, "version": v, **t, "copies": c[identity(t["turns"])], "share": c[identity(t["turns"])] / c.total()}
            for (d, v), c in counts.items() for t in templates.values()]
    assert_same(aug.template_balance(spark, base), want, ["dataset", "version", "family", "key", "in_mix", "copies", "share"])


def test_leak_free_loss(spark, base):
    lines = list(brute.readable_lines(rows_of(base, "corpus_lines")))
    train = {identity(t) for r, t in lines if r["split"] == "train"}
    leaked = {r["line_id"] for r, t in lines if identity(t) in train}
    groups = defaultdict(list)
    for s in rows_of(base, "eval_scores"):
        if finite(s["loss"]):
            groups[s["run_id"], s["iteration"], s["split"]].append((s["loss"], s["sample_id"] in leaked))
    want = [{"run_id": r, "iteration": i, "split": s, "scores": len(x), "leaked": sum(k for _, k in x), "mean_loss": mean([v for v, _ in x]),
             "clean_loss": mean([v for v, k in x if not k])} for (r, i, s), x in groups.items()]
    assert_same(ev.leak_free_loss(spark, base), want, ["run_id", "iteration", "split", "scores", "leaked", "mean_loss", "clean_loss"])


def test_prune_degradation(spark, base):
    newest = {}
    for s in sorted(rows_of(base, "stage_scores"), key=lambda s: (s["scored_at"], s["score_id"])):
        if finite(s["loss"]):
            newest[s["run_id"], s["stage"], s["sample_id"]] = s["loss"]
    groups = defaultdict(list)
    for (run, stage, sample), loss in newest.items():
        if stage in ("pruned", "recovered") and (run, "tuned", sample) in newest:
            groups[run, stage].append((newest[run, "tuned", sample], loss))
    want = []
    for (run, stage), x in groups.items():
        t, p = math.exp(mean([a for a, _ in x])), math.exp(mean([b for _, b in x]))
        want.append({"run_id": run, "stage": stage, "samples": len(x), "tuned_perplexity": t, "perplexity": p, "worse_samples": sum(b > a for a, b in x),
                     "acceptable": 100 * (p / t - 1) < 10})
    got = ev.prune_degradation(spark, base)
    assert_same(got, want, ["run_id", "stage", "samples", "tuned_perplexity", "perplexity", "worse_samples", "acceptable"])
    assert all(math.isclose(r.degradation_pct, 100 * (r.perplexity / r.tuned_perplexity - 1), abs_tol=1e-9) for r in got.collect())


def test_iteration_summaries(spark, base):
    newest, scores = {}, defaultdict(list)
    for r in rows_of(base, "log_lines"):
        newest[r["run_id"]] = max(newest.get(r["run_id"], ()), (r["file_mtime"], r["log_path"], r["study_id"], r["iteration"]))
    for s in rows_of(base, "eval_scores"):
        if s["split"] == "valid" and finite(s["loss"]):
            scores[s["run_id"], s["iteration"]].append(s["loss"])
    want = []
    for m in rn.run_metrics_from_logs(spark, base).collect():
        _, _, study, iteration = newest[m.run_id]
        found, checked = scores[m.run_id, iteration], iteration % 3 == 0
        val = mean(found) if found else math.inf
        want.append({"run_id": m.run_id, "study_id": study, "iteration": iteration, "loss": m.final_loss, "avg_loss": m.avg_last10, "perplexity": m.perplexity,
                     "num_steps": m.n_points, "val_loss": val if checked else None, "val_perplexity": math.exp(val) if checked else None,
                     "num_samples": len(found) if checked else None, "overfitting": checked and finite(m.final_loss) and finite(val) and val > 1.5 * m.final_loss})
    out = tempfile.mkdtemp(prefix="summaries-")
    assert_same(jobs.summarise_iterations(spark, base, out), want, list(want[0]))
    written = [json.loads(line) for f in glob(f"{out}/iteration_summaries/*.json") for line in open(f, encoding="utf-8")]
    assert len(written) == len(want) and all(set(w) == set(want[0]) for w in written)


def test_release_manifest(spark, base):
    files, best = rows_of(base, "file_inventory"), {r.study_id: r.best_iteration for r in rn.study_report(spark, base).collect()}
    paths = {r.study_id: r.model_path for r in rn.iteration_history_ingest(spark, base).collect() if best[r.study_id] == r.iteration}
    want = []
    for study, iteration in best.items():
        folder = paths[study] or f"outputs/s{study}/iter_{iteration}"
        chosen = [f for f in files if f["dir"] == folder]
        steps = [f for f in files if re.fullmatch(re.escape(folder) + r"/checkpoint-[0-9]+", f["dir"])]
        if not chosen and steps:
            top = max(steps, key=lambda f: (f["modificationTime"], int(f["dir"].rsplit("-", 1)[1])))["dir"]
            chosen = [f for f in steps if f["dir"] == top]
        want += [{"study_id": study, "iteration": iteration, **f} for f in chosen]
    out = tempfile.mkdtemp(prefix="release-")
    assert_same(jobs.write_release_manifest(spark, base, out), want, ["study_id", "iteration", "dir", "path", "length"])
    assert spark.read.parquet(f"{out}/without_files").count() == len(best) - len({w["study_id"] for w in want})


def test_release_prefers_the_model_folder(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    files = spark.createDataFrame(
        [("m/w", "m", early, 1), ("m/checkpoint-9/w", "m/checkpoint-9", late, 2), ("n/checkpoint-9/w", "n/checkpoint-9", late, 3),
         ("n/checkpoint-10/w", "n/checkpoint-10", late, 0), ("n/checkpoint-10/v", "n/checkpoint-10", early, 4), ("n/Checkpoint-11/w", "n/Checkpoint-11", late, 5)],
        "path string, dir string, modificationTime timestamp, length long")
    models = spark.createDataFrame([(1, 1, "m"), (2, 1, "n"), (3, 1, "gone")], "study_id long, iteration int, folder string")
    assert sorted(r.path for r in storage.release_manifest(files, models).collect()) == ["m/w", "n/checkpoint-10/v", "n/checkpoint-10/w"]
