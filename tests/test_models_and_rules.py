"""Word-order scores, checkpoints to keep and tables of delete patterns, against plain versions of their definitions."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from compare import rows_of

from convlake.operators import storage, tokens
from convlake.plans import jobs


def test_bigram_perplexity(spark):
    """Conversations made up for the test."""
    draw, rows = random.Random(3), []
    for k in range(60):
        words = " ".join(draw.choice(["a", "b", "c", "d e", "the", "The"]) for _ in range(draw.randint(0, 9))) + (" new" if k % 9 == 0 else "")
        raw = json.dumps({"conversations": [{"from": "human", "value": words}, {"from": "gpt", "value": None}, {"value": " x\ny "}][: draw.randint(0, 3)]})
        rows.append((k, "ab"[k % 2], ["train", "train", "valid", "test"][k // 2 % 4], 0, raw if k % 11 else raw[:-1]))
    found = tokens.bigram_perplexity(spark.createDataFrame(rows, "line_id long, dataset string, split string, version int, raw string")).collect()
    lines = [(d, s, " ".join(t["value"] or "" for t in json.loads(raw)["conversations"]).split()) for k, d, s, _, raw in rows if k % 11]
    want = {}
    for name in "ab":
        pairs = Counter(p for d, s, t in lines if d == name and s == "train" for p in zip(["", *t], t))
        c_v, n_v, m = Counter(), Counter(), Counter(w for _, w in pairs)
        for (v, _), n in pairs.items():
            c_v[v] += n
            n_v[v] += 1

        def p(w, v):
            q = (max(m[w] - 0.75, 0) + 0.75 * len(m) / (len(m) + 1)) / len(pairs)
            return (max(pairs[v, w] - 0.75, 0) + 0.75 * n_v[v] * q) / c_v[v] if c_v[v] else q

        assert all(math.isclose(sum(p(w, v) for w in [*m, "unknown"]), 1) for v in [*c_v, "unknown"])
        for split in ("valid", "test"):
            losses = [sum(-math.log(p(w, v)) for v, w in zip(["", *t], t)) / len(t) for d, s, t in lines if (d, s) == (name, split) and t]
            want[name, split] = (len(losses), sum(losses) / len(losses))
    assert {(r.dataset, r.split): (r.samples, pytest.approx(r.loss)) for r in found} == want
    assert all(math.isclose(r.perplexity, math.exp(r.loss)) for r in found)


def test_best_and_newest_checkpoint(spark, base):
    folders = defaultdict(dict)
    for f in rows_of(base, "file_inventory"):
        owner, _, name = f["dir"].rpartition("/")
        if re.fullmatch("checkpoint-[0-9]+", name):
            size, time = folders[owner].get((int(name[11:]), f["dir"]), (0, f["modificationTime"]))
            folders[owner][int(name[11:]), f["dir"]] = size + f["length"], max(time, f["modificationTime"])
    logs = defaultdict(dict)
    for r in rows_of(base, "log_lines"):
        logs[f"outputs/s{r['study_id']}/iter_{r['iteration']}"].setdefault((r["file_mtime"], r["log_path"]), {})[r["line_no"]] = r["line"]
    want = set()
    for owner, saved in folders.items():
        scores, points = {}, 0
        for _, line in sorted(logs[owner][max(logs[owner])].items()) if logs[owner] else ():
            number = r"\s*'(\d+\.?\d*|\.\d+)'"
            if found := re.search("'eval_loss':" + number, line):
                at = max((k for k in saved if k[0] <= 5 * points), default=None)
                scores[at] = min(float(found[1]), scores.get(at, math.inf))
            first = re.search(r"'loss':\s*'([0-9.]+)'", line)
            points += bool(first and re.fullmatch(r"\d+\.?\d*|\.\d+", first[1]))
        scores.pop(None, None)
        best = min(scores, key=lambda k: (scores[k], k), default=None)
        newest = max(saved, key=lambda k: (saved[k][1], k))
        want |= {(owner, k[1], size, scores.get(k), k == newest, k == best, k in (newest, best)) for k, (size, _) in saved.items()}
    found = [tuple(r) for r in jobs.plan_best_and_newest(spark, base).collect()]
    assert len(found) == len(want) and set(found) == want


def test_pattern_table(spark):
    """Paths and patterns made up for the test."""
    draw = random.Random(6)

    def name(letters: str) -> str:
        return "".join(draw.choice(letters) for _ in range(draw.randint(1, 3)))

    paths = {"/".join(name("ab.") for _ in range(draw.randint(1, 4))) for _ in range(300)} | {"a/b\\Ec", "a//b", "/a", "a/new\nline", "a?b"}
    patterns = ["/".join(draw.choice([name("ab."), name("ab*"), "**", "*"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    patterns += [f"runs/{k}/**" for k in range(3000)] + ["a/b\\E*", "a?b", "a/*", "a/*", "", None]
    files = spark.createDataFrame([(p, len(p)) for p in paths], "path string, length long")
    found = storage.match_patterns(files, spark.createDataFrame([(p,) for p in patterns], "pattern string")).collect()

    def regex(pattern: str) -> re.Pattern:
        return re.compile("".join({"**": ".*", "*": "[^/]*"}.get(t, re.escape(t)) for t in re.split(r"(\*\*|\*)", pattern)), re.S)

    want = {(p, q, len(p)) for q in set(patterns) - {None} for p in paths if regex(q).fullmatch(p)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
