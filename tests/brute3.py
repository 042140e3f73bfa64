"""Plain-Python versions of the history, resume, configuration and tool-usage queries, written from their
definitions and used as test oracles on small tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import brute

# ---- iteration summaries ---------------------------------------------------------------------------------


def _readable_objects(files):
    """Latest readable summary per (study_id, iteration): greatest modified, then greatest path."""
    best = {}
    for f in files:
        try:
            obj = json.loads(f["body"])
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        it = obj.get("iteration")
        if isinstance(it, bool) or not isinstance(it, (int, float)):
            continue
        key = (f["study_id"], int(it))
        rank = (f["modified"], f["path"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, obj)
    return {k: obj for k, (_, obj) in best.items()}


def _num(v, kind=float):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if kind is int:
        return int(v) if not (isinstance(v, float) and not math.isfinite(v)) else None
    return float(v)


def _ts(text):
    if not isinstance(text, str):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


def history_full(files):
    out = []
    for (study, it), obj in _readable_objects(files).items():
        cfg = obj.get("config") if isinstance(obj.get("config"), dict) else {}
        train = obj.get("train_metrics") if isinstance(obj.get("train_metrics"), dict) else None
        if train is None:
            train = obj.get("metrics") if isinstance(obj.get("metrics"), dict) else {}
        val = obj.get("val_metrics") if isinstance(obj.get("val_metrics"), dict) else {}
        over = obj.get("overfitting") if isinstance(obj.get("overfitting"), dict) else {}
        flag = over.get("overfitting")
        out.append({
            "study_id": study, "iteration": it, "ts": _ts(obj.get("timestamp")),
            "learning_rate": _num(cfg.get("learning_rate")), "max_steps": _num(cfg.get("max_steps"), int),
            "batch_size_per_device": _num(cfg.get("batch_size_per_device"), int),
            "lora_r": _num(cfg.get("lora_r"), int), "lora_alpha": _num(cfg.get("lora_alpha"), int),
            "dataset_path": cfg.get("dataset_path") if isinstance(cfg.get("dataset_path"), str) else None,
            "train_loss": _num(train.get("loss")), "train_avg_loss": _num(train.get("avg_loss")),
            "train_perplexity": _num(train.get("perplexity")), "num_steps": _num(train.get("num_steps"), int),
            "val_loss": _num(val.get("val_loss")), "val_perplexity": _num(val.get("val_perplexity")),
            "val_samples": _num(val.get("num_samples"), int),
            "overfitting": flag if isinstance(flag, bool) else None,
            "model_path": obj.get("model_path") if isinstance(obj.get("model_path"), str) else None,
        })
    return out


def resume_point(files):
    last = {}
    for h in history_full(files):
        if h["study_id"] not in last or h["iteration"] > last[h["study_id"]]["iteration"]:
            last[h["study_id"]] = h
    return [{"study_id": s, "last_iteration": h["iteration"], "next_iteration": h["iteration"] + 1,
             **{k: h[k] for k in ("learning_rate", "max_steps", "lora_r", "lora_alpha", "dataset_path")}}
            for s, h in last.items()]


def config_compare(files):
    groups = defaultdict(list)
    for h in history_full(files):
        groups[(h["lora_r"], h["lora_alpha"], h["learning_rate"])].append(h)
    out = []
    for (r, a, lr), rows in groups.items():
        fin = [h["train_loss"] for h in rows if h["train_loss"] is not None and math.isfinite(h["train_loss"])]
        out.append({"lora_r": r, "lora_alpha": a, "learning_rate": lr, "iterations": len(rows), "finite": len(fin),
                    "min_loss": min(fin) if fin else None, "mean_loss": sum(fin) / len(fin) if fin else None,
                    "studies": len({h["study_id"] for h in rows})})
    return out


def val_schedule(files, interval=3):
    out = []
    for h in history_full(files):
        scheduled = h["iteration"] % interval == 0
        validated = h["val_loss"] is not None
        out.append({"study_id": h["study_id"], "iteration": h["iteration"], "scheduled": scheduled,
                    "validated": validated, "off_schedule": scheduled != validated})
    return out


# ---- corpus and tool usage ---------------------------------------------------------------------------------


def standardize_nested(lines):
    out = []
    for r, turns in brute.readable_lines(lines):
        msgs = []
        for t in turns:
            role = brute.text_value(t, "from")
            msgs.append({"role": brute.ROLE_MAP.get(role, role), "content": brute.text_value(t, "value")})
        out.append({"line_id": r["line_id"], "messages": msgs})
    return out


def first_n_valid(lines, dataset, split="train", n=100):
    picked = sorted(
        ((r["path"], r["line_no"], r["line_id"], turns) for r, turns in brute.readable_lines(lines)
         if r["dataset"] == dataset and r["split"] == split and r["version"] == 0),
        key=lambda x: (x[0], x[1]))[:n]
    out = []
    for rank, (_, _, line_id, turns) in enumerate(picked, start=1):
        gpt = [t for t in turns if isinstance(t, dict) and t.get("from") == "gpt"]
        preview = brute.text_value(gpt[-1], "value")[:500] if gpt else ""
        out.append({"rank": rank, "line_id": line_id, "preview": preview})
    return out


def distinct_conversations(lines):
    """Exact (dataset, version) -> (readable lines, distinct conversations)."""
    seen = defaultdict(set)
    count = Counter()
    for r, turns in brute.readable_lines(lines):
        key = (r["dataset"], r["version"])
        count[key] += 1
        seen[key].add(brute.conv_key(turns))
    return {k: (count[k], len(seen[k])) for k in count}


def unknown_tools(lines, catalog):
    names = {c["name"] for c in catalog}
    calls = defaultdict(list)
    for c in brute.tool_calls(lines):
        if c["valid"] and c["name"] not in names:
            calls[c["name"]].append(c["line_id"])
    return [{"name": k, "calls": len(v), "lines": len(set(v)), "first_line_id": min(v)} for k, v in calls.items()]


def tool_complexity(lines):
    per_line = Counter()
    dataset = {}
    for c in brute.tool_calls(lines):
        per_line[c["line_id"]] += 1
        dataset[c["line_id"]] = c["dataset"]
    groups = defaultdict(list)
    for line, n in per_line.items():
        groups[(dataset[line], min(n, 3))].append(n)
    return [{"dataset": d, "complexity": c, "conversations": len(v), "avg_calls": sum(v) / len(v)}
            for (d, c), v in groups.items()]


def tool_topk(lines, k=10):
    counts = Counter(c["name"] for c in brute.tool_calls(lines) if c["valid"])
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [{"rank": i, "name": name, "calls": n} for i, (name, n) in enumerate(top, start=1)]


def result_size_flags(lines, large_chars=4000):
    out = []
    for r, turns in brute.readable_lines(lines):
        for i, t in enumerate(turns):
            if not isinstance(t, dict) or t.get("from") != "tool":
                continue
            obj = brute.parse_object(brute.text_value(t, "value").strip())
            if obj is None or "content" not in obj:
                continue
            content = obj["content"]
            size = len(content) if isinstance(content, str) else len(
                json.dumps(content, separators=(",", ":"), ensure_ascii=False))
            if size == 0 or size > large_chars:
                out.append({"line_id": r["line_id"], "turn": i, "size": size, "flag": "empty" if size == 0 else "large"})
    return out


def corpus_prepare(lines, version=0, max_tokens=2048, dataset=None):
    out = []
    for r, turns in brute.readable_lines(lines):
        if r["version"] != version or (dataset is not None and r["dataset"] != dataset):
            continue
        roles = [brute.ROLE_MAP.get(brute.text_value(t, "from"), brute.text_value(t, "from")) for t in turns]
        n = brute.n_tokens(turns)
        out.append({"line_id": r["line_id"], "split": r["split"], "n_turns": len(turns), "roles": roles,
                    "n_tokens": n, "truncated": n > max_tokens})
    return out
