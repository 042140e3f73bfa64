"""The test tables as plain rows, and comparison of results with expected rows."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def rows_of(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def coarse(x):
        if isinstance(x, float) and math.isfinite(x):
            return round(x, 6)
        if isinstance(x, tuple):
            return tuple(coarse(y) for y in x)
        return x
    return repr(tuple(coarse(x) for x in row))


def normalise(rows, columns) -> list[tuple]:
    out = []
    for r in rows:
        get = (lambda c: r[c]) if isinstance(r, dict) else (lambda c: getattr(r, c) if not hasattr(r, "asDict") else r[c])
        out.append(tuple(_norm(get(c)) for c in columns))
    return sorted(out, key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same(df, expected: list[dict], columns: list[str]):
    got = normalise(df.collect(), columns)
    want = normalise(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"\n got  {g}\n want {w}"
