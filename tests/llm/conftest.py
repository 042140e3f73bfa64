"""Small tables for the text operators. All texts here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from sample_text import SENTENCE


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (id, text) rows, with columns whose names the operators use inside."""

    def make(rows: list[tuple[int | None, str | None]], columns: str = "doc_id long, text string, node string, x int, `a.b` int") -> DataFrame:
        return spark.createDataFrame([(i, t, "n", 1, 2) for i, t in rows], columns)

    return make


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, one without letters, a repeated row, ties, a missing id, a very long text, other scripts."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "!!! 123"), (5, SENTENCE), (5, SENTENCE), (6, SENTENCE), (None, SENTENCE), (7, "word " * 30_000),
            (8, "x" * 200_000), (9, "日本語のテキスト é\u00a0è \U0001f600"), (10, SENTENCE.upper())]
