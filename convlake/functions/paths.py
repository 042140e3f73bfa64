"""Path expressions for file listings: parent folders, names, top-level folder and glob patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKPOINT_FOLDER = r"^checkpoint-([0-9]+)$"
LOG_NAME = r"^training_.*\.log$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parent(path: Column | str) -> Column:
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def name(path: Column | str) -> Column:
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def top(path: Column | str) -> Column:
    return F.regexp_extract(_c(path), r"^([^/]*)", 1)


def glob_to_regex(glob: str) -> str:
    """``*`` matches any characters except ``/``, ``**`` any characters; the whole path must match."""
    out, i = [], 0
    while i < len(glob):
        if glob.startswith("**", i):
            out.append(".*")
            i += 2
        elif glob[i] == "*":
            out.append("[^/]*")
            i += 1
        elif glob[i] == "?":
            out.append("[^/]")
            i += 1
        else:
            out.append(re.escape(glob[i]))
            i += 1
    return "^" + "".join(out) + "$"
