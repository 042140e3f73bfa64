"""Text expressions: white-space tokens, trimming and role names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as Unicode has it, so that no-break and ideographic spaces count too.
TOKEN_PATTERN = r"(?U)\S+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"(?U)\A\s++|(?<!\s)\s++\z", "")


def token_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(_c(text), F.lit(TOKEN_PATTERN)), F.lit(0))


def tokens(text: Column | str) -> Column:
    """The white-space tokens of a text, in order."""
    return F.regexp_extract_all(F.coalesce(_c(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def turn_values(conv: Column | str) -> Column:
    """Turn values with missing ones as empty strings."""
    return F.transform(_c(conv), lambda t: F.coalesce(t["value"], F.lit("")))


def conversation_text(conv: Column | str) -> Column:
    """All turn values joined by one line break."""
    return F.array_join(turn_values(conv), "\n")


def conversation_tokens(conv: Column | str) -> Column:
    """Token count over all turn values of a conversation."""
    return F.aggregate(
        F.transform(_c(conv), lambda t: token_count(t["value"])), F.lit(0), lambda acc, n: acc + n
    )


def map_role(role: Column) -> Column:
    """Project role names: human -> user, gpt -> assistant, anything else unchanged (exact match)."""
    return F.when(role == "human", F.lit("user")).when(role == "gpt", F.lit("assistant")).otherwise(role)


def role_letter(role: Column) -> Column:
    """One letter per raw role for shape strings: s, h, g, t, or x for anything else or missing."""
    return (
        F.when(role == "system", F.lit("s"))
        .when(role == "human", F.lit("h"))
        .when(role == "gpt", F.lit("g"))
        .when(role == "tool", F.lit("t"))
        .otherwise(F.lit("x"))
    )
