"""Strict JSON-line checks and typed parsing of conversation records.

Spark's JSON reader stops after the first complete value and ignores what follows, so a line such as
``{"a": 1} junk`` would pass a plain ``from_json``. The checks here make "exactly one JSON object" exact:

* ``[raw]`` is parsed strictly; text after the object but inside the brackets makes it fail;
* ``[raw,0]`` must hold exactly two elements, which rules out a raw text that closes the bracket itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON only: no single-quoted strings and no NaN/Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TURN_TYPE = "struct<`from`: string, value: string>"
TURNS_TYPE = f"array<{TURN_TYPE}>"
RECORD_IN_ARRAY = f"array<struct<conversations: {TURNS_TYPE}>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(raw: Column | str) -> Column:
    """Empty or only white space."""
    return F.coalesce(_c(raw).rlike(r"^\s*$"), F.lit(True))


def is_single_value(raw: Column | str, options: dict | None = None) -> Column:
    """True when nothing but white space follows the first JSON value of raw.

    Without ``options`` the value must be standard JSON. With a ``from_json`` option map it is read with
    those options instead, e.g. accepting NaN and Infinity as summary files write them.
    """
    wrapped = F.concat(F.lit("["), _c(raw), F.lit(",0]"))
    if options is None:
        return F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))
    return F.coalesce(F.size(F.from_json(wrapped, "array<string>", options)) == 2, F.lit(False))


def parse_record(raw: Column | str) -> Column:
    """The record wrapped in a one-element array, parsed with the conversation schema (null if not JSON)."""
    return F.from_json(F.concat(F.lit("["), _c(raw), F.lit("]")), RECORD_IN_ARRAY, STRICT_JSON)


def parse_turns(raw: Column | str) -> Column:
    """The turns of a record read one by one, for conversations in which some are not objects: those become turns
    without ``from`` and ``value``, and the others keep theirs."""
    texts = F.get(F.from_json(F.concat(F.lit("["), _c(raw), F.lit("]")), "array<struct<conversations: array<string>>>", STRICT_JSON), 0)
    return F.transform(texts["conversations"], lambda t: F.coalesce(
        F.when(t.startswith("{"), F.from_json(t, TURN_TYPE, STRICT_JSON)), F.struct(
            F.lit(None).cast("string").alias("from"), F.lit(None).cast("string").alias("value"))))


def is_readable(parsed: Column, raw: Column | str) -> Column:
    """raw is exactly one JSON object (white space around it allowed)."""
    return F.coalesce((F.size(parsed) == 1) & F.get(parsed, 0).isNotNull() & is_single_value(raw), F.lit(False))


def json_kind(raw: Column | str) -> Column:
    """empty | object | not_object | invalid, classifying a raw line."""
    any_value = F.from_json(F.concat(F.lit("["), _c(raw), F.lit("]")), "array<string>", STRICT_JSON)
    single = F.coalesce(F.size(any_value) == 1, F.lit(False)) & is_single_value(raw)
    return (
        F.when(is_blank(raw), F.lit("empty"))
        .when(is_readable(parse_record(raw), raw), F.lit("object"))
        .when(single, F.lit("not_object"))
        .otherwise(F.lit("invalid"))
    )


def with_conversation(df, raw_col: str = "raw", out: str = "conv", readable_col: str = "readable"):
    """Add ``readable`` and the parsed turns ``conv`` (empty array when absent or null, null when unreadable)."""
    parsed = df.withColumn("_rec", parse_record(raw_col))
    readable = is_readable(F.col("_rec"), raw_col)
    turns = F.coalesce(F.get(F.col("_rec"), 0)["conversations"], parse_turns(raw_col), F.array().cast(TURNS_TYPE))
    return (
        parsed.withColumn(readable_col, readable)
        .withColumn(out, F.when(F.col(readable_col), turns))
        .drop("_rec")
    )


def readable_conversations(corpus, *keep: str):
    """Readable corpus lines with their turns as ``conv``; keeps the listed columns."""
    cols = list(dict.fromkeys([*keep, "raw"]))
    return with_conversation(corpus.select(*cols)).filter("readable").drop("raw", "readable")


def kinds_besides_text(raw: Column | str) -> Column:
    """Positions and types of the ``from`` and ``value`` entries that are neither texts nor null, such as numbers; parsed
    turns hold these as text. Empty for most lines, which are not parsed for this."""
    turns = F.get(F.from_json(F.concat(F.lit("["), _c(raw), F.lit("]")), "array<struct<conversations: array<variant>>>", STRICT_JSON), 0)["conversations"]

    def kind(turn: Column, place: Column, name: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get(turn, f"$.{name}", "variant"))
        return F.when(~found.isin("STRING", "VOID"), F.concat_ws(" ", place, F.lit(name), found))

    kinds = F.flatten(F.transform(turns, lambda t, i: F.array(kind(t, i, "from"), kind(t, i, "value"))))
    return F.when(_c(raw).rlike(r'"(from|value)"\s*:\s*[^"\s]'), F.coalesce(F.array_join(kinds, ","), F.lit(""))).otherwise("")


def is_json_object_text(text: Column | str, options: dict | None = None) -> Column:
    """Trimmed text is exactly one JSON object; used for tool calls and tool results."""
    t = _c(text)
    parsed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<map<string,string>>", options or STRICT_JSON)
    return F.coalesce(
        (F.size(parsed) == 1) & F.get(parsed, 0).isNotNull() & is_single_value(t),
        F.lit(False),
    )
