"""Chat-format operators: role mapping, nested messages, turn-tag rendering and strict-format checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.functions.jsonlines import readable_conversations
from convlake.functions.text import conversation_tokens, map_role, strip_ws

START, END, MODEL = "<start_of_turn>", "<end_of_turn>", "model"


def role_map(corpus: DataFrame) -> DataFrame:
    """One row per turn of readable lines: 0-based turn, mapped role, content; missing fields become ''."""
    return readable_conversations(corpus, "line_id").select(
        "line_id", F.posexplode("conv").alias("turn", "t")
    ).select(
        "line_id",
        F.col("turn").cast("int"),
        map_role(F.coalesce(F.col("t.from"), F.lit(""))).alias("role"),
        F.coalesce(F.col("t.value"), F.lit("")).alias("content"),
    )


def messages(conv: Column) -> Column:
    """Turn array -> ordered array<struct<role, content>> with roles mapped and missing fields ''."""
    return F.transform(
        conv,
        lambda t: F.struct(
            map_role(F.coalesce(t["from"], F.lit(""))).alias("role"),
            F.coalesce(t["value"], F.lit("")).alias("content"),
        ),
    )


def standardize_nested(corpus: DataFrame) -> DataFrame:
    """One row per readable line with its messages array."""
    return readable_conversations(corpus, "line_id").select("line_id", messages(F.col("conv")).alias("messages"))


def render_messages(msgs: Column, generation_prompt: bool = False) -> Column:
    """Render mapped messages in the turn-tag format.

    A system message at position 0 is folded into the first user message as prefix plus a blank line.
    """
    has_system = F.coalesce(F.get(msgs, 0)["role"] == "system", F.lit(False))
    prefix = F.when(has_system, F.concat(strip_ws(F.get(msgs, 0)["content"]), F.lit("\n\n"))).otherwise(F.lit(""))
    body = F.filter(msgs, lambda m, i: ~((i == 0) & has_system))
    first_user = F.array_position(F.transform(body, lambda m: m["role"]), "user")
    parts = F.transform(
        body,
        lambda m, i: F.concat(
            F.lit(START),
            F.when(m["role"] == "assistant", F.lit(MODEL)).otherwise(m["role"]),
            F.lit("\n"),
            F.when(i + 1 == first_user, prefix).otherwise(F.lit("")),
            strip_ws(m["content"]),
            F.lit(END + "\n"),
        ),
    )
    text = F.array_join(parts, "")
    if generation_prompt:
        text = F.concat(text, F.lit(f"{START}{MODEL}\n"))
    return F.when(F.size(msgs) == 0, F.lit("")).otherwise(text)


def chat_render(corpus: DataFrame, generation_prompt: bool = False) -> DataFrame:
    """Training text per readable line."""
    return readable_conversations(corpus, "line_id").select(
        "line_id", render_messages(messages(F.col("conv")), generation_prompt).alias("text")
    )


def refusal_reason(roles: Column) -> Column:
    """Why a strict user/assistant alternation cannot render these mapped roles: empty, other_role or bad_order; null if
    it can. One leading system message does not count."""
    rest = F.when(F.coalesce(F.get(roles, 0) == "system", F.lit(False)), F.slice(roles, 2, 1 << 30)).otherwise(roles)
    misordered = F.exists(
        F.transform(rest, lambda r, i: r != F.when(i % 2 == 0, F.lit("user")).otherwise(F.lit("assistant"))),
        lambda bad: bad,
    )
    return (
        F.when(F.size(rest) == 0, F.lit("empty"))
        .when(F.exists(rest, lambda r: ~r.isin("user", "assistant")), F.lit("other_role"))
        .when(misordered, F.lit("bad_order"))
    )


def _with_messages(corpus: DataFrame, *keep: str) -> DataFrame:
    """Readable lines with their ``messages`` and the ``reason`` for which a strict format refuses them, if any."""
    lines = readable_conversations(corpus, *keep).select(*keep, messages(F.col("conv")).alias("messages"))
    return lines.withColumn("reason", refusal_reason(F.transform("messages", lambda m: m["role"])))


def render_failures(corpus: DataFrame) -> DataFrame:
    """Lines a strict user/assistant alternation cannot render, with the reason."""
    return _with_messages(corpus, "line_id", "dataset").select("line_id", "dataset", "reason").filter(F.col("reason").isNotNull())


def training_text(corpus: DataFrame) -> DataFrame:
    """The text that training sees for each readable line: empty where the strict format refuses it, the row kept."""
    rendered = F.col("reason").isNull()
    return _with_messages(corpus, "line_id").select(
        "line_id", F.when(rendered, render_messages(F.col("messages"))).otherwise(F.lit("")).alias("text"), rendered.alias("rendered"))


def prepare_samples(corpus: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Role-mapped, length-checked samples: line_id, split, n_turns, roles, n_tokens, truncated."""
    conv = readable_conversations(corpus, "line_id", "split")
    n_tokens = conversation_tokens(F.col("conv"))
    return conv.select(
        "line_id",
        "split",
        F.size("conv").cast("int").alias("n_turns"),
        F.transform("conv", lambda t: map_role(F.coalesce(t["from"], F.lit("")))).alias("roles"),
        n_tokens.cast("int").alias("n_tokens"),
    ).withColumn("truncated", F.col("n_tokens") > F.lit(max_tokens))
