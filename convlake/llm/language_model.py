"""Scoring texts with a hidden Markov language model.

A word is produced in two steps: a latent state picks a word class, and the class picks the word by how often the corpus
has it. Classes come from the first and last letters of a word, so their number is fixed however many words there are.
Baum-Welch trains the states on all texts: each task counts, for its texts, how often states are expected to follow each other
and to pick each class, and adjusts its copy of the model as it goes; Spark adds the counts up, and the next round starts
from their shares, until the texts' likelihood settles. The scaled forward recursion then
gives the exact probability of a whole text.

Words are runs of anything but ASCII white space, with A-Z in lower case; every text ends with an end token. A word that the
corpus lacks counts as its class's unknown word, whose share is what absolute discounting takes from the known ones.
Null texts are empty and have only the end token. Without training texts every word is unknown and scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.blocks import ANSWER, align, answers_of, ask, by_bucket, deal, unpack
from convlake.llm.words import Words, mix, pieces, words
from convlake.session import fresh_dir

CLASSES, STATES = 1 << 10, 8
#: Training reads texts in stretches of this many tokens, so that many advance side by side; scoring reads them whole.
STRETCH = 256
#: Text after which a task adjusts its own copy of the model, and what it then keeps of the counts before.
STEP_BYTES, KEEP = 1 << 18, 0.7
_CLASS_SHIFT = np.uint64(54)
END = np.uint64(0)
PACKED = "bucket long, packed binary"


def token_names(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names of the tokens with an end token after each text, and where each text's begin. The top bits of a name are its
    class; class 0 has only the end token."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    last = w.ends - 1
    affix = [lower[w.data[at]] for at in (w.starts, np.minimum(w.starts + 1, last), np.maximum(last - 1, w.starts), last)] if len(w.names) else [w.names] * 4
    kind = mix(affix[0] | affix[1] << np.uint64(8) | affix[2] << np.uint64(16) | affix[3] << np.uint64(24)) % np.uint64(CLASSES - 1) + np.uint64(1)
    names = (kind << _CLASS_SHIFT) | (w.names >> np.uint64(10))
    return np.insert(names, w.at[1:], END), w.at + np.arange(len(w.at))


def class_of(names: np.ndarray) -> np.ndarray:
    return (names >> _CLASS_SHIFT).astype(np.int64)


@dataclass
class HiddenMarkov:
    """Probabilities of the first state, of the next state, and (a row per class) of a class in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def _steps(self, classes: np.ndarray, begins: np.ndarray, length: np.ndarray, first: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each position, in texts ordered from long to short: state probabilities, their scale, and the classes."""
        state = np.tile(self.start, (len(begins), 1)) if first is None else first
        for i in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -i, side="left"))
            here = classes[begins[:n] + i]
            state = (state[:n] @ self.move if i else state[:n]) * self.emit[here]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            yield state, scale, here

    def log10(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence of classes, by the scaled forward recursion."""
        order = np.argsort(-np.diff(at), kind="stable")
        out = np.zeros(len(order))
        for _, scale, _ in self._steps(classes, at[:-1][order], np.diff(at)[order]):
            out[order[: len(scale)]] += np.log10(scale)
        return out

    def expected(self, classes: np.ndarray, at: np.ndarray, opens: np.ndarray | None = None) -> np.ndarray:
        """Expected counts given these sequences: of first states, of moves, and of classes by state, in one array; then the
        log10 probability of all. Sequences that do not open a text begin in any state, as often as it occurs."""
        length = np.diff(at)
        order = np.argsort(-length, kind="stable")
        opening = np.ones(len(order), bool) if opens is None else opens[order]
        usual = self.start @ np.linalg.matrix_power(self.move, 64)
        steps = list(self._steps(classes, at[:-1][order], length[order], np.where(opening[:, None], self.start, usual)))
        after = np.ones((len(order), len(self.start)))
        moves, shares = np.zeros_like(self.move), []
        for i in range(len(steps) - 1, -1, -1):
            state, scale, here = steps[i]
            n = len(state)
            shares.append(state * after[:n])
            if i:
                ahead = self.emit[here] * after[:n] / scale[:, None]
                moves += steps[i - 1][0][:n].T @ ahead
                after[:n] = ahead @ self.move.T
        seen, share = np.concatenate([s[2] for s in reversed(steps)]), np.concatenate(shares)
        picks = np.stack([np.bincount(seen, share[:, k], minlength=len(self.emit)) for k in range(len(self.start))], axis=1)
        likelihood = sum(np.log10(scale).sum() for _, scale, _ in steps)
        return np.concatenate([shares[-1][opening].sum(axis=0), (moves * self.move).ravel(), picks.ravel(), [likelihood]])

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, classes: int) -> HiddenMarkov:
        """Shares of the counts; what `expected` adds after them is passed over. Each class keeps a small part of every state, so
        that no text is impossible."""
        start, move, emit, _ = np.split(counts, np.cumsum([states, states * states, classes * states]))
        move, emit = move.reshape(states, states) + 0.01, emit.reshape(classes, states)
        emit = emit + 0.01 * (emit.sum(axis=1, keepdims=True) + 1) / states
        return cls((start + 0.01) / (start + 0.01).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def baum_welch(df: DataFrame, text: str, model: HiddenMarkov) -> tuple[HiddenMarkov, float]:
    """One round over all texts: the new model, and the log10 probability of a token in this round. The counts have a fixed size,
    whatever the corpus."""
    states, classes = len(model.start), len(model.emit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, recent, own = 0, 0, model
        for batch in batches:
            for _, part in pieces(batch.column(0), STEP_BYTES):
                names, at = token_names(words(part, lower=True))
                cuts = np.union1d(np.union1d(at, np.arange(0, len(names), STRETCH)), [len(names)])
                found = own.expected(class_of(names), cuts, np.isin(cuts[:-1], at))
                total, recent = total + found, recent * KEEP + found
                own = HiddenMarkov.from_counts(recent, states, classes)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["k", "v"])

    found = df.select(text).mapInArrow(count, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
    counts = np.zeros(states + states * states + classes * states + 1)
    counts[found.k] = found.v
    return HiddenMarkov.from_counts(counts, states, classes), counts[-1] / max(1.0, counts[states + states * states : -1].sum())


def train(df: DataFrame, text: str = "text", states: int = STATES, settled: float = 0.01) -> HiddenMarkov:
    """States that begin at random, trained on all texts until a round gains less than `settled` in the log10 probability of a
    token."""
    draw = np.random.default_rng(1)
    stay = np.ones((states, states)) + 20 * states * np.eye(states)  # states that last take on kinds of text
    model = HiddenMarkov.from_counts(np.concatenate([np.ones(states), stay.ravel(), draw.gamma(0.5, 1.0, CLASSES * states)]), states, CLASSES)
    before, now = -np.inf, -1e9
    while now - before >= settled:
        before = now
        model, now = baum_welch(df, text, model)
    return model


def _pack(names: np.ndarray, counts: np.ndarray, buckets: int) -> list[dict]:
    return [{"bucket": k, "packed": len(at).to_bytes(8, "little") + names[at].tobytes() + counts[at].tobytes()} for k, at in by_bucket(names, buckets)]


def _sum(names: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(np.concatenate([*names, np.zeros(0, np.uint64)]), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, which, np.concatenate([*counts, np.zeros(0, np.int64)]))
    return found, total


def token_counts(df: DataFrame, text: str, buckets: int) -> DataFrame:
    """How often each token occurs in all texts: a row per bucket of names with packed names and counts."""
    kind = pa.schema([("bucket", pa.int64()), ("packed", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found = [np.unique(token_names(words(part, lower=True))[0], return_counts=True) for _, part in pieces(batch.column(0))]
            names, counts = _sum([names, *(f[0] for f in found)], [counts, *(f[1] for f in found)])
            if len(names) > 1 << 22:  # what a task holds stays bounded
                yield pa.RecordBatch.from_pylist(_pack(names, counts, buckets), kind)
                names, counts = names[:0], counts[:0]
        yield pa.RecordBatch.from_pylist(_pack(names, counts, buckets), kind)

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack(p, "<i8") for p in table["packed"].to_pylist()]
        return pa.Table.from_pylist(_pack(*_sum([p[0] for p in parts], [p[1] for p in parts]), buckets), kind)

    at = fresh_dir(df.sparkSession, "token-counts")
    df.select(text).mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(merge, PACKED).write.mode("overwrite").parquet(at)
    return df.sparkSession.read.parquet(at)


@dataclass
class ClassCounts:
    """Per class: tokens, distinct tokens, and those that occur once or twice."""

    tokens: np.ndarray
    types: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> ClassCounts:
        @F.arrow_udf("array<struct<k: long, tokens: long, types: long, once: long, twice: long>>")
        def per_class(packed: pa.Array) -> pa.Array:
            out = []
            for names, n in (unpack(p, "<i8") for p in packed.to_pylist()):
                k = class_of(names)
                columns = [np.bincount(k, w, minlength=CLASSES).astype(int) for w in (n, n > 0, n == 1, n == 2)]
                out.append([{"k": i, "tokens": columns[0][i], "types": columns[1][i], "once": columns[2][i], "twice": columns[3][i]} for i in np.flatnonzero(columns[1])])
            return pa.array(out, pa.list_(pa.struct([(x, pa.int64()) for x in ("k", "tokens", "types", "once", "twice")])))

        rows = counts.select(F.explode(per_class(F.col("packed"))).alias("c")).select("c.*").groupBy("k").agg(*[F.sum(x).alias(x) for x in ("tokens", "types", "once", "twice")]).toPandas()
        out = [np.zeros(CLASSES, np.int64) for _ in range(4)]
        for column, x in zip(out, ("tokens", "types", "once", "twice")):
            column[rows.k] = rows[x]
        return cls(*out)


def score(df: DataFrame, corpus: DataFrame, model: HiddenMarkov, text: str = "text", id_col: str = "doc_id", keep: Column | None = None) -> DataFrame:
    """For each row of df its id, `keep` (any value that the result should carry), n_tokens, n_known (tokens that the corpus
    has), train_tokens (tokens of the corpus), base_score and score.

    Both scores are log10 probabilities of the text. The base score adds one to the count of each known token and of one
    unknown token, and takes no notice of order.
    """
    dealt, n = deal(df, text, F.col(id_col).alias("id"), (F.lit(None).cast("boolean") if keep is None else keep).alias("keep"))
    counts = token_counts(corpus, text, n)
    known = ClassCounts.of(counts)
    tokens, types = int(known.tokens.sum()), int(known.types.sum())
    discount = float(np.clip(known.once.sum() / max(1, known.once.sum() + 2 * known.twice.sum()), 0.1, 0.9))
    per_class = np.maximum(known.tokens, 1)
    unknown = np.log10(np.where(known.tokens > 0, discount * known.types / per_class, 1))

    def names_of(block: pa.Table) -> tuple[np.ndarray, dict]:
        return np.unique(token_names(words(block["text"], lower=True))[0]), {}

    def look_up(questions: pa.Table, stored: pa.Table) -> pa.Table:
        names, count = unpack(stored["packed"][0].as_py(), "<i8") if len(stored) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        names, count = np.append(names, np.uint64(2**64 - 1)), np.append(count, 0)
        answers = []
        for packed in questions["packed"].to_pylist():
            (asked,) = unpack(packed)
            at = np.searchsorted(names, asked)
            answers.append(np.where(names[at] == asked, count[at], 0).astype("<i8").tobytes())
        return pa.table([pa.array([0] * len(answers), pa.int32()), questions["block"], questions["bucket"], pa.array(answers, pa.binary())], names=["kind", "block", "bucket", "answer"])

    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        names, at = token_names(words(block["text"], lower=True))
        found, which = np.unique(names, return_inverse=True)
        count = align(found, n, answers_of(answers, 0), "<i8")
        kind = class_of(found)
        in_class = np.where(count > 0, np.log10(np.maximum(count - discount, 1e-9) / per_class[kind]), unknown[kind])
        sums = [np.add.reduceat(x[which], at[:-1]) if len(at) > 1 else np.zeros(0) for x in (np.log10(count + 1.0) - np.log10(tokens + types + 1.0), in_class, (count > 0).astype(np.int64))]
        total = sums[1] + (model.log10(class_of(names), at) if tokens else 0)
        return pa.table([block["id"], block["keep"], pa.array(np.diff(at)), pa.array(sums[2].astype(np.int64)), pa.array(sums[0]), pa.array(total)],
                        names=["id", "keep", "n_tokens", "n_known", "base_score", "score"])

    answers = ask(dealt, names_of, n).groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(look_up, ANSWER)
    kinds = dict(dealt.dtypes)
    out = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, f"id {kinds['id']}, keep {kinds['keep']}, n_tokens long, n_known long, base_score double, score double")
    return out.withColumn("train_tokens", F.lit(tokens).cast("long")).withColumnRenamed("id", id_col)
