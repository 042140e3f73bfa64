"""Toxicity scoring with a weighted grammar over clauses.

Words are read as a few kinds: insult, threat, target (the person spoken to), negation, reported speech, or anything
else. For each clause with an insult or a threat, small transducers run side by side over these kinds: one notes who is
meant, one whether the insult is denied, one whether someone else is quoted. Composed, they turn each insult or threat
into one kind of match, such as "insult at a target" or "denied insult". A text's score is a logistic function of its
matches, with weights learned from labelled texts.

Insults are learned as well: beginnings of words that turn up in toxic texts and hardly ever in others. That also finds
inflected and compound forms, and needs no word list for each language. The few function words of the other kinds are
listed below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Function words of the grammar in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy beat burn shoot stab töten umbringen schlagen verletzen tuer tuerai frapper blesser matar matare golpear herir",
    "target": "you your yours du dich dir dein euch tu toi te ton vous ti usted vosotros",
    "negation": "not no never nicht kein keine nie pas jamais nunca",
    "report": "said says wrote called claimed sagte schrieb nannte dit écrit dijo escribió llamó",
}
KIND = {word: kind for kind, row in WORDS.items() for word in row.split()}
CLAUSE_ENDS = ".;:!?\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")
#: Lengths of the word beginnings that can become insults, in characters. Shorter words count as a whole.
STEMS = range(3, 8)


@dataclass(frozen=True)
class Transducer:
    """States with moves (state, kind) -> state and outputs (state, kind) -> text; kinds not listed change nothing."""

    start: str
    moves: dict[tuple[str, str], str]
    outputs: dict[tuple[str, str], str]

    def step(self, state: str, kind: str) -> tuple[str, str]:
        return self.moves.get((state, kind), state), self.outputs.get((state, kind), "")


def compose(a: Transducer, b: Transducer) -> Transducer:
    """Both read the same kinds; states and outputs are joined."""
    states = [{t.start, *t.moves.values()} for t in (a, b)]
    kinds = {k for t in (a, b) for _, k in [*t.moves, *t.outputs]}
    moves, outputs = {}, {}
    for s, t, kind in product(*states, kinds):
        (s2, x), (t2, y) = a.step(s, kind), b.step(t, kind)
        moves[f"{s}|{t}", kind], outputs[f"{s}|{t}", kind] = f"{s2}|{t2}", x + y
    return Transducer(f"{a.start}|{b.start}", moves, outputs)


ATTACK = Transducer("any", {}, {("any", "insult"): "insult", ("any", "threat"): "threat"})
AIM = Transducer("none", {("none", "target"): "aimed"}, {("aimed", "insult"): " at target", ("aimed", "threat"): " at target"})
DENIAL = Transducer("plain", {("plain", "negation"): "denied", ("denied", "insult"): "plain", ("denied", "threat"): "plain"},
                    {("denied", "insult"): ", denied", ("denied", "threat"): ", denied"})
REPORT = Transducer("own", {("own", "report"): "quoted"}, {("quoted", "insult"): ", quoted", ("quoted", "threat"): ", quoted"})
GRAMMAR = reduce(compose, [ATTACK, AIM, DENIAL, REPORT])
#: What the grammar can put out for a word.
MATCHES = sorted({x for x in GRAMMAR.outputs.values() if x.startswith(("insult", "threat"))})


def clause_matches(kinds: list[str]) -> list[str]:
    """What the grammar puts out for a clause, given the kinds of its words."""
    state, out = GRAMMAR.start, []
    for kind in kinds:
        state, said = GRAMMAR.step(state, kind)
        if said.startswith(("insult", "threat")):
            out.append(said)
    return out


@dataclass
class ToxicityModel:
    """`lexicon` has the beginnings of insults; `weights` has one for each match and, last, the bias."""

    lexicon: frozenset[str]
    weights: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text, the logarithm of one plus the number of clauses' matches of each kind."""
        out = np.zeros((len(texts), len(MATCHES) + 1))
        out[:, -1] = 1
        attacks = [*map(re.escape, sorted(self.lexicon)), *(f"{w}\\b" for w in WORDS["threat"].split())]
        find = re.compile(rf"\b(?:{'|'.join(attacks)})")
        for row, text in zip(out, texts):
            end = 0
            for hit in find.finditer(text):
                if hit.start() < end:
                    continue  # this clause has been read
                begin = max(end, *(text.rfind(mark, end, hit.start()) + 1 for mark in CLAUSE_ENDS))
                stop = CLAUSE_END.search(text, hit.end())
                end = stop.start() if stop else len(text)
                for match in clause_matches([self.kind(w) for w in re.findall(r"\w+", text[begin:end])]):
                    row[MATCHES.index(match)] += 1
        out[:, :-1] = np.log1p(out[:, :-1])
        return out

    def kind(self, word: str) -> str:
        return KIND.get(word) or ("insult" if any(word[:n] in self.lexicon for n in STEMS) or word in self.lexicon else "")


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 40) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def train(documents: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", toxic: str = "toxic", texts: int = 20_000,
          least_texts: int = 4, least_odds: float = 20.0) -> ToxicityModel:
    """Learn insults and weights from at most `texts` labelled texts, chosen by a hash of their id.

    A word beginning is an insult if at least `least_texts` toxic texts have it and it is `least_odds` times as frequent
    in toxic texts as in others. Of beginnings that contain each other the shortest is kept. Without labelled texts
    nothing is an insult, and all texts get the score 0.5. Labels other than 0 and 1 are passed over.
    """
    chosen = F.broadcast(labels.where(F.col(toxic).cast("int").isin(0, 1)).join(documents.select(id_col), id_col, "left_semi").orderBy(F.xxhash64(id_col)).limit(texts)
                         .groupBy(F.col(id_col).alias("labelled")).agg(F.max(toxic).alias("y")))
    sample = documents.join(chosen, F.col(id_col) == F.col("labelled")).select(F.lower(F.coalesce(text, F.lit(""))).alias("t"), F.col("y").cast("int").alias("y")).coalesce(64)

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}
        seen = [0, 0]
        for b in batches:
            for t, y in zip(b.column("t").to_pylist(), b.column("y").to_pylist()):
                seen[y] += 1
                words = {w for w in re.findall(r"\w+", t) if not w.isdigit()}
                for stem in {w[:n] for w in words for n in STEMS if len(w) >= n}:
                    counts.setdefault(stem, [0, 0])[y] += 1
        counts[""] = seen
        yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([c[0] for c in counts.values()], pa.int64()), pa.array([c[1] for c in counts.values()], pa.int64())], names=["stem", "clean", "toxic"])

    counted = sample.mapInArrow(stems, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = F.broadcast(counted.where("stem = ''").select(F.col("clean").alias("all_clean"), F.col("toxic").alias("all_toxic")))
    odds = (F.col("toxic") / F.col("all_toxic")) / ((F.col("clean") + 0.5) / (F.col("all_clean") + 1))
    found = {r["stem"] for r in counted.where((F.col("toxic") >= least_texts) & (F.col("stem") != "")).join(total).where(odds >= least_odds).select("stem").collect()}
    lexicon = frozenset(s for s in found if not any(s[:n] in found for n in range(min(STEMS), len(s))))
    model = ToxicityModel(lexicon, np.zeros(len(MATCHES) + 1))

    @F.arrow_udf("array<double>")
    def features(batch: pa.Array) -> pa.Array:
        return pa.array(list(model.features(batch.to_pylist())), pa.list_(pa.float64()))

    rows = sample.select(features("t").alias("x"), "y").toPandas()  # at most `texts` rows of a few numbers
    if len(rows):
        model.weights = _fit(np.stack(rows.x), rows.y.to_numpy(float))
    return model


def score(text: Column, model: ToxicityModel) -> Column:
    """How likely each text is toxic, from 0 to 1. Null and empty texts have no matches."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = model.features(pc.utf8_lower(pc.fill_null(batch, "")).to_pylist())
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))))

    return run(text)
