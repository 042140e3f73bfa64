"""Language identification with Bloom filters that answer for all languages at once.

Each position of the filter table holds one bit per language. An n-gram is looked up at a few positions; the bits set
at all of them name every language that uses this n-gram. A text's n-grams are counted per language, the counts are
corrected for the filter's false positives, and the largest share wins.

Training counts, over a bounded sample of labelled texts, in how many texts of a language an n-gram occurs. It belongs
to a language if it is about as common there as where it is most common. The table has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.words import mix, pieces, tidy, utf8

UNKNOWN = "und"
#: Characters that separate words for this purpose: all ASCII bytes but letters.
_FOLD = np.full(256, 32, np.uint64)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
GRAM_BYTES = 4
PROBES = 3
#: A text is in known languages if they have this share of its n-grams.
KNOWN_SHARE = 0.5
#: N-grams take over a hundred bytes of memory for each byte of text, so that texts are read in small pieces.
PIECE = 1 << 18


def gram_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the lower-case texts as 32-bit values, and the text each belongs to. A text is framed by spaces,
    so that its first and last letters count; n-grams with no letter are left out."""
    framed = pc.binary_join_element_wise(pa.scalar(" "), pc.utf8_lower(pc.fill_null(texts, "")), pa.scalar("  "), "")
    data, at = utf8(framed)
    letters = _FOLD[data]
    n = len(letters) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.zeros(n, np.uint64)
    for j in range(GRAM_BYTES):
        grams = (grams << np.uint64(8)) | letters[j : j + n]
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    good = (owner[:n] == owner[GRAM_BYTES - 1 :]) & (letters[1 : n + 1] != 32) & (grams != 0x20202020)
    return grams[good], owner[:n][good]


def _positions(grams: np.ndarray, size: int) -> np.ndarray:
    """PROBES positions per n-gram; size is a power of two."""
    h = mix(grams)
    return np.stack([(h >> np.uint64(21 * i)) & np.uint64(size - 1) for i in range(PROBES)]).astype(np.int64)


@dataclass
class LanguageFilters:
    """`table[p, w]` has a bit for each of 64 languages; `false_rate` is each language's false positive rate."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    def known(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the share of its n-grams that any language has, corrected likewise, and the number of all."""
        grams, owner = gram_names(texts)
        found = np.bitwise_and.reduce(self.table[_positions(grams, len(self.table))], axis=0).any(axis=1)
        total = np.bincount(owner, minlength=len(texts))
        false_rate = 1 - np.prod(1 - self.false_rate)
        hits = np.maximum(np.bincount(owner, found, minlength=len(texts)) - total * false_rate, 0) / (1 - false_rate + 1e-9)
        return hits / np.maximum(total, 1), total

    def shares(self, texts: pa.Array) -> np.ndarray:
        """A row per text, a column per language: corrected count of the language's n-grams over all n-grams."""
        grams, owner = gram_names(texts)
        found = np.bitwise_and.reduce(self.table[_positions(grams, len(self.table))], axis=0)
        total = np.bincount(owner, minlength=len(texts)).astype(float)
        out = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            hits = np.bincount(owner, (found[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1), minlength=len(texts))
            out[:, k] = np.maximum(hits - total * self.false_rate[k], 0) / (1 - self.false_rate[k] + 1e-9)
        return out / np.maximum(total, 1)[:, None]


def train(df: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", texts_per_language: int = 2000, size: int = 1 << 20,
          least_share: float = 0.01, relative_share: float = 0.3) -> LanguageFilters:
    """Learn filters from rows with a text and a language.

    About `texts_per_language` texts of each language are used, chosen by a hash of `order`. An n-gram belongs to a
    language if at least `least_share` of its texts have it, and at least `relative_share` of the share in the language
    where it is most common. Without labelled rows there are no languages.
    """
    rows = df.select(F.col(text).alias("t"), F.col(lang).alias("l"), F.xxhash64(F.col(order)).alias("h")).where("t is not null and l is not null")
    counts = {r["l"]: r["n"] for r in df.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).groupBy(F.col(lang).alias("l")).agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint64), np.zeros(0))
    chosen = F.lit(False)
    for name, n in counts.items():
        chosen = chosen | ((F.col("l") == name) & (F.pmod("h", F.lit(1_000_000)) < min(1_000_000, int(1_000_000 * texts_per_language / n) + 1)))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each language and n-gram, the texts of this task that have it; a row with a null n-gram counts the texts."""
        keys, per = [], np.zeros(len(languages), np.int64)
        for b in batches:
            which = np.array([number[x] for x in b.column("l").to_pylist()], np.uint64)
            per += np.bincount(which.astype(np.int64), minlength=len(languages))
            for first, part in pieces(b.column("t"), PIECE):
                grams, owner = gram_names(part)
                once = np.unique((owner.astype(np.uint64) << np.uint64(32)) | grams)
                keys.append((which[first + (once >> np.uint64(32)).astype(np.int64)] << np.uint64(32)) | (once & np.uint64(0xFFFFFFFF)))
        key, n = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_counts=True)
        some = np.flatnonzero(per)
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([pa.array((key >> np.uint64(32)).astype(np.int64)), pa.array(some)]),
            pa.concat_arrays([pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.nulls(len(some), pa.int64())]),
            pa.concat_arrays([pa.array(n.astype(np.int64)), pa.array(per[some])])], names=["l", "g", "n"])

    counted = rows.where(chosen).select("t", "l").mapInArrow(count, "l long, g long, n long").groupBy("l", "g").agg(F.sum("n").alias("n"))
    sizes = counted.where("g is null").select("l", F.col("n").alias("texts"))  # a row per language
    # at most 1 / least_share times the n-grams of one text come to the driver for each language
    table = (counted.where("g is not null").join(F.broadcast(sizes), "l").select("l", "g", (F.col("n") / F.col("texts")).alias("share"))
             .where(F.col("share") >= least_share).toPandas())
    table = table[table.share >= relative_share * table.share.groupby(table.g).transform("max")]
    filters = np.zeros((size, -(-len(languages) // 64)), np.uint64)
    for k in range(len(languages)):
        own = table.g[table.l == k].to_numpy().astype(np.uint64)
        filters[_positions(own, size).ravel(), k // 64] |= np.uint64(1 << (k % 64))
    filled = [((filters[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages))]
    return LanguageFilters(languages, filters, np.array(filled) ** PROBES)


def predict(text: Column, model: LanguageFilters) -> Column:
    """A struct of `lang` and `score` (0 to 1: the winner's part of all languages' shares) for each text.

    Texts that are null or have no letter are `und` with score 0, as are all texts if the model has no language. Equal
    shares go to the first language by name.
    """

    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            for first, part in pieces(batch, PIECE) if model.languages else ():
                shares = model.shares(part)
                letters = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                here = slice(first, first + len(part))
                best[here] = np.where(letters, shares.argmax(axis=1), len(model.languages))
                score[here] = np.where(letters, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12), 0)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    @F.arrow_udf("lang string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tidy(answer(batches))

    return run(text)


def is_known(text: Column, model: LanguageFilters) -> Column:
    """Whether each text is in the model's languages, at least for a good part.

    They must have half of its n-grams, less two standard errors of that share: short texts say little about it, and
    neighbouring n-grams overlap. Texts without a known n-gram or without letters are not in them.
    """

    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = np.zeros(len(batch), bool)
            for first, part in pieces(batch, PIECE) if model.languages else ():
                share, n = model.known(part)
                letters = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                error = np.sqrt(KNOWN_SHARE * (1 - KNOWN_SHARE) * GRAM_BYTES / np.maximum(n, 1))
                out[first : first + len(part)] = letters & (share > 0) & (share >= KNOWN_SHARE - 2 * error)
            yield pa.array(out)

    @F.arrow_udf("boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tidy(answer(batches))

    return run(text)
