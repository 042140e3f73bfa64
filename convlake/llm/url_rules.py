"""URL filtering with wildcard rules that are all tried at once.

Every rule is a glob over a canonical URL: a dot, the host in lower case, a `#`, and the path. All globs are laid side
by side in the bits of a few 64-bit words. Reading one byte of a URL shifts the bits and keeps those whose next
character is this byte (Shift-And), so the cost does not depend on how many rules share a word. Bits before a `*` also
keep themselves, which lets them wait. A batch of URLs is read in step with numpy.

A URL without `://`, or null, has an empty host and an empty path; no host rule fits it and it gets the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.words import utf8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`site` is a host and a path prefix, as in `example.org/en/`; it also fits all subdomains."""

    site: str
    verdict: str

    @property
    def glob(self) -> str:
        host, _, path = self.site.partition("/")
        return f"*.{host}#/{path}*"


#: A small starting list: verdict by top-level domain and language folder.
SITE_RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"), Rule("com/fr/", "allow"),
              Rule("com/de/", "block"))


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class GlobSet:
    """Tests which of several globs match whole byte strings; `*` stands for any bytes."""

    def __init__(self, globs: Sequence[str]):
        chars: list[list[int]] = []  # per glob: the bytes to match, -1 for a star
        for g in globs:
            chars.append([c for part in g.replace("*", "\0*\0").split("\0") if part for c in ([-1] if part == "*" else part.encode())])
        # one bit for each glob's start and one for each byte that it has matched
        n_bits = sum(1 + sum(c >= 0 for c in x) for x in chars)
        words = max(1, -(-n_bits // 64))
        self.step = np.zeros((256, words), np.uint64)  # bits that a byte may enter
        self.start, self.stay = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        bit = 0
        for x in chars:
            self._set(self.start, bit)
            for c in x:
                if c < 0:
                    self._set(self.stay, bit)
                else:
                    bit += 1
                    self._set(self.step[c], bit)
            self.final.append((bit // 64, np.uint64(1 << (bit % 64))))
            bit += 1

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << (bit % 64))

    def matches(self, texts: pa.Array) -> np.ndarray:
        """A row per text and a column per glob."""
        data, at = utf8(texts)
        length = np.diff(at)
        order = np.argsort(-length, kind="stable")  # texts that have ended lie behind those still being read
        state = np.tile(self.start, (len(length), 1))
        begins, left = at[:-1][order], length[order]
        for i in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -i, side="left"))
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[data[begins[:n] + i]]) | (now & self.stay)
        out = np.zeros((len(length), len(self.final)), bool)
        for k, (word, bit) in enumerate(self.final):
            out[order, k] = state[:, word] & bit != 0
        return out


def judge_urls(df: DataFrame, url: str = "url", rules: Sequence[Rule] = SITE_RULES, default: str = "allow",
               host: str = "host", path: str = "path", rule: str = "rule", verdict: str = "verdict") -> DataFrame:
    """Add the host, the path, the longest rule that fits (null if none) and the verdict to each row.

    Of equally long rules that fit, the first given wins. Columns of these four names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.site))

    @F.arrow_udf("string")
    def longest(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        globs = GlobSet([r.glob for r in ranked])
        for batch in urls:
            hit = globs.matches(batch)
            first = np.where(hit.any(axis=1), hit.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(batch), int)
            yield pa.array([r.site for r in ranked] + [None], pa.string()).take(pa.array(first))

    out = df.withColumns({host: url_host(F.col(url)), path: url_path(F.col(url))})
    out = out.withColumn(rule, longest(F.concat(F.lit("."), F.col(host), F.lit("#"), F.col(path))))
    said = F.lit(default)
    for r in ranked:
        said = F.when(F.col(rule) == r.site, r.verdict).otherwise(said)
    return out.withColumn(verdict, said)
