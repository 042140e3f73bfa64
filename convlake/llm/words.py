"""Words of whole Arrow columns as 64-bit names, computed with numpy.

A word is a maximal run of bytes other than the ASCII white space characters (space, tab to carriage return), so
text in any script is handled as its UTF-8 bytes. Equal words have equal names in every task and on every run,
which lets Spark join and group them without a shared dictionary.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is turned into names in pieces of about this many bytes, so that temporaries stay small.
PIECE_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, *range(9, 14)]] = False
_IS_PLAIN = np.zeros(256, dtype=bool)
_IS_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * PIECE_BYTES)
        _POWERS[:] = [_powers(_BASE, size), _powers(_BASE_INVERSE, size)]
    return _POWERS[0], _POWERS[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them (one more offset than texts).
    Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts: `names` in text order, text i having those from at[i] to at[i + 1];
    `starts` and `ends` are byte positions in `data`."""

    names: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Split each text into words and name them; with `lower`, A-Z count as a-z; with `plain`, ASCII signs separate
    words as white space does."""
    data, at = utf8(texts)
    inside = (_IS_PLAIN if plain else _IS_WORD)[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    names = np.empty(len(starts), dtype=np.uint64)
    values = _BYTES_LOWER if lower else _BYTES
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE_BYTES, side="right")))
        low, high = starts[first], ends[last - 1]
        up, down = _power_tables(int(high - low) + 1)
        sums = np.zeros(int(high - low) + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        names[first:last] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return Words(mix(names), np.searchsorted(starts, at).astype(np.int64), starts, ends, data)


def runs(names: np.ndarray, k: int) -> np.ndarray:
    """Names of all runs of k consecutive words, also those that reach from one text into the next;
    run i starts at word i."""
    n = len(names) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, power = np.zeros(n, dtype=np.uint64), np.uint64(1)
    for j in range(k):
        out += names[j : j + n] * power
        power = np.uint64(int(power) * int(_BASE) % (1 << 64))
    return mix(out + np.uint64(k))


def run_owner(at: np.ndarray, k: int) -> np.ndarray:
    """For each run of `runs`, the index of the text that holds it, or -1 if it crosses into another text."""
    n = int(at[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    return np.where(owner[:n] == owner[k - 1 : k - 1 + n], owner[:n], -1)


def tidy(results: Iterator) -> Iterator:
    """Pass on the results for batches, giving freed memory back to the system after each. Spark keeps Python workers for
    later stages, and without this each would go on holding the most that it ever used."""
    for result in results:
        yield result
        del result
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
            trim(0)


def pieces(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a column with about max_bytes of text each, and the row each begins at. A longer text comes alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first, done = last, int(ends[last - 1])
