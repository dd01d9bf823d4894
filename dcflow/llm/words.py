"""Words of Arrow text columns as NumPy arrays: hashes, lengths and row bounds.

A word is a maximal run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``), with A-Z lower-cased. Work is done on the column's
byte buffer, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the memory of the temporary arrays.
SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are row i's words; ``starts`` and ``ends`` index ``data``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _powers(n: int, base: int) -> np.ndarray:
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.full(n, base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table)
        if n <= SLICE_BYTES + 1:
            _POWERS[base] = table
    return table[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows one after the other, and each row's offset in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array) -> Words:
    """All words of a text column with 64-bit hashes of their lower-cased bytes."""
    data, at = text_bytes(texts)
    n = len(data)
    inside = ~_SEPARATOR[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < n)]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + SLICE_BYTES, "right")))
        begin, end = starts[lo], ends[hi - 1]
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_CODES[data[begin:end]] * _powers(int(end - begin), _BASE), out=sums[1:])
        s = starts[lo:hi] - begin
        hashes[lo:hi] = (sums[ends[lo:hi] - begin] - sums[s]) * _powers(int(s[-1]) + 1, inverse)[s]
        lo = hi
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, at), data)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``size`` bytes of text (one row at least)."""
    _, at = text_bytes(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words in a row, their rows and their lengths in bytes.

    A row of fewer words gives one run of all of them; a row without words gives none.
    """
    count = np.diff(words.first)
    size = words.ends - words.starts
    rows = words.rows

    def runs(at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        h, length = np.full(len(at), k, np.uint64), np.zeros(len(at), np.int64)
        for j in range(k):
            h = (h ^ words.hashes[at + j]) * np.uint64(0x9FB21C651E98DF25)
            h ^= h >> np.uint64(29)
            length += size[at + j]
        return mix(h), length

    whole = np.flatnonzero(rows[: len(rows) - n + 1] == rows[n - 1 :]) if len(rows) >= n else np.zeros(0, np.int64)
    parts = [(*runs(whole, n), rows[whole])]
    for k in range(1, n):
        few = np.flatnonzero(count == k)
        if len(few):
            parts.append((*runs(words.first[few], k), few))
    hashes, lengths, owner = (np.concatenate([p[i] for p in parts]) for i in range(3))
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order], lengths[order]
