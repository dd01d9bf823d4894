"""Minimal perfect hash of a set of 64-bit keys, with fingerprints that tell strangers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dcflow.llm.words import mix


class PerfectHash(NamedTuple):
    """Levels of bit arrays; a key's slot is the rank of its bit.

    Every key tries one bit per level and stays where it is alone. ``start``
    bounds each level's words in ``bits``, ``rank`` counts the bits set before
    each word, and ``prints`` holds 32 bits of another hash of each slot's key.
    """

    start: np.ndarray
    bits: np.ndarray
    rank: np.ndarray
    prints: np.ndarray


def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix(keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(64 * words)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0x632BE59BD9B4E019)) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> PerfectHash:
    """Index distinct keys (int64) in about four bits each, besides the fingerprints."""
    left, levels = keys.view(np.uint64), []
    while len(left):
        words = len(left) // 32 + 1
        at = _place(left, len(levels), words)
        alone = np.bincount(at, minlength=64 * words)[at] == 1
        level = np.zeros(words, np.uint64)
        np.bitwise_or.at(level, at[alone] >> 6, np.uint64(1) << (at[alone] & 63).astype(np.uint64))
        levels.append(level)
        left = left[~alone]
    start = np.cumsum([0, *map(len, levels)])
    bits = np.concatenate([np.zeros(0, np.uint64), *levels])
    rank = np.cumsum(np.append(0, np.bitwise_count(bits)))[:-1].astype(np.int64)
    index = PerfectHash(start, bits, rank, np.zeros(len(keys), np.uint32))
    index.prints[find(index, keys, check=False)] = _prints(keys.view(np.uint64))
    return index


def find(index: PerfectHash, keys: np.ndarray, check: bool = True) -> np.ndarray:
    """Slot of each key, -1 for keys that are not in the set (but for one in four billion)."""
    slot, todo, wanted = np.full(len(keys), -1), np.arange(len(keys)), keys.view(np.uint64)
    for level in range(len(index.start) - 1):
        lo, hi = index.start[level], index.start[level + 1]
        at = _place(wanted[todo], level, int(hi - lo))
        word, bit = index.bits[lo + (at >> 6)], np.uint64(1) << (at & 63).astype(np.uint64)
        here = (word & bit) > 0
        slot[todo[here]] = (index.rank[lo + (at >> 6)] + np.bitwise_count(word & (bit - np.uint64(1))))[here]
        todo = todo[~here]
    if check and len(index.prints):
        slot[index.prints[slot] != _prints(wanted)] = -1
    return slot
