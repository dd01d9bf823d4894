"""Encode texts part by part, each distinct part once while it is in use."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Generic, TypeVar

# A single blank between two other characters always starts a new token.
_BLANK = re.compile(r"(?<=\S) (?=\S)")
_CROWDED = re.compile(r"\s\s|^ | $")
# Memory that one generation of remembered parts may take, and what a part takes beside its letters.
REMEMBERED_BYTES = 48 << 20
_ENTRY_BYTES = 250

Value = TypeVar("Value")


def split_parts(text: str) -> list[str]:
    """Cut a text at its lone blanks, which are left out."""
    return _BLANK.split(text) if _CROWDED.search(text) else text.split(" ")


class Remembered(Generic[Value]):
    """Values of text parts in bounded memory.

    Parts live in two generations. When the recent one is full it becomes the
    older one, whose parts come back once they are used again and are forgotten
    otherwise. Frequent parts therefore stay.
    """

    def __init__(self, make: Callable[[list[str]], list[Value]], limit: int = REMEMBERED_BYTES):
        self.make, self.limit = make, limit
        self.recent: dict[str, Value] = {}
        self.older: dict[str, Value] = {}
        self.size = 0

    def values(self, parts: set[str]) -> dict[str, Value]:
        """A dictionary that holds, among others, the values of all ``parts``."""
        if self.size > self.limit:
            self.recent, self.older, self.size = {}, self.recent, 0
        missing = parts - self.recent.keys()
        again = missing & self.older.keys()
        self.recent.update((p, self.older[p]) for p in again)
        new = list(missing - again)
        self.recent.update(zip(new, self.make(new), strict=True))
        self.size += _ENTRY_BYTES * len(missing) + 2 * sum(map(len, missing))
        return self.recent

    def forget(self) -> None:
        """Free the memory; workers outlive the task that filled it."""
        self.recent, self.older, self.size = {}, {}, 0


class PartMemory:
    """Callable from texts to their ids, as little-endian unsigned 32-bit integers.

    Byte-level BPE never joins what stands before a lone blank to what follows,
    so texts are cut there and only parts not seen before are encoded.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]]):
        self.encode_parts = encode_parts
        self.tails = Remembered(lambda parts: encode_parts([" " + p for p in parts]))  # by the text after a blank

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [split_parts(t) for t in texts]
        heads = self.encode_parts([parts[0] for parts in split])
        seen = self.tails.values({p for parts in split for p in parts[1:]})
        return [b"".join([head, *[seen[p] for p in parts[1:]]]) for head, parts in zip(heads, split, strict=True)]
