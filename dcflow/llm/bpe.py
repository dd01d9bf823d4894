"""Byte-level BPE encoding and decoding as streaming transducers.

The encoder reads a text through a window and emits a token once no byte
beyond the window can change it. How many bytes it has to see past a token
follows from the merge list and is computed once. Memory is bounded by the
window, however long a run of letters is. The decoder is an incremental state
machine from token bytes to text.
"""

from __future__ import annotations

import codecs
import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from dcflow.llm.text_parts import PartMemory
from dcflow.llm.words import slices

# The pre-tokenizer's split pattern of the byte-level vocabulary.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """Printable letters that stand for the 256 bytes in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Encoder and decoder of one vocabulary file in the tokenizers JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = byte_letters()
        model = described["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.single = np.array([ids[c] for c in sorted(letters, key=letters.get)], np.int64)
        self.length = np.array([len(b) for b in self.bytes])
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        self._index_merges()
        self.lookahead = self._sufficient_lookahead()
        self.cut = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.encode = PartMemory(self.encode_parts)

    def _sufficient_lookahead(self) -> int:
        """Bytes past a token's end that can decide whether the token appears.

        A merge (u, v) waits for v to be made and is lost if an earlier merge
        takes v together with its right neighbour w, which in turn depends on
        what makes w. As each merge depends on earlier ones only, one pass in
        order of rank gives the reach of each; the longest is enough for all.
        """
        length = self.length.tolist()
        reach = [0] * len(length)
        right = [0] * len(length)  # reach of the merges so far that would take a token with its right neighbour
        left = [0] * len(length)  # and with its left neighbour, from the token's start
        for (a, b), (_, made) in self.merges.items():
            reach[made] = max(reach[made], reach[b], right[b], left[b] - length[b], left[a] - length[made], reach[a] - length[b], right[a] - length[b])
            right[a] = max(right[a], length[b] + reach[b], length[b] + right[b])
            left[b] = max(left[b], reach[a], right[a])
        return max(map(max, zip(reach, right, left, strict=True)))

    def _index_merges(self) -> None:
        """Open-addressing table from a pair of ids to its rank and the merged id."""
        self.shift = np.uint64(64 - (4 * len(self.merges)).bit_length())
        size = 1 << (64 - int(self.shift))
        self.pairs, self.ranks, self.made = np.full(size, -1), np.full(size, _NEVER), np.zeros(size, np.int64)
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        for key, at, (rank, made) in zip(keys.tolist(), self._slot(keys).tolist(), self.merges.values(), strict=True):
            while self.pairs[at] >= 0:
                at = (at + 1) % size
            self.pairs[at], self.ranks[at], self.made[at] = key, rank, made

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Table position of each pair; pairs that never merge end at a position without rank."""
        at = self._slot(keys)
        off = np.flatnonzero((self.pairs[at] != keys) & (self.pairs[at] >= 0))
        while len(off):
            at[off] = (at[off] + 1) % len(self.pairs)
            off = off[(self.pairs[at[off]] != keys[off]) & (self.pairs[at[off]] >= 0)]
        return at

    def merge(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to all windows at once, each by its own lowest rank first.

        Returns the ids of all windows in order, and where each window's begin.
        """
        size = np.array([len(w) for w in windows], np.int64)
        tokens = self.single[np.frombuffer(b"".join(windows), np.uint8)]
        owner = np.repeat(np.arange(len(windows)), size)
        done = [(owner[:0], tokens[:0])]
        while len(tokens):
            at = self._find(tokens[:-1] << 32 | tokens[1:])
            rank = np.append(np.where(owner[:-1] == owner[1:], self.ranks[at], _NEVER), _NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(tokens))))
            ended = lowest == _NEVER
            hit = np.flatnonzero((rank == lowest) & ~ended)
            if len(hit):  # of overlapping pairs, as in a run of one letter, every other one merges
                run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) > 1), np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
                tokens[hit] = self.made[at[hit]]
            keep = ~ended
            keep[hit + 1] = False
            done.append((owner[ended], tokens[ended]))
            tokens, owner = tokens[keep], owner[keep]
        owner, tokens = (np.concatenate([d[i] for d in done]) for i in range(2))
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.searchsorted(owner[order], np.arange(len(windows) + 1))

    def stream(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each pre-token, taken from its window as soon as they are stable."""
        window = 2 * self.lookahead + 64
        tokens, first = self.merge([p[:window] for p in pieces])
        raw, bounds = tokens.astype("<u4").tobytes(), (4 * first).tolist()
        out = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in [i for i, p in enumerate(pieces) if len(p) > window]:
            piece, start, found = pieces[i], 0, []
            while True:
                ids = self.merge([piece[start : start + window]])[0]
                if start + window >= len(piece):
                    break
                ends = np.cumsum(self.length[ids])
                stable = int(np.searchsorted(ends, window - self.lookahead, "right"))
                start += int(ends[stable - 1])
                found.append(ids[:stable])
            out[i] = np.concatenate([*found, ids]).astype("<u4").tobytes()
        return out

    def _pieces(self, parts: list[str]) -> list[bytes]:
        """Ids of text parts that start and end at borders no token crosses."""
        split = [PATTERN.findall(part) for part in parts]
        ids = self.stream([t.encode() for tokens in split for t in tokens])
        out, at = [], 0
        for tokens in split:
            n = len(tokens)
            out.append(ids[at] if n == 1 else b"".join(ids[at : at + n]))
            at += n
        return out

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Like ``_pieces``, with the special tokens' own strings taken out first."""
        marked = [i for i, part in enumerate(parts) if self.cut.search(part)] if self.cut else []
        out = self._pieces(["" if i in marked else p for i, p in enumerate(parts)] if marked else parts)
        for i in marked:
            marks = [m.group() for m in self.cut.finditer(parts[i])]
            between = self._pieces(self.cut.split(parts[i]))
            ends = [self.special[m].to_bytes(4, "little") for m in marks] + [b""]
            out[i] = b"".join([x for pair in zip(between, ends, strict=True) for x in pair])
        return out

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of a sequence of ids, in pieces; bytes of an unfinished character wait for the next ids."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = self.bytes
        for lo in range(0, len(ids), 65536):
            yield state.decode(b"".join([tokens[i] for i in ids[lo : lo + 65536].tolist()]))
        yield state.decode(b"", True)


_LOADED: dict[str, Transducer] = {}


def transducer(path: str) -> Transducer:
    """The vocabulary's transducer, loaded once per worker."""
    if path not in _LOADED:
        gc.collect()  # reference cycles may still hold what earlier tasks loaded
        _LOADED[path] = Transducer(path)
    return _LOADED[path]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again, and return what identifies both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded text in UTF-8)
    and ``round_trip`` (the decoded text equals the input), one row per row of
    ``docs``. A null text counts as empty. ``vocabulary`` is a path that every
    executor can open. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(vocabulary)
        for part in (part for batch in batches for part in slices(batch)):
            texts = part.column("text").fill_null("").to_pylist()
            counts, encoded, decoded, same = [], [], [], []
            for text, ids in zip(texts, coder.encode(texts), strict=True):
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                back = hashlib.sha256()
                for piece in coder.decode(np.frombuffer(ids, "<u4")):
                    back.update(piece.encode())
                decoded.append(back.hexdigest())
                same.append(back.digest() == hashlib.sha256(text.encode()).digest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string()), pa.array(same, pa.bool_())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "round_trip"],
            )
        coder.encode.tails.forget()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text of every document."""
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
