"""Align the tokens of two tokenizers over the same text, and count linked id pairs.

Where a token of both ends at the same byte, the text is cut into groups. Most
groups hold one token of each, so the two arrays of token ends run in step at a
constant shift for long stretches; these are skipped by exponential probing and
only the irregular groups between them are worked out one by one.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dcflow.llm.bpe import byte_letters, default_vocabulary
from dcflow.llm.text_parts import split_parts
from dcflow.llm.words import slices
from dcflow.sources.sinks import materialize

# Text that is aligned together and written as one row.
CHUNK_BYTES = 4 << 20
# Parts encoded as one text, and parts of documents returned in one batch.
JOINED = 20_000
TOGETHER = 1 << 18
BLANK = "▁"
_SPACE = r"[\s\v\x{85}\x{1C}-\x{1F}\p{Z}]"
_CROWDED = f"^ | $| {_SPACE}|{_SPACE} "
_ALONE = f"^$|^{_SPACE}|{_SPACE}$|{BLANK}"


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index past the last token of each group, for both sides.

    Both arrays rise strictly and end with the same value.
    """
    a, b = ends_a.astype("<i8").tobytes(), ends_b.astype("<i8").tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    n, i, j = len(list_a), 0, 0
    cuts_a, cuts_b = [], []
    while i < n:
        # Double the step while whole stretches agree, then halve it to find where they stop.
        start, step = i, 1
        while i + step <= n and a[8 * i : 8 * (i + step)] == b[8 * j : 8 * (j + step)]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if i + step <= n and a[8 * i : 8 * (i + step)] == b[8 * j : 8 * (j + step)]:
                i, j = i + step, j + step
        cuts_a.extend(range(start + 1, i + 1))
        cuts_b.extend(range(j - i + start + 1, j + 1))
        if i == n:
            break
        # An irregular group: the side that is behind moves on until both end together.
        end_a, end_b = list_a[i], list_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = list_a[i]
            else:
                j += 1
                end_b = list_b[j]
        i, j = i + 1, j + 1
        cuts_a.append(i)
        cuts_b.append(j)
    return np.array(cuts_a, np.int64), np.array(cuts_b, np.int64)


def _lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


class Parts(NamedTuple):
    """Alignment of text parts, one after the other."""

    counts: np.ndarray  # per part: A tokens, B tokens, groups, links; zeros if its bytes do not come back
    links: np.ndarray  # pairs a << 32 | b, repeats included
    groups: pa.Array  # per part, as text


class Aligner:
    """Both tokenizers, with the bytes that each of their ids stands for."""

    def __init__(self, vocabulary: str, pieces: str):
        self.a = Tokenizer.from_file(vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = byte_letters()
        shown = {i: token for token, i in self.a.get_vocab().items()}
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = pa.array([bytes(letters[c] for c in shown.get(i, "")) for i in range(max(shown) + 1)], pa.binary())
        self.bytes_b = pa.array(
            [bytes([int(n[1:-1], 16)]) if self.b.is_byte(i) else n.replace(BLANK, " ").encode() for i, n in enumerate(names)], pa.binary()
        )
        # Texts may be cut at lone blanks unless a piece goes on after a word with a blank.
        self.cuts = not any(BLANK in name.lstrip(BLANK) for name in names)

    def split(self, texts: pa.Array) -> pa.Array:
        """Parts of texts that are not empty, as lists; the tokens of neither side cross their borders."""
        if not self.cuts:
            return _lists(texts, np.arange(1, len(texts) + 1))
        crowded = pc.match_substring_regex(texts, _CROWDED)
        simple = pc.split_pattern(texts, " ")
        if not pc.any(crowded).as_py():
            return simple
        others = pa.array([split_parts(t) for t in texts.filter(crowded).to_pylist()], simple.type)
        place = np.where(crowded, np.cumsum(crowded) - 1 + len(texts), np.arange(len(texts)))
        return pa.concat_arrays([simple, others]).take(pa.array(place))

    def _align_text(self, text: str, sizes: np.ndarray) -> Parts | None:
        """Alignment of a text whose parts have ``sizes`` bytes; None if its bytes do not come back."""
        whole = b" " + text.encode()
        a = np.array(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self.b.encode(text, num_threads=1), np.int64)
        bytes_a, bytes_b = self.bytes_a.take(pa.array(a)), self.bytes_b.take(pa.array(b))
        if pc.binary_join(_lists(bytes_a, [len(a)]), b"")[0].as_py() != whole or pc.binary_join(_lists(bytes_b, [len(b)]), b"")[0].as_py() != whole:
            return None
        ends_a = pc.binary_length(bytes_a).to_numpy().cumsum()
        cuts_a, cuts_b = align(ends_a, pc.binary_length(bytes_b).to_numpy().cumsum())
        na, nb = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        # Every A token of a group with every B token of it.
        width = np.repeat(nb, na)
        place = np.arange(width.sum()) - np.repeat(width.cumsum() - width, width)
        links = np.repeat(a, width) << 32 | b[np.repeat(np.repeat(cuts_b - nb, na), width) + place]
        sides = [pc.binary_join(_lists(pa.array(ids).cast(pa.string()), cuts), ",") for ids, cuts in ((a, cuts_a), (b, cuts_b))]
        last = np.searchsorted(ends_a[cuts_a - 1], sizes.cumsum()) + 1  # groups up to each part's end
        upto = np.stack([cuts_a[last - 1], cuts_b[last - 1], last, (na * nb).cumsum()[last - 1]], axis=1)
        groups = pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), last), ";")
        return Parts(np.diff(upto, axis=0, prepend=0), links, groups)

    def align_parts(self, parts: pa.Array) -> tuple[np.ndarray, Parts]:
        """Alignment of all parts, in an order of its own that comes first."""
        # Parts without white space at their ends stay apart when joined by blanks.
        alone = pc.match_substring_regex(parts, _ALONE).to_numpy(zero_copy_only=False) | (not self.cuts)
        joined, done = np.flatnonzero(~alone), []
        for lo in range(0, len(joined), JOINED):
            some = joined[lo : lo + JOINED]
            own = parts.take(pa.array(some))
            found = self._align_text(pc.binary_join(_lists(own, [len(own)]), " ")[0].as_py(), pc.binary_length(own).to_numpy() + 1)
            if found:
                done.append((some, found))
            else:
                alone[some] = True
        for i in np.flatnonzero(alone):
            text = parts[i].as_py()
            found = self._align_text(text, np.array([len(text.encode()) + 1]))
            done.append((np.array([i]), found or Parts(np.zeros((1, 4), np.int64), np.zeros(0, np.int64), pa.array([""]))))
        order, found = zip(*done)
        counts, links, groups = zip(*found)
        return np.concatenate(order), Parts(np.concatenate(counts), np.concatenate(links), pa.concat_arrays(groups))


_LOADED: dict[tuple[str, str], Aligner] = {}


def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The two tokenizers, loaded once per worker."""
    if (vocabulary, pieces) not in _LOADED:
        gc.collect()  # reference cycles may still hold what earlier tasks loaded
        _LOADED[vocabulary, pieces] = Aligner(vocabulary, pieces)
    return _LOADED[vocabulary, pieces]


# Documents of a chunk as sequences of places in a list of distinct aligned parts.
_CONTENT = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("sequence", pa.list_(pa.uint32())),
    ("groups", pa.list_(pa.string())), ("counts", pa.list_(pa.uint32())), ("links", pa.list_(pa.uint32())),
])


def _packed(content: dict) -> bytes:
    """One compressed value, so that the chunk takes little room when written and shuffled."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _CONTENT, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
        out.write(pa.RecordBatch.from_arrays([pa.array([content[f.name]], f.type) for f in _CONTENT], schema=_CONTENT))
    return sink.getvalue().to_pybytes()


def _aligned_chunk(both: Aligner, docs: pa.Table) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Content of a chunk, its distinct linked pairs, and how many of its documents hold each."""
    texts = docs.column("text").combine_chunks()
    filled = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0))
    sizes, none = np.zeros(len(docs), np.int64), np.zeros(0, np.int64)
    content = {"doc_ids": docs.column("doc_id").combine_chunks(), "sizes": sizes}
    if not len(filled):
        return _packed(content | dict.fromkeys(("sequence", "groups", "counts", "links"), [])), none, none
    split = both.split(texts.take(pa.array(filled)))
    words = split.flatten().dictionary_encode()
    order, parts = both.align_parts(words.dictionary)
    place = np.argsort(order).astype(np.int32)[words.indices]
    size = pc.list_value_length(split).to_numpy()
    owner = np.repeat(np.arange(len(size)), size)
    lost = np.bincount(owner, parts.counts[place, 0] == 0, len(size)) > 0
    place = place[~lost[owner]]
    size = sizes[filled] = np.where(lost, 0, size)

    pairs, at = np.unique(parts.links, return_inverse=True)
    held = np.zeros(len(pairs), np.int64)
    first = parts.counts[:, 3].cumsum() - parts.counts[:, 3]
    ends = np.append(0, size.cumsum())
    for lo, hi in _ranges(ends, TOGETHER // 4):
        # Every document once with each of its parts, then once with each pair of those.
        owner = np.repeat(np.arange(hi - lo), size[lo:hi])
        owner, part = np.divmod(np.unique(owner * len(order) + place[ends[lo] : ends[hi]]), len(order))
        width = parts.counts[part, 3]
        link = np.arange(width.sum()) + np.repeat(first[part] - width.cumsum() + width, width)
        once = np.unique(np.repeat(owner, width) * len(pairs) + at[link])
        held += np.bincount(once % max(len(pairs), 1), minlength=len(pairs))
    content |= {"sequence": place, "groups": parts.groups, "counts": parts.counts.ravel(), "links": at}
    return _packed(content), pairs, held


def _ranges(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` entries together, one row at least."""
    lo = 0
    while lo < len(ends) - 1:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _scored(content: bytes, pairs: np.ndarray, documents: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of a chunk's documents, given how many documents hold each of its pairs."""
    with pa.ipc.open_stream(content) as stream:
        ids, sizes, sequence, groups, counts, links = (column.flatten() for column in stream.read_next_batch())
    order = np.argsort(pairs)
    counts = counts.to_numpy().reshape(-1, 4).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts[:, 3])
    own = [np.bincount(owner, value[order][links], len(counts)).astype(np.int64) for value in (best, documents)]
    table = np.column_stack([counts, *own])
    ends = np.append(0, sizes.to_numpy().cumsum(dtype=np.int64))
    for lo, hi in _ranges(ends, TOGETHER):
        at, place = ends[lo : hi + 1] - ends[lo], sequence[ends[lo] : ends[hi]]
        sums = np.diff(np.vstack([np.zeros((1, 6), np.int64), table[place].cumsum(axis=0)])[at], axis=0)
        texts = pc.binary_join(_lists(groups.take(place), at[1:]), ";")
        columns = [ids[lo:hi], *map(pa.array, sums.T), texts]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Align every text's tokens of a byte-level BPE (A) and of a SentencePiece model (B).

    Both encode a space and the text, A by the ``vocabulary`` file and B by the
    ``pieces`` file; special tokens' own strings count as plain text. Two tokens
    are linked if they lie in one group. An id pair's count is the number of
    documents that hold it linked, over all of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of
    their A id, ties included), ``count_sum`` (counts summed over links) and
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or
    whose tokens of A or B do not give its bytes back, has zeros and no groups.
    Rows that share a doc_id, or have none, count as documents of their own.
    Other columns are ignored. Both files must be at a path that every executor can open.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, name = aligner(vocabulary, pieces), TaskContext.get().partitionId() << 32
        own: list[pa.RecordBatch] = []
        for batch in chain((part for batch in batches for part in slices(batch)), [None]):
            if own and (batch is None or sum(b.nbytes for b in own) > CHUNK_BYTES):
                row = [name, *_aligned_chunk(both, pa.Table.from_batches(own))]
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=["chunk", "content", "pairs", "held"])
                name, own = name + 1, []
                pa.default_memory_pool().release_unused()
            own.append(batch)

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        columns = [found.column(c).to_numpy() for c in ("pair", "documents", "best")]
        return pa.Table.from_batches(_scored(chunk.column("content")[0].as_py(), *columns))

    written = materialize(docs.select("doc_id", "text").mapInArrow(chunks, "chunk long, content binary, pairs array<long>, held array<long>"))
    held = written.select("chunk", F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("chunk", F.col("p.pairs").alias("pair"), "p.held")
    counts = materialize(held.groupBy("pair").agg(F.sum("held").alias("documents")))
    # One row per id of A's vocabulary, so this side is small however large the corpus is.
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    counts = counts.withColumn("a", a).join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    found = held.select(F.col("chunk").alias("of"), "pair").join(counts, "pair")
    return written.drop("pairs", "held").groupBy("chunk").cogroup(found.groupBy("of")).applyInArrow(score, _ALIGNED)


def default_pieces() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every document, the groups as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(docs, default_vocabulary(), default_pieces())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
