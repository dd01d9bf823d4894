"""Benchmark decontamination by latent semantic retrieval.

The TF-IDF matrix of the benchmark's passages is reduced by a randomised SVD.
Passages of all documents are folded into the same space, and those near a
benchmark item by cosine are compared word by word: longest common
subsequence, and whether the item's answer, its last words, stands there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.llm.words import slices, split_words

RANK = 128
OVERSAMPLE = 16
PASSAGE = 32  # words; passages overlap by half
COSINE = 0.5
SAME = 0.8  # share of an item in common order that is enough alone
PARAPHRASE = 0.5  # and that is enough together with the answer
ANSWER = 5

_MASK = np.uint64((1 << 20) - 1)


class Items(NamedTuple):
    """Benchmark items: sorted term hashes, term weights and latent term vectors; vectors of the items' passages and where each item's begin; word hashes."""

    ids: list[int]
    terms: np.ndarray
    maybe: np.ndarray
    weight: np.ndarray
    basis: np.ndarray
    latent: np.ndarray
    begin: np.ndarray
    words: list[np.ndarray]


def _terms(hashes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are benchmark terms, and which."""
    at = np.flatnonzero(items.maybe[(hashes & _MASK).astype(np.int64)])
    if not len(items.terms):
        return at[:0], at[:0]
    term = np.minimum(np.searchsorted(items.terms, hashes[at]), len(items.terms) - 1)
    ok = items.terms[term] == hashes[at]
    return at[ok], term[ok]


def _product(rows: DataFrame, right: np.ndarray, items: Items) -> np.ndarray:
    """(A'A) times ``right`` for the TF-IDF matrix A of the rows, summed over all tasks."""
    held = rows.sparkSession.sparkContext.broadcast((right, *items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, items = held.value[0], Items(*held.value[1:])
        total = np.zeros_like(right)
        for part in (part for batch in batches for part in slices(batch)):
            words = split_words(part.column("text"))
            for a in _matrix([words.hashes[lo:hi] for lo, hi in zip(words.first, words.first[1:])], items):
                total[a[0]] += np.outer(a[1], a[1] @ right[a[0]])
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, right.shape[1])), pa.array(np.tile(np.arange(right.shape[1]), len(used))), pa.array(total[used].ravel())],
            names=["i", "j", "v"],
        )

    found = rows.select("text").mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros_like(right)
    out[found["i"].to_numpy(), found["j"].to_numpy()] = found["v"].to_numpy()
    return out


def _matrix(texts: list[np.ndarray], items: Items) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse TF-IDF rows of unit length, one for each array of word hashes."""
    rows = []
    for text in texts:
        term, count = np.unique(_terms(text, items)[1], return_counts=True)
        value = count * items.weight[term]
        rows.append((term, value / max(1e-9, np.sqrt((value**2).sum()))))
    return rows


def prepare(docs: DataFrame, benchmark: DataFrame) -> Items:
    """Weigh the benchmark's words by how many of all documents have them, and reduce its passages.

    ``benchmark`` (``item_id``, ``text``) is a reference set that fits in
    memory; items that are null or have no words are left out.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").toArrow().combine_chunks()
    text = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    words = split_words(text)
    own = [words.hashes[lo:hi] for lo, hi in zip(words.first, words.first[1:])]
    keep = [i for i, w in enumerate(own) if len(w)]
    terms, maybe = np.unique(words.hashes), np.zeros(1 << 20, bool)
    maybe[(terms & _MASK).astype(np.int64)] = True
    items = Items([rows["item_id"][i].as_py() for i in keep], terms, maybe, np.ones(len(terms)), np.zeros((len(terms), 1)), np.zeros((0, 1)), np.zeros(0, np.int64), [own[i] for i in keep])
    held = docs.sparkSession.sparkContext.broadcast(tuple(items))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*held.value)
        total, n = np.zeros(len(items.terms) + 1, np.int64), 0
        for part in (part for batch in batches for part in slices(batch)):
            words = split_words(part.column("text"))
            at, term = _terms(words.hashes, items)
            pairs = np.unique(words.rows[at] * len(total) + term)
            total += np.bincount(pairs % len(total), minlength=len(total))
            n += part.num_rows
        total[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms) + 1)
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    # Never zero: an item copied into very many documents makes its own words frequent.
    weight = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 0.1
    items = items._replace(weight=weight)
    if not keep:
        return items
    basis = np.random.default_rng(11).normal(size=(len(terms), min(len(terms), RANK + OVERSAMPLE)))
    for _ in range(2):  # power iterations sharpen the leading directions
        basis = np.linalg.qr(_product(benchmark.where("text is not null"), basis, items))[0]
    small = basis.T @ _product(benchmark.where("text is not null"), basis, items)
    value, turn = np.linalg.eigh((small + small.T) / 2)
    basis = (basis @ turn[:, np.argsort(-value)[:RANK]]).astype(np.float32)
    # Passages of documents are short: a long item is like none of them as a whole.
    pieces = [np.array_split(w, -(-len(w) // PASSAGE)) for w in items.words]
    latent = np.stack([v @ basis[t] for t, v in _matrix([piece for own in pieces for piece in own], items)])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return items._replace(basis=basis * weight[:, None].astype(np.float32), latent=latent.astype(np.float32), begin=np.cumsum([0, *map(len, pieces)])[:-1])


def _common_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum(row[1:], np.where(b == x, row[:-1] + 1, 0))
        np.maximum.accumulate(row, out=row)
    return int(row[-1])


def find_leaks(docs: DataFrame, items: Items) -> DataFrame:
    """Benchmark items that stand in documents, word for word or paraphrased.

    Returns ``doc_id``, ``item_id``, ``cosine``, ``common`` (share of the item's
    words found in order) and ``answer`` (its last words stand there), one row
    per document and item. Texts that are null or empty give no row.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(items))
    half = PASSAGE // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*held.value)
        for part in (part for batch in batches for part in slices(batch)):
            words = split_words(part.column("text"))
            at, term = _terms(words.hashes, items)
            if not len(at) or not len(items.latent):
                continue
            row = np.searchsorted(words.first, at, "right") - 1
            # Half passages are numbered through; a passage is one and the next of the same row.
            base = np.append(0, np.cumsum(np.diff(words.first) // half + 2))
            piece = base[row] + (at - words.first[row]) // half + 1
            cut = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            halves = np.zeros((base[-1] + 1, items.basis.shape[1]), np.float32)
            for lo in range(0, len(cut), 4096):
                begin, end = cut[lo], cut[lo + 4096] if lo + 4096 < len(cut) else len(piece)
                halves[piece[cut[lo : lo + 4096]]] = np.add.reduceat(items.basis[term[begin:end]], cut[lo : lo + 4096] - begin, axis=0)
            best: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for lo in range(0, len(halves) - 1, 4096):
                vector = halves[lo : lo + 4096][: len(halves) - 1 - lo] + halves[lo + 1 : lo + 4097]
                vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
                cosine = np.maximum.reduceat(vector @ items.latent.T, items.begin, axis=1)
                for p, i in zip(*np.nonzero(cosine >= COSINE)):
                    place = lo + p
                    r = int(np.searchsorted(base, place, "right")) - 1
                    item = items.words[i]
                    start = words.first[r] + (place - base[r] - 1) * half
                    near = words.hashes[max(words.first[r], start - len(item)) : min(words.first[r + 1], start + PASSAGE + len(item))]
                    present = (item[:, None] == near).any(axis=1).mean()  # no subsequence is longer
                    if present < PARAPHRASE:
                        continue
                    tail = item[-ANSWER:]
                    answer = any((near[e - len(tail) : e] == tail).all() for e in np.flatnonzero(near == tail[-1]) + 1 if e >= len(tail))
                    least = PARAPHRASE if answer else SAME
                    common = _common_order(item, near) / len(item) if present >= least else 0
                    if common >= least:
                        best[r, i] = max(best.get((r, i), (0, 0, False)), (common, float(cosine[p, i]), answer))
            ids = part.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": ids[r], "item_id": items.ids[i], "cosine": c, "common": n, "answer": a} for (r, i), (n, c, a) in best.items()],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()), ("answer", pa.bool_())]),
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, cosine double, common double, answer boolean")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, prepare(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))
