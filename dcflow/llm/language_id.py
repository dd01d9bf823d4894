"""Language identification with one interpolated Kneser-Ney character model per language.

Models see words with a blank on either side. All languages share one sorted
array of n-gram hashes per order, with a column of values for each language,
so one search serves them all. A text gets the language with the lowest
cross-entropy per character, and is rejected where even that is far above what
the model gives on text of its own language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.llm.words import Words, mix, slices, split_words

ORDER = 4
DISCOUNT = 0.75
# Most labelled texts per language that the models are fitted on.
TRAINING_TEXTS = 800
# A text is rejected above this many times the usual cross-entropy of its language.
TOLERANCE = 1.6
UNKNOWN = "und"


class Model(NamedTuple):
    """Per order: sorted hashes, discounted probabilities, and weights that each context leaves to lower orders."""

    languages: list[str]
    hashes: list[np.ndarray]
    seen: list[np.ndarray]
    left: list[np.ndarray]
    usual: np.ndarray


def _characters(words: Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the picked words, each after one blank, with each character's place in its word."""
    size = words.ends[pick] - words.starts[pick]
    at = np.cumsum(size + 1) - size
    out = np.full(int((size + 1).sum()) + 1, 32, np.uint8)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(at, size) + step] = words.data[np.repeat(words.starts[pick], size) + step]
    text = out.tobytes().decode("utf-8", "replace").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    blank = np.flatnonzero(codes == 32)
    place = np.arange(len(codes)) - blank[np.searchsorted(blank, np.arange(len(codes)), "left") - 1]
    place[0] = 0
    return codes, place


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position."""
    h = np.full(len(codes), order, np.uint64)
    for back in range(order):
        h = h * np.uint64(0x100000001B3) + np.roll(codes, back) + np.uint64(1)
    return mix(h)


def _fit(counts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], languages: list[str]) -> Model:
    """Kneser-Ney tables from (gram, context, suffix, language counts) per order."""
    n = len(languages)
    hashes, seen, left = [], [], []
    for order in range(1, ORDER + 1):
        gram, context, _, count = counts[order]
        if order < ORDER:  # lower orders count the distinct characters before
            _, _, suffix, above = counts[order + 1]
            at = np.searchsorted(gram, suffix)
            kinds = np.zeros_like(count)
            ok = (at < len(gram)) & (gram[np.minimum(at, len(gram) - 1)] == suffix)
            np.add.at(kinds, at[ok], above[ok] > 0)
            count = np.where(kinds > 0, kinds, count > 0)
        group, member = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((len(group), n)), np.zeros((len(group), n))
        np.add.at(total, member, count)
        np.add.at(kinds, member, count > 0)
        seen.append((np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[member]).astype(np.float32))
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        hashes.append(gram)
        if order == 1:
            left.append(weight.astype(np.float32))
            continue
        below = hashes[-2]
        table = np.ones((len(below), n), np.float32)
        at = np.searchsorted(below, group)
        ok = (at < len(below)) & (below[np.minimum(at, len(below) - 1)] == group)
        table[at[ok]] = weight[ok]
        left.append(table)
    return Model(languages, hashes, seen, left, np.zeros(n))


def _word_costs(model: Model, words: Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each picked word in every language, and its characters."""
    codes, place = _characters(words, pick)
    p = np.full((len(codes), len(model.languages)), 1 / 65536, np.float32)
    context = None
    for order in range(1, ORDER + 1):
        table = model.hashes[order - 1]
        gram = _grams(codes, order)
        at = np.minimum(np.searchsorted(table, gram), len(table) - 1)
        found = (table[at] == gram) & (place >= order - 1)
        if order == 1:
            p = np.where(found[:, None], model.seen[0][at], 0) + model.left[0][0] * p
        else:  # the context is the n-gram of one order less that ends one character before
            known = np.roll(context[1], 1) & (place >= order - 1)
            rest = np.where(known[:, None], model.left[order - 1][np.roll(context[0], 1)], 1)
            p = np.where(found[:, None], model.seen[order - 1][at], 0) + rest * p
        context = at, found
    bits = -np.log2(p[1:])
    blank = np.flatnonzero(codes == 32)
    return np.add.reduceat(bits, blank[:-1], axis=0), np.diff(blank)


def _text_costs(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each text in every language, and its characters."""
    words = split_words(texts)
    sums, size = np.zeros((len(words.hashes) + 1, len(model.languages))), np.zeros(len(words.hashes) + 1)
    if len(words.hashes):
        _, pick, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        bits, length = _word_costs(model, words, pick)
        np.cumsum(bits[which], axis=0, out=sums[1:])
        np.cumsum(length[which], out=size[1:])
    lo, hi = words.first[:-1], words.first[1:]
    length = size[hi] - size[lo]
    return (sums[hi] - sums[lo]) / np.maximum(length, 1)[:, None], length


def train(labelled: DataFrame) -> Model:
    """Fit on columns ``text`` and ``lang``; rows with a null in either are left out.

    At most about ``TRAINING_TEXTS`` texts per language are counted, chosen by
    a hash of the text; n-gram counts of that sample are all that reaches the driver.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], [], [], [], np.zeros(0))
    rates = labelled.sparkSession.createDataFrame(
        [(k, math.ceil(min(1, TRAINING_TEXTS / sizes[k]) * (1 << 40)), i) for i, k in enumerate(languages)], "lang string, rate long, at int"
    )
    sample = labelled.join(F.broadcast(rates), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("rate"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            words, language = split_words(part.column("text")), part.column("at").to_numpy()
            if not len(words.hashes):
                continue
            codes, place = _characters(words, np.arange(len(words.hashes)))
            blank = np.cumsum(codes == 32)
            own = language[words.rows[np.minimum(np.maximum(blank - 1 - (codes == 32), 0), len(words.hashes) - 1)]]
            for order in range(1, ORDER + 1):
                ok = np.flatnonzero(place[1:] >= order - 1) + 1 if order > 1 else np.arange(1, len(codes))
                gram, last = _grams(codes, order), _grams(codes, order - 1)
                mine = own[ok].astype(np.int64)
                _, one, n = np.unique(gram[ok] + mix(mine.view(np.uint64)), return_index=True, return_counts=True)
                rows = [mine[one], *(h[ok][one].view(np.int64) for h in (gram, np.roll(last, 1), last))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), order)), *map(pa.array, rows), pa.array(n)], names=["k", "at", "gram", "context", "suffix", "n"]
                )

    found = sample.select("text", "at").mapInArrow(count, "k long, at long, gram long, context long, suffix long, n long")
    found = found.groupBy("k", "at", "gram", "context", "suffix").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = {}
    for order in range(1, ORDER + 1):
        part = found[found["k"] == order]
        gram = part["gram"].to_numpy().view(np.uint64)
        distinct, first, member = np.unique(gram, return_index=True, return_inverse=True)
        table = np.zeros((len(distinct), len(languages)))
        np.add.at(table, (member, part["at"].to_numpy()), part["n"].to_numpy())
        counts[order] = distinct, *(part[c].to_numpy().view(np.uint64)[first] for c in ("context", "suffix")), table
    model = _fit(counts, languages)
    usual = _measure(sample, model).where("characters >= 20").groupBy("lang").agg(F.avg("bits").alias("bits")).collect()
    usual = {r["lang"]: r["bits"] for r in usual}
    return model._replace(usual=np.array([usual.get(k, 16.0) for k in languages]))


def _measure(labelled: DataFrame, model: Model) -> DataFrame:
    """Bits per character of labelled texts in the model of their own language."""
    held = labelled.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*held.value)
        for part in (part for batch in batches for part in slices(batch)):
            cost, length = _text_costs(model, part.column("text"))
            own = cost[np.arange(len(cost)), part.column("at").to_numpy()]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(own), pa.array(length)], names=["lang", "bits", "characters"])

    return labelled.select("text", "lang", "at").mapInArrow(run, "lang string, bits double, characters double")


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every row's whole ``text``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (share of the chosen language
    against the others, 0 to 1) and ``accepted``. A text that is null or has no
    letter gets the language ``und`` with score 0, and so does every text if
    nothing was learned; these are not accepted. Text much less likely than its
    language's usual text is not accepted either. Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*held.value)
        for part in (part for batch in batches for part in slices(batch)):
            known = part.column("letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            name, score, accepted = np.full(len(known), UNKNOWN, object), np.zeros(len(known)), np.zeros(len(known), bool)
            if model.languages:
                cost, length = _text_costs(model, part.column("text"))
                best = cost.argmin(axis=1)
                low = cost[np.arange(len(cost)), best]
                ahead = np.exp2(-np.minimum((cost - low[:, None]) * np.minimum(length, 200)[:, None] / 4, 60)).sum(axis=1)
                name = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
                score = np.where(known, 1 / ahead, 0)
                accepted = known & (low <= TOLERANCE * model.usual[best])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(name, pa.string()), pa.array(score), pa.array(accepted)],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
