"""Exact Jaccard join of documents on word n-grams, as a blocked sparse product.

Documents by n-grams form a 0/1 incidence matrix; the overlap of two documents
is an entry of the matrix times its transpose. The columns are taken in a fixed
global order, rare n-grams first. The first block, a document's leading
n-grams, is as long as its size demands for any partner that is similar enough
to share a column there. Pairs that meet in it and pass the size bounds go on
to the second block, where their overlap is counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.functions.joins import bounded_broadcast
from dcflow.llm.graph import components
from dcflow.llm.words import mix, shingles, slices, split_words
from dcflow.sources.sinks import materialize

# Slots of the table that tells frequent n-grams from rare ones.
HEAT_BITS = 20
# An n-gram that this many classes share is multiplied block by block inside tasks.
CROWD = 20
# Most classes, and n-grams, of one block.
BLOCK_ROWS = 256
BLOCK_KEYS = 1 << 20


def _frequent(docs: DataFrame, n: int) -> np.ndarray:
    """Level of each hash slot: 0 for ordinary slots, more for those of frequent n-grams.

    Counted over all documents. It only steers the order of the columns, so
    slots shared by several n-grams cost time but change no result.
    """
    size = 1 << HEAT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch):
                keys, _, _ = shingles(split_words(part.column("text")), n)
                total += np.bincount((keys & np.uint64(size - 1)).astype(np.int64), minlength=size)
        hot = np.flatnonzero(total > 8 + 2 * total.mean())
        rest = np.array([total.sum() - total[hot].sum()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(hot, -1)), pa.array(np.append(total[hot], rest))], names=["slot", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # one row per slot at most
    slot, total = table["slot"].to_numpy(), table["n"].to_numpy()
    level = np.zeros(size, np.uint8)
    usual = max(1.0, total.sum() / size)
    hot = slot >= 0
    level[slot[hot]] = np.clip(np.log2(total[hot] / usual + 1), 0, 15).astype(np.uint8)
    return level


def _sets(words_in: pa.Array, n: int, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram keys of each row in column order, and each row's bounds."""
    words = split_words(words_in)
    keys, rows, length = shingles(words, n)
    heat = level[(keys & np.uint64(len(level) - 1)).astype(np.int64)].astype(np.uint64)
    short = (63 - np.minimum(length, 63)).astype(np.uint64)
    keys = (heat << np.uint64(59)) | (short << np.uint64(53)) | (keys >> np.uint64(11))
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    keys, rows = keys[fresh], rows[fresh]
    return keys, np.searchsorted(rows, np.arange(len(words_in) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """List column of the leading ``size`` values of each row."""
    at = np.concatenate([[0], np.cumsum(size)])
    pick = np.arange(at[-1]) - np.repeat(at[:-1], size) + np.repeat(first[:-1], size)
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values[pick].view(np.int64)))


def jaccard_components(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``
    (smallest doc_id reachable by links, itself included), one row per row of
    ``docs``. Texts of fewer than ``n`` words are one n-gram;
    null, empty and blank texts have none and link with nothing. Equal sets are
    joined as one class first, so copies never form pairs. Each class is then
    compared with one leader per leading n-gram; after that every pair not yet
    joined that shares a leading n-gram is compared, so no link that could join
    two components is lost. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    level = docs.sparkSession.sparkContext.broadcast(_frequent(docs, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, first = _sets(part.column("text"), n, level.value)
                size = np.diff(first)
                lead = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size), pa.array(_sums(mix(keys), first)),
                     pa.array(_sums(mix(keys ^ np.uint64(0x5BD1E995)), first)), _lists(keys, first, lead)],
                    names=["doc_id", "n", "h1", "h2", "lead"],
                )

    sets = materialize(docs.mapInArrow(describe, "doc_id long, n long, h1 long, h2 long, lead array<long>"))
    classes = materialize(
        sets.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("rep"), F.first("lead").alias("lead"))
    )
    postings = classes.select("rep", "n", "h1", F.posexplode("lead").alias("at", "key"))
    shared = postings.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    postings = materialize(postings.join(shared.select("key"), "key"))

    leads = classes.select("rep", "n", "lead")

    def promising(pairs: DataFrame) -> DataFrame:
        """First block: overlap of the leading columns up to where the shorter lead ends, plus what can follow."""
        left = leads.select(F.col("rep").alias("a"), F.col("n").alias("n"), F.col("lead").alias("x"))
        right = leads.select(F.col("rep").alias("b"), F.col("n").alias("m"), F.col("lead").alias("y"))
        end = F.least(F.element_at("x", -1), F.element_at("y", -1))
        upto = lambda c: F.size(F.filter(c, lambda k: k <= end))
        most = F.size(F.array_intersect("x", "y")) + F.least(F.col("n") - upto("x"), F.col("m") - upto("y"))
        return pairs.join(left, "a").join(right, "b").where((100 + percent) * most >= percent * (F.col("n") + F.col("m"))).select("a", "b")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, first = _sets(part.column("text"), n, level.value)
                same = pa.array(_sums(mix(keys), first) == part.column("h1").to_numpy(zero_copy_only=False))
                made = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(keys, first, np.diff(first))], names=["rep", "keys"]
                )
                yield made.filter(same)  # another text may have the same doc_id

    def incidence(ids: DataFrame) -> DataFrame:
        """Whole rows of the matrix for the given classes."""
        wanted = ids.distinct().join(classes.select("rep", "h1"), "rep").select(F.col("rep").alias("doc_id"), "h1")
        found = docs.join(bounded_broadcast(materialize(wanted)), "doc_id").select("doc_id", "text", "h1")
        return materialize(found.mapInArrow(rows, "rep long, keys array<long>")).dropDuplicates(["rep"])

    def linked(pairs: DataFrame) -> DataFrame:
        """Second block: the full overlap of the pairs that are left."""
        pairs = materialize(promising(pairs))
        whole = incidence(pairs.select(F.explode(F.array("a", "b")).alias("rep")))
        left = whole.select(F.col("rep").alias("a"), F.col("keys").alias("x"))
        right = whole.select(F.col("rep").alias("b"), F.col("keys").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")

    # At most this many n-grams are shared from the first common column on.
    possible = (100 + percent) * F.least(F.expr("n - at"), F.expr("m - j")) >= percent * F.expr("n + m")

    def pairs_of(left: DataFrame, right: DataFrame, apart: str) -> DataFrame:
        met = left.join(right, "key").where(apart).where(possible)
        return met.select(F.least("rep", "b").alias("a"), F.greatest("rep", "b").alias("b")).distinct()

    leaders = postings.groupBy("key").agg(F.min(F.struct("rep", "n", "at")).alias("to"))
    leaders = leaders.select("key", F.col("to.rep").alias("b"), F.col("to.n").alias("m"), F.col("to.at").alias("j"))
    links = materialize(linked(pairs_of(postings, leaders, "rep != b")))

    placed = postings.join(components(links), F.col("rep") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "rep")
    ).drop("node")
    apart = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("crowd"), F.sum("n").alias("mass")
    ).where("low < high")
    placed = materialize(placed.join(apart.drop("low", "high"), "key"))
    few, many = placed.where(F.col("crowd") <= CROWD), placed.where(F.col("crowd") > CROWD)
    other = few.select("key", F.col("rep").alias("b"), F.col("n").alias("m"), F.col("at").alias("j"), F.col("component").alias("c"))
    blocks = F.ceil(F.greatest(F.col("crowd") / BLOCK_ROWS, F.col("mass") / BLOCK_KEYS))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    crowds = (
        many.withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("rep", "component", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    crowds = materialize(
        crowds.join(leads, "rep").groupBy("key", "i", "j")
        .applyInPandas(_first_product(percent), "key long, i long, j long, rep long")
    )
    crowds = (
        crowds.join(incidence(crowds.select("rep")), "rep").groupBy("key", "i", "j")
        .applyInPandas(_full_product(percent), "a long, b long")
    )
    links = links.union(linked(pairs_of(few, other, "component < c"))).union(crowds.distinct())
    named = classes.select("n", "h1", "h2", "rep").join(components(links), F.col("rep") == F.col("node"), "left")
    return sets.select("doc_id", "n", "h1", "h2").join(named, ["n", "h1", "h2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id")
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Product of incidence rows with themselves, accumulated over ranges of columns."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        lo, hi = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[lo:hi], columns[lo:hi] - start] = 1
        overlap += part @ part.T
    return overlap.astype(np.float64)


def _first_product(percent: int):
    """Keep the classes that can still be alike to one of another component, by their leading columns."""

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        leads, n = list(block["lead"]), block["n"].to_numpy()
        ends = np.array([x[-1] for x in leads])
        rest = n[:, None] - np.stack([np.searchsorted(x, ends, "right") for x in leads])
        most = _overlaps(leads) + np.minimum(rest, rest.T)
        component = block["component"].to_numpy()
        open_pairs = ((100 + percent) * most >= percent * (n[:, None] + n)) & (component[:, None] != component)
        # Two classes share many columns; they are compared only in the block of the first.
        open_pairs &= _overlaps([x[: np.searchsorted(x, block["key"].iloc[0])] for x in leads]) == 0
        return block.loc[open_pairs.any(axis=1), ["key", "i", "j", "rep"]]

    return multiply


def _full_product(percent: int):
    """Links of a block, as one edge from each class to the smallest it reaches inside the block."""

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        size = block["keys"].map(len).to_numpy()
        alike = (100 + percent) * _overlaps(list(block["keys"])) >= percent * (size[:, None] + size)
        reps = block["rep"].to_numpy()
        label = reps.copy()
        while True:
            least = np.where(alike, label[None, :], label[:, None]).min(axis=1)
            if (least == label).all():
                break
            label = least
        return pd.DataFrame({"a": label, "b": reps})[label != reps]

    return multiply


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets are 90 % alike."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
