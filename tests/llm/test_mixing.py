"""Source mixing against quotients worked out one by one. All rows are made up."""

from __future__ import annotations

import heapq
import random

import pytest
from pyspark.sql import functions as F

from dcflow.llm import mixing


def shared_by_hand(sizes, weights, repeats):
    """Targets by sharing what is above the limit again and again."""
    targets, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > repeats * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return targets


def test_targets_share_the_excess(spark):
    sizes = {"a": 10, "b": 500, "c": 40, "d": 3000, "e": 0, None: 7}
    weights = {"a": 1.0, "b": 2.0, "c": 30.0, "d": 1.0, "e": 5.0, None: 2.0}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(shared_by_hand(sizes, weights, 3))
    assert sum(found.values()) == pytest.approx(sum(sizes.values()))


@pytest.mark.parametrize("blocks", [0, 1, 7, 200, 5003])
def test_quotas_are_the_highest_quotients(spark, blocks):
    rng = random.Random(blocks)
    votes = [rng.random() ** 4 * 1000 for _ in range(40)] + [0.0]
    heap = [(-v, 1, i) for i, v in enumerate(votes) if v]
    heapq.heapify(heap)
    expected = [0] * len(votes)
    for _ in range(blocks):
        _, divisor, i = heap[0]
        expected[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (divisor + 2), divisor + 2, i))
    shards = spark.createDataFrame(list(enumerate(votes)), "i long, votes double")
    assert [r.quota for r in mixing.block_quotas(shards, blocks).orderBy("i").collect()] == expected


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 50)
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 6 + ["b", "c", None]), rng.choice([None, 0, 1, 5, 80, 700])) for i in range(1500)]
    rows += [(None, "b", 80), (7, "b", 80), (7, "b", 80), (2000, "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("quota", F.lit("clash"))
    weights = spark.createDataFrame([("hot", 1), ("b", 2), ("c", 3), (None, 1), ("tiny", 2), ("absent", 9)], "source string, weight long")
    result = mixing.mix_sources(docs, weights, seed=4, block=8)
    found = result.collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((i or -1, n or 0) for i, _, n in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    for source in ("hot", "b", "c", None, "tiny"):
        own = [r for r in found if r.source == source]
        shards = len({r.shard for r in own})
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8 * shards
        whole = sum(r.taken % r.size == 0 for r in own if r.size)
        assert whole >= len([r for r in own if r.size]) - 2 * shards
    again = mixing.mix_sources(docs.repartition(7, "size"), weights, seed=4, block=8)
    assert again.exceptAll(result).isEmpty()
    assert not mixing.mix_sources(docs, weights, seed=5, block=8).exceptAll(result).isEmpty()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    weights = spark.createDataFrame([], "source string, weight long")
    assert mixing.mix_sources(docs, weights).count() == 0
    one = spark.createDataFrame([(1, "a", 0)], "doc_id long, source string, size long")
    assert [r.taken for r in mixing.mix_sources(one, spark.createDataFrame([("a", 1)], "source string, weight long")).collect()] == [0]


def test_folder_of_documents(spark, small_dir):
    found = mixing.mixed_documents(spark, small_dir).collect()
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id: r.size for r in found} == {i: len([w for w in t.encode().split() if w]) for i, t in text.items()}
