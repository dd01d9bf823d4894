"""Mix sources to target weights by Sainte-Lague apportionment of equal-token blocks."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from dcflow.functions.joins import bounded_broadcast
from dcflow.functions.stats import global_rank
from dcflow.sources.sinks import materialize

WORD = r"[^\x20\x09-\x0D]+"
# How often the mix may take a document at most.
REPEATS = 3
# Tokens of a block, and documents of a shard.
BLOCK = 16
SHARD = 4_000
# Divisors tried in one pass over the shards.
_TRIES = 32


def word_count(text: str = "text") -> F.Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``: the tokens that each source gives to a mix as large as all sources.

    ``sources`` has ``source_size`` and ``weight``. Sources share the whole by
    weight, but none gives more than ``repeats`` times its size; what is too much
    is shared by the others, by weight, until no source is above.
    """
    most = repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = Fraction(0)
    while True:
        full = most <= F.col("weight") * F.lit(float(per_weight))
        used, weights = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        share = Fraction(total - (used or 0)) / Fraction(weights) if weights else per_weight
        if share <= per_weight:
            break
        per_weight = share
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(per_weight)), most.cast("double")))


def block_quotas(shards: DataFrame, blocks: int) -> DataFrame:
    """Add ``quota``: how many of ``blocks`` each shard gets by its ``votes``.

    A shard's s-th block has the quotient votes / (2s - 1), and the highest
    quotients win. So a shard has as many blocks as quotients above the lowest
    winning one, votes / divisor rounded; the divisor that hands out all blocks
    is found by narrowing its range, many divisors at a time.
    """

    def quota(divisor: float) -> F.Column:
        return F.floor(F.col("votes") / F.lit(divisor) + 0.5).cast("long")

    votes, n = shards.agg(F.sum("votes"), F.count(F.lit(1))).first()
    if not votes or blocks <= 0:
        return shards.withColumn("quota", F.lit(0).cast("long"))
    # Rounding moves a shard by half a block at most, and never to over twice its share.
    low, high = votes / (blocks + n), 2.01 * votes / blocks
    while True:
        step = (high / low) ** (1 / (_TRIES + 1))
        tries = [low * step**i for i in range(1, _TRIES + 1)]
        sums = list(shards.agg(*[F.sum(quota(d)) for d in tries]).first())
        if blocks in sums:
            high = tries[sums.index(blocks)]
            break
        few = next((i for i, n in enumerate(sums) if n < blocks), _TRIES)
        below = tries[few - 1] if few else low
        above = tries[few] if few < _TRIES else high
        if (below, above) == (low, high) or above / below < 1 + 1e-15:
            break
        low, high = below, above
    return shards.withColumn("quota", quota(high))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, block: int = BLOCK, repeats: int = REPEATS) -> DataFrame:
    """Decide how many tokens of each document a mix of the sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (its tokens), ``weights`` one
    row per ``source`` with its ``weight``, null being a source too. The mix is as
    large as ``docs``; targets are those of ``source_targets``. The documents of a
    source are dealt to shards of bounded size and laid one after the other in an
    order drawn by ``seed``. Each shard gets its number of equal-token blocks by
    ``block_quotas``, and gives the blocks that follow a drawn one, from the start
    again after its end, at most ``repeats`` times around.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source),
    ``taken``, ``source``, ``shard`` and ``quota`` (blocks of the shard), one row
    per row of ``docs``. Whole documents are taken but at the two ends of a
    shard's blocks. Sources without a weight, or with weight 0, are not taken. An empty
    document is kept with 0. Repeated rows are documents of their own, in one shard. The same
    rows and seed give the same result whatever their order or partitions.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    docs = materialize(docs.withColumn("drawn", F.xxhash64(F.lit(seed), "doc_id", "size")))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    weights = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, "weight")
    sources = materialize(source_targets(materialize(sources), repeats).withColumn("shards", F.ceil(F.col("rows") / SHARD)))

    known = bounded_broadcast(sources.select(F.col("source").alias("of"), "source_size", "target", "shards"))
    placed = docs.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("drawn"), F.col("shards")))
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.max("source_size").alias("source_size"), F.max("target").alias("target")
    )
    # Equal quotients are told apart by a drawn share too small to matter otherwise.
    drawn = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.lit(1 << 30)) / float(1 << 30)
    votes = F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0)
    shards = materialize(shards.withColumn("votes", votes * (1 + drawn * 1e-9)))
    blocks = round((shards.agg(F.sum("votes")).first()[0] or 0) / block)
    quotas = block_quotas(shards, blocks).select(F.col("source").alias("of"), F.col("shard").alias("in"), "shard_size", "quota")

    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in"))).drop("of", "in")
    order = Window.partitionBy("source", "shard").orderBy("drawn", "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    n = F.greatest("shard_size", F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed + 1), "source", "shard"), F.ceil(n / block)) * block
    wanted = F.least(F.col("quota") * block, repeats * F.col("shard_size"))

    def upto(place: F.Column) -> F.Column:
        """Tokens that the document has before a place on the way around the shard."""
        rounds = F.floor(place / n)
        return rounds * F.col("size") + F.least(F.greatest(place - rounds * n - F.col("start"), F.lit(0)), F.col("size"))

    placed = placed.withColumn("start", end - F.col("size"))
    taken = (upto(first + wanted) - upto(first)).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "shard", "quota")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by words, the sources in order weighing 1, 2, 3, 1, 2, 3 and so on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count().alias("size"))
    sources = docs.select("source").distinct()
    place = global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    return mix_sources(docs, place.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight")))
