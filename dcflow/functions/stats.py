"""Distributed exact statistics: running totals, ranks, quantiles and rank-sum tests.

The building block is ``cumulative_before``: for every row, the total weight of
the rows that come earlier in a value order within a key group. A window
without a partition would put every row into one task, so instead each key
group is cut at approximate quantiles, and each piece into equal-width buckets;
an extreme value widens the buckets of its own piece only. Bucket totals are a
small table whose running sums give each bucket's offset; rows then need a
running sum only inside their own bucket, a window partitioned by
``(keys, bucket)`` that spreads over all tasks.

Exact quantiles and mid-ranks reduce the data to one row per distinct value
(with its count) first, so heavy ties cost nothing and a hot value can never
gather its rows into one task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dcflow.functions.joins import bounded_broadcast
from dcflow.sources.sinks import materialize

# Pieces of a key group between approximate quantiles, and buckets of each piece.
PIECES = 32
BUCKETS = 512


def with_buckets(df: DataFrame, keys: list[str], value: str, few_groups: bool = False) -> DataFrame:
    """Add ``_bucket``, a number that never falls as ``value`` rises within a key group.

    ``few_groups`` attaches the groups' cut points by a broadcast behind a size
    check, so no group is gathered by its key.
    """
    v = F.col(value).cast("double")
    cuts = F.percentile_approx(v, [i / PIECES for i in range(PIECES + 1)], 2000).alias("_cuts")
    if keys:
        found = df.groupBy(*keys).agg(cuts)
        df = df.join(bounded_broadcast(found) if few_groups else found, keys)
    else:
        df = df.withColumn("_cuts", F.array(*[F.lit(c) for c in df.agg(cuts).first()[0] or [0.0]]))
    piece = F.size(F.filter("_cuts", lambda c: c <= v))
    low, high = F.get("_cuts", piece - 1), F.get("_cuts", piece)
    place = F.least(F.floor((v - low) / (high - low) * F.lit(float(BUCKETS))), F.lit(BUCKETS - 1))
    bucket = piece * BUCKETS + F.when(high > low, place).otherwise(F.lit(0))
    return df.withColumn("_bucket", bucket.cast("long")).drop("_cuts")


def cumulative_before(
    df: DataFrame,
    keys: list[str],
    value: str,
    weight: str,
    tie_cols: tuple[str, ...] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over earlier rows of the same key group.

    Rows are ordered by ``value`` then ``tie_cols``; ``value`` must be numeric
    and non-null.
    """
    df = with_buckets(df, keys, value, few_groups)
    totals = df.groupBy(*keys, "_bucket").agg(F.sum(weight).alias("_bw"))
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_bw").over(w_off), F.lit(0)).alias("_offset")
    )
    df = df.join(offsets, [*keys, "_bucket"])
    w_in = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.col(value), *[F.col(c) for c in tie_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.col("_offset") + F.coalesce(F.sum(weight).over(w_in), F.lit(0))
    return df.withColumn("_before", before).drop("_bucket", "_offset")


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per (keys, non-null value) with ``_cnt``; a partial aggregate."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position p(n-1)).

    Returns one row per key group that has values, with one column per name in
    ``probs``; rows whose key is null belong to no group. The median of an even
    count is the mean of the middle two. The distinct values are written once;
    the groups' ranks reach them by a broadcast behind a size check.
    """
    counts = materialize(value_counts(df, keys, value))
    cum = cumulative_before(counts, keys, value, "_cnt", few_groups=True)
    n = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    target_structs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo_rank = F.floor(pos).cast("long")
        hi_rank = F.ceil(pos).cast("long")
        target_structs.append(F.struct(F.lit(name).alias("_name"), F.lit("lo").alias("_side"), lo_rank.alias("_rank"), (pos - lo_rank).alias("_frac")))
        target_structs.append(F.struct(F.lit(name).alias("_name"), F.lit("hi").alias("_side"), hi_rank.alias("_rank"), (pos - lo_rank).alias("_frac")))
    targets = n.select(*keys, F.explode(F.array(*target_structs)).alias("_t")).select(*keys, "_t.*")
    if keys:
        targets = bounded_broadcast(targets)
        cond = [cum[k] == targets[k] for k in keys]
        hit = cum.join(
            targets,
            [*cond, cum["_before"] <= targets["_rank"], targets["_rank"] < cum["_before"] + cum["_cnt"]],
        ).select(*[cum[k] for k in keys], targets["_name"], targets["_side"], targets["_frac"], cum[value].cast("double").alias("_v"))
    else:
        tgt = targets.collect()
        cond = None
        picks = []
        for t in tgt:
            c = (F.col("_before") <= F.lit(t["_rank"])) & (F.lit(t["_rank"]) < F.col("_before") + F.col("_cnt"))
            cond = c if cond is None else cond | c
            picks.append(F.when(c, F.struct(F.lit(t["_name"]).alias("_name"), F.lit(t["_side"]).alias("_side"), F.lit(t["_frac"]).alias("_frac"))))
        if not tgt:
            return df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(k) for k in probs])
        hit = (
            cum.where(cond)
            .select(F.col(value).cast("double").alias("_v"), F.explode(F.filter(F.array(*picks), lambda x: x.isNotNull())).alias("_t"))
            .select("_t.*", "_v")
        )
    aggs = []
    for name in probs:
        lo = F.max(F.when((F.col("_name") == name) & (F.col("_side") == "lo"), F.col("_v")))
        hi = F.max(F.when((F.col("_name") == name) & (F.col("_side") == "hi"), F.col("_v")))
        frac = F.max(F.when(F.col("_name") == name, F.col("_frac")))
        aggs.append((lo + frac * (hi - lo)).alias(name))
    if keys:
        return hit.groupBy(*keys).agg(*aggs)
    return hit.agg(*aggs)


def median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5})


@F.pandas_udf(DoubleType())
def normal_upper_tail(z: pd.Series) -> pd.Series:
    """P(Z > z) for a standard normal Z, via the complementary error function."""
    return z.map(lambda v: float("nan") if pd.isna(v) else 0.5 * math.erfc(v / math.sqrt(2.0)))


def rank_sum_test(
    df: DataFrame,
    group: str,
    value: str,
    x_value,
    y_value,
    alternative: str,
) -> DataFrame:
    """Mann-Whitney rank-sum test of x against y with tie and continuity corrections.

    One row: ``n1``, ``n2``, ``u_statistic`` (U of x from mid-ranks) and
    ``p_value`` under the normal approximation, for ``less`` (x < y),
    ``greater`` (x > y) or ``two-sided``. Statistics are null when a side is empty.
    """
    pairs = df.where(F.col(group).isin(x_value, y_value) & F.col(value).isNotNull())
    counts = pairs.groupBy(value).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.count_if(F.col(group) == F.lit(x_value)).alias("_cx"),
    )
    cum = cumulative_before(counts, [], value, "_cnt")
    t = F.col("_cnt").cast("double")
    midrank = F.col("_before").cast("double") + (t + 1.0) / 2.0
    agg = cum.agg(
        F.coalesce(F.sum("_cx"), F.lit(0)).cast("long").alias("n1"),
        F.coalesce(F.sum("_cnt") - F.sum("_cx"), F.lit(0)).cast("long").alias("n2"),
        F.sum(F.col("_cx").cast("double") * midrank).alias("_r1"),
        F.sum(t * t * t - t).alias("_ties"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u1 = F.col("_r1") - n1 * (n1 + 1.0) / 2.0
    var = n1 * n2 / 12.0 * ((n + 1.0) - F.col("_ties") / (n * (n - 1.0)))
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    if alternative == "less":
        u = n1 * n2 - u1
    elif alternative == "greater":
        u = u1
    elif alternative == "two-sided":
        u = F.greatest(u1, n1 * n2 - u1)
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    z = F.when(both & (var > 0), (u - n1 * n2 / 2.0 - 0.5) / F.sqrt(var))
    tail = normal_upper_tail(z)
    p = F.least(F.lit(1.0), 2.0 * tail) if alternative == "two-sided" else tail
    return agg.select(
        "n1",
        "n2",
        F.when(both, u1).alias("u_statistic"),
        F.when(both & z.isNotNull(), p).alias("p_value"),
    )


def equal_width_histogram(
    df: DataFrame,
    keys: list[str],
    value: str,
    bins: int,
    count_name: str = "lines",
    density: bool = False,
) -> DataFrame:
    """Equal-width bins over each group's own range, the last bin closed.

    One row per (keys, bin 1..bins), empty bins with count 0. A zero range is
    widened by 0.5 on each side. Groups without values give no rows.
    """
    vals = df.where(F.col(value).isNotNull())
    rng = vals.groupBy(*keys).agg(
        F.min(value).cast("double").alias("_lo0"),
        F.max(value).cast("double").alias("_hi0"),
        F.count(F.lit(1)).alias("_n"),
    ).where("_n > 0")  # without keys, no values still make one row
    rng = rng.select(
        *keys,
        "_n",
        F.when(F.col("_hi0") > F.col("_lo0"), F.col("_lo0")).otherwise(F.col("_lo0") - 0.5).alias("_lo"),
        F.when(F.col("_hi0") > F.col("_lo0"), F.col("_hi0")).otherwise(F.col("_hi0") + 0.5).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One range row per group: broadcast behind the row-count check.
    joined = vals.join(bounded_broadcast(rng), keys) if keys else vals.join(F.broadcast(rng))
    b = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("long")
    counts = joined.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    grid = rng.select(*keys, "_n", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).withColumn(
        "bin", F.col("bin").cast("long")
    )
    out = grid.join(counts, [*keys, "bin"], "left")
    lines = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    cols = [
        *[F.col(k) for k in keys],
        F.col("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
        lines.alias(count_name),
    ]
    if density:
        cols.append((lines / (F.col("_n") * F.col("_w"))).alias("density"))
    return out.select(*cols)


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of one column (one row)."""
    basic = df.agg(
        F.count(value).cast("long").alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    q = exact_quantiles(df, [], value, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return join_one_row(basic, q).select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def join_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place two one-row results side by side (keyed join on a constant key)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _hash_order(id_col: str) -> Column:
    """A uniform numeric order for rows of a tie group (by id, reproducible)."""
    return F.xxhash64(F.col(id_col)).cast("double")


def take_first(df: DataFrame, keys: list[str], value: str, k: Column, id_col: str) -> DataFrame:
    """Rows of each key group that come first in (value, hash(id), id) order, ``k`` per group.

    ``k`` is a column of ``df`` (constant within a group) or a literal. Groups
    are first reduced to one row per distinct value, so a tie group of any
    size is split evenly by hash instead of sorting in one task.
    """
    # The input is read several times below; materialize it once so nested
    # calls do not multiply the plan.
    df = materialize(df.withColumn("_tf_k", k))
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_tf_cnt"), F.first("_tf_k").alias("_tf_k"))
    cum = cumulative_before(counts, keys, value, "_tf_cnt")
    takes = cum.select(*keys, value, "_tf_cnt", F.least(F.greatest(F.col("_tf_k") - F.col("_before"), F.lit(0)), F.col("_tf_cnt")).alias("_tf_m"))
    tagged = df.drop("_tf_k").join(takes, [*keys, value])
    full = tagged.where(F.col("_tf_m") == F.col("_tf_cnt"))
    part = tagged.where((F.col("_tf_m") > 0) & (F.col("_tf_m") < F.col("_tf_cnt"))).withColumn("_h", _hash_order(id_col))
    part = cumulative_before(part.withColumn("_one", F.lit(1)), [*keys, value], "_h", "_one", tie_cols=(id_col,))
    part = part.where(F.col("_before") < F.col("_tf_m")).drop("_h", "_one", "_before")
    return full.unionByName(part).drop("_tf_cnt", "_tf_m")


def within_reach(df: DataFrame, value: str, room: float) -> DataFrame:
    """Rows without those whose smaller ``value``s alone exceed ``room``; all values are above 0.

    Only sums over narrow ranges of the value are compared, so some rows beyond reach may stay.
    """
    range_of = F.floor(F.log2(value) * 8)
    last, before = None, 0.0
    for r in df.groupBy(range_of.alias("_range")).agg(F.sum(value).alias("_sum")).orderBy("_range").collect():
        if before > room:
            return df.where(range_of <= last)
        last, before = r["_range"], before + r["_sum"]
    return df


def take_within_budget(df: DataFrame, value: str, budget: float, id_col: str) -> DataFrame:
    """Rows in (value, hash(id), id) order while the running sum of ``value`` fits ``budget``.

    Rows with ``value <= 0`` are always taken and widen the budget. Taking the
    smallest values first maximizes the number of rows taken.
    """
    df = materialize(df)
    free = df.where(F.col(value) <= 0)
    gained = free.agg(F.sum(value)).first()[0] or 0.0
    room = budget - gained
    pos = within_reach(df.where(F.col(value) > 0), value, room)
    counts = pos.groupBy(value).agg(F.count(F.lit(1)).alias("_tw_cnt"), F.sum(value).alias("_sum"))
    cum = cumulative_before(counts, [], value, "_sum")
    takes = cum.select(
        value,
        "_tw_cnt",
        F.least(
            F.greatest(F.floor((F.lit(room) - F.col("_before")) / F.col(value)), F.lit(0)),
            F.col("_tw_cnt"),
        ).cast("long").alias("_tw_m"),
    ).where(F.col("_tw_m") > 0)
    tagged = pos.join(takes, value)
    whole = tagged.where(F.col("_tw_m") == F.col("_tw_cnt"))
    part = tagged.where(F.col("_tw_m") < F.col("_tw_cnt")).withColumn("_h", _hash_order(id_col)).withColumn("_one", F.lit(1))
    part = cumulative_before(part, [value], "_h", "_one", tie_cols=(id_col,))
    part = part.where(F.col("_before") < F.col("_tw_m")).drop("_h", "_one", "_before")
    return free.unionByName(whole.unionByName(part).drop("_tw_cnt", "_tw_m"))


def global_rank(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Position 1..n in a total order, without a single-partition window.

    The sort range-partitions the rows; each partition numbers its rows and
    adds the row count of all earlier partitions (a table of one row per
    partition).
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order_cols).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    # Materialize once so both passes see the same partition ids and row ids.
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).collect()
    offsets, acc = [], 0
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], acc, r["_first"]))
        acc += r["_n"]
    off = spark.createDataFrame(offsets, "_pid int, _off long, _first long")
    out = ordered.join(F.broadcast(off), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + 1).drop("_pid", "_mid", "_off", "_first")


def running_totals(df: DataFrame, order_cols: list, sums: dict[str, Column]) -> DataFrame:
    """Add whole-number sums over all rows up to each one in a total order.

    The sort deals the rows to partitions by range; each adds up its own rows
    and the totals of all earlier partitions (a table of one row per partition).
    """
    ordered = df.orderBy(*order_cols).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    ordered = materialize(ordered.withColumns(sums))
    totals = ordered.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in sums]).orderBy("_pid").collect()
    offsets, before = [], [0] * len(sums)
    for pid, *own in totals:
        offsets.append((pid, *before))
        before = [a + b for a, b in zip(before, own, strict=True)]
    names = [f"_{c}_before" for c in sums]
    offset = df.sparkSession.createDataFrame(offsets, ", ".join(["_pid int", *[f"{c} long" for c in names]]))
    own = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    upto = {c: F.sum(c).over(own) + F.col(n) for c, n in zip(sums, names, strict=True)}
    return ordered.join(F.broadcast(offset), "_pid").withColumns(upto).drop("_pid", "_mid", *names)
