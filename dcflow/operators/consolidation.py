"""Ship every order from as few DCs as possible, then with as few remote lines as possible."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from dcflow.operators.sourcing import with_options
from dcflow.sources.sinks import materialize


def smallest_choice(options: list[frozenset[int]], local: dict[int, int]) -> list[int]:
    """DCs, as few as possible, of which every set of options holds one.

    Among equally few, those that serve the most lines from their own DC
    (``local``) win, then the smallest ids. Sets that share no DC are solved
    apart, and a set that holds another one is left out, so what remains to be
    searched is small.
    """
    chosen: list[int] = []
    least = [s for s in options if not any(t < s for t in options)]
    while least:
        linked, rest = {least[0]}, set(least[1:])
        while near := {s for s in rest if any(s & t for t in linked)}:
            linked |= near
            rest -= near
        found: list[tuple[int, list[int]]] = []
        size = 0
        while not found:
            size += 1
            pending = [((), frozenset(linked))]
            while pending:
                taken, open_ = pending.pop()
                if not open_:
                    found.append((-sum(local.get(dc, 0) for dc in taken), sorted(taken)))
                elif len(taken) < size:
                    # One of the DCs of any open set has to be taken.
                    pending += [((*taken, dc), frozenset(s for s in open_ if dc not in s)) for dc in min(open_, key=len)]
        chosen += min(found)[1]
        least = [s for s in least if s in rest]
    return chosen


@F.pandas_udf(ArrayType(LongType()))
def _choices(options: pd.Series, local: pd.Series) -> pd.Series:
    return pd.Series([
        smallest_choice(list({frozenset(o.tolist()) for o in sets}), {x["dc"]: x["n"] for x in own}) for sets, own in zip(options, local)
    ])


def order_consolidation_plan(lines: DataFrame, inventory: DataFrame, network: DataFrame) -> DataFrame:
    """Choose a stocked regional DC for every order line that has one.

    Returns ``source_seq``, ``order_id``, ``assigned_dc`` (null without an option),
    ``order_dcs`` (DCs that the order ships from, the fewest possible) and
    ``order_remote_lines`` (its lines not served by their destination DC, the
    fewest possible with that many DCs). An order is reduced to its distinct sets
    of options before it is solved, however many lines it has.
    """
    rows = lines.where("order_id is not null").select("source_seq", "order_id", "order_date", "sku_id", "dc_des")
    rows = with_options(rows, inventory, network).withColumn("own", F.array_contains("options", F.col("dc_des")))
    rows = materialize(rows.select("source_seq", "order_id", "dc_des", "own", F.array_sort("options").alias("options")))
    sets = rows.where("size(options) > 0").groupBy("order_id").agg(F.collect_set("options").alias("sets"))
    local = rows.where("own").groupBy("order_id", F.col("dc_des").alias("dc")).agg(F.count(F.lit(1)).alias("n"))
    local = local.groupBy("order_id").agg(F.collect_list(F.struct("dc", "n")).alias("local"))
    orders = sets.join(local, "order_id", "left").withColumn("local", F.coalesce("local", F.array().cast("array<struct<dc: bigint, n: bigint>>")))
    # Most orders have one set of options and need no search.
    best = F.array_max(F.transform("local", lambda x: F.struct(x["n"].alias("n"), (-x["dc"]).alias("low"))))
    alone = orders.where("size(sets) = 1").select("order_id", F.array(F.coalesce(-best["low"], F.col("sets")[0][0])).alias("chosen"))
    several = orders.where("size(sets) > 1").select("order_id", _choices("sets", "local").alias("chosen"))

    planned = rows.join(alone.unionByName(several), "order_id", "left")
    own = F.array_contains("chosen", F.col("dc_des")) & F.col("own")
    planned = planned.withColumn("assigned_dc", F.when(own, F.col("dc_des")).otherwise(F.get(F.array_intersect("options", "chosen"), F.lit(0))))
    remote = planned.where("assigned_dc != dc_des").groupBy("order_id").agg(F.count(F.lit(1)).alias("order_remote_lines"))
    return planned.join(remote, "order_id", "left").select(
        "source_seq", "order_id", "assigned_dc", F.coalesce(F.size("chosen"), F.lit(0)).cast("long").alias("order_dcs"),
        F.coalesce("order_remote_lines", F.lit(0)).cast("long").alias("order_remote_lines"),
    )
