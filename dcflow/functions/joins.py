"""Join helpers: size-checked broadcast and cardinality validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


class CardinalityError(ValueError):
    """A join side declared unique repeats a key."""


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is, and the planner (with AQE's runtime statistics) chooses a
    shuffled join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def key_violations(df: DataFrame, keys: list[str], check_name: str) -> DataFrame:
    """Non-null keys that occur on more than one row, with their row counts."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(check_name).alias("check_name"),
            key_text.alias("key_value"),
            F.col("row_count").cast("long"),
        )
    )


def require_unique(df: DataFrame, keys: list[str], check_name: str) -> None:
    """Strict mode: stop when the side declared unique repeats a key."""
    bad = key_violations(df, keys, check_name)
    if not bad.isEmpty():
        sample = [r["key_value"] for r in bad.limit(5).collect()]
        raise CardinalityError(f"{check_name} is not unique, e.g. {sample}")
