"""Promotion analytics over cleaned order lines.

``promo_lines`` is one shared projection. The per-discount-type results
(frequency, money, per-seller usage and pivots) all come from one grouped
aggregate by seller type with conditional sums per discount type: a single scan
whose result has at most three rows, reshaped afterwards. Correlations and
medians use the distributed rank helpers, never a single-task window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcflow.functions.columns import clip_nullable, round_half_even
from dcflow.functions.stats import cumulative_before, describe, median, safe_ratio
from dcflow.operators.cleaning import DISCOUNT_COLUMNS

# Right-closed discount-rate bins: upper edge and label, in report order
# (the lowest bin is (-0.001, 0]).
RATE_BINS = (
    (0.0, "0"),
    (0.05, "(0,5%]"),
    (0.10, "(5,10%]"),
    (0.20, "(10,20%]"),
    (0.30, "(20,30%]"),
    (0.50, "(30,50%]"),
    (1.0, ">50%"),
)
RATE_BIN_LOWEST_EDGE = -0.001

SELLER_TYPES = ("1P", "3P", "Unknown")

PROMO_LINE_COLUMNS = (
    "source_seq", "order_id", "quantity", "gross_merch_value", "net_merch_value",
    "total_discount_per_unit", "total_discount_amount", "price_gap_per_unit", "price_gap_amount",
    "discount_reconcile_diff", "discount_rate", "seller_type",
    *[f"has_{c}" for c in DISCOUNT_COLUMNS], "discount_rate_bin",
)


def rate_bin(rate: Column) -> Column:
    """Label of the right-closed bin holding ``rate``; null outside the edges or for null."""
    expr = None
    for edge, label in RATE_BINS:
        cond = rate <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(rate > F.lit(RATE_BIN_LOWEST_EDGE), expr)


def seller_type(type_col: Column) -> Column:
    return F.when(type_col == 1, F.lit("1P")).when(type_col == 2, F.lit("3P")).otherwise(F.lit("Unknown"))


def promo_lines(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-line merchandise values, discount totals, price gap, clipped rate and flags; ``keep`` names more columns."""
    zero = F.lit(0.0)
    qty = F.coalesce(F.col("quantity"), F.lit(0).cast("long"))
    orig = F.coalesce(F.col("original_unit_price"), zero)
    final = F.coalesce(F.col("final_unit_price"), zero)
    disc = {c: F.coalesce(F.col(c), zero) for c in DISCOUNT_COLUMNS}
    df = orders.select(
        "source_seq", "order_id", "type", *keep,
        qty.alias("quantity"),
        orig.alias("_orig"),
        final.alias("_final"),
        *[v.alias(c) for c, v in disc.items()],
    )
    total = reduce(lambda a, b: a + b, [F.col(c) for c in DISCOUNT_COLUMNS])
    df = df.withColumn("total_discount_per_unit", total)
    gap = F.col("_orig") - F.col("_final")
    rate = F.when(F.col("_orig") > 0, F.col("total_discount_per_unit") / F.col("_orig"))
    df = df.withColumns(
        {
            "gross_merch_value": F.col("_orig") * F.col("quantity"),
            "net_merch_value": F.col("_final") * F.col("quantity"),
            "total_discount_amount": F.col("total_discount_per_unit") * F.col("quantity"),
            "price_gap_per_unit": gap,
            "price_gap_amount": gap * F.col("quantity"),
            "discount_reconcile_diff": gap - F.col("total_discount_per_unit"),
            "discount_rate": clip_nullable(rate, 0.0, 1.0),
            "seller_type": seller_type(F.col("type")),
            **{f"has_{c}": F.col(c) > 0 for c in DISCOUNT_COLUMNS},
            "original_unit_price": F.col("_orig"),
            "final_unit_price": F.col("_final"),
        }
    )
    df = df.withColumn("discount_rate_bin", rate_bin(F.col("discount_rate")))
    rest = [c for c in df.columns if c not in PROMO_LINE_COLUMNS and not c.startswith("_")]
    return df.select(*PROMO_LINE_COLUMNS, *rest)


def reconcile_summary(promo: DataFrame) -> DataFrame:
    return describe(promo, "discount_reconcile_diff")


# Share of lines whose price gap differs from their summed discounts by more
# than 1e-6, stated in SQL over the raw ``order_lines`` table (missing prices
# and discounts read as 0).
RECONCILE_BAD_RATIO_SQL = """
WITH diffs AS (
    SELECT (coalesce(original_unit_price, 0) - coalesce(final_unit_price, 0))
           - (coalesce(direct_discount_per_unit, 0) + coalesce(quantity_discount_per_unit, 0)
              + coalesce(bundle_discount_per_unit, 0) + coalesce(coupon_discount_per_unit, 0)) AS diff
    FROM order_lines
)
SELECT count(*) FILTER (WHERE abs(diff) > 1e-6) AS bad_lines,
       count(*) AS total_lines,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE abs(diff) > 1e-6)) / count(*) END AS bad_ratio
FROM diffs
"""


def reconcile_bad_ratio(promo: DataFrame) -> DataFrame:
    bad = F.count_if(F.abs(F.col("discount_reconcile_diff")) > 1e-6)
    total = F.count(F.lit(1))
    return promo.agg(bad.cast("long").alias("bad_lines"), total.cast("long").alias("total_lines")).select(
        "bad_lines", "total_lines", F.when(F.col("total_lines") > 0, F.col("bad_lines") / F.col("total_lines")).alias("bad_ratio")
    )


def _rate_pairs(promo: DataFrame) -> DataFrame:
    return promo.where(F.col("discount_rate").isNotNull()).select(
        F.col("discount_rate").alias("x"), F.col("quantity").cast("double").alias("y")
    )


def _pearson(x: Column, y: Column, weight: Column | None = None) -> tuple[Column, ...]:
    w = weight if weight is not None else F.lit(1.0)
    n = F.sum(w)
    sx, sy = F.sum(w * x), F.sum(w * y)
    sxx, syy, sxy = F.sum(w * x * x), F.sum(w * y * y), F.sum(w * x * y)
    return n, sx, sy, sxx, syy, sxy


def _pearson_from_sums(df: DataFrame, name: str) -> DataFrame:
    n = F.col("_n")
    cov = F.col("_sxy") - F.col("_sx") * F.col("_sy") / n
    vx = F.col("_sxx") - F.col("_sx") * F.col("_sx") / n
    vy = F.col("_syy") - F.col("_sy") * F.col("_sy") / n
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    return df.select(
        F.coalesce(n, F.lit(0)).cast("long").alias("pairs"),
        F.when(ok, cov / F.sqrt(vx * vy)).alias(name),
    )


def discount_pearson(promo: DataFrame) -> DataFrame:
    """Pearson correlation of clipped discount rate and quantity over complete pairs."""
    pairs = _rate_pairs(promo)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("_n"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sdx"),
        F.stddev_samp("y").alias("_sdy"),
    )
    ok = (F.col("_n") >= 2) & (F.col("_sdx") > 0) & (F.col("_sdy") > 0)
    return stats.select(
        F.col("_n").cast("long").alias("pairs"),
        F.when(ok, F.col("_cov") / (F.col("_sdx") * F.col("_sdy"))).alias("pearson"),
    )


def _midranks(values: DataFrame, col: str, out: str) -> DataFrame:
    counts = values.groupBy(col).agg(F.sum("_c").alias("_cnt"))
    cum = cumulative_before(counts, [], col, "_cnt")
    return cum.select(col, (F.col("_before") + (F.col("_cnt") + 1) / 2.0).alias(out))


def discount_spearman(promo: DataFrame) -> DataFrame:
    """Spearman correlation (mid-ranks for ties) of discount rate and quantity.

    Pairs are first reduced to distinct (rate, quantity) with counts, and the
    mid-rank of each distinct value is computed once, so heavy ties (most lines
    have rate 0) never gather in one task.
    """
    pairs = _rate_pairs(promo).groupBy("x", "y").agg(F.count(F.lit(1)).alias("_c"))
    rx = _midranks(pairs, "x", "rx")
    ry = _midranks(pairs, "y", "ry")
    ranked = pairs.join(rx, "x").join(ry, "y")
    w = F.col("_c").cast("double")
    n, sx, sy, sxx, syy, sxy = _pearson(F.col("rx"), F.col("ry"), w)
    sums = ranked.agg(n.alias("_n"), sx.alias("_sx"), sy.alias("_sy"), sxx.alias("_sxx"), syy.alias("_syy"), sxy.alias("_sxy"))
    return _pearson_from_sums(sums, "spearman")


def correlations(promo: DataFrame) -> DataFrame:
    """Both coefficients in one row."""
    p = discount_pearson(promo).withColumn("_one", F.lit(1))
    s = discount_spearman(promo).select("spearman").withColumn("_one", F.lit(1))
    return p.join(s, "_one").select("pairs", "pearson", "spearman")


def _bin_table(spark) -> DataFrame:
    rows = [(label, i + 1) for i, (_, label) in enumerate(RATE_BINS)]
    return spark.createDataFrame(rows, "discount_rate_bin string, bin_order bigint")


def discount_bin_summary(promo: DataFrame) -> DataFrame:
    """Units and rate per discount bin; always seven rows in bin order."""
    df = promo.where(F.col("discount_rate_bin").isNotNull())
    agg = df.groupBy("discount_rate_bin").agg(
        F.count("order_id").alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.avg("quantity").alias("avg_units_per_line"),
        F.avg("discount_rate").alias("avg_discount_rate"),
    )
    meds = median(df, ["discount_rate_bin"], "quantity", "median_units_per_line")
    out = _bin_table(promo.sparkSession).join(agg, "discount_rate_bin", "left").join(meds, "discount_rate_bin", "left")
    return out.select(
        "discount_rate_bin",
        "bin_order",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("order_lines"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("total_units"),
        "avg_units_per_line",
        "median_units_per_line",
        "avg_discount_rate",
    )


def promoted_bin_summary(promo: DataFrame) -> DataFrame:
    return discount_bin_summary(promo.where(F.col("total_discount_per_unit") > 0))


def seller_type_stats(promo: DataFrame) -> DataFrame:
    """One row per seller type: lines, and per discount type its use count and money."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in DISCOUNT_COLUMNS:
        amount = F.col(c) * F.col("quantity")
        aggs += [
            F.count_if(F.col(c) > 0).alias(f"used__{c}"),
            F.sum(amount).alias(f"amount__{c}"),
            F.sum(F.when(F.col(c) > 0, amount)).alias(f"usedamount__{c}"),
        ]
    return promo.groupBy("seller_type").agg(*aggs)


def _by_type(stats: DataFrame, keys: list[str]) -> DataFrame:
    structs = [
        F.struct(
            F.lit(c).alias("discount_type"),
            F.col(f"used__{c}").alias("used"),
            F.col(f"amount__{c}").alias("amount"),
            F.col(f"usedamount__{c}").alias("used_amount"),
        )
        for c in DISCOUNT_COLUMNS
    ]
    return stats.select(*keys, "lines", F.explode(F.array(*structs)).alias("_t")).select(*keys, "lines", "_t.*")


def _overall(stats: DataFrame) -> DataFrame:
    sums = [F.sum("lines").alias("lines")]
    for c in DISCOUNT_COLUMNS:
        sums += [F.sum(f"used__{c}").alias(f"used__{c}"), F.sum(f"amount__{c}").alias(f"amount__{c}"), F.sum(f"usedamount__{c}").alias(f"usedamount__{c}")]
    return _by_type(stats.agg(*sums), [])


def discount_frequency(promo: DataFrame) -> DataFrame:
    t = _overall(seller_type_stats(promo))
    return t.select(
        "discount_type",
        F.coalesce(F.col("used"), F.lit(0)).cast("long").alias("used_order_lines"),
        F.when(F.col("lines") > 0, F.col("used") / F.col("lines")).alias("used_ratio"),
    )


def discount_amount(promo: DataFrame) -> DataFrame:
    t = _overall(seller_type_stats(promo))
    return t.select(
        "discount_type",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("total_discount_amount"),
        F.when(F.col("used") > 0, F.col("used_amount") / F.col("used")).otherwise(F.lit(0.0)).alias(
            "avg_discount_amount_per_used_line"
        ),
    )


def discount_overview(promo: DataFrame) -> DataFrame:
    """Frequency and money per type, ratio rounded to 4 places and money to 2."""
    freq = discount_frequency(promo)
    amt = discount_amount(promo)
    out = freq.join(amt, "discount_type", "left")
    return out.select(
        "discount_type",
        "used_order_lines",
        round_half_even(F.col("used_ratio"), 4).alias("used_ratio"),
        round_half_even(F.col("total_discount_amount"), 2).alias("total_discount_amount"),
        round_half_even(F.col("avg_discount_amount_per_used_line"), 2).alias("avg_discount_amount_per_used_line"),
    )


def seller_summary(promo: DataFrame) -> DataFrame:
    agg = promo.groupBy("seller_type").agg(
        F.count("order_id").cast("long").alias("order_lines"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.avg("quantity").alias("avg_units_per_line"),
        F.avg("original_unit_price").alias("avg_original_price"),
        F.avg("final_unit_price").alias("avg_final_price"),
        F.avg("discount_rate").alias("avg_discount_rate"),
        F.avg((F.col("total_discount_per_unit") > 0).cast("double")).alias("promo_line_ratio"),
    )
    meds = median(promo, ["seller_type"], "discount_rate", "median_discount_rate")
    out = agg.join(meds, "seller_type", "left")
    return out.select(
        "seller_type", "order_lines", "total_units", "avg_units_per_line", "avg_original_price",
        "avg_final_price", "avg_discount_rate", "median_discount_rate", "promo_line_ratio",
    )


def seller_discount_usage(promo: DataFrame) -> DataFrame:
    t = _by_type(seller_type_stats(promo), ["seller_type"])
    return t.select(
        "seller_type",
        "discount_type",
        F.col("used").cast("long").alias("used_order_lines"),
        (F.col("used") / F.col("lines")).alias("usage_ratio"),
    )


def seller_discount_amount(promo: DataFrame) -> DataFrame:
    t = _by_type(seller_type_stats(promo), ["seller_type"])
    return t.select("seller_type", "discount_type", F.coalesce(F.col("amount"), F.lit(0.0)).alias("total_discount_amount"))


def seller_discount_pivots(promo: DataFrame) -> DataFrame:
    """Discount types as rows, seller types as columns, for usage ratio and money."""
    t = _by_type(seller_type_stats(promo), ["seller_type"]).select(
        "seller_type",
        "discount_type",
        (F.col("used") / F.col("lines")).alias("usage_ratio"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
    )
    suffix = {"1P": "1p", "3P": "3p", "Unknown": "unknown"}
    piv = t.groupBy("discount_type").pivot("seller_type", list(SELLER_TYPES)).agg(
        F.first("usage_ratio").alias("usage_ratio"), F.first("amount").alias("amount")
    )
    cols = [F.col("discount_type")]
    for s in SELLER_TYPES:
        cols.append(F.col(f"{s}_usage_ratio").alias(f"usage_ratio_{suffix[s]}"))
    for s in SELLER_TYPES:
        cols.append(F.col(f"{s}_amount").alias(f"amount_{suffix[s]}"))
    return piv.select(*cols)


# Every promotion result by name, as written by the report job.
def promo_results(promo: DataFrame) -> dict[str, DataFrame]:
    return {
        "promo_lines": promo.select(*PROMO_LINE_COLUMNS),
        "reconcile_summary": reconcile_summary(promo),
        "reconcile_bad_ratio": reconcile_bad_ratio(promo),
        "discount_pearson": discount_pearson(promo),
        "discount_spearman": discount_spearman(promo),
        "correlations": correlations(promo),
        "discount_bin_summary": discount_bin_summary(promo),
        "discount_frequency": discount_frequency(promo),
        "discount_amount": discount_amount(promo),
        "discount_overview": discount_overview(promo),
        "seller_summary": seller_summary(promo),
        "seller_discount_usage": seller_discount_usage(promo),
        "seller_discount_amount": seller_discount_amount(promo),
        "seller_discount_pivots": seller_discount_pivots(promo),
        "promoted_bin_summary": promoted_bin_summary(promo),
    }



PROMOTION_ORDER_TIMING_SQL = """
WITH lines AS (
    SELECT isodow(order_time) - 1 AS order_weekday, hour(order_time) AS order_hour,
           coalesce(direct_discount_per_unit, 0) + coalesce(quantity_discount_per_unit, 0) + coalesce(bundle_discount_per_unit, 0) + coalesce(coupon_discount_per_unit, 0) > 0 AS promoted
    FROM order_lines WHERE order_time IS NOT NULL
), slots AS (SELECT w AS order_weekday, h AS order_hour FROM range(7) a(w), range(24) b(h)),
counts AS (
    SELECT order_weekday, order_hour, count(*) FILTER (promoted) AS promoted_lines, count(*) FILTER (NOT promoted) AS other_lines
    FROM slots LEFT JOIN lines USING (order_weekday, order_hour) GROUP BY ALL
), shares AS (SELECT *, promoted_lines / nullif(sum(promoted_lines) OVER (), 0) AS promoted_profile, other_lines / nullif(sum(other_lines) OVER (), 0) AS other_profile FROM counts)
SELECT *, promoted_lines / nullif(promoted_lines + other_lines, 0) AS promoted_share, promoted_profile / nullif(other_profile, 0) AS timing_index FROM shares
"""


def promotion_order_timing(orders: DataFrame) -> DataFrame:
    """When in the week promoted and other lines are ordered: one row per weekday (Monday 0) and hour.

    ``timing_index`` above 1 marks hours in which promoted lines are over-represented.
    """
    promoted = F.col("discount_total_per_unit") > 0
    counts = orders.where("order_time is not null").groupBy(
        F.weekday("order_time").cast("long").alias("order_weekday"), F.hour("order_time").cast("long").alias("order_hour")
    ).agg(F.count_if(promoted).alias("promoted_lines"), F.count_if(~promoted).alias("other_lines"))
    slots = orders.sparkSession.range(168).select(F.floor(F.col("id") / 24).alias("order_weekday"), (F.col("id") % 24).alias("order_hour"))
    rows = slots.join(counts, ["order_weekday", "order_hour"], "left").fillna(0, ["promoted_lines", "other_lines"])
    whole = Window.partitionBy()  # over the 168 slots
    p, o = F.col("promoted_lines"), F.col("other_lines")
    rows = rows.withColumns({
        "promoted_share": safe_ratio(p, p + o),
        "promoted_profile": safe_ratio(p, F.sum(p).over(whole)),
        "other_profile": safe_ratio(o, F.sum(o).over(whole)),
    })
    return rows.withColumn("timing_index", safe_ratio(F.col("promoted_profile"), F.col("other_profile")))


# The promotion lines and their summaries stated in SQL over the raw order lines.
_PROMO_SQL = """
WITH lines AS (
    SELECT source_seq, nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, coalesce(quantity, 0) AS quantity,
           coalesce(original_unit_price, 0) AS original, coalesce(final_unit_price, 0) AS final, coalesce(direct_discount_per_unit, 0) AS direct_discount_per_unit,
           coalesce(quantity_discount_per_unit, 0) AS quantity_discount_per_unit, coalesce(bundle_discount_per_unit, 0) AS bundle_discount_per_unit,
           coalesce(coupon_discount_per_unit, 0) AS coupon_discount_per_unit, CASE type WHEN 1 THEN '1P' WHEN 2 THEN '3P' ELSE 'Unknown' END AS seller_type FROM order_lines
), priced AS (
    SELECT *, direct_discount_per_unit + quantity_discount_per_unit + bundle_discount_per_unit + coupon_discount_per_unit AS discount FROM lines
), promo AS (
    SELECT *, CASE WHEN original > 0 THEN least(greatest(discount / original, 0), 1) END AS discount_rate,
           CASE WHEN discount_rate <= 0 THEN 1 WHEN discount_rate <= 0.05 THEN 2 WHEN discount_rate <= 0.1 THEN 3 WHEN discount_rate <= 0.2 THEN 4
                WHEN discount_rate <= 0.3 THEN 5 WHEN discount_rate <= 0.5 THEN 6 WHEN discount_rate <= 1 THEN 7 END AS bin_order FROM priced
), labels AS (SELECT unnest(['0', '(0,5%]', '(5,10%]', '(10,20%]', '(20,30%]', '(30,50%]', '>50%']) AS discount_rate_bin, unnest(range(1, 8)) AS bin_order),
used AS (
    UNPIVOT (SELECT source_seq, seller_type, quantity, direct_discount_per_unit, quantity_discount_per_unit, bundle_discount_per_unit, coupon_discount_per_unit FROM promo)
    ON direct_discount_per_unit, quantity_discount_per_unit, bundle_discount_per_unit, coupon_discount_per_unit INTO NAME discount_type VALUE discount
)
"""
PROMO_LINES_SQL = _PROMO_SQL + """
SELECT source_seq, order_id, quantity, original * quantity AS gross_merch_value, final * quantity AS net_merch_value, discount AS total_discount_per_unit,
       discount * quantity AS total_discount_amount, original - final AS price_gap_per_unit, (original - final) * quantity AS price_gap_amount,
       original - final - discount AS discount_reconcile_diff, discount_rate, seller_type, direct_discount_per_unit > 0 AS has_direct_discount_per_unit,
       quantity_discount_per_unit > 0 AS has_quantity_discount_per_unit, bundle_discount_per_unit > 0 AS has_bundle_discount_per_unit,
       coupon_discount_per_unit > 0 AS has_coupon_discount_per_unit, discount_rate_bin FROM promo LEFT JOIN labels USING (bin_order)
"""
RECONCILE_SUMMARY_SQL = _PROMO_SQL + """
SELECT count(*) AS count, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min, quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50,
       quantile_cont(d, 0.75) AS p75, max(d) AS max FROM (SELECT original - final - discount AS d FROM promo)
"""
_BINS_SQL = """
SELECT discount_rate_bin, bin_order, count(order_id) AS order_lines, coalesce(sum(quantity), 0) AS total_units, avg(quantity) AS avg_units_per_line,
       median(quantity) AS median_units_per_line, avg(discount_rate) AS avg_discount_rate FROM labels LEFT JOIN chosen USING (bin_order) GROUP BY ALL
"""
DISCOUNT_BIN_SUMMARY_SQL = _PROMO_SQL + ", chosen AS (FROM promo)" + _BINS_SQL
PROMOTED_BIN_SUMMARY_SQL = _PROMO_SQL + ", chosen AS (FROM promo WHERE discount > 0)" + _BINS_SQL
DISCOUNT_FREQUENCY_SQL = _PROMO_SQL + """
SELECT discount_type, count(*) FILTER (discount > 0) AS used_order_lines, count(*) FILTER (discount > 0) / count(*) AS used_ratio FROM used GROUP BY discount_type
"""
DISCOUNT_AMOUNT_SQL = _PROMO_SQL + """
SELECT discount_type, sum(discount * quantity) AS total_discount_amount, coalesce(avg(discount * quantity) FILTER (discount > 0), 0) AS avg_discount_amount_per_used_line
FROM used GROUP BY discount_type
"""
SELLER_SUMMARY_SQL = _PROMO_SQL + """
SELECT seller_type, count(order_id) AS order_lines, sum(quantity) AS total_units, avg(quantity) AS avg_units_per_line, avg(original) AS avg_original_price,
       avg(final) AS avg_final_price, avg(discount_rate) AS avg_discount_rate, median(discount_rate) AS median_discount_rate,
       count(*) FILTER (discount > 0) / count(*) AS promo_line_ratio FROM promo GROUP BY seller_type
"""
SELLER_DISCOUNT_USAGE_SQL = _PROMO_SQL + """
SELECT seller_type, discount_type, count(*) FILTER (discount > 0) AS used_order_lines, count(*) FILTER (discount > 0) / count(*) AS usage_ratio FROM used GROUP BY ALL
"""
SELLER_DISCOUNT_AMOUNT_SQL = _PROMO_SQL + """
SELECT seller_type, discount_type, sum(discount * quantity) AS total_discount_amount FROM used GROUP BY ALL
"""
SELLER_DISCOUNT_PIVOTS_SQL = _PROMO_SQL + """
SELECT discount_type, count(*) FILTER (discount > 0 AND seller_type = '1P') / nullif(count(*) FILTER (seller_type = '1P'), 0) AS usage_ratio_1p,
       count(*) FILTER (discount > 0 AND seller_type = '3P') / nullif(count(*) FILTER (seller_type = '3P'), 0) AS usage_ratio_3p,
       count(*) FILTER (discount > 0 AND seller_type = 'Unknown') / nullif(count(*) FILTER (seller_type = 'Unknown'), 0) AS usage_ratio_unknown,
       sum(discount * quantity) FILTER (seller_type = '1P') AS amount_1p, sum(discount * quantity) FILTER (seller_type = '3P') AS amount_3p,
       sum(discount * quantity) FILTER (seller_type = 'Unknown') AS amount_unknown FROM used GROUP BY discount_type
"""
