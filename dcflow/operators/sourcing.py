"""Which DCs could have served an order line, and what follows for splits, outages and stock.

A line's options are the DCs that share a region with its destination DC and
had its product in stock on the order's day. Lines that agree in day, product
and DCs have the same options, so they are counted together before any join; a
best seller is then a few rows per day and DC, not a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcflow.functions.joins import bounded_broadcast
from dcflow.functions.stats import running_totals
from dcflow.operators.facts import stock_by_day


def regional_peers(network: DataFrame) -> DataFrame:
    """Per DC (``_dc``) the DCs that share a region with it, itself included (``_peers``)."""
    pairs = network.where("region_id is not null and dc_id is not null").distinct()
    peers = pairs.select("region_id", F.col("dc_id").alias("_peer"))
    return pairs.join(peers, "region_id").groupBy(F.col("dc_id").alias("_dc")).agg(F.collect_set("_peer").alias("_peers"))


def with_options(groups: DataFrame, inventory: DataFrame, network: DataFrame) -> DataFrame:
    """Add ``options``, an array of DCs, and ``stocked``, whether the destination DC is one.

    ``groups`` has ``order_date``, ``sku_id`` and ``dc_des``; a null in any of them leaves no option.
    """
    stock = stock_by_day(inventory)
    found = groups.join(stock, (F.col("order_date") == F.col("_stock_date")) & (F.col("sku_id") == F.col("_stock_sku")), "left")
    found = found.join(bounded_broadcast(regional_peers(network)), F.col("dc_des") == F.col("_dc"), "left")
    none = F.array().cast("array<bigint>")
    return found.withColumns({
        "options": F.coalesce(F.array_intersect("_stocked_dcs", "_peers"), none),
        "stocked": F.coalesce(F.array_contains("_stocked_dcs", F.col("dc_des")), F.lit(False)),
    }).drop("_stock_date", "_stock_sku", "_stocked_dcs", "_dc", "_peers")


# A line's options stated in SQL, over tables cleaned as the library does.
_OPTIONS_SQL = """
WITH lines AS (
    SELECT *, row_number() OVER () AS line FROM (
        SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id,
               nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id, order_date, quantity, dc_ori, dc_des
        FROM order_lines)
), stock AS (
    SELECT DISTINCT CAST(date AS DATE) AS order_date, dc_id, nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id FROM inventory
), peers AS (
    SELECT DISTINCT a.dc_id AS dc_des, b.dc_id FROM network a JOIN network b USING (region_id)
), options AS (
    SELECT line, s.dc_id AS dc FROM lines l JOIN peers p USING (dc_des) JOIN stock s ON s.dc_id = p.dc_id AND s.sku_id = l.sku_id AND s.order_date = l.order_date
)
"""

AVOIDABLE_SPLITS_SQL = _OPTIONS_SQL + """
, orders AS (
    SELECT order_id, count(*) AS lines, count(DISTINCT sku_id) AS products, count(DISTINCT dc_ori) AS shipping_dcs
    FROM lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT dc_ori) >= 2
), single AS (
    SELECT order_id, dc, dc IN (SELECT dc_des FROM lines x WHERE x.order_id = o.order_id) AS own
    FROM orders o JOIN lines l USING (order_id) JOIN options USING (line) GROUP BY order_id, dc, lines HAVING count(*) = lines
)
SELECT order_id, lines, products, shipping_dcs, count(dc) AS single_dc_options, CAST(count(dc) > 0 AS INT) AS avoidable_flag,
       coalesce(min(dc) FILTER (own), min(dc)) AS best_dc
FROM orders LEFT JOIN single USING (order_id) GROUP BY ALL
"""


def avoidable_splits(lines: DataFrame, inventory: DataFrame, network: DataFrame) -> DataFrame:
    """Orders shipped from several DCs, with the DCs that could have shipped them whole.

    ``best_dc`` is the smallest of these that is a destination DC of the order, else the smallest.
    """
    lines = lines.where("order_id is not null")
    orders = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("sku_id").alias("products"), F.count_distinct("dc_ori").alias("shipping_dcs")
    ).where("shipping_dcs >= 2")
    wanted = lines.join(orders.select("order_id"), "order_id", "left_semi")
    wanted = wanted.groupBy("order_id", "order_date", "sku_id", "dc_des").agg(F.count(F.lit(1)).alias("n"))
    choices = with_options(wanted, inventory, network).select("order_id", "n", "dc_des", F.explode("options").alias("dc"))
    choices = choices.groupBy("order_id", "dc").agg(F.sum("n").alias("covered"), F.max(F.col("dc") == F.col("dc_des")).alias("own"))
    single = choices.join(orders.select("order_id", "lines"), "order_id").where("covered = lines").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("options"), F.coalesce(F.min(F.when(F.col("own"), F.col("dc"))), F.min("dc")).alias("best_dc")
    )
    options = F.coalesce("options", F.lit(0).cast("long"))
    return orders.join(single, "order_id", "left").select(
        "order_id", "lines", "products", "shipping_dcs", options.alias("single_dc_options"), (options > 0).cast("long").alias("avoidable_flag"), "best_dc"
    )


DC_OUTAGE_IMPACT_SQL = _OPTIONS_SQL + """
, relief AS (
    SELECT dc_ori AS dc_id, dc AS relief_dc, count(*) AS relief_lines FROM lines JOIN options USING (line) WHERE dc <> dc_ori
    GROUP BY dc_ori, dc QUALIFY row_number() OVER (PARTITION BY dc_ori ORDER BY count(*) DESC, dc) = 1
), shipped AS (
    SELECT dc_ori AS dc_id, count(*) AS shipped_lines, count(*) FILTER (line IN (SELECT line FROM options WHERE dc <> dc_ori)) AS reroutable_lines
    FROM lines GROUP BY ALL
), served AS (
    SELECT dc AS dc_id, count(*) AS option_lines, count(*) FILTER (n = 1) AS sole_option_lines
    FROM (SELECT dc, count(*) OVER (PARTITION BY line) AS n FROM options) GROUP BY ALL
)
SELECT dc_id, coalesce(option_lines, 0) AS option_lines, coalesce(sole_option_lines, 0) AS sole_option_lines,
       coalesce(shipped_lines, 0) AS shipped_lines, coalesce(reroutable_lines, 0) AS reroutable_lines,
       1 - reroutable_lines / shipped_lines AS stranded_share, relief_dc, coalesce(relief_lines, 0) AS relief_lines
FROM (SELECT DISTINCT dc_id FROM network) LEFT JOIN served USING (dc_id) LEFT JOIN shipped USING (dc_id) LEFT JOIN relief USING (dc_id)
"""


def _largest(counts: DataFrame, keys: list[str], dc: str, lines: str) -> DataFrame:
    """Per key the DC with the most lines, the smallest id on ties."""
    best = F.max(F.struct(F.col(lines), (-F.col(dc)).alias("_low")))
    return counts.groupBy(*keys).agg(best.alias("_best")).select(*keys, (-F.col("_best._low")).alias(dc), F.col(f"_best.{lines}").alias(lines))


def dc_outage_impact(lines: DataFrame, inventory: DataFrame, network: DataFrame) -> DataFrame:
    """Per DC of the network, what its closure alone would have meant for all order lines.

    Every count comes from one pass over grouped lines with their options: a
    closed DC strands the lines that have no option but it.
    """
    groups = lines.groupBy("order_date", "sku_id", "dc_des", "dc_ori").agg(F.count(F.lit(1)).alias("n"))
    groups = with_options(groups, inventory, network)
    other = F.filter("options", lambda dc: dc != F.col("dc_ori"))
    served = groups.select(F.explode("options").alias("dc_id"), "n", (F.size("options") == 1).alias("sole")).groupBy("dc_id").agg(
        F.sum("n").alias("option_lines"), F.sum(F.when(F.col("sole"), F.col("n")).otherwise(0)).alias("sole_option_lines")
    )
    shipped = groups.where("dc_ori is not null").groupBy(F.col("dc_ori").alias("dc_id")).agg(
        F.sum("n").alias("shipped_lines"), F.sum(F.when(F.size(other) > 0, F.col("n")).otherwise(0)).alias("reroutable_lines")
    )
    relief = groups.where("dc_ori is not null").select(F.col("dc_ori").alias("dc_id"), F.explode(other).alias("relief_dc"), "n")
    relief = _largest(relief.groupBy("dc_id", "relief_dc").agg(F.sum("n").alias("relief_lines")), ["dc_id"], "relief_dc", "relief_lines")
    out = network.select("dc_id").distinct()
    for part in (served, shipped, relief):
        out = out.join(part, "dc_id", "left")
    out = out.fillna(0, ["option_lines", "sole_option_lines", "shipped_lines", "reroutable_lines", "relief_lines"])
    stranded = F.when(F.col("shipped_lines") > 0, 1 - F.col("reroutable_lines") / F.col("shipped_lines"))
    return out.select(
        "dc_id", "option_lines", "sole_option_lines", "shipped_lines", "reroutable_lines", stranded.alias("stranded_share"), "relief_dc", "relief_lines"
    )


RESTOCK_PLAN_SQL = _OPTIONS_SQL + """
, demand AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM stock s WHERE s.dc_id = l.dc_des AND s.sku_id = l.sku_id AND s.order_date = l.order_date) AS missed
    FROM lines l WHERE sku_id IS NOT NULL AND order_date IS NOT NULL AND dc_des IS NOT NULL
), plan AS (
    SELECT dc_des, sku_id, count(*) AS demand_lines, count(*) FILTER (missed) AS missed_lines,
           coalesce(sum(quantity) FILTER (missed), 0) AS missed_units, count(*) FILTER (missed AND dc_ori <> dc_des) AS remote_lines
    FROM demand GROUP BY ALL HAVING bool_or(missed)
), supplier AS (
    SELECT dc_des, sku_id, dc AS supplier_dc, count(*) AS supplier_lines FROM demand JOIN options USING (line) WHERE missed AND dc <> dc_des
    GROUP BY dc_des, sku_id, dc QUALIFY row_number() OVER (PARTITION BY dc_des, sku_id ORDER BY count(*) DESC, dc) = 1
)
SELECT dc_des, sku_id, demand_lines, missed_lines, missed_units, remote_lines, supplier_dc, coalesce(supplier_lines, 0) AS supplier_lines,
       row_number() OVER (PARTITION BY dc_des ORDER BY missed_units DESC, sku_id) AS priority,
       sum(missed_units) OVER (PARTITION BY dc_des ORDER BY missed_units DESC, sku_id) / nullif(sum(missed_units) OVER (PARTITION BY dc_des), 0) AS cumulative_share
FROM plan LEFT JOIN supplier USING (dc_des, sku_id)
"""


def restock_plan(lines: DataFrame, inventory: DataFrame, network: DataFrame) -> DataFrame:
    """Products that customers of a destination DC ordered while it had none, most missed units first.

    ``supplier_dc`` is the regional DC that had the product for the most of
    these lines. Priorities and running shares come from one sort of the whole
    plan, so a DC that misses very many products is no task of its own.
    """
    remote = F.count_if(F.col("dc_ori") != F.col("dc_des"))
    groups = lines.where("sku_id is not null and order_date is not null and dc_des is not null").groupBy("order_date", "sku_id", "dc_des").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"), remote.alias("remote")
    )
    groups = with_options(groups, inventory, network)

    def missed(column: str) -> F.Column:
        return F.sum(F.when(~F.col("stocked"), F.col(column)).otherwise(0))

    plan = groups.groupBy("dc_des", "sku_id").agg(
        F.sum("n").alias("demand_lines"), missed("n").alias("missed_lines"), missed("units").alias("missed_units"), missed("remote").alias("remote_lines")
    ).where("missed_lines > 0")
    supplier = groups.where("not stocked").select("dc_des", "sku_id", "n", F.explode("options").alias("supplier_dc"))
    supplier = supplier.groupBy("dc_des", "sku_id", "supplier_dc").agg(F.sum("n").alias("supplier_lines"))
    plan = plan.join(_largest(supplier, ["dc_des", "sku_id"], "supplier_dc", "supplier_lines"), ["dc_des", "sku_id"], "left").fillna(0, "supplier_lines")

    ranked = running_totals(plan, ["dc_des", F.desc("missed_units"), "sku_id"], {"_rows": F.lit(1), "_units": F.col("missed_units")})
    dcs = ranked.groupBy("dc_des").agg(
        F.min("_rows").alias("_first"), F.min(F.col("_units") - F.col("missed_units")).alias("_before"), F.sum("missed_units").alias("_total")
    )
    share = F.when(F.col("_total") != 0, (F.col("_units") - F.col("_before")) / F.col("_total"))
    return ranked.join(bounded_broadcast(dcs), "dc_des").select(
        *plan.columns, (F.col("_rows") - F.col("_first") + 1).alias("priority"), share.alias("cumulative_share")
    )
