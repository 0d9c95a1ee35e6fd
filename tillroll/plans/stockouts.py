"""When items were out of stock, and what had sold before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.relational import union_channels
from tillroll.plans.lines import RAW_CATALOG_LINE, clean_lines, stock_rows, store_lines, web_lines
from tillroll.plans.publish import source_job
from tillroll.sources.readers import Sources


def stockouts(counts: DataFrame) -> DataFrame:
    """Unbroken runs of empty counts per item and warehouse, and the count that ended them."""
    place = Window.partitionBy("item_id", "warehouse_id").orderBy("date_id")
    empty = F.col("quantity_on_hand") == 0
    begins = empty & ~F.coalesce(F.lag(empty).over(place), F.lit(False))
    marked = counts.select(
        "item_id", "warehouse_id", "inventory_date", empty.alias("empty"),
        F.sum(begins.cast("int")).over(place).alias("run"), F.lead("inventory_date").over(place).alias("next"))
    return marked.where("empty").groupBy("item_id", "warehouse_id", "run").agg(
        F.min("inventory_date").alias("out_since"), F.max_by("next", "inventory_date").alias("back_in_stock"),
        F.count(F.lit(1)).alias("zero_counts")).drop("run")


def with_units_before(found: DataFrame, daily: DataFrame, days: int = 30) -> DataFrame:
    """``found`` with the item's units in the ``days`` before ``out_since``.

    Stockouts are put among the item's daily totals and read the days before them, so an
    item's group holds no more rows than days and stockouts, however much it sells.
    """
    day = F.unix_date("day")
    before = Window.partitionBy("item_id").orderBy(day).rangeBetween(-days, -1)
    both = daily.unionByName(found.withColumn("day", F.col("out_since")), allowMissingColumns=True)
    return (both.withColumn("units_sold_before", F.coalesce(F.sum("units").over(before), F.lit(0)))
            .where("out_since is not null").drop("day", "units"))


def inventory_stockouts(src: Sources) -> DataFrame:
    """Every stockout with its length and the item's sales in the 30 days before, all channels."""
    counts = stock_rows(src, non_negative=True).dropDuplicates(["date_id", "item_id", "warehouse_id"])
    cols = ["item_id", "order_date", "quantity"]
    catalog = clean_lines(src.table("catalog_sales"), RAW_CATALOG_LINE, src)
    lines = union_channels({"Store": store_lines(src).select(cols), "Web": web_lines(src).select(cols), "Catalog": catalog.select(cols)})
    daily = lines.groupBy("item_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    return with_units_before(stockouts(counts), daily).select(
        "item_id", "warehouse_id", "out_since", "back_in_stock", "zero_counts",
        F.datediff("back_in_stock", "out_since").alias("days_out"), "units_sold_before")


inventory_stockouts_job = source_job(inventory_stockouts)

INVENTORY_STOCKOUTS_SQL = """
WITH c AS (SELECT DISTINCT inv_item_sk AS i, inv_warehouse_sk AS w, inv_date_sk AS k, d_date AS d, inv_quantity_on_hand AS q
           FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk WHERE inv_quantity_on_hand >= 0),
     z AS (SELECT *, (SELECT MIN(n.k) FROM c n WHERE n.i = c.i AND n.w = c.w AND n.k > c.k AND n.q > 0) AS back FROM c WHERE q = 0),
     o AS (SELECT i, w, back, MIN(d) AS since, COUNT(*) AS n FROM z GROUP BY 1, 2, 3),
     l AS (SELECT item, d_date AS d, SUM(q) AS q FROM (
             SELECT ss_item_sk AS item, ss_sold_date_sk AS day, ss_quantity AS q, ss_net_paid AS paid FROM store_sales
             UNION ALL SELECT ws_item_sk, ws_sold_date_sk, ws_quantity, ws_net_paid FROM web_sales
             UNION ALL SELECT cs_item_sk, cs_sold_date_sk, cs_quantity, cs_net_paid FROM catalog_sales)
           JOIN date_dim ON day = d_date_sk WHERE paid IS NOT NULL AND q > 0 GROUP BY 1, 2)
SELECT i AS item_id, w AS warehouse_id, since AS out_since, b.d_date AS back_in_stock, n AS zero_counts,
       DATE_DIFF('day', since, b.d_date) AS days_out,
       COALESCE((SELECT SUM(q) FROM l WHERE l.item = o.i AND l.d >= o.since - 30 AND l.d < o.since), 0) AS units_sold_before
FROM o LEFT JOIN date_dim b ON b.d_date_sk = o.back
"""
