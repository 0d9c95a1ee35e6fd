"""Orders per month, quarter and year from stored bitmaps of ticket numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.bitmaps import BLOCK, key_bitmaps, key_counts, united
from tillroll.plans import duck
from tillroll.plans.lines import RAW_STORE_LINE, clean_lines
from tillroll.plans.publish import run_warehouse
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse

PERIODS = ("month", "quarter", "year")
LAYER, TABLE = "silver", "order_bitmaps"
GRAIN = ["month", "store_id"]


def add_orders(wh: Warehouse, src: Sources, lines: DataFrame) -> None:
    """Add a delivery of raw store lines to the stored bitmaps.

    Only months that the delivery touches are written.  Lines delivered twice change nothing.
    """
    clean = clean_lines(lines, RAW_STORE_LINE, src).select(
        F.trunc("order_date", "month").alias("month"), F.coalesce("store_key", F.lit(0)).alias("store_id"), "order_id")
    new = key_bitmaps(clean, GRAIN, "order_id")
    if wh.exists(LAYER, TABLE):
        months = [r[0] for r in clean.select("month").distinct().collect()]  # as many as calendar months
        old = wh.read(LAYER, TABLE).where(F.col("month").isin(months))
        new = united(old.select(new.columns).union(new), GRAIN)
    wh.write(new, LAYER, TABLE, "append_partition", ["month"])


def orders_by_period(bitmaps: DataFrame) -> DataFrame:
    """Different orders per period, for each store and (``store_id`` NULL) for all together.

    An order with lines in two months or stores counts once in what covers both.
    """
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start"))
                                  for p in PERIODS]))
    places = F.explode(F.array(F.col("store_id"), F.lit(None)))
    spread = bitmaps.withColumn("p", periods).withColumn("place", places).select(
        "p.period", "p.period_start", F.col("place").alias("store_id"), BLOCK, "keys")
    by = ["period", "period_start", "store_id"]
    return key_counts(united(spread, by), by, "total_orders")


def orders_by_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bitmaps of all store sales, and the order counts of every period from them."""
    src, wh = Sources(spark, source_dir), run_warehouse(spark, "orders_by_period")
    add_orders(wh, src, src.store_sales)
    return orders_by_period(wh.read(LAYER, TABLE))


ORDERS_BY_PERIOD_SQL = f"""
WITH l AS (SELECT MAKE_DATE(d_year, d_moy, 1) AS m, COALESCE(ss_store_sk, 0) AS s, ss_ticket_number AS t FROM ({duck.CLEAN_STORE_LINES}))
SELECT period, CAST(DATE_TRUNC(period, m) AS DATE) AS period_start, s AS store_id, COUNT(DISTINCT t) AS total_orders
FROM (SELECT m, s, t FROM l UNION ALL SELECT m, NULL, t FROM l), (VALUES ('month'), ('quarter'), ('year')) v(period)
GROUP BY ALL
"""
