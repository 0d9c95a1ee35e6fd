"""Store sales split into an accepted table and a quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import STAMPS, lookup, stamp
from tillroll.plans.publish import run_warehouse
from tillroll.session import stored
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse, WriteResult

#: Copies of one row that a task writes out at a time.
COPIES_AT_ONCE = 100_000


def judged_lines(src: Sources) -> DataFrame:
    """Every different store line once, with its number of copies ``_n`` and ``reject_reason``.

    Equal rows (NULL equals NULL) are counted where they lie before they meet, so a row
    that was resent very often gathers nowhere.
    """
    sales = src.store_sales
    days = src.date_dim.select(F.col("d_date_sk").alias("_day"), F.lit(True).alias("_dated"))
    counted = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_n"))
    reason = (F.when(F.col("ss_net_paid").isNull(), "UNPAID")
              .when(F.col("ss_quantity").isNull() | (F.col("ss_quantity") <= 0), "INVALID_QUANTITY")
              .when(F.col("_dated").isNull(), "UNKNOWN_DATE"))
    return (lookup(counted, days, "ss_sold_date_sk", "_day", "left", bounded=True)
            .withColumn("reject_reason", reason).select(*sales.columns, "_n", "reject_reason"))


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row of ``df`` as often as its column ``times`` says; many copies are spread over tasks."""
    parts = F.sequence(F.lit(0), F.expr(f"({times} - 1) div {COPIES_AT_ONCE}"))
    dealt = df.where(F.col(times) > 0).withColumn("_part", F.explode(parts))
    size = F.least(F.lit(COPIES_AT_ONCE), F.col(times) - F.col("_part") * COPIES_AT_ONCE).cast("int")
    return (dealt.repartition(*dealt.columns).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size)))
            .drop("_part", "_copy", times))


def quarantine_sales(wh: Warehouse, src: Sources) -> dict[str, WriteResult]:
    """Write accepted lines to silver and all others, with the reason, to the quarantine.

    Both tables together are the source, repeats included.
    """
    judged = stored(judged_lines(src), "judged-sales")
    good = F.col("reject_reason").isNull()
    rejected = judged.withColumns({
        "_n": F.when(good, F.col("_n") - 1).otherwise(F.col("_n")),
        "reject_reason": F.coalesce("reject_reason", F.lit("DUPLICATE"))})
    done = [wh.write(stamp(judged.where(good).drop("_n", "reject_reason"), "silver"), "silver", "store_sales_accepted"),
            wh.write(stamp(repeated(rejected, "_n"), "silver"), "quarantine", "store_sales_rejected")]
    return {r.table: r for r in done}


def store_sales_quarantine_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rejected store lines with their reasons; accepted ones are written beside them."""
    wh = run_warehouse(spark, "store-sales-quarantine")
    quarantine_sales(wh, Sources(spark, source_dir))
    return wh.read("quarantine", "store_sales_rejected").drop(STAMPS["silver"])


STORE_SALES_QUARANTINE_ETL_SQL = """
WITH j AS (SELECT ss.*, CASE WHEN ss_net_paid IS NULL THEN 'UNPAID'
                             WHEN ss_quantity IS NULL OR ss_quantity <= 0 THEN 'INVALID_QUANTITY'
                             WHEN ss_sold_date_sk IS NULL OR ss_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim)
                             THEN 'UNKNOWN_DATE' END AS reason,
                  ROW_NUMBER() OVER (PARTITION BY ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_customer_sk,
                      ss_store_sk, ss_promo_sk, ss_quantity, ss_list_price, ss_sales_price, ss_net_paid, ss_net_profit) AS copy
           FROM store_sales ss)
SELECT * EXCLUDE (reason, copy), COALESCE(reason, 'DUPLICATE') AS reject_reason
FROM j WHERE reason IS NOT NULL OR copy > 1
"""
