"""Returns traced to the sales they undo, and an audit of what was refunded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money, ratio, to_double
from tillroll.operators.relational import rename, stamp, union_channels
from tillroll.plans import duck
from tillroll.plans.lines import store_lines, web_lines
from tillroll.plans.publish import run_warehouse
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse, WriteResult

MONTH = ["sales_year", "sales_month"]
ORDER_ITEM = ["channel", "order_id", "item_id"]

STORE_RETURN = {"sr_ticket_number": "order_id", "sr_item_sk": "item_id", "sr_returned_date_sk": "return_date_id",
                "sr_return_quantity": "quantity", "sr_return_amt": "amount"}
WEB_RETURN = {"wr_order_number": "order_id", "wr_item_sk": "item_id", "wr_returned_date_sk": "return_date_id",
              "wr_return_quantity": "quantity", "wr_return_amt": "amount"}


def channel_returns(src: Sources) -> DataFrame:
    """Store and web return lines under one schema, as delivered."""
    return union_channels({"Store": rename(src.store_returns, STORE_RETURN),
                           "Web": rename(src.table("web_returns"), WEB_RETURN)})


def traced_returns(src: Sources, lines: DataFrame) -> DataFrame:
    """Return lines with the month of the earliest of ``lines`` with their order and item.

    The sales are reduced to one row per order and item first, so repeated lines can't
    multiply a return.  Returns without such a sale have no month.
    """
    first = lines.groupBy(*ORDER_ITEM).agg(F.min(F.struct("order_date", *MONTH)).alias("first"))
    return (channel_returns(src).join(first, ORDER_ITEM, "left")
            .select(*ORDER_ITEM, "return_date_id", "quantity", "amount", *[f"first.{c}" for c in MONTH]))


def net_sales(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales, refunds and what remains of them per channel and month of sale."""
    keys = ["channel", *MONTH]
    sold = lines.groupBy(*keys).agg(F.sum("quantity").alias("units_sold"), F.sum("paid").alias("gross"))
    back = returns.where(f"{MONTH[0]} is not null").groupBy(*keys).agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("refund"))
    both = sold.join(back, keys, "left").withColumns({
        "returned_units": F.coalesce("units", F.lit(0)), "refund": F.coalesce("refund", F.lit(0).cast("decimal(17,2)"))})
    return both.select(
        *keys, "units_sold", money("gross").alias("gross_revenue"), "returned_units", money("refund").alias("refund_amount"),
        money(F.col("gross") - F.col("refund")).alias("net_revenue"),
        ratio("returned_units", "units_sold", 100).alias("return_rate_pct"),
        ratio("refund", "gross", 100).alias("refund_impact_pct"))


def channel_net_sales(wh: Warehouse, src: Sources) -> dict[str, WriteResult]:
    """Write traced returns, those without a sale, and the net sales mart."""
    cols = ["order_id", "item_id", "order_date", *MONTH, "quantity", "paid"]
    lines = union_channels({"Store": store_lines(src).select(cols), "Web": web_lines(src).select(cols)})
    done = [wh.write(stamp(traced_returns(src, lines), "silver"), "silver", "fct_channel_returns")]
    returns = wh.read("silver", "fct_channel_returns")
    done.append(wh.write(returns.where(f"{MONTH[0]} is null").drop(*MONTH), "silver", "returns_without_sale"))
    done.append(wh.write(stamp(net_sales(lines, returns), "gold"), "gold", "mart_channel_net_sales"))
    return {r.table: r for r in done}


def channel_net_sales_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and return rate per channel and month of sale; all tables are written."""
    wh = run_warehouse(spark, "channel-net-sales")
    channel_net_sales(wh, Sources(spark, source_dir))
    return wh.read("gold", "mart_channel_net_sales").drop("_calculated_at")


_RETURNS_SQL = """
SELECT 'Store' AS channel, sr_ticket_number AS order_id, sr_item_sk AS item_id,
       COALESCE(sr_return_quantity, 0) AS units, COALESCE(sr_return_amt, 0) AS refund FROM store_returns
UNION ALL
SELECT 'Web', wr_order_number, wr_item_sk, COALESCE(wr_return_quantity, 0), COALESCE(wr_return_amt, 0) FROM web_returns
"""

CHANNEL_NET_SALES_ETL_SQL = f"""
WITH l AS (SELECT 'Store' AS channel, ss_ticket_number AS order_id, ss_item_sk AS item_id, d_date, d_year, d_moy,
                  ss_quantity AS q, ss_net_paid AS paid FROM ({duck.CLEAN_STORE_LINES})
           UNION ALL SELECT 'Web', ws_order_number, ws_item_sk, d_date, d_year, d_moy, ws_quantity, ws_net_paid
           FROM ({duck.CLEAN_WEB_LINES})),
     r AS (SELECT channel, (SELECT MIN(d_date) FROM l WHERE l.channel = r.channel AND l.order_id = r.order_id
                            AND l.item_id = r.item_id) AS sold, units, refund FROM ({_RETURNS_SQL}) r),
     b AS (SELECT channel, YEAR(sold) AS y, MONTH(sold) AS m, SUM(units) AS units, SUM(refund) AS refund
           FROM r WHERE sold IS NOT NULL GROUP BY 1, 2, 3),
     s AS (SELECT channel, d_year AS y, d_moy AS m, SUM(q) AS q, SUM(paid) AS paid FROM l GROUP BY 1, 2, 3)
SELECT s.channel, s.y AS sales_year, s.m AS sales_month, s.q AS units_sold, {duck.r('s.paid')} AS gross_revenue,
       COALESCE(b.units, 0) AS returned_units, {duck.r('COALESCE(b.refund, 0)')} AS refund_amount,
       {duck.r('s.paid - COALESCE(b.refund, 0)')} AS net_revenue,
       {duck.ratio('COALESCE(b.units, 0)', 's.q', 0, 0, 100)} AS return_rate_pct,
       {duck.ratio('COALESCE(b.refund, 0)', 's.paid', 2, 2, 100)} AS refund_impact_pct
FROM s LEFT JOIN b USING (channel, y, m)
"""


# ------------------------------------------------------------- refund audit
def refund_findings(src: Sources, returns: DataFrame) -> DataFrame:
    """Order items with more returned than sold: unknown, too many units, or too much money.

    Batches are resent, so equal rows count once.  Sales of order items without a return
    are dropped before they are compared, and the rest is dealt by order and item once.
    """
    back = returns.groupBy(*ORDER_ITEM).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("returned_units"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(17,2)")).alias("refund"))
    sold = []
    for channel, table, order, item, quantity, paid in (
            ("Store", src.store_sales, "ss_ticket_number", "ss_item_sk", "ss_quantity", "ss_net_paid"),
            ("Web", src.web_sales, "ws_order_number", "ws_item_sk", "ws_quantity", "ws_net_paid")):
        keys = back.where(F.col("channel") == channel).select(F.col("order_id").alias(order), F.col("item_id").alias(item))
        once = table.join(keys, [order, item], "left_semi").distinct()
        sold.append(once.groupBy(F.lit(channel).alias("channel"), F.col(order).alias("order_id"), F.col(item).alias("item_id"))
                    .agg(F.coalesce(F.sum(quantity), F.lit(0)).alias("sold"),
                         F.coalesce(F.sum(paid), F.lit(0).cast("decimal(17,2)")).alias("paid")))
    both = back.join(reduce(DataFrame.unionByName, sold), ORDER_ITEM, "left")
    finding = (F.when(F.col("sold").isNull(), "NO_SALE")
               .when(F.col("returned_units") > F.col("sold"), "EXCESS_UNITS")
               .when(F.col("refund") > F.col("paid"), "EXCESS_REFUND"))
    return both.select(
        *ORDER_ITEM, F.coalesce("sold", F.lit(0)).alias("sold_units"), F.coalesce(to_double("paid"), F.lit(0.0)).alias("paid_amount"),
        "returned_units", to_double("refund").alias("refund_amount"), finding.alias("finding")).where("finding is not null")


def returns_audit(wh: Warehouse, src: Sources) -> dict[str, WriteResult]:
    """Write the return lines of both channels, each once, and the findings."""
    store, web = src.store_returns.distinct(), src.table("web_returns").distinct()
    once = union_channels({"Store": rename(store, STORE_RETURN), "Web": rename(web, WEB_RETURN)})
    done = [wh.write(stamp(once, "silver"), "silver", "fct_returns_once")]
    findings = refund_findings(src, wh.read("silver", "fct_returns_once"))
    done.append(wh.write(stamp(findings, "gold"), "gold", "returns_audit"))
    return {r.table: r for r in done}


def returns_audit_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds that no sale explains; the return lines and the findings are written."""
    wh = run_warehouse(spark, "returns-audit")
    returns_audit(wh, Sources(spark, source_dir))
    return wh.read("gold", "returns_audit").drop("_calculated_at")


RETURNS_AUDIT_ETL_SQL = """
WITH s AS (SELECT 'Store' AS channel, ss_ticket_number AS order_id, ss_item_sk AS item_id,
                  SUM(COALESCE(ss_quantity, 0)) AS sold, SUM(COALESCE(ss_net_paid, 0)) AS paid
           FROM (SELECT DISTINCT * FROM store_sales) GROUP BY 2, 3
           UNION ALL SELECT 'Web', ws_order_number, ws_item_sk, SUM(COALESCE(ws_quantity, 0)), SUM(COALESCE(ws_net_paid, 0))
           FROM (SELECT DISTINCT * FROM web_sales) GROUP BY 2, 3),
     r AS (SELECT 'Store' AS channel, sr_ticket_number AS order_id, sr_item_sk AS item_id,
                  SUM(COALESCE(sr_return_quantity, 0)) AS units, SUM(COALESCE(sr_return_amt, 0)) AS refund
           FROM (SELECT DISTINCT * FROM store_returns) GROUP BY 2, 3
           UNION ALL SELECT 'Web', wr_order_number, wr_item_sk, SUM(COALESCE(wr_return_quantity, 0)), SUM(COALESCE(wr_return_amt, 0))
           FROM (SELECT DISTINCT * FROM web_returns) GROUP BY 2, 3)
SELECT r.channel, r.order_id, r.item_id, COALESCE(sold, 0) AS sold_units, CAST(COALESCE(paid, 0) AS DOUBLE) AS paid_amount,
       units AS returned_units, CAST(refund AS DOUBLE) AS refund_amount,
       CASE WHEN sold IS NULL THEN 'NO_SALE' WHEN units > sold THEN 'EXCESS_UNITS' ELSE 'EXCESS_REFUND' END AS finding
FROM r LEFT JOIN s USING (channel, order_id, item_id)
WHERE sold IS NULL OR units > sold OR refund > paid
"""
