"""Executive scorecard queries over the monthly channel and store marts.

They read the marts' rounded monthly rows (a few rows per month), so each
scorecard query is cheap once the marts exist.  ``channels`` is the
scorecard's optional multiselect filter; no selection keeps every channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money, ratio
from tillroll.operators.relational import top_k, where_in
from tillroll.plans import duck
from tillroll.plans.gold import STORE_KPI_LINES_SQL, STORE_GRAIN, channel_months, store_month_lines
from tillroll.plans.publish import source_job
from tillroll.sources.readers import Sources


def scorecard_kpis(src: Sources, channels=None) -> DataFrame:
    """One headline row: revenue, orders, profit, margin and order value.

    Orders add the monthly per-channel counts, so an order spanning months
    counts in each.
    """
    m = where_in(channel_months(src), "channel", channels)
    t = m.agg(F.sum("revenue").alias("rev"),
              F.sum("total_orders").cast("bigint").alias("total_orders"),
              F.sum("profit").alias("prof"))
    return t.select(money("rev").alias("total_revenue"), "total_orders",
                    money("prof").alias("total_profit"),
                    ratio("prof", "rev", 100).alias("profit_margin_pct"),
                    ratio("rev", "total_orders").alias("aov"))


SCORECARD_KPIS_SQL = f"""
SELECT {duck.r('SUM(total_revenue)')} AS total_revenue,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       {duck.r('SUM(total_profit)')} AS total_profit,
       {duck.ratio('SUM(total_profit)', 'SUM(total_revenue)', den_dp=2, scale=100)}
         AS profit_margin_pct,
       {duck.ratio('SUM(total_revenue)', 'SUM(total_orders)')} AS aov
FROM ({duck.CHANNEL_MONTHS})
"""


def scorecard_monthly_trend(src: Sources, channels=None) -> DataFrame:
    """Revenue per YYYY-MM period and channel, sorted by both."""
    m = where_in(channel_months(src), "channel", channels)
    period = F.concat(F.lpad(F.col("sales_year").cast("string"), 4, "0"),
                      F.lit("-"), F.lpad(F.col("sales_month").cast("string"), 2, "0"))
    agg = m.groupBy(period.alias("month_period"), "channel").agg(
        F.sum("revenue").alias("rev"))
    return (agg.select("month_period", "channel", money("rev").alias("revenue"))
            .orderBy("month_period", "channel"))


SCORECARD_MONTHLY_TREND_SQL = f"""
SELECT lpad(CAST(sales_year AS VARCHAR), 4, '0') || '-' ||
       lpad(CAST(sales_month AS VARCHAR), 2, '0') AS month_period, channel,
       {duck.r('SUM(total_revenue)')} AS revenue
FROM ({duck.CHANNEL_MONTHS})
GROUP BY 1, 2 ORDER BY 1, 2
"""


def scorecard_channel_distribution(src: Sources) -> DataFrame:
    """Revenue and profit per channel over all months, highest revenue first."""
    agg = channel_months(src).groupBy("channel").agg(
        F.sum("revenue").alias("rev"), F.sum("profit").alias("prof"))
    return (agg.select("channel", money("rev").alias("revenue"),
                       money("prof").alias("profit"))
            .orderBy(F.col("revenue").desc(), "channel"))


SCORECARD_CHANNEL_DISTRIBUTION_SQL = f"""
SELECT channel, {duck.r('SUM(total_revenue)')} AS revenue,
       {duck.r('SUM(total_profit)')} AS profit
FROM ({duck.CHANNEL_MONTHS})
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def scorecard_top_stores(src: Sources, k: int = 10) -> DataFrame:
    """The k stores (by name and state) with the highest revenue.

    Stores sharing a name and state merge; ties break on name then state.
    The top-k runs over one row per store, never over lines.
    """
    base = (store_month_lines(src).groupBy(*STORE_GRAIN)
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.round(F.sum("paid"), 2).alias("rev"),
                 F.round(F.sum("profit"), 2).alias("prof")))
    agg = base.groupBy("store_name", "store_state").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("rev").alias("rev"), F.sum("prof").alias("prof"))
    ranked = top_k(agg, k, [F.col("rev").desc(), F.col("store_name"),
                            F.col("store_state")])
    return ranked.select("store_name", "store_state", "orders",
                         money("rev").alias("revenue"),
                         money("prof").alias("profit"),
                         ratio("prof", "rev", 100).alias("profit_margin_pct"))


SCORECARD_TOP_STORES_SQL = f"""
WITH base AS (
  SELECT d_year, d_moy, store_id, store_name, store_state,
         COUNT(DISTINCT ss_ticket_number) AS orders,
         ROUND(SUM(ss_net_paid), 2) AS rev, ROUND(SUM(profit), 2) AS prof
  FROM ({STORE_KPI_LINES_SQL}) GROUP BY 1, 2, 3, 4, 5),
g AS (
  SELECT store_name, store_state, CAST(SUM(orders) AS BIGINT) AS orders,
         SUM(rev) AS rev, SUM(prof) AS prof
  FROM base GROUP BY 1, 2)
SELECT store_name, store_state, orders, {duck.r('rev')} AS revenue,
       {duck.r('prof')} AS profit,
       {duck.ratio('prof', 'rev', den_dp=2, scale=100)} AS profit_margin_pct
FROM g ORDER BY rev DESC, store_name, store_state LIMIT 10
"""


scorecard_kpis_job = source_job(scorecard_kpis)


scorecard_monthly_trend_job = source_job(scorecard_monthly_trend)


scorecard_channel_distribution_job = source_job(scorecard_channel_distribution)


scorecard_top_stores_job = source_job(scorecard_top_stores)
