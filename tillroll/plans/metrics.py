"""The declared sales metrics, computable at any grain.

revenue, profit, orders (distinct tickets), quantity, average order value
(revenue / orders) and profit margin (profit / revenue, a fraction).  The
ratios are always computed after aggregating at the requested grain, never
by adding finer rows, because distinct orders do not add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import ratio, to_double
from tillroll.plans import duck
from tillroll.plans.lines import attach_store, store_lines
from tillroll.plans.publish import source_job
from tillroll.sources.readers import Sources

METRICS = ("revenue", "profit", "orders", "quantity", "average_order_value",
           "profit_margin")

# Time grains a metric can be sliced by, as truncation units of the date.
GRAINS = {"day": None, "week": "week", "month": "month", "quarter": "quarter",
          "year": "year"}


def metric_columns() -> list[Column]:
    return [F.sum("paid").alias("_revenue"), F.sum("profit").alias("_profit"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("quantity")]


def finish(agg: DataFrame, keys: list[str], names=METRICS) -> DataFrame:
    out = {"revenue": to_double("_revenue"), "profit": to_double("_profit"),
           "orders": F.col("orders"), "quantity": F.col("quantity"),
           "average_order_value": ratio("_revenue", "orders", digits=None),
           "profit_margin": ratio("_profit", "_revenue", digits=None)}
    return agg.select(*keys, *[out[n].alias(n) for n in names])


def metrics(lines: DataFrame, by: list[str], names=METRICS,
            grain: str | None = None, date_col: str = "order_date",
            where: list[str | Column] | None = None) -> DataFrame:
    """Named metrics over clean lines, grouped by ``by`` and a time grain.

    ``grain`` truncates ``date_col`` to a ``metric_<grain>`` column.
    """
    for p in where or []:
        lines = lines.filter(F.expr(p) if isinstance(p, str) else p)
    keys = list(by)
    if grain:
        unit = GRAINS[grain]
        col = F.col(date_col) if unit is None else F.trunc(date_col, unit)
        lines = lines.withColumn(f"metric_{grain}", col)
        keys = [f"metric_{grain}", *keys]
    agg = lines.groupBy(*keys).agg(*metric_columns())
    return finish(agg, keys, names)


def metrics_daily(src: Sources) -> DataFrame:
    """The declared metrics per order date."""
    return metrics(store_lines(src), ["order_date"])


def metrics_by_store_month(src: Sources) -> DataFrame:
    """The declared metrics per calendar month, store name and state."""
    lines = attach_store(store_lines(src), src)
    return metrics(lines, ["store_name", "store_state"], grain="month")


def metrics_by_customer(src: Sources) -> DataFrame:
    """The declared metrics per customer key; unknown customers under 0."""
    lines = store_lines(src).withColumn(
        "customer_id", F.coalesce("customer_key", F.lit(0).cast("bigint")))
    return metrics(lines, ["customer_id"])


def metrics_on_spine(src: Sources) -> DataFrame:
    """Daily metrics on the full calendar spine; empty days read 0.

    The daily aggregate has one row per date, so joining it to the spine is
    cheap and never multiplies lines.
    """
    daily = store_lines(src).groupBy("order_date").agg(*metric_columns())
    spine = src.date_dim.select(F.col("d_date").alias("date_day"))
    out = spine.join(daily, spine.date_day == daily.order_date, "left")
    zero = F.lit(0)
    return out.select(
        "date_day",
        to_double(F.coalesce("_revenue", zero)).alias("revenue"),
        to_double(F.coalesce("_profit", zero)).alias("profit"),
        F.coalesce("orders", zero).cast("bigint").alias("orders"),
        F.coalesce("quantity", zero).cast("bigint").alias("quantity"),
        ratio("_revenue", "orders", digits=None).alias("average_order_value"),
        ratio("_profit", "_revenue", digits=None).alias("profit_margin"))


DIMENSIONS = ("order_date", "sales_year", "store_name", "store_state")


def metrics_by_dimension(src: Sources) -> DataFrame:
    """The declared metrics for every combination of the declared dimensions.

    ``grouped_by`` names a row's dimensions, which tells a total from an unknown value.
    Lines are added up per ticket first; all combinations then come from one scan.
    """
    lines = attach_store(store_lines(src), src)
    tickets = lines.groupBy(*DIMENSIONS, "order_id").agg(
        *[F.sum(c).alias(c) for c in ("paid", "profit", "quantity")])
    agg = tickets.cube(*DIMENSIONS).agg(F.grouping_id().alias("_left_out"), *metric_columns())
    held = [F.when(F.col("_left_out").bitwiseAND(8 >> i) == 0, name) for i, name in enumerate(DIMENSIONS)]
    return finish(agg.withColumn("grouped_by", F.concat_ws(",", *held)).where("orders > 0"), ["grouped_by", *DIMENSIONS])


metrics_by_dimension_job = source_job(metrics_by_dimension)


def _metric_select(keys: str) -> str:
    return f"""{keys},
       CAST(SUM(ss_net_paid) AS DOUBLE) AS revenue,
       CAST(SUM(profit) AS DOUBLE) AS profit,
       COUNT(DISTINCT ss_ticket_number) AS orders,
       CAST(SUM(ss_quantity) AS BIGINT) AS quantity,
       {duck.raw_ratio('SUM(ss_net_paid)', 'COUNT(DISTINCT ss_ticket_number)')}
         AS average_order_value,
       {duck.raw_ratio('SUM(profit)', 'SUM(ss_net_paid)')} AS profit_margin"""


METRICS_DAILY_SQL = f"""
SELECT {_metric_select('d_date AS order_date')}
FROM ({duck.CLEAN_STORE_LINES}) GROUP BY 1
"""

METRICS_BY_STORE_MONTH_SQL = f"""
SELECT {_metric_select(
    "CAST(date_trunc('month', d_date) AS DATE) AS metric_month, "
    "COALESCE(s.s_store_name, 'Online / Non-Store') AS store_name, "
    "COALESCE(s.s_state, 'Unknown State') AS store_state")}
FROM ({duck.CLEAN_STORE_LINES}) l LEFT JOIN store s ON l.ss_store_sk = s.s_store_sk
GROUP BY 1, 2, 3
"""

METRICS_BY_CUSTOMER_SQL = f"""
SELECT {_metric_select('COALESCE(ss_customer_sk, 0) AS customer_id')}
FROM ({duck.CLEAN_STORE_LINES}) GROUP BY 1
"""

METRICS_ON_SPINE_SQL = f"""
WITH daily AS (
  SELECT d_date, SUM(ss_net_paid) AS rev, SUM(profit) AS prof,
         COUNT(DISTINCT ss_ticket_number) AS orders, SUM(ss_quantity) AS qty
  FROM ({duck.CLEAN_STORE_LINES}) GROUP BY 1)
SELECT d.d_date AS date_day, CAST(COALESCE(rev, 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(prof, 0) AS DOUBLE) AS profit,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(qty, 0) AS BIGINT) AS quantity,
       {duck.raw_ratio('rev', 'orders')} AS average_order_value,
       {duck.raw_ratio('prof', 'rev')} AS profit_margin
FROM date_dim d LEFT JOIN daily ON daily.d_date = d.d_date
"""


metrics_daily_job = source_job(metrics_daily)


metrics_by_store_month_job = source_job(metrics_by_store_month)


metrics_by_customer_job = source_job(metrics_by_customer)


metrics_on_spine_job = source_job(metrics_on_spine)

METRICS_BY_DIMENSION_SQL = f"""
WITH l AS (SELECT c.*, COALESCE(s.s_store_name, 'Online / Non-Store') AS store_name,
                  COALESCE(s.s_state, 'Unknown State') AS store_state
           FROM ({duck.CLEAN_STORE_LINES}) c LEFT JOIN store s ON c.ss_store_sk = s.s_store_sk)
SELECT CONCAT_WS(',', CASE GROUPING(d_date) WHEN 0 THEN 'order_date' END, CASE GROUPING(d_year) WHEN 0 THEN 'sales_year' END,
                 CASE GROUPING(store_name) WHEN 0 THEN 'store_name' END,
                 CASE GROUPING(store_state) WHEN 0 THEN 'store_state' END) AS grouped_by,
       {_metric_select("d_date AS order_date, d_year AS sales_year, store_name, store_state")}
FROM l GROUP BY CUBE (d_date, d_year, store_name, store_state) HAVING COUNT(*) > 0
"""
