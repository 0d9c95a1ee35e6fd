"""Business KPIs: unit price, days of inventory, refund impact, channel
share, promotion performance and sales by day type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions.money import money, ratio
from tillroll.plans import duck
from tillroll.plans.gold import channel_months
from tillroll.plans.publish import source_job
from tillroll.plans.lines import attach_item, stock_rows, store_lines
from tillroll.sources.readers import Sources

MONTH = ["sales_year", "sales_month"]


def kpi_average_unit_price(src: Sources) -> DataFrame:
    """Net revenue per unit sold, per month and product category."""
    return category_month_sales(src).select(
        *MONTH, "category", money("revenue").alias("net_revenue"),
        F.col("units").alias("units_sold"),
        ratio("revenue", "units").alias("average_unit_price"))


KPI_AVERAGE_UNIT_PRICE_SQL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month,
       COALESCE(i.i_category, 'Uncategorized') AS category,
       {duck.r('SUM(ss_net_paid)')} AS net_revenue,
       CAST(SUM(ss_quantity) AS BIGINT) AS units_sold,
       {duck.ratio('SUM(ss_net_paid)', 'SUM(ss_quantity)')} AS average_unit_price
FROM ({duck.CLEAN_STORE_LINES}) l LEFT JOIN item i ON l.ss_item_sk = i.i_item_sk
GROUP BY 1, 2, 3
"""


# ------------------------------------------------ turnover reconciliation
def category_month_sales(src: Sources) -> DataFrame:
    """Units and revenue of clean, dated store lines per month and category.

    Lines are aggregated per item and month before the item table is
    joined, so the (growing) item table meets one row per item-month.
    """
    keys = ["item_id", "sales_year", "sales_month"]
    sales = (store_lines(src).groupBy(*keys)
             .agg(F.sum("quantity").cast("bigint").alias("units"),
                  F.sum("paid").alias("revenue")))
    sales = attach_item(sales, src, L.UNCATEGORIZED, L.NO_BRAND)
    return sales.groupBy(*MONTH, "category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"))


def category_month_stock(src: Sources) -> DataFrame:
    """Counted stock (zero or more, every snapshot date) and its value per
    month and category, aggregated per item-month before the item join."""
    stock = (stock_rows(src, non_negative=True)
             .groupBy("item_id", F.col("inventory_year").alias("sales_year"),
                      F.col("inventory_month").alias("sales_month"))
             .agg(F.sum("quantity_on_hand").cast("bigint").alias("stock")))
    stock = attach_item(stock, src, L.UNCATEGORIZED, L.NO_BRAND)
    stock = stock.withColumn("value", F.col("stock").cast("decimal(20,0)")
                             * F.col("price"))
    return stock.groupBy(*MONTH, "category").agg(
        F.sum("stock").cast("bigint").alias("stock"),
        F.sum("value").alias("value"))


def category_month_stock_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The same stock measures from a stored inventory snapshot table."""
    return snapshot.groupBy(F.col("inventory_year").alias("sales_year"),
                            F.col("inventory_month").alias("sales_month"),
                            "category").agg(
        F.sum("qty_on_hand").cast("bigint").alias("stock"),
        F.sum(F.col("inventory_value").cast("decimal(12,2)")).alias("value"))


def reconcile(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Full outer join of monthly stock and sales per category; zeros fill."""
    both = stock.join(sales, [*MONTH, "category"], "full")
    zero = F.lit(0)
    return both.select(
        F.col("sales_year").alias("report_year"),
        F.col("sales_month").alias("report_month"), "category",
        F.coalesce("stock", zero).cast("bigint").alias("total_warehouse_stock"),
        F.coalesce("value", zero.cast("decimal(7,2)")).alias("valuation"),
        F.coalesce("units", zero).cast("bigint").alias("units_sold_on_shelf"),
        F.coalesce("revenue", zero.cast("decimal(7,2)")).alias("revenue"))


def turnover(src: Sources) -> DataFrame:
    """Monthly stock against monthly shelf sales per category.

    Stock (counts of zero or more, summed over snapshot dates) and sales
    are reconciled with a full outer join, so that a month present on only
    one side keeps its row with zeros on the other.
    """
    return reconcile(category_month_stock(src), category_month_sales(src))


def turnover_mart(t: DataFrame) -> DataFrame:
    """Rounded turnover measures and the shelf-to-warehouse ratio."""
    return t.select(
        "report_year", "report_month", "category", "total_warehouse_stock",
        money("valuation").alias("total_inventory_valuation"),
        "units_sold_on_shelf", money("revenue").alias("shelf_revenue"),
        ratio(F.col("units_sold_on_shelf").cast("decimal(20,0)"),
              "total_warehouse_stock", digits=4).alias("shelf_to_warehouse_ratio"))


def mart_inventory_turnover(src: Sources) -> DataFrame:
    """Stock, valuation, shelf units and revenue, and their ratio, per month."""
    return turnover_mart(turnover(src))


TURNOVER_SQL = f"""
WITH s AS (
  SELECT d_year AS y, d_moy AS m, COALESCE(i.i_category, 'Uncategorized') AS category,
         SUM(ss_quantity) AS units, SUM(ss_net_paid) AS revenue
  FROM ({duck.CLEAN_STORE_LINES}) l LEFT JOIN item i ON l.ss_item_sk = i.i_item_sk
  GROUP BY 1, 2, 3),
k AS (
  SELECT d.d_year AS y, d.d_moy AS m,
         COALESCE(i.i_category, 'Uncategorized') AS category,
         SUM(inv.inv_quantity_on_hand) AS stock,
         SUM(ROUND(inv.inv_quantity_on_hand * COALESCE(i.i_current_price, 0), 2))
           AS valuation
  FROM inventory inv JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
  LEFT JOIN item i ON inv.inv_item_sk = i.i_item_sk
  WHERE inv.inv_quantity_on_hand >= 0
  GROUP BY 1, 2, 3)
SELECT COALESCE(k.y, s.y) AS report_year, COALESCE(k.m, s.m) AS report_month,
       COALESCE(k.category, s.category) AS category,
       CAST(COALESCE(k.stock, 0) AS BIGINT) AS stock,
       COALESCE(k.valuation, 0) AS valuation,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       COALESCE(s.revenue, 0) AS revenue
FROM k FULL OUTER JOIN s ON k.y = s.y AND k.m = s.m AND k.category = s.category
"""

MART_INVENTORY_TURNOVER_SQL = f"""
SELECT report_year, report_month, category, stock AS total_warehouse_stock,
       {duck.r('valuation')} AS total_inventory_valuation,
       units AS units_sold_on_shelf, {duck.r('revenue')} AS shelf_revenue,
       {duck.ratio('units', 'stock', num_dp=0, digits=4)} AS shelf_to_warehouse_ratio
FROM ({TURNOVER_SQL})
"""


def kpi_days_sales_of_inventory(src: Sources) -> DataFrame:
    """Days of sales held in stock per month and category, with a status."""
    t = turnover(src)
    stock = F.col("total_warehouse_stock").cast("decimal(20,0)")
    days = F.try_divide(stock * F.lit(30), F.col("units_sold_on_shelf"))
    return t.select(
        "report_year", "report_month", "category", "total_warehouse_stock",
        "units_sold_on_shelf",
        ratio(stock, "units_sold_on_shelf", 30, digits=1)
        .alias("days_sales_of_inventory"),
        F.when(F.col("total_warehouse_stock") == 0, "OUT_OF_STOCK")
        .when(days > 90, "OVERSTOCK_RISK").otherwise("NORMAL").alias("dsi_status"))


KPI_DAYS_SALES_OF_INVENTORY_SQL = f"""
SELECT report_year, report_month, category, stock AS total_warehouse_stock,
       units AS units_sold_on_shelf,
       {duck.ratio('stock', 'units', num_dp=0, scale=30, digits=1)}
         AS days_sales_of_inventory,
       CASE WHEN stock = 0 THEN 'OUT_OF_STOCK'
            WHEN units <> 0 AND stock * 30 > 90 * units THEN 'OVERSTOCK_RISK'
            ELSE 'NORMAL' END AS dsi_status
FROM ({TURNOVER_SQL})
"""


# ------------------------------------------------------------ refund impact
def kpi_refund_impact(src: Sources) -> DataFrame:
    """Refunds as a percentage of net revenue per channel and month.

    Only store returns are delivered, so web rows read a refund of 0.
    """
    revenue = channel_months(src).select("channel", *MONTH,
                                         F.col("revenue").alias("net_revenue"))
    cal = src.date_dim.select(F.col("d_date_sk").alias("_date_sk"),
                              F.col("d_year").alias("sales_year"),
                              F.col("d_moy").alias("sales_month"))
    sr = src.store_returns.select(
        "sr_returned_date_sk",
        F.coalesce("sr_return_amt", F.lit(0).cast("decimal(7,2)")).alias("amt"))
    sr = sr.join(F.broadcast(cal), sr.sr_returned_date_sk == cal._date_sk)
    refunds = (sr.groupBy(*MONTH).agg(F.round(F.sum("amt"), 2).alias("refund"))
               .withColumn("channel", F.lit("Store")))
    out = revenue.join(refunds, ["channel", *MONTH], "left")
    refund = F.coalesce("refund", F.lit(0).cast("decimal(7,2)"))
    return out.select(
        "channel", *MONTH, money("net_revenue").alias("net_revenue"),
        money(refund).alias("refund_amount"),
        ratio(refund, "net_revenue", 100).alias("refund_impact_pct"))


KPI_REFUND_IMPACT_SQL = f"""
WITH rf AS (
  SELECT 'Store' AS channel, d.d_year AS y, d.d_moy AS m,
         ROUND(SUM(COALESCE(sr.sr_return_amt, 0)), 2) AS refund
  FROM store_returns sr JOIN date_dim d ON sr.sr_returned_date_sk = d.d_date_sk
  GROUP BY 1, 2, 3)
SELECT c.channel, c.sales_year, c.sales_month,
       {duck.r('c.total_revenue')} AS net_revenue,
       {duck.r('COALESCE(rf.refund, 0)')} AS refund_amount,
       {duck.ratio('COALESCE(rf.refund, 0)', 'c.total_revenue', den_dp=2, scale=100)}
         AS refund_impact_pct
FROM ({duck.CHANNEL_MONTHS}) c
LEFT JOIN rf ON rf.channel = c.channel AND rf.y = c.sales_year AND rf.m = c.sales_month
"""


def kpi_channel_revenue_share(src: Sources) -> DataFrame:
    """Each channel's share of the month's all-channel revenue, in percent.

    The window runs over the monthly channel aggregate (a handful of rows
    per month), never over the lines.
    """
    m = channel_months(src)
    month_total = F.sum("revenue").over(Window.partitionBy(*MONTH))
    return m.select("channel", *MONTH, money("revenue").alias("total_revenue"),
                    ratio("revenue", month_total, 100).alias("revenue_share_pct"))


KPI_CHANNEL_REVENUE_SHARE_SQL = f"""
SELECT channel, sales_year, sales_month, {duck.r('total_revenue')} AS total_revenue,
       {duck.ratio('total_revenue',
                   'SUM(total_revenue) OVER (PARTITION BY sales_year, sales_month)',
                   den_dp=2, scale=100)} AS revenue_share_pct
FROM ({duck.CHANNEL_MONTHS})
"""


# ------------------------------------------------------------- promotions
def dim_promotion(src: Sources) -> DataFrame:
    """Promotion dimension: trimmed code and name, cost, campaign flags.

    From the promotion extract when it is delivered: code and name trimmed,
    a missing name reads 'Standard Promotion', cost is a double (0 when
    missing), and each flag is true only for 'Y'.  Without the extract the
    dimension is derived from the promotion keys that store and web lines
    carry, every attribute taking the value a NULL source field would give.
    """
    promo = src.optional("promotion")
    if promo is not None:
        return promo.select(
            F.col("p_promo_sk").alias("promo_id"),
            F.trim("p_promo_id").alias("promo_code"),
            F.coalesce(F.trim("p_promo_name"), F.lit(L.STANDARD_PROMOTION))
            .alias("promo_name"),
            F.coalesce(F.col("p_cost").cast("double"), F.lit(0.0)).alias("promo_cost"),
            F.col("p_channel_email").eqNullSafe("Y").alias("has_email_campaign"),
            F.col("p_channel_tv").eqNullSafe("Y").alias("has_tv_campaign"),
            F.col("p_discount_active").eqNullSafe("Y").alias("is_active"))
    keys = (src.store_sales.select(F.col("ss_promo_sk").alias("promo_id"))
            .unionByName(src.web_sales.select(F.col("ws_promo_sk").alias("promo_id")))
            .filter(F.col("promo_id").isNotNull()).distinct())
    null = F.lit(None).cast("string")
    return keys.select(
        "promo_id",
        F.trim(F.col("promo_id").cast("string")).alias("promo_code"),
        F.coalesce(F.trim(null), F.lit(L.STANDARD_PROMOTION)).alias("promo_name"),
        F.coalesce(F.lit(None).cast("double"), F.lit(0.0)).alias("promo_cost"),
        null.eqNullSafe("Y").alias("has_email_campaign"),
        null.eqNullSafe("Y").alias("has_tv_campaign"),
        null.eqNullSafe("Y").alias("is_active"))


def promotion_sales(src: Sources) -> DataFrame:
    """Clean promoted store lines per promotion: revenue, profit, orders."""
    lines = store_lines(src, dated=False).filter(F.col("promo_key").isNotNull())
    return lines.groupBy(F.col("promo_key").alias("promo_id")).agg(
        F.sum("paid").alias("revenue"), F.sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"))


def mart_promotion_sales_performance(src: Sources) -> DataFrame:
    """Revenue and profit per promotion, keeping promotions without sales."""
    sales = promotion_sales(src)
    out = dim_promotion(src).join(sales, "promo_id", "left")
    zero = F.lit(0).cast("decimal(7,2)")
    return out.select(
        "promo_id", "promo_code", "promo_name", "promo_cost",
        "has_email_campaign", "has_tv_campaign", "is_active",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("promo_orders"),
        money(F.coalesce("revenue", zero)).alias("promo_revenue"),
        money(F.coalesce("profit", zero)).alias("promo_profit"))


def kpi_promotion_roi(src: Sources) -> DataFrame:
    """(Promotion revenue - cost) / cost in percent; cost counted once."""
    perf = mart_promotion_sales_performance(src)
    cost = F.col("promo_cost")
    return perf.select(
        "promo_id", "promo_name", "promo_cost", "promo_revenue",
        F.when(cost != 0, F.round((F.col("promo_revenue") - cost) / cost * 100, 2))
        .alias("promo_roi_pct"))


def kpi_promotion_aov(src: Sources) -> DataFrame:
    """Average order value of promoted store lines per promotion key."""
    s = promotion_sales(src)
    return s.select("promo_id", money("revenue").alias("promo_revenue"),
                    F.col("orders").alias("promo_orders"),
                    ratio("revenue", "orders").alias("promo_aov"))


KPI_PROMOTION_AOV_SQL = f"""
SELECT ss_promo_sk AS promo_id, {duck.r('SUM(ss_net_paid)')} AS promo_revenue,
       COUNT(DISTINCT ss_ticket_number) AS promo_orders,
       {duck.ratio('SUM(ss_net_paid)', 'COUNT(DISTINCT ss_ticket_number)')} AS promo_aov
FROM store_sales
WHERE ss_promo_sk IS NOT NULL AND ss_net_paid IS NOT NULL AND ss_quantity > 0
GROUP BY 1
"""


# ------------------------------------------------------------- day types
def sales_by_day_type(src: Sources) -> DataFrame:
    """Revenue, orders and units on weekend and holiday days.

    Every store line with an item row and a calendar row counts; there is
    no validity filter.
    """
    cal = src.date_dim.select(
        F.col("d_date_sk").alias("_date_sk"),
        F.dayofweek("d_date").isin(1, 7).alias("is_weekend"),
        (F.col("d_holiday") == "Y").alias("is_holiday"))
    items = src.item.select(F.col("i_item_sk").alias("_item_sk"))
    ss = src.store_sales.select("ss_item_sk", "ss_sold_date_sk",
                                "ss_ticket_number", "ss_net_paid", "ss_quantity")
    rows = ss.join(F.broadcast(cal), ss.ss_sold_date_sk == cal._date_sk)
    rows = rows.join(items, rows.ss_item_sk == items._item_sk, "left_semi")
    agg = rows.groupBy("is_weekend", "is_holiday").agg(
        F.sum(F.coalesce("ss_net_paid", F.lit(0))).alias("rev"),
        F.count_distinct("ss_ticket_number").alias("total_orders"),
        F.sum(F.coalesce("ss_quantity", F.lit(0))).cast("bigint").alias("total_units"))
    return agg.select("is_weekend", "is_holiday",
                      money("rev").alias("total_net_revenue"),
                      "total_orders", "total_units")


SALES_BY_DAY_TYPE_SQL = f"""
SELECT dayofweek(d.d_date) IN (0, 6) AS is_weekend, d.d_holiday = 'Y' AS is_holiday,
       {duck.r('SUM(COALESCE(s.ss_net_paid, 0))')} AS total_net_revenue,
       COUNT(DISTINCT s.ss_ticket_number) AS total_orders,
       CAST(SUM(COALESCE(s.ss_quantity, 0)) AS BIGINT) AS total_units
FROM store_sales s
JOIN item i ON s.ss_item_sk = i.i_item_sk
JOIN date_dim d ON s.ss_sold_date_sk = d.d_date_sk
GROUP BY 1, 2
"""


kpi_average_unit_price_job = source_job(kpi_average_unit_price)
kpi_days_sales_of_inventory_job = source_job(kpi_days_sales_of_inventory)
kpi_refund_impact_job = source_job(kpi_refund_impact)
kpi_channel_revenue_share_job = source_job(kpi_channel_revenue_share)
kpi_promotion_aov_job = source_job(kpi_promotion_aov)
kpi_promotion_roi_job = source_job(kpi_promotion_roi)
mart_promotion_sales_performance_job = source_job(mart_promotion_sales_performance)
dim_promotion_job = source_job(dim_promotion)
sales_by_day_type_job = source_job(sales_by_day_type)
mart_inventory_turnover_job = source_job(mart_inventory_turnover)
