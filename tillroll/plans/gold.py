"""Gold KPI marts over the clean store, web, returns and stock lines.

Each mart is a pure function of the raw sources.  Distinct order counts
and ratios are computed from the lines at the mart's own grain (they do
not add up across groups); ratios use exact decimal sums and a zero or
NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions.money import approx_distinct, money, ratio
from tillroll.plans import duck
from tillroll.plans.lines import (
    attach_item, attach_store, channel_lines, item_labels, stock_rows,
    store_lines,
)
from tillroll.plans.publish import publish_gold, source_job
from tillroll.plans.silver import return_lines
from tillroll.sources.readers import Sources


def sales_measures(*extra):
    """Distinct orders, units, exact revenue and exact profit."""
    return [F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
            F.sum("paid").alias("revenue"),
            F.sum("profit").alias("profit"), *extra]


# ---------------------------------------------------------------- store KPIs
def store_month_lines(src: Sources) -> DataFrame:
    """Dated clean store lines with store id (0 = unknown) and labels."""
    lines = attach_store(store_lines(src), src)
    return lines.withColumn("store_id",
                            F.coalesce("store_key", F.lit(0).cast("bigint")))


STORE_GRAIN = ["sales_year", "sales_month", "store_id", "store_name",
               "store_state"]


def mart_store_sales_kpis(src: Sources) -> DataFrame:
    """Monthly orders, units, revenue, profit, order value and margin per store."""
    agg = store_month_lines(src).groupBy(*STORE_GRAIN).agg(*sales_measures())
    return agg.select(
        *STORE_GRAIN, "total_orders", "total_units_sold",
        money("revenue").alias("total_revenue"),
        money("profit").alias("total_profit"),
        ratio("revenue", "total_orders").alias("average_order_value_aov"),
        ratio("profit", "revenue", 100).alias("profit_margin_pct"))


STORE_KPI_LINES_SQL = f"""
SELECT l.*, COALESCE(l.ss_store_sk, 0) AS store_id,
       COALESCE(s.s_store_name, 'Online / Non-Store') AS store_name,
       COALESCE(s.s_state, 'Unknown State') AS store_state
FROM ({duck.CLEAN_STORE_LINES}) l
LEFT JOIN store s ON l.ss_store_sk = s.s_store_sk
"""

MART_STORE_SALES_KPIS_SQL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, store_id, store_name,
       store_state, total_orders, total_units_sold,
       {duck.r('rev')} AS total_revenue, {duck.r('prof')} AS total_profit,
       {duck.ratio('rev', 'total_orders')} AS average_order_value_aov,
       {duck.ratio('prof', 'rev', den_dp=2, scale=100)} AS profit_margin_pct
FROM (
  SELECT d_year, d_moy, store_id, store_name, store_state,
         COUNT(DISTINCT ss_ticket_number) AS total_orders,
         CAST(SUM(ss_quantity) AS BIGINT) AS total_units_sold,
         SUM(ss_net_paid) AS rev, SUM(profit) AS prof
  FROM ({STORE_KPI_LINES_SQL})
  GROUP BY 1, 2, 3, 4, 5)
"""


# ------------------------------------------------------------- product KPIs
def mart_product_category_kpis(src: Sources) -> DataFrame:
    """Monthly KPIs per category and brand for store sales of known items."""
    lines = attach_item(store_lines(src), src, L.GENERAL_CATEGORY,
                        L.UNKNOWN_BRAND, how="inner")
    keys = ["sales_year", "sales_month", "category", "brand"]
    agg = lines.groupBy(*keys).agg(*sales_measures())
    return agg.select(
        *keys, "total_orders", F.col("total_units_sold").alias("units_sold"),
        money("revenue").alias("total_revenue"),
        money("profit").alias("total_profit"),
        ratio("profit", "revenue", 100).alias("profit_margin_pct"))


MART_PRODUCT_CATEGORY_KPIS_SQL = f"""
SELECT sales_year, sales_month, category, brand, total_orders, units_sold,
       {duck.r('rev')} AS total_revenue, {duck.r('prof')} AS total_profit,
       {duck.ratio('prof', 'rev', den_dp=2, scale=100)} AS profit_margin_pct
FROM (
  SELECT d_year AS sales_year, d_moy AS sales_month,
         COALESCE(i.i_category, 'General') AS category,
         COALESCE(i.i_brand, 'Unknown Brand') AS brand,
         COUNT(DISTINCT ss_ticket_number) AS total_orders,
         CAST(SUM(ss_quantity) AS BIGINT) AS units_sold,
         SUM(ss_net_paid) AS rev, SUM(profit) AS prof
  FROM ({duck.CLEAN_STORE_LINES}) l JOIN item i ON l.ss_item_sk = i.i_item_sk
  GROUP BY 1, 2, 3, 4)
"""


# --------------------------------------------------------- channel KPIs
def channel_months(src: Sources, with_catalog: bool = False) -> DataFrame:
    """Monthly channel rows ('Store', 'Web', and 'Catalog' on request when
    delivered) with rounded money (decimal)."""
    lines = channel_lines(src, catalog_label="Catalog" if with_catalog else None)
    agg = (lines.groupBy("channel", "sales_year", "sales_month")
           .agg(*sales_measures()))
    return agg.select("channel", "sales_year", "sales_month", "total_orders",
                      "total_units_sold",
                      F.round("revenue", 2).alias("revenue"),
                      F.round("profit", 2).alias("profit"))


def mart_omnichannel_performance(src: Sources, with_catalog: bool = False
                                 ) -> DataFrame:
    """Monthly orders, units, revenue, profit, order value and margin per channel."""
    m = channel_months(src, with_catalog)
    return m.select(
        "channel", "sales_year", "sales_month", "total_orders",
        "total_units_sold", money("revenue").alias("total_revenue"),
        money("profit").alias("total_profit"),
        ratio("revenue", "total_orders").alias("average_order_value_aov"),
        ratio("profit", "revenue", 100).alias("profit_margin_pct"))


MART_OMNICHANNEL_PERFORMANCE_SQL = f"""
SELECT channel, sales_year, sales_month, total_orders,
       CAST(total_units_sold AS BIGINT) AS total_units_sold,
       {duck.r('total_revenue')} AS total_revenue,
       {duck.r('total_profit')} AS total_profit,
       {duck.ratio('total_revenue', 'total_orders')} AS average_order_value_aov,
       {duck.ratio('total_profit', 'total_revenue', den_dp=2, scale=100)}
         AS profit_margin_pct
FROM ({duck.CHANNEL_MONTHS})
"""


# ---------------------------------------------------- customer segmentation
def customer_segments(src: Sources) -> DataFrame:
    """Every shopper with state and demographic segment labels."""
    addr = src.customer_address.select(F.col("ca_address_sk").alias("_addr_sk"),
                                       F.col("ca_state").alias("_state"))
    demo = src.customer_demographics.select(
        F.col("cd_demo_sk").alias("_demo_sk"),
        F.col("cd_gender").alias("_gender"),
        F.col("cd_education_status").alias("_education"),
        F.col("cd_credit_rating").alias("_credit"))
    c = src.shopper.select("c_customer_sk", "c_current_addr_sk",
                           "c_current_cdemo_sk")
    c = c.join(addr, c.c_current_addr_sk == addr._addr_sk, "left")
    c = c.join(F.broadcast(demo), c.c_current_cdemo_sk == demo._demo_sk, "left")
    return c.select(
        "c_customer_sk",
        F.coalesce("_state", F.lit(L.UNKNOWN_STATE)).alias("state"),
        F.coalesce("_gender", F.lit(L.UNKNOWN_GENDER)).alias("gender"),
        F.coalesce("_education", F.lit(L.UNKNOWN)).alias("education_status"),
        F.coalesce("_credit", F.lit(L.UNKNOWN)).alias("credit_rating"))


SEGMENT = ["state", "gender", "education_status", "credit_rating"]


def customer_ticket_spend(src: Sources) -> DataFrame:
    """Spend per (customer, ticket) over dated clean store lines.

    Lines without a customer belong to nobody and are dropped before any
    shuffle; pre-aggregating to one row per ticket shrinks the fact before
    it is joined to the (growing) customer table.
    """
    lines = store_lines(src).filter(F.col("customer_key").isNotNull())
    return (lines.groupBy("customer_key", "order_id")
            .agg(F.sum("paid").alias("spend")))


def mart_customer_segmentation(src: Sources, approximate: bool = False,
                               lg_k: int = 14) -> DataFrame:
    """Customers, store orders and spend per state and demographic segment.

    Customers without purchases are kept.  Customer counts come from the
    customer table alone (one row per customer), so only one distinct
    count (orders) runs over the joined lines.
    """
    customers = customer_segments(src)
    counted = customers.groupBy(*SEGMENT).agg(
        (approx_distinct("c_customer_sk", lg_k) if approximate
         else F.count(F.lit(1))).alias("total_customers"))
    spend = customer_ticket_spend(src)
    joined = spend.join(customers, spend.customer_key == customers.c_customer_sk)
    orders = approx_distinct("order_id", lg_k) if approximate \
        else F.count_distinct("order_id")
    bought = joined.groupBy(*SEGMENT).agg(orders.alias("total_orders"),
                                          F.sum("spend").alias("spend"))
    out = counted.join(bought, SEGMENT, "left")
    return out.select(
        *SEGMENT, F.col("total_customers").cast("bigint"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        money(F.coalesce("spend", F.lit(0))).alias("total_spend"))


SEGMENT_CUSTOMERS_SQL = """
SELECT c.c_customer_sk,
       COALESCE(a.ca_state, 'Unknown State') AS state,
       COALESCE(d.cd_gender, 'U') AS gender,
       COALESCE(d.cd_education_status, 'Unknown') AS education_status,
       COALESCE(d.cd_credit_rating, 'Unknown') AS credit_rating
FROM shopper c
LEFT JOIN customer_address a ON c.c_current_addr_sk = a.ca_address_sk
LEFT JOIN customer_demographics d ON c.c_current_cdemo_sk = d.cd_demo_sk
"""

MART_CUSTOMER_SEGMENTATION_SQL = f"""
SELECT c.state, c.gender, c.education_status, c.credit_rating,
       COUNT(DISTINCT c.c_customer_sk) AS total_customers,
       COUNT(DISTINCT l.ss_ticket_number) AS total_orders,
       {duck.r('COALESCE(SUM(l.ss_net_paid), 0)')} AS total_spend
FROM ({SEGMENT_CUSTOMERS_SQL}) c
LEFT JOIN ({duck.CLEAN_STORE_LINES}) l ON l.ss_customer_sk = c.c_customer_sk
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------- inventory health
def warehouse_labels(src: Sources, city_default=L.UNKNOWN_CITY,
                     state_default=L.UNKNOWN_STATE) -> DataFrame:
    return src.warehouse.select(
        F.col("w_warehouse_sk").alias("_wh_sk"),
        F.coalesce("w_warehouse_name", F.lit(L.UNKNOWN_WAREHOUSE))
        .alias("warehouse_name"),
        F.coalesce("w_city", F.lit(city_default)).alias("warehouse_city"),
        F.coalesce("w_state", F.lit(state_default)).alias("warehouse_state"))


def mart_inventory_health(src: Sources) -> DataFrame:
    """Distinct items, units and stock value per snapshot date, warehouse, category."""
    rows = stock_rows(src)
    rows = rows.join(F.broadcast(warehouse_labels(src)),
                     rows.warehouse_id == F.col("_wh_sk"), "inner")
    rows = attach_item(rows, src, L.GENERAL_CATEGORY, L.UNKNOWN_BRAND,
                       fill_missing=False)
    rows = rows.withColumn("value", F.round(
        F.col("quantity_on_hand").cast("decimal(10,0)") * F.col("price"), 2))
    keys = ["inventory_year", "inventory_month", "inventory_date",
            "warehouse_name", "warehouse_city", "warehouse_state", "category"]
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("item_id").alias("total_distinct_items"),
        F.sum("quantity_on_hand").cast("bigint").alias("total_units_in_stock"),
        F.sum("value").alias("value"))
    return agg.select(*keys, "total_distinct_items", "total_units_in_stock",
                      money("value").alias("total_inventory_value"))


MART_INVENTORY_HEALTH_SQL = f"""
SELECT d.d_year AS inventory_year, d.d_moy AS inventory_month,
       d.d_date AS inventory_date,
       COALESCE(w.w_warehouse_name, 'Unknown Warehouse') AS warehouse_name,
       COALESCE(w.w_city, 'Unknown City') AS warehouse_city,
       COALESCE(w.w_state, 'Unknown State') AS warehouse_state,
       CASE WHEN i.i_item_sk IS NULL THEN NULL
            ELSE COALESCE(i.i_category, 'General') END AS category,
       COUNT(DISTINCT inv.inv_item_sk) AS total_distinct_items,
       CAST(SUM(inv.inv_quantity_on_hand) AS BIGINT) AS total_units_in_stock,
       {duck.r('SUM(ROUND(inv.inv_quantity_on_hand * COALESCE(i.i_current_price, 0), 2) '
               '* CASE WHEN i.i_item_sk IS NULL THEN NULL ELSE 1 END)')}
         AS total_inventory_value
FROM inventory inv
JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
JOIN warehouse w ON inv.inv_warehouse_sk = w.w_warehouse_sk
LEFT JOIN item i ON inv.inv_item_sk = i.i_item_sk
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


# ---------------------------------------------------- stock against sales
def item_month_sales(src: Sources) -> DataFrame:
    return (store_lines(src).groupBy("item_id", "sales_year", "sales_month")
            .agg(F.sum("quantity").cast("bigint").alias("sold"),
                 F.sum("paid").alias("revenue")))


def item_month_stock(src: Sources, non_negative: bool = False,
                     stock: str = "sum") -> DataFrame:
    """Stock per item and month.

    ``stock="sum"`` adds the counts of every snapshot date of the month (the
    published marts' rule); ``stock="last"`` takes each warehouse's count at
    its last snapshot of the month and adds those, which is the stock level
    at month end, since stock levels do not add up over time.
    """
    rows = stock_rows(src, non_negative)
    month = [F.col("inventory_year").alias("sales_year"),
             F.col("inventory_month").alias("sales_month")]
    if stock == "last":
        rows = (rows.filter(F.col("quantity_on_hand").isNotNull())
                .groupBy("item_id", "warehouse_id", *month)
                .agg(F.max_by("quantity_on_hand", "inventory_date")
                     .alias("quantity_on_hand"))
                .withColumnsRenamed({"sales_year": "inventory_year",
                                     "sales_month": "inventory_month"}))
    elif stock != "sum":
        raise ValueError(f"stock must be 'sum' or 'last', not {stock!r}")
    return (rows.groupBy("item_id", *month)
            .agg(F.sum("quantity_on_hand").cast("bigint").alias("stock")))


def mart_inventory_sales_velocity(src: Sources, stock: str = "sum") -> DataFrame:
    """Days of supply and stock status per month, category and brand.

    Only item-months with both sales and stock count; ``stock`` chooses how
    snapshots of a month combine (see ``item_month_stock``).  The stock value of
    an item-month is its price times its summed stock: each row's value
    ``quantity x price`` is already whole cents, so no per-row rounding is
    lost, and inventory rows never need the item table.
    """
    keys = ["item_id", "sales_year", "sales_month"]
    both = item_month_sales(src).join(item_month_stock(src, stock=stock), keys)
    both = attach_item(both, src, L.GENERAL_CATEGORY, L.UNKNOWN_BRAND,
                       how="inner")
    both = both.withColumn("value", F.col("stock").cast("decimal(20,0)")
                           * F.col("price"))
    g = ["sales_year", "sales_month", "category", "brand"]
    agg = both.groupBy(*g).agg(
        F.sum("sold").cast("bigint").alias("total_sold_qty"),
        F.sum("stock").cast("bigint").alias("total_stock_on_hand"),
        F.sum("revenue").alias("revenue"), F.sum("value").alias("value"))
    stock = F.col("total_stock_on_hand").cast("decimal(20,0)")
    sold = F.col("total_sold_qty").cast("decimal(20,0)")
    days = F.try_divide(stock * F.lit(30), sold)
    return agg.select(
        *g, "total_sold_qty", "total_stock_on_hand",
        money("revenue").alias("monthly_revenue"),
        money("value").alias("total_inventory_value"),
        ratio(stock, sold).alias("stock_to_sales_ratio"),
        ratio(stock, sold, 30, digits=1).alias("days_of_supply"),
        F.when(days < 15, "CRITICAL_LOW_STOCK").when(days > 90, "OVERSTOCKED")
        .otherwise("HEALTHY").alias("inventory_health_status"))


SUMMED_STOCK_SQL = """
  SELECT inv.inv_item_sk AS item_id, d.d_year AS y, d.d_moy AS m,
         SUM(inv.inv_quantity_on_hand) AS stock,
         SUM(ROUND(inv.inv_quantity_on_hand
                   * COALESCE(i.i_current_price, 0), 2)) AS value
  FROM inventory inv JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
  LEFT JOIN item i ON inv.inv_item_sk = i.i_item_sk
  GROUP BY 1, 2, 3"""

MONTH_END_STOCK_SQL = """
  SELECT e.item_id, e.y, e.m, SUM(e.q) AS stock,
         SUM(e.q * COALESCE(i.i_current_price, 0)) AS value
  FROM (SELECT inv.inv_item_sk AS item_id, inv.inv_warehouse_sk AS w,
               d.d_year AS y, d.d_moy AS m,
               arg_max(inv.inv_quantity_on_hand, d.d_date) AS q
        FROM inventory inv JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
        WHERE inv.inv_quantity_on_hand IS NOT NULL
        GROUP BY 1, 2, 3, 4) e
  LEFT JOIN item i ON e.item_id = i.i_item_sk
  GROUP BY 1, 2, 3"""


def _velocity_sql(stock_sql: str) -> str:
    return f"""
WITH s AS (
  SELECT ss_item_sk AS item_id, d_year AS y, d_moy AS m,
         SUM(ss_quantity) AS sold, SUM(ss_net_paid) AS revenue
  FROM ({duck.CLEAN_STORE_LINES}) GROUP BY 1, 2, 3),
inv AS ({stock_sql}),
g AS (
  SELECT s.y AS sales_year, s.m AS sales_month,
         COALESCE(i.i_category, 'General') AS category,
         COALESCE(i.i_brand, 'Unknown Brand') AS brand,
         SUM(s.sold) AS sold, SUM(inv.stock) AS stock,
         SUM(s.revenue) AS revenue, SUM(inv.value) AS value
  FROM s JOIN inv ON s.item_id = inv.item_id AND s.y = inv.y AND s.m = inv.m
  JOIN item i ON s.item_id = i.i_item_sk
  GROUP BY 1, 2, 3, 4)
SELECT sales_year, sales_month, category, brand,
       CAST(sold AS BIGINT) AS total_sold_qty,
       CAST(stock AS BIGINT) AS total_stock_on_hand,
       {duck.r('revenue')} AS monthly_revenue,
       {duck.r('value')} AS total_inventory_value,
       {duck.ratio('stock', 'sold', num_dp=0)} AS stock_to_sales_ratio,
       {duck.ratio('stock', 'sold', num_dp=0, scale=30, digits=1)}
         AS days_of_supply,
       CASE WHEN stock * 30 < 15 * sold THEN 'CRITICAL_LOW_STOCK'
            WHEN stock * 30 > 90 * sold THEN 'OVERSTOCKED'
            ELSE 'HEALTHY' END AS inventory_health_status
FROM g
"""


MART_INVENTORY_SALES_VELOCITY_SQL = _velocity_sql(SUMMED_STOCK_SQL)
MART_INVENTORY_MONTH_END_VELOCITY_SQL = _velocity_sql(MONTH_END_STOCK_SQL)


# ------------------------------------------------------------ return rates
def item_month_returns(src: Sources, channels=("Store",)) -> DataFrame:
    """Returns per item and month of return (undated returns drop).

    ``channels`` picks the return channels counted ('Store', and 'Web' or
    'Catalog' when those extracts are delivered).
    """
    sr = return_lines(src).filter(F.col("return_channel").isin(list(channels)))
    sr = sr.select(
        "item_id", F.col("return_date_id").alias("date_key"),
        F.col("return_quantity").alias("qty"),
        F.coalesce("amount", F.lit(0).cast("decimal(7,2)")).alias("amt"))
    cal = src.date_dim.select(F.col("d_date_sk").alias("_date_sk"),
                              F.col("d_year").alias("sales_year"),
                              F.col("d_moy").alias("sales_month"))
    sr = sr.join(F.broadcast(cal), sr.date_key == cal._date_sk)
    return (sr.groupBy("item_id", "sales_year", "sales_month")
            .agg(F.sum("qty").cast("bigint").alias("returned"),
                 F.sum("amt").alias("refund")))


def mart_product_return_rates(src: Sources, return_channels=("Store",)
                              ) -> DataFrame:
    """Monthly return rate and refund loss per category and brand.

    Returns match store sales by item and by the month of the return;
    returns in an item-month without store sales are not counted.
    ``return_channels`` chooses which channels' returns count.
    """
    keys = ["item_id", "sales_year", "sales_month"]
    sales = (store_lines(src).groupBy(*keys)
             .agg(F.count_distinct("order_id").alias("orders"),
                  F.sum("quantity").cast("bigint").alias("sold"),
                  F.sum("paid").alias("revenue")))
    sales = attach_item(sales, src, L.GENERAL_CATEGORY, L.UNKNOWN_BRAND,
                        how="inner")
    both = sales.join(item_month_returns(src, return_channels), keys, "left")
    g = ["sales_year", "sales_month", "category", "brand"]
    agg = both.groupBy(*g).agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("sold").cast("bigint").alias("total_sold_qty"),
        F.sum(F.coalesce("returned", F.lit(0))).cast("bigint")
        .alias("total_returned_qty"),
        F.sum("revenue").alias("gross"),
        F.sum(F.coalesce("refund", F.lit(0))).alias("refund"))
    returned = F.col("total_returned_qty").cast("decimal(20,0)")
    return agg.select(
        *g, "total_orders", "total_sold_qty", "total_returned_qty",
        ratio(returned, "total_sold_qty", 100).alias("return_rate_pct"),
        money("gross").alias("gross_revenue"),
        money("refund").alias("refund_amount"),
        money(F.col("gross") - F.col("refund")).alias("net_revenue"),
        ratio("refund", "gross", 100).alias("return_loss_pct"))


MART_PRODUCT_RETURN_RATES_SQL = f"""
WITH s AS (
  SELECT ss_item_sk AS item_id, d_year AS y, d_moy AS m,
         COUNT(DISTINCT ss_ticket_number) AS orders,
         SUM(ss_quantity) AS sold, SUM(ss_net_paid) AS revenue
  FROM ({duck.CLEAN_STORE_LINES}) GROUP BY 1, 2, 3),
r AS (
  SELECT sr.sr_item_sk AS item_id, d.d_year AS y, d.d_moy AS m,
         SUM(sr.sr_return_quantity) AS returned,
         SUM(COALESCE(sr.sr_return_amt, 0)) AS refund
  FROM store_returns sr JOIN date_dim d ON sr.sr_returned_date_sk = d.d_date_sk
  GROUP BY 1, 2, 3),
g AS (
  SELECT s.y AS sales_year, s.m AS sales_month,
         COALESCE(i.i_category, 'General') AS category,
         COALESCE(i.i_brand, 'Unknown Brand') AS brand,
         SUM(s.orders) AS total_orders, SUM(s.sold) AS sold,
         SUM(COALESCE(r.returned, 0)) AS returned,
         SUM(s.revenue) AS gross, SUM(COALESCE(r.refund, 0)) AS refund
  FROM s JOIN item i ON s.item_id = i.i_item_sk
  LEFT JOIN r ON s.item_id = r.item_id AND s.y = r.y AND s.m = r.m
  GROUP BY 1, 2, 3, 4)
SELECT sales_year, sales_month, category, brand,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(sold AS BIGINT) AS total_sold_qty,
       CAST(returned AS BIGINT) AS total_returned_qty,
       {duck.ratio('returned', 'sold', num_dp=0, scale=100)} AS return_rate_pct,
       {duck.r('gross')} AS gross_revenue,
       {duck.r('refund')} AS refund_amount,
       {duck.r('gross - refund')} AS net_revenue,
       {duck.ratio('refund', 'gross', den_dp=2, scale=100)} AS return_loss_pct
FROM g
"""


# ------------------------------------------------------ warehouse utilization
def warehouse_stock(src: Sources) -> DataFrame:
    """Counted stock and its value per warehouse and item (all dates).

    Stock is aggregated per (warehouse, item) before the item price is
    attached, so inventory rows never shuffle against the item table; each
    row's value ``quantity x price`` is whole cents, so pricing the summed
    quantity loses no rounding.
    """
    per_item = (stock_rows(src, non_negative=True)
                .groupBy("warehouse_id", "item_id")
                .agg(F.sum("quantity_on_hand").cast("bigint").alias("units")))
    prices = item_labels(src, L.GENERAL_CATEGORY, L.UNKNOWN_BRAND)
    per_item = per_item.join(prices, per_item.item_id == prices._item_sk, "left")
    return per_item.select(
        "warehouse_id", "item_id", "units",
        (F.col("units").cast("decimal(20,0)")
         * F.coalesce("price", F.lit(0).cast("decimal(7,2)"))).alias("value"))


def warehouse_stock_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The same per-(warehouse, item) stock from a stored snapshot table."""
    return snapshot.groupBy("warehouse_id", "item_id").agg(
        F.sum("qty_on_hand").cast("bigint").alias("units"),
        F.sum(F.col("inventory_value").cast("decimal(12,2)")).alias("value"))


def warehouse_dimension(src: Sources) -> DataFrame:
    return src.warehouse.select(
        F.col("w_warehouse_sk").alias("warehouse_id"),
        F.coalesce(F.trim("w_warehouse_name"), F.lit(L.UNKNOWN_WAREHOUSE))
        .alias("warehouse_name"),
        F.coalesce("w_city", F.lit(L.UNKNOWN)).alias("city"),
        F.coalesce("w_state", F.lit(L.UNKNOWN)).alias("state"),
        F.coalesce("w_warehouse_sq_ft", F.lit(0)).alias("total_sq_ft"))


def utilization(warehouses: DataFrame, per_item: DataFrame) -> DataFrame:
    """Distinct items, units, value and density per warehouse row.

    Warehouses holding no stock keep a row with 0 items and NULL sums.
    """
    stock = per_item.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("units").alias("units"),
        F.sum("value").alias("value"))
    out = warehouses.join(stock, "warehouse_id", "left")
    return out.select(
        "warehouse_id", "warehouse_name", "city", "state", "total_sq_ft",
        F.coalesce("skus", F.lit(0)).cast("bigint").alias("total_unique_skus"),
        F.col("units").cast("bigint").alias("total_units_stored"),
        money("value").alias("total_stored_value"),
        ratio(F.col("units").cast("decimal(20,0)"), "total_sq_ft")
        .alias("density_units_per_sq_ft"))


def mart_warehouse_utilization(src: Sources) -> DataFrame:
    """Distinct items, units, stock value and density per warehouse."""
    return utilization(warehouse_dimension(src), warehouse_stock(src))


MART_WAREHOUSE_UTILIZATION_SQL = f"""
WITH st AS (
  SELECT inv.inv_warehouse_sk AS wid,
         COUNT(DISTINCT inv.inv_item_sk) AS skus,
         SUM(inv.inv_quantity_on_hand) AS units,
         SUM(ROUND(inv.inv_quantity_on_hand
                   * COALESCE(i.i_current_price, 0), 2)) AS value
  FROM inventory inv JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
  LEFT JOIN item i ON inv.inv_item_sk = i.i_item_sk
  WHERE inv.inv_quantity_on_hand >= 0
  GROUP BY 1)
SELECT w.w_warehouse_sk AS warehouse_id,
       COALESCE(TRIM(w.w_warehouse_name), 'Unknown Warehouse') AS warehouse_name,
       COALESCE(w.w_city, 'Unknown') AS city,
       COALESCE(w.w_state, 'Unknown') AS state,
       COALESCE(w.w_warehouse_sq_ft, 0) AS total_sq_ft,
       CAST(COALESCE(st.skus, 0) AS BIGINT) AS total_unique_skus,
       CAST(st.units AS BIGINT) AS total_units_stored,
       {duck.r('st.value')} AS total_stored_value,
       {duck.ratio('st.units', 'COALESCE(w.w_warehouse_sq_ft, 0)', num_dp=0)}
         AS density_units_per_sq_ft
FROM warehouse w LEFT JOIN st ON st.wid = w.w_warehouse_sk
"""


# ------------------------------------------------------------------ jobs
def mart_store_sales_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold(spark, source_dir, "mart_store_sales_kpis",
                        mart_store_sales_kpis)


mart_product_category_kpis_job = source_job(mart_product_category_kpis)


mart_omnichannel_performance_job = source_job(mart_omnichannel_performance)


mart_customer_segmentation_job = source_job(mart_customer_segmentation)


def approx_customer_segmentation_job(spark, source_dir):
    """Segments with approximate distinct customers and orders (HLL sketches)."""
    df = mart_customer_segmentation(Sources(spark, source_dir), approximate=True)
    return df.select(*SEGMENT, F.col("total_customers").alias("approx_customers"),
                     F.col("total_orders").alias("approx_orders"), "total_spend")


mart_inventory_health_job = source_job(mart_inventory_health)


mart_inventory_sales_velocity_job = source_job(mart_inventory_sales_velocity)


def mart_inventory_month_end_velocity_job(spark, source_dir):
    """Days of supply from month-end stock (each warehouse's last count of the
    month) instead of stock summed over every snapshot date."""
    return mart_inventory_sales_velocity(Sources(spark, source_dir), stock="last")


mart_product_return_rates_job = source_job(mart_product_return_rates)


mart_warehouse_utilization_job = source_job(mart_warehouse_utilization)
