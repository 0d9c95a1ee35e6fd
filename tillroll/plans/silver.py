"""Silver dimensions and facts: cleaned, labelled, with business defaults.

Dimensions are one row per source row.  Facts keep repeated lines (a
resent line is a real row of the extract) and attach calendar, store,
product and warehouse labels through lookups; bounded dimensions are
broadcast, growing ones are left to the planner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions.money import to_double
from tillroll.operators.relational import STAMPS, lookup, stamp
from tillroll.plans import duck
from tillroll.plans.bronze import CATALOG_SALES, STORE_SALES, WEB_SALES, ingest
from tillroll.plans.lines import (
    BRONZE_STORE_LINE, attach_item, attach_store, clean_lines, stock_rows,
    store_lines, web_lines,
)
from tillroll.plans.publish import run_warehouse, source_job
from tillroll.sources.readers import Sources



def _zero() -> Column:
    return F.lit(0).cast("bigint")


# --------------------------------------------------------------- dimensions
def dim_date(src: Sources) -> DataFrame:
    """The calendar under business names; day names keep their padding."""
    return src.date_dim.select(
        F.col("d_date_sk").alias("date_id"), F.col("d_date_id").alias("date_code"),
        F.col("d_date").alias("calendar_date"),
        F.col("d_year").alias("calendar_year"),
        F.col("d_moy").alias("month_of_year"),
        F.col("d_qoy").alias("quarter_of_year"),
        F.col("d_day_name").alias("day_name"))


DIM_DATE_SQL = """
SELECT d_date_sk AS date_id, d_date_id AS date_code, d_date AS calendar_date,
       d_year AS calendar_year, d_moy AS month_of_year,
       d_qoy AS quarter_of_year, d_day_name AS day_name
FROM date_dim
"""


def time_spine(src: Sources) -> DataFrame:
    """One row per calendar day: the spine daily metrics align to."""
    return (src.date_dim.filter(F.col("d_date").isNotNull())
            .select(F.col("d_date").alias("date_day")))


TIME_SPINE_SQL = "SELECT d_date AS date_day FROM date_dim WHERE d_date IS NOT NULL"


def dim_products(src: Sources) -> DataFrame:
    """Every item version with labels for missing text and double prices."""
    return src.item.select(
        F.col("i_item_sk").alias("item_id"), F.col("i_item_id").alias("item_code"),
        F.coalesce("i_item_desc", F.lit(L.UNKNOWN_PRODUCT)).alias("product_name"),
        F.coalesce("i_brand", F.lit(L.UNKNOWN_BRAND)).alias("brand"),
        F.coalesce("i_class", F.lit(L.UNKNOWN_CLASS)).alias("class"),
        F.coalesce("i_category", F.lit(L.GENERAL_CATEGORY)).alias("category"),
        to_double(F.coalesce("i_current_price", F.lit(0))).alias("unit_price"),
        to_double(F.coalesce("i_wholesale_cost", F.lit(0))).alias("wholesale_cost"))


DIM_PRODUCTS_SQL = """
SELECT i_item_sk AS item_id, i_item_id AS item_code,
       COALESCE(i_item_desc, 'Unknown Product') AS product_name,
       COALESCE(i_brand, 'Unknown Brand') AS brand,
       COALESCE(i_class, 'Unknown Class') AS class,
       COALESCE(i_category, 'General') AS category,
       CAST(COALESCE(i_current_price, 0) AS DOUBLE) AS unit_price,
       CAST(COALESCE(i_wholesale_cost, 0) AS DOUBLE) AS wholesale_cost
FROM item
"""


def dim_stores(src: Sources) -> DataFrame:
    """Stores with defaults for missing names, counts and locations."""
    return src.store.select(
        F.col("s_store_sk").alias("store_id"), F.col("s_store_id").alias("store_code"),
        F.coalesce("s_store_name", F.lit(L.ONLINE_STORE)).alias("store_name"),
        F.coalesce("s_number_employees", F.lit(0)).alias("number_employees"),
        F.coalesce("s_floor_space", F.lit(0)).alias("floor_space"),
        F.coalesce("s_city", F.lit(L.UNKNOWN_CITY)).alias("city"),
        F.coalesce("s_state", F.lit(L.UNKNOWN_STATE)).alias("state"),
        F.coalesce("s_country", F.lit(L.UNITED_STATES)).alias("country"))


DIM_STORES_SQL = """
SELECT s_store_sk AS store_id, s_store_id AS store_code,
       COALESCE(s_store_name, 'Online / Non-Store') AS store_name,
       COALESCE(s_number_employees, 0) AS number_employees,
       COALESCE(s_floor_space, 0) AS floor_space,
       COALESCE(s_city, 'Unknown City') AS city,
       COALESCE(s_state, 'Unknown State') AS state,
       COALESCE(s_country, 'United States') AS country
FROM store
"""


def dim_warehouses(src: Sources) -> DataFrame:
    """Warehouses with defaults for missing names, areas and locations."""
    return src.warehouse.select(
        F.col("w_warehouse_sk").alias("warehouse_id"),
        F.col("w_warehouse_id").alias("warehouse_code"),
        F.coalesce("w_warehouse_name", F.lit(L.UNKNOWN_WAREHOUSE))
        .alias("warehouse_name"),
        F.coalesce("w_warehouse_sq_ft", F.lit(0)).alias("warehouse_sq_ft"),
        F.coalesce("w_city", F.lit(L.UNKNOWN_CITY)).alias("city"),
        F.coalesce("w_state", F.lit(L.UNKNOWN_STATE)).alias("state"),
        F.coalesce("w_country", F.lit(L.UNITED_STATES)).alias("country"))


DIM_WAREHOUSES_SQL = """
SELECT w_warehouse_sk AS warehouse_id, w_warehouse_id AS warehouse_code,
       COALESCE(w_warehouse_name, 'Unknown Warehouse') AS warehouse_name,
       COALESCE(w_warehouse_sq_ft, 0) AS warehouse_sq_ft,
       COALESCE(w_city, 'Unknown City') AS city,
       COALESCE(w_state, 'Unknown State') AS state,
       COALESCE(w_country, 'United States') AS country
FROM warehouse
"""


def dim_warehouse(src: Sources) -> DataFrame:
    """The supply chain job's trimmed warehouse dimension."""
    return src.warehouse.select(
        F.col("w_warehouse_sk").alias("warehouse_id"),
        F.trim("w_warehouse_id").alias("warehouse_code"),
        F.coalesce(F.trim("w_warehouse_name"), F.lit(L.UNKNOWN_WAREHOUSE))
        .alias("warehouse_name"),
        F.coalesce("w_warehouse_sq_ft", F.lit(0)).alias("total_sq_ft"),
        F.coalesce("w_city", F.lit(L.UNKNOWN)).alias("city"),
        F.coalesce("w_state", F.lit(L.UNKNOWN)).alias("state"),
        F.coalesce("w_country", F.lit(L.UNKNOWN)).alias("country"))


DIM_WAREHOUSE_SQL = """
SELECT w_warehouse_sk AS warehouse_id, TRIM(w_warehouse_id) AS warehouse_code,
       COALESCE(TRIM(w_warehouse_name), 'Unknown Warehouse') AS warehouse_name,
       COALESCE(w_warehouse_sq_ft, 0) AS total_sq_ft,
       COALESCE(w_city, 'Unknown') AS city, COALESCE(w_state, 'Unknown') AS state,
       COALESCE(w_country, 'Unknown') AS country
FROM warehouse
"""


def dim_customers(src: Sources) -> DataFrame:
    """Customers with current address, demographics and a full name.

    The address table grows with the data and is joined without a hint;
    demographics are a fixed set of combinations and are broadcast.
    """
    addr = src.customer_address.select(
        F.col("ca_address_sk").alias("_addr_sk"), F.col("ca_city").alias("_city"),
        F.col("ca_state").alias("_state"), F.col("ca_country").alias("_country"))
    demo = src.customer_demographics.select(
        F.col("cd_demo_sk").alias("_demo_sk"), F.col("cd_gender").alias("_gender"),
        F.col("cd_education_status").alias("_education"),
        F.col("cd_credit_rating").alias("_credit"))
    c = lookup(src.shopper, addr, "c_current_addr_sk", "_addr_sk")
    c = lookup(c, demo, "c_current_cdemo_sk", "_demo_sk", bounded=True)
    first = F.coalesce("c_first_name", F.lit(""))
    last = F.coalesce("c_last_name", F.lit(""))
    return c.select(
        F.col("c_customer_sk").alias("customer_id"),
        F.col("c_customer_id").alias("customer_code"),
        first.alias("first_name"), last.alias("last_name"),
        F.trim(F.concat(first, F.lit(" "), last)).alias("full_name"),
        F.coalesce("_city", F.lit(L.UNKNOWN_CITY)).alias("city"),
        F.coalesce("_state", F.lit(L.UNKNOWN_STATE)).alias("state"),
        F.coalesce("_country", F.lit(L.UNKNOWN_COUNTRY)).alias("country"),
        F.coalesce("_gender", F.lit(L.UNKNOWN_GENDER)).alias("gender"),
        F.coalesce("_education", F.lit(L.UNKNOWN)).alias("education_status"),
        F.coalesce("_credit", F.lit(L.UNKNOWN)).alias("credit_rating"))


DIM_CUSTOMERS_SQL = """
SELECT c.c_customer_sk AS customer_id, c.c_customer_id AS customer_code,
       COALESCE(c.c_first_name, '') AS first_name,
       COALESCE(c.c_last_name, '') AS last_name,
       TRIM(COALESCE(c.c_first_name, '') || ' ' || COALESCE(c.c_last_name, ''))
         AS full_name,
       COALESCE(a.ca_city, 'Unknown City') AS city,
       COALESCE(a.ca_state, 'Unknown State') AS state,
       COALESCE(a.ca_country, 'Unknown Country') AS country,
       COALESCE(d.cd_gender, 'U') AS gender,
       COALESCE(d.cd_education_status, 'Unknown') AS education_status,
       COALESCE(d.cd_credit_rating, 'Unknown') AS credit_rating
FROM shopper c
LEFT JOIN customer_address a ON c.c_current_addr_sk = a.ca_address_sk
LEFT JOIN customer_demographics d ON c.c_current_cdemo_sk = d.cd_demo_sk
"""


def dim_customer_360(src: Sources) -> DataFrame:
    """The trimmed customer profile with contact, birth country, demographics."""
    demo = src.customer_demographics.select(
        F.col("cd_demo_sk").alias("_demo_sk"), F.col("cd_gender").alias("_gender"),
        F.col("cd_marital_status").alias("_marital"),
        F.col("cd_education_status").alias("_education"),
        F.col("cd_credit_rating").alias("_credit"))
    c = lookup(src.shopper, demo, "c_current_cdemo_sk", "_demo_sk", bounded=True)
    return c.select(
        F.col("c_customer_sk").alias("customer_id"),
        F.trim("c_customer_id").alias("customer_code"),
        F.concat(F.coalesce(F.trim("c_first_name"), F.lit("")), F.lit(" "),
                 F.coalesce(F.trim("c_last_name"), F.lit(""))).alias("full_name"),
        F.coalesce(F.trim("c_email_address"), F.lit(L.NO_EMAIL)).alias("email"),
        F.coalesce(F.trim("c_birth_country"), F.lit(L.UNKNOWN)).alias("country"),
        F.coalesce("_gender", F.lit(L.UNKNOWN_GENDER)).alias("gender"),
        F.coalesce(F.trim("_marital"), F.lit(L.UNKNOWN_GENDER)).alias("marital_status"),
        F.coalesce(F.trim("_education"), F.lit(L.UNKNOWN)).alias("education_status"),
        F.coalesce(F.trim("_credit"), F.lit(L.STANDARD_CREDIT)).alias("credit_rating"))


DIM_CUSTOMER_360_SQL = """
SELECT c.c_customer_sk AS customer_id, TRIM(c.c_customer_id) AS customer_code,
       COALESCE(TRIM(c.c_first_name), '') || ' ' || COALESCE(TRIM(c.c_last_name), '')
         AS full_name,
       COALESCE(TRIM(c.c_email_address), 'no-email@customer.org') AS email,
       COALESCE(TRIM(c.c_birth_country), 'Unknown') AS country,
       COALESCE(d.cd_gender, 'U') AS gender,
       COALESCE(TRIM(d.cd_marital_status), 'U') AS marital_status,
       COALESCE(TRIM(d.cd_education_status), 'Unknown') AS education_status,
       COALESCE(TRIM(d.cd_credit_rating), 'Standard') AS credit_rating
FROM shopper c
LEFT JOIN customer_demographics d ON c.c_current_cdemo_sk = d.cd_demo_sk
"""


# -------------------------------------------------------------------- facts
def fct_sales_clean(bronze_sales: DataFrame, src: Sources) -> DataFrame:
    """Clean, dated store lines from the bronze table, with store labels.

    The bronze ingest time is carried; the caller adds the transform time.
    The store lookup uses the raw key, before unknown keys become 0.
    """
    names = {**BRONZE_STORE_LINE, "_ingested_at": "_ingested_at"}
    lines = attach_store(clean_lines(bronze_sales, names, src), src)
    return lines.select(
        "order_id", "item_id",
        F.coalesce("customer_key", _zero()).alias("customer_id"),
        F.coalesce("store_key", _zero()).alias("store_id"),
        "store_name", "store_state", "order_date", "sales_year", "sales_month",
        "quantity", to_double("paid").alias("net_revenue"),
        to_double("profit").alias("net_profit"), "_ingested_at")


FCT_SALES_CLEAN_SQL = f"""
SELECT ss_ticket_number AS order_id, ss_item_sk AS item_id,
       COALESCE(ss_customer_sk, 0) AS customer_id,
       COALESCE(ss_store_sk, 0) AS store_id,
       COALESCE(s.s_store_name, 'Online / Non-Store') AS store_name,
       COALESCE(s.s_state, 'Unknown State') AS store_state,
       d_date AS order_date, d_year AS sales_year, d_moy AS sales_month,
       ss_quantity AS quantity, CAST(ss_net_paid AS DOUBLE) AS net_revenue,
       CAST(profit AS DOUBLE) AS net_profit
FROM ({duck.CLEAN_STORE_LINES}) l LEFT JOIN store s ON l.ss_store_sk = s.s_store_sk
"""


def fct_web_sales_clean(bronze_web: DataFrame, src: Sources) -> DataFrame:
    """Clean, dated web lines from the bronze table, with year and month."""
    names = {**BRONZE_STORE_LINE, "site_key": "web_site_id",
             "_ingested_at": "_ingested_at"}
    del names["store_key"]
    lines = clean_lines(bronze_web, names, src)
    return lines.select(
        "order_id", "item_id",
        F.coalesce("customer_key", _zero()).alias("customer_id"),
        F.coalesce("site_key", _zero()).alias("web_site_id"),
        "sales_year", "sales_month", "quantity",
        to_double("paid").alias("net_revenue"),
        to_double("profit").alias("net_profit"), "_ingested_at")


FCT_WEB_SALES_CLEAN_SQL = f"""
SELECT ws_order_number AS order_id, ws_item_sk AS item_id,
       COALESCE(ws_bill_customer_sk, 0) AS customer_id,
       COALESCE(ws_web_site_sk, 0) AS web_site_id,
       d_year AS sales_year, d_moy AS sales_month, ws_quantity AS quantity,
       CAST(ws_net_paid AS DOUBLE) AS net_revenue,
       CAST(profit AS DOUBLE) AS net_profit
FROM ({duck.CLEAN_WEB_LINES})
"""


def fct_catalog_sales_clean(bronze_catalog: DataFrame, src: Sources) -> DataFrame:
    """Clean, dated catalog lines from the bronze table, with year and month."""
    names = {**BRONZE_STORE_LINE, "center_key": "call_center_id", "_ingested_at": "_ingested_at"}
    del names["store_key"]
    return clean_lines(bronze_catalog, names, src).select(
        "order_id", "item_id",
        F.coalesce("customer_key", _zero()).alias("customer_id"),
        F.coalesce("center_key", _zero()).alias("call_center_id"),
        "sales_year", "sales_month", "quantity",
        to_double("paid").alias("net_revenue"),
        to_double("profit").alias("net_profit"), "_ingested_at")


FCT_CATALOG_SALES_CLEAN_SQL = """
SELECT cs_order_number AS order_id, cs_item_sk AS item_id,
       COALESCE(cs_bill_customer_sk, 0) AS customer_id,
       COALESCE(cs_call_center_sk, 0) AS call_center_id,
       d_year AS sales_year, d_moy AS sales_month, cs_quantity AS quantity,
       CAST(cs_net_paid AS DOUBLE) AS net_revenue,
       CAST(COALESCE(cs_net_profit, 0) AS DOUBLE) AS net_profit
FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk
WHERE cs_net_paid IS NOT NULL AND cs_quantity > 0
"""


# Silver facts are stored partitioned by calendar month, so time-bounded
# reads and incremental rebuilds touch only the months they need.
MONTH_PARTITIONS = ["sales_year", "sales_month"]


def _silver_from_bronze(spark: SparkSession, source_dir: str, table: str,
                        mapping: dict, name: str, build) -> DataFrame:
    """Land bronze, build silver from it, write both, return silver rows."""
    src = Sources(spark, source_dir)
    wh = run_warehouse(spark, name)
    wh.write(ingest(src.table(table), mapping), "bronze", table)
    silver = stamp(build(wh.read("bronze", table), src), "silver")
    wh.write(silver, "silver", name, partition_by=MONTH_PARTITIONS)
    columns = [c for c in silver.columns if c not in STAMPS.values()]
    return wh.read("silver", name).select(columns)


def fct_sales_clean_job(spark, source_dir):
    return _silver_from_bronze(spark, source_dir, "store_sales", STORE_SALES,
                               "fct_sales_clean", fct_sales_clean)


def fct_web_sales_clean_job(spark, source_dir):
    return _silver_from_bronze(spark, source_dir, "web_sales", WEB_SALES,
                               "fct_web_sales_clean", fct_web_sales_clean)


def fct_catalog_sales_clean_job(spark, source_dir):
    return _silver_from_bronze(spark, source_dir, "catalog_sales", CATALOG_SALES,
                               "fct_catalog_sales_clean", fct_catalog_sales_clean)


def sales_transactions(src: Sources) -> DataFrame:
    """The store sales job's silver lines: calendar, product, store labels."""
    lines = attach_store(store_lines(src), src)
    lines = attach_item(lines, src, L.UNCATEGORIZED, L.NO_BRAND)
    return lines.select(
        "order_id", "item_id", "product_name", "category", "brand",
        F.coalesce("customer_key", _zero()).alias("customer_id"),
        F.coalesce("store_key", _zero()).alias("store_id"),
        "store_name", "store_state", "sales_year", "sales_month",
        F.col("order_date").alias("sales_date"), "quantity",
        to_double("paid").alias("net_revenue"),
        to_double("profit").alias("net_profit"))


SALES_TRANSACTIONS_SQL = f"""
SELECT ss_ticket_number AS order_id, ss_item_sk AS item_id,
       COALESCE(i.i_item_desc, 'Unknown Product') AS product_name,
       COALESCE(i.i_category, 'Uncategorized') AS category,
       COALESCE(i.i_brand, 'No Brand') AS brand,
       COALESCE(ss_customer_sk, 0) AS customer_id,
       COALESCE(ss_store_sk, 0) AS store_id,
       COALESCE(s.s_store_name, 'Online / Non-Store') AS store_name,
       COALESCE(s.s_state, 'Unknown State') AS store_state,
       d_year AS sales_year, d_moy AS sales_month, d_date AS sales_date,
       ss_quantity AS quantity, CAST(ss_net_paid AS DOUBLE) AS net_revenue,
       CAST(profit AS DOUBLE) AS net_profit
FROM ({duck.CLEAN_STORE_LINES}) l
LEFT JOIN item i ON l.ss_item_sk = i.i_item_sk
LEFT JOIN store s ON l.ss_store_sk = s.s_store_sk
"""


def clean_transactions(src: Sources) -> DataFrame:
    """Clean store lines without a calendar check; unknown keys become 0."""
    lines = store_lines(src, dated=False)
    return lines.select(
        "order_id", "item_id",
        F.coalesce("customer_key", _zero()).alias("customer_id"),
        F.coalesce("store_key", _zero()).alias("store_id"), "quantity",
        to_double("paid").alias("net_revenue"),
        to_double("profit").alias("net_profit"))


CLEAN_TRANSACTIONS_SQL = """
SELECT ss_ticket_number AS order_id, ss_item_sk AS item_id,
       COALESCE(ss_customer_sk, 0) AS customer_id,
       COALESCE(ss_store_sk, 0) AS store_id, ss_quantity AS quantity,
       CAST(ss_net_paid AS DOUBLE) AS net_revenue,
       CAST(COALESCE(ss_net_profit, 0) AS DOUBLE) AS net_profit
FROM store_sales WHERE ss_net_paid IS NOT NULL AND ss_quantity > 0
"""


def omnichannel_sales_transactions(src: Sources) -> DataFrame:
    """Dated clean store and web lines stacked with a channel label."""
    cols = ["order_id", "item_id",
            F.coalesce("customer_key", _zero()).alias("customer_id"),
            "sales_year", "sales_month", "quantity",
            to_double("paid").alias("net_revenue"),
            to_double("profit").alias("net_profit")]
    store = store_lines(src).select(F.lit("STORE").alias("sales_channel"), *cols)
    web = web_lines(src).select(F.lit("WEB").alias("sales_channel"), *cols)
    return store.unionByName(web)


OMNICHANNEL_SALES_TRANSACTIONS_SQL = f"""
SELECT 'STORE' AS sales_channel, ss_ticket_number AS order_id,
       ss_item_sk AS item_id, COALESCE(ss_customer_sk, 0) AS customer_id,
       d_year AS sales_year, d_moy AS sales_month, ss_quantity AS quantity,
       CAST(ss_net_paid AS DOUBLE) AS net_revenue, CAST(profit AS DOUBLE) AS net_profit
FROM ({duck.CLEAN_STORE_LINES})
UNION ALL
SELECT 'WEB', ws_order_number, ws_item_sk, COALESCE(ws_bill_customer_sk, 0),
       d_year, d_moy, ws_quantity, CAST(ws_net_paid AS DOUBLE),
       CAST(profit AS DOUBLE)
FROM ({duck.CLEAN_WEB_LINES})
"""


def inventory_snapshot(src: Sources) -> DataFrame:
    """Valid dated stock counts with warehouse, product, price and value."""
    rows = stock_rows(src, non_negative=True)
    wh = src.warehouse.select(
        F.col("w_warehouse_sk").alias("_wh_sk"),
        F.coalesce(F.trim("w_warehouse_name"), F.lit(L.UNKNOWN_WAREHOUSE))
        .alias("warehouse_name"))
    rows = lookup(rows, wh, "warehouse_id", "_wh_sk", bounded=True)
    rows = attach_item(rows, src, L.UNCATEGORIZED, L.NO_BRAND)
    return rows.select(
        "date_id", F.col("inventory_date").alias("snapshot_date"),
        "inventory_year", "inventory_month", "warehouse_id", "warehouse_name",
        "item_id", "product_name", "category", "brand",
        to_double("price").alias("unit_price"),
        F.col("quantity_on_hand").alias("qty_on_hand"),
        to_double(F.round(F.col("quantity_on_hand").cast("decimal(10,0)")
                          * F.col("price"), 2)).alias("inventory_value"))


INVENTORY_SNAPSHOT_SQL = """
SELECT inv.inv_date_sk AS date_id, d.d_date AS snapshot_date,
       d.d_year AS inventory_year, d.d_moy AS inventory_month,
       inv.inv_warehouse_sk AS warehouse_id,
       CASE WHEN w.w_warehouse_sk IS NULL THEN NULL
            ELSE COALESCE(TRIM(w.w_warehouse_name), 'Unknown Warehouse') END
         AS warehouse_name,
       inv.inv_item_sk AS item_id,
       COALESCE(i.i_item_desc, 'Unknown Product') AS product_name,
       COALESCE(i.i_category, 'Uncategorized') AS category,
       COALESCE(i.i_brand, 'No Brand') AS brand,
       CAST(COALESCE(i.i_current_price, 0) AS DOUBLE) AS unit_price,
       inv.inv_quantity_on_hand AS qty_on_hand,
       CAST(ROUND(inv.inv_quantity_on_hand * COALESCE(i.i_current_price, 0), 2)
            AS DOUBLE) AS inventory_value
FROM inventory inv
JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
LEFT JOIN warehouse w ON inv.inv_warehouse_sk = w.w_warehouse_sk
LEFT JOIN item i ON inv.inv_item_sk = i.i_item_sk
WHERE inv.inv_quantity_on_hand >= 0
"""


def fct_inventory_balance(src: Sources) -> DataFrame:
    """Every dated snapshot with warehouse, product and value; no filtering.

    Labels default only when the lookup row exists; a missing warehouse or
    item leaves its labels NULL.
    """
    rows = stock_rows(src)
    wh = src.warehouse.select(
        F.col("w_warehouse_sk").alias("_wh_sk"),
        F.coalesce("w_warehouse_name", F.lit(L.UNKNOWN_WAREHOUSE))
        .alias("warehouse_name"),
        F.coalesce("w_city", F.lit(L.UNKNOWN_CITY)).alias("warehouse_city"),
        F.coalesce("w_state", F.lit(L.UNKNOWN_STATE)).alias("warehouse_state"))
    rows = lookup(rows, wh, "warehouse_id", "_wh_sk", bounded=True)
    rows = attach_item(rows, src, L.GENERAL_CATEGORY, L.UNKNOWN_BRAND,
                       fill_missing=False)
    return rows.select(
        "date_id", "inventory_date", "inventory_year", "inventory_month",
        "item_id", "warehouse_id", "warehouse_name", "warehouse_city",
        "warehouse_state", "product_name", "category", "brand",
        to_double("price").alias("unit_price"), "quantity_on_hand",
        to_double(F.round(F.col("quantity_on_hand").cast("decimal(10,0)")
                          * F.col("price"), 2)).alias("inventory_value"))


FCT_INVENTORY_BALANCE_SQL = """
SELECT inv.inv_date_sk AS date_id, d.d_date AS inventory_date,
       d.d_year AS inventory_year, d.d_moy AS inventory_month,
       inv.inv_item_sk AS item_id, inv.inv_warehouse_sk AS warehouse_id,
       CASE WHEN w.w_warehouse_sk IS NULL THEN NULL
            ELSE COALESCE(w.w_warehouse_name, 'Unknown Warehouse') END AS warehouse_name,
       CASE WHEN w.w_warehouse_sk IS NULL THEN NULL
            ELSE COALESCE(w.w_city, 'Unknown City') END AS warehouse_city,
       CASE WHEN w.w_warehouse_sk IS NULL THEN NULL
            ELSE COALESCE(w.w_state, 'Unknown State') END AS warehouse_state,
       CASE WHEN i.i_item_sk IS NULL THEN NULL
            ELSE COALESCE(i.i_item_desc, 'Unknown Product') END AS product_name,
       CASE WHEN i.i_item_sk IS NULL THEN NULL
            ELSE COALESCE(i.i_category, 'General') END AS category,
       CASE WHEN i.i_item_sk IS NULL THEN NULL
            ELSE COALESCE(i.i_brand, 'Unknown Brand') END AS brand,
       CASE WHEN i.i_item_sk IS NULL THEN NULL
            ELSE CAST(COALESCE(i.i_current_price, 0) AS DOUBLE) END AS unit_price,
       inv.inv_quantity_on_hand AS quantity_on_hand,
       CASE WHEN i.i_item_sk IS NULL THEN NULL
            ELSE CAST(ROUND(inv.inv_quantity_on_hand
                            * COALESCE(i.i_current_price, 0), 2) AS DOUBLE) END
         AS inventory_value
FROM inventory inv
JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
LEFT JOIN warehouse w ON inv.inv_warehouse_sk = w.w_warehouse_sk
LEFT JOIN item i ON inv.inv_item_sk = i.i_item_sk
"""


# Column names of a return line per channel: (order, customer, amount).
RETURN_CHANNELS = {
    "Store": ("store_returns", "sr_", "sr_ticket_number", "sr_customer_sk",
              "sr_return_amt"),
    "Web": ("web_returns", "wr_", "wr_order_number", "wr_refunded_customer_sk",
            "wr_return_amt"),
    "Catalog": ("catalog_returns", "cr_", "cr_order_number",
                "cr_refunded_customer_sk", "cr_return_amount"),
}


def reason_labels(src: Sources) -> DataFrame | None:
    """Reason key to description, when the reason extract is delivered."""
    reason = src.optional("reason")
    if reason is None:
        return None
    return reason.select(F.col("r_reason_sk").alias("_reason_sk"),
                         F.col("r_reason_desc").alias("_reason_desc"))


def return_lines(src: Sources) -> DataFrame:
    """Return lines of every delivered channel, stacked with a channel label."""
    parts = []
    for channel, (table, p, order, customer, amount) in RETURN_CHANNELS.items():
        df = src.store_returns if table == "store_returns" else src.optional(table)
        if df is None:
            continue
        parts.append(df.select(
            F.lit(channel).alias("return_channel"),
            F.col(order).alias("return_order_id"),
            F.col(f"{p}item_sk").alias("item_id"),
            F.col(customer).alias("customer_id"),
            F.col(f"{p}returned_date_sk").alias("return_date_id"),
            F.col(f"{p}reason_sk").alias("reason_id"),
            F.col(f"{p}return_quantity").alias("return_quantity"),
            F.col(amount).alias("amount")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fct_returns_unified(src: Sources) -> DataFrame:
    """Returns of every delivered channel under one schema with a channel label.

    Store returns are always delivered; web and catalog returns are stacked
    when their extracts exist.  The reason description comes from the
    reason extract; without one, or for an
    unknown key, it reads 'Not Specified'.  No row is filtered.
    """
    lines = return_lines(src)
    reasons = reason_labels(src)
    if reasons is not None:
        lines = lookup(lines, reasons, "reason_id", "_reason_sk")
        desc = F.coalesce("_reason_desc", F.lit(L.NOT_SPECIFIED))
    else:
        desc = F.lit(L.NOT_SPECIFIED)
    return lines.select(
        "return_channel", "return_order_id", "item_id", "customer_id",
        "return_date_id", desc.alias("reason_desc"), "return_quantity",
        to_double(F.coalesce("amount", F.lit(0))).alias("return_amount"))


def returns_transactions(src: Sources) -> DataFrame:
    """Store returns with non-negative refunds, unknown keys filled.

    The reason label is the trimmed reason description when the reason
    extract is delivered; otherwise it is the reason key ('Reason 7').
    Returns without a known reason read 'Not Specified'.
    """
    sr = src.store_returns.filter(F.col("sr_return_amt") >= 0)
    reasons = reason_labels(src)
    if reasons is not None:
        sr = lookup(sr, reasons, "sr_reason_sk", "_reason_sk")
        label = F.trim("_reason_desc")
    else:
        label = F.concat(F.lit("Reason "), F.col("sr_reason_sk").cast("string"))
    return sr.select(
        F.col("sr_ticket_number").alias("order_id"),
        F.col("sr_item_sk").alias("item_id"),
        F.coalesce("sr_customer_sk", _zero()).alias("customer_id"),
        F.coalesce(label, F.lit(L.NOT_SPECIFIED)).alias("return_reason"),
        F.coalesce("sr_return_quantity", F.lit(0)).alias("return_qty"),
        to_double("sr_return_amt").alias("refund_amt"))


def semantic_sales_mart(src: Sources) -> DataFrame:
    """Wide line-level sales view: calendar, product, customer, store, amounts."""
    ss = src.store_sales
    cal = src.date_dim.select(
        F.col("d_date_sk").alias("_date_sk"), F.col("d_year").alias("sales_year"),
        F.col("d_moy").alias("sales_month"), F.col("d_date").alias("sales_date"),
        F.col("d_day_name").alias("day_of_week"),
        F.col("d_holiday").alias("is_holiday"))
    rows = lookup(ss, cal, "ss_sold_date_sk", "_date_sk", "inner", bounded=True)
    rows = rows.withColumnRenamed("ss_store_sk", "store_key")
    rows = attach_item(rows, src, L.UNCATEGORIZED, L.NO_BRAND, how="inner",
                       key="ss_item_sk")
    rows = attach_store(rows, src, city_default=L.UNKNOWN_CITY)
    zero = F.lit(0).cast("decimal(7,2)")
    return rows.select(
        "sales_year", "sales_month", "sales_date", "day_of_week", "is_holiday",
        F.col("ss_item_sk").alias("product_id"), "product_name", "category",
        "brand", F.col("ss_customer_sk").alias("customer_id"), "store_name",
        "store_city", "store_state", F.col("ss_ticket_number").alias("order_id"),
        F.coalesce("ss_quantity", F.lit(0)).alias("quantity_sold"),
        to_double(F.round(F.coalesce(F.col("ss_list_price")
                                     * F.col("ss_quantity"), zero), 2))
        .alias("gross_revenue"),
        to_double(F.coalesce("ss_net_paid", zero)).alias("net_revenue"),
        to_double(F.coalesce(F.col("ss_net_paid") - F.col("ss_net_profit"), zero))
        .alias("total_cost"),
        to_double(F.coalesce("ss_net_profit", zero)).alias("net_profit"))


SEMANTIC_SALES_MART_SQL = """
SELECT d.d_year AS sales_year, d.d_moy AS sales_month, d.d_date AS sales_date,
       d.d_day_name AS day_of_week, d.d_holiday AS is_holiday,
       i.i_item_sk AS product_id,
       COALESCE(i.i_item_desc, 'Unknown Product') AS product_name,
       COALESCE(i.i_category, 'Uncategorized') AS category,
       COALESCE(i.i_brand, 'No Brand') AS brand,
       s.ss_customer_sk AS customer_id,
       COALESCE(st.s_store_name, 'Online / Non-Store') AS store_name,
       COALESCE(st.s_city, 'Unknown City') AS store_city,
       COALESCE(st.s_state, 'Unknown State') AS store_state,
       s.ss_ticket_number AS order_id,
       COALESCE(s.ss_quantity, 0) AS quantity_sold,
       CAST(ROUND(COALESCE(s.ss_list_price * s.ss_quantity, 0), 2) AS DOUBLE)
         AS gross_revenue,
       CAST(COALESCE(s.ss_net_paid, 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(s.ss_net_paid - s.ss_net_profit, 0) AS DOUBLE) AS total_cost,
       CAST(COALESCE(s.ss_net_profit, 0) AS DOUBLE) AS net_profit
FROM store_sales s
JOIN item i ON s.ss_item_sk = i.i_item_sk
JOIN date_dim d ON s.ss_sold_date_sk = d.d_date_sk
LEFT JOIN store st ON s.ss_store_sk = st.s_store_sk
"""


def semantic_sales_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the wide sales view; it stores no data."""
    df = semantic_sales_mart(Sources(spark, source_dir))
    df.createOrReplaceTempView("semantic_sales_mart")
    return spark.table("semantic_sales_mart")


dim_date_job = source_job(dim_date)
time_spine_job = source_job(time_spine)
dim_products_job = source_job(dim_products)
dim_stores_job = source_job(dim_stores)
dim_warehouses_job = source_job(dim_warehouses)
dim_warehouse_job = source_job(dim_warehouse)
dim_customers_job = source_job(dim_customers)
dim_customer_360_job = source_job(dim_customer_360)
sales_transactions_job = source_job(sales_transactions)
clean_transactions_job = source_job(clean_transactions)
omnichannel_sales_transactions_job = source_job(omnichannel_sales_transactions)
inventory_snapshot_job = source_job(inventory_snapshot)
fct_inventory_balance_job = source_job(fct_inventory_balance)
fct_returns_unified_job = source_job(fct_returns_unified)
returns_transactions_job = source_job(returns_transactions)
