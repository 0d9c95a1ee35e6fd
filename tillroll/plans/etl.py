"""End-to-end layered jobs: bronze, silver and gold written in order.

Every job writes its layers with ``ignore`` semantics: a table already
committed is kept, so a rerun after a stop, given the same warehouse, builds
only what is missing.  Without a warehouse a job starts in a new one.
Row counts are observed while each table is written.  Silver reads the
bronze copy, gold reads silver, so each layer's lineage is the stored
table below it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions.money import money, ratio
from tillroll.operators import quality
from tillroll.operators.relational import STAMPS, run_timestamp, stamp
from tillroll.plans import bronze, duck, gold, kpis, silver
from tillroll.plans.bronze import BronzeSources, land
from tillroll.plans.publish import run_warehouse, source_job
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse

ALL_STAMPS = list(STAMPS.values())


def counts_frame(spark: SparkSession, rows: list[tuple[str, str, int]]
                 ) -> DataFrame:
    """Row counts per layer and table as a DataFrame."""
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def _count(wh: Warehouse, result, layer: str, name: str) -> int:
    return result.rows if result.rows is not None else wh.read(layer, name).count()


# ------------------------------------------------------------ store sales
def monthly_store_performance(lines: DataFrame) -> DataFrame:
    """Orders, units, revenue, profit and margin per month, store, category."""
    keys = ["sales_year", "sales_month", "store_id", "store_name",
            "store_state", "category"]
    agg = lines.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum(F.col("net_revenue").cast("decimal(9,2)")).alias("rev"),
        F.sum(F.col("net_profit").cast("decimal(9,2)")).alias("prof"))
    return agg.select(*keys, "total_orders", "total_units_sold",
                      money("rev").alias("total_revenue"),
                      money("prof").alias("total_profit"),
                      ratio("prof", "rev", 100).alias("profit_margin_pct"))


def run_store_sales_etl(wh: Warehouse, src: Sources,
                        run_ts: datetime | None = None) -> list[tuple[str, str, int]]:
    """Land store lines, enrich them, publish monthly store performance."""
    ts = run_ts or run_timestamp()
    b = land(wh, src, "store_sales", "store_sales_raw", bronze.STORE_SALES_RAW,
             run_ts=ts)
    bsrc = BronzeSources(wh, src, {"store_sales": ("store_sales_raw",
                                                   bronze.STORE_SALES_RAW)})
    s = wh.write(stamp(silver.sales_transactions(bsrc), "silver", ts),
                 "silver", "sales_transactions",
                 partition_by=silver.MONTH_PARTITIONS)
    g = wh.write(stamp(monthly_store_performance(
        wh.read("silver", "sales_transactions")), "gold", ts),
        "gold", "mart_monthly_store_performance")
    return [("bronze", "store_sales_raw", _count(wh, b, "bronze", "store_sales_raw")),
            ("silver", "sales_transactions",
             _count(wh, s, "silver", "sales_transactions")),
            ("gold", "mart_monthly_store_performance",
             _count(wh, g, "gold", "mart_monthly_store_performance"))]


def store_sales_etl_job(spark: SparkSession, source_dir: str,
                        wh: Warehouse | None = None) -> DataFrame:
    wh = wh or run_warehouse(spark, "store_sales_etl")
    run_store_sales_etl(wh, Sources(spark, source_dir))
    return wh.read("gold", "mart_monthly_store_performance").drop(*ALL_STAMPS)


STORE_SALES_ETL_SQL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month,
       COALESCE(l.ss_store_sk, 0) AS store_id,
       COALESCE(s.s_store_name, 'Online / Non-Store') AS store_name,
       COALESCE(s.s_state, 'Unknown State') AS store_state,
       COALESCE(i.i_category, 'Uncategorized') AS category,
       COUNT(DISTINCT ss_ticket_number) AS total_orders,
       CAST(SUM(ss_quantity) AS BIGINT) AS total_units_sold,
       {duck.r('SUM(ss_net_paid)')} AS total_revenue,
       {duck.r('SUM(profit)')} AS total_profit,
       {duck.ratio('SUM(profit)', 'SUM(ss_net_paid)', den_dp=2, scale=100)}
         AS profit_margin_pct
FROM ({duck.CLEAN_STORE_LINES}) l
LEFT JOIN item i ON l.ss_item_sk = i.i_item_sk
LEFT JOIN store s ON l.ss_store_sk = s.s_store_sk
GROUP BY 1, 2, 3, 4, 5, 6
"""


def audit_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per layer of the store sales job, as reported by its run."""
    wh = run_warehouse(spark, "audit_row_counts")
    return counts_frame(spark, run_store_sales_etl(wh, Sources(spark, source_dir)))


AUDIT_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, 'store_sales_raw' AS table_name,
       CAST(COUNT(*) AS BIGINT) AS row_count FROM store_sales
UNION ALL
SELECT 'silver', 'sales_transactions', CAST(COUNT(*) AS BIGINT)
FROM ({duck.CLEAN_STORE_LINES})
UNION ALL
SELECT 'gold', 'mart_monthly_store_performance', CAST(COUNT(*) AS BIGINT)
FROM ({STORE_SALES_ETL_SQL})
"""


# ------------------------------------------------------------ omnichannel
def channel_mart(lines: DataFrame) -> DataFrame:
    """Monthly orders, units, revenue, profit and order value per channel."""
    keys = ["sales_year", "sales_month", "sales_channel"]
    agg = lines.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum(F.col("net_revenue").cast("decimal(9,2)")).alias("rev"),
        F.sum(F.col("net_profit").cast("decimal(9,2)")).alias("prof"))
    return agg.select(*keys, "total_orders", "total_units_sold",
                      money("rev").alias("total_revenue"),
                      money("prof").alias("total_profit"),
                      ratio("rev", "total_orders").alias("avg_order_value"))


def omnichannel_sales_etl_job(spark: SparkSession, source_dir: str,
                              wh: Warehouse | None = None) -> DataFrame:
    """Land store and web lines, unify them, publish the channel mart."""
    src = Sources(spark, source_dir)
    wh = wh or run_warehouse(spark, "omnichannel_sales_etl")
    ts = run_timestamp()
    wh.write_many({
        "store_sales_raw": bronze.ingest(src.store_sales, bronze.STORE_SALES_RAW,
                                         run_ts=ts),
        "web_sales_raw": bronze.ingest(src.web_sales, bronze.WEB_SALES_RAW, run_ts=ts),
    }, "bronze")
    bsrc = BronzeSources(wh, src, {
        "store_sales": ("store_sales_raw", bronze.STORE_SALES_RAW),
        "web_sales": ("web_sales_raw", bronze.WEB_SALES_RAW)})
    wh.write(stamp(silver.omnichannel_sales_transactions(bsrc), "silver", ts),
             "silver", "omnichannel_sales_transactions",
             partition_by=silver.MONTH_PARTITIONS)
    wh.write(stamp(channel_mart(wh.read("silver", "omnichannel_sales_transactions")),
                   "gold", ts), "gold", "mart_channel_monthly")
    return wh.read("gold", "mart_channel_monthly").drop(*ALL_STAMPS)


OMNICHANNEL_SALES_ETL_SQL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, ch AS sales_channel,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
       {duck.r('SUM(paid)')} AS total_revenue, {duck.r('SUM(profit)')} AS total_profit,
       {duck.ratio('SUM(paid)', 'COUNT(DISTINCT order_id)')} AS avg_order_value
FROM (SELECT CASE channel WHEN 'Store' THEN 'STORE' ELSE 'WEB' END AS ch, *
      FROM ({duck.CHANNEL_LINES}))
GROUP BY 1, 2, 3
"""


# ------------------------------------------------------- store performance
def store_summary(clean: DataFrame, src: Sources) -> DataFrame:
    """Orders, units, revenue and profit per store key, with store labels."""
    agg = clean.groupBy("store_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum(F.col("net_revenue").cast("decimal(9,2)")).alias("rev"),
        F.sum(F.col("net_profit").cast("decimal(9,2)")).alias("prof"))
    stores = src.store.select(F.col("s_store_sk").alias("_sk"),
                              F.col("s_store_name").alias("_name"),
                              F.col("s_state").alias("_state"))
    out = agg.join(F.broadcast(stores), agg.store_id == stores._sk, "left")
    return out.select(
        "store_id",
        F.coalesce("_name", F.lit(L.ONLINE_UNKNOWN_STORE)).alias("store_name"),
        F.coalesce("_state", F.lit(L.UNKNOWN)).alias("store_state"),
        "total_orders", "total_units_sold",
        money("rev").alias("total_net_revenue"),
        money("prof").alias("total_net_profit"))


def store_performance_etl_job(spark: SparkSession, source_dir: str,
                              wh: Warehouse | None = None) -> DataFrame:
    """Land raw transactions, clean them (no calendar), summarize per store."""
    src = Sources(spark, source_dir)
    wh = wh or run_warehouse(spark, "store_performance_etl")
    ts = run_timestamp()
    land(wh, src, "store_sales", "raw_transactions", bronze.STORE_SALES_RAW, run_ts=ts)
    bsrc = BronzeSources(wh, src, {"store_sales": ("raw_transactions",
                                                   bronze.STORE_SALES_RAW)})
    wh.write(stamp(silver.clean_transactions(bsrc), "silver", ts),
             "silver", "clean_transactions")
    summary = store_summary(wh.read("silver", "clean_transactions"), src)
    wh.write(stamp(summary, "gold", ts), "gold", "store_performance_daily")
    return wh.read("gold", "store_performance_daily").drop(*ALL_STAMPS)


STORE_PERFORMANCE_ETL_SQL = f"""
SELECT COALESCE(ss_store_sk, 0) AS store_id,
       COALESCE(MIN(s.s_store_name), 'Online / Unknown') AS store_name,
       COALESCE(MIN(s.s_state), 'Unknown') AS store_state,
       COUNT(DISTINCT ss_ticket_number) AS total_orders,
       CAST(SUM(ss_quantity) AS BIGINT) AS total_units_sold,
       {duck.r('SUM(ss_net_paid)')} AS total_net_revenue,
       {duck.r('SUM(COALESCE(ss_net_profit, 0))')} AS total_net_profit
FROM store_sales l LEFT JOIN store s ON COALESCE(l.ss_store_sk, 0) = s.s_store_sk
WHERE ss_net_paid IS NOT NULL AND ss_quantity > 0
GROUP BY 1
"""


# ---------------------------------------------------------- returns analysis
def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Return instances, units and refunds per return reason."""
    agg = returns.groupBy("return_reason").agg(
        F.count(F.lit(1)).alias("return_instances"),
        F.sum("return_qty").cast("bigint").alias("total_returned_units"),
        F.sum(F.col("refund_amt").cast("decimal(9,2)")).alias("refund"))
    return agg.select("return_reason", "return_instances", "total_returned_units",
                      money("refund").alias("total_refunded_amount"))


def returns_analysis_etl_job(spark: SparkSession, source_dir: str,
                             wh: Warehouse | None = None) -> DataFrame:
    """Land store returns, clean and label them, count them per reason."""
    src = Sources(spark, source_dir)
    wh = wh or run_warehouse(spark, "returns_analysis_etl")
    ts = run_timestamp()
    land(wh, src, "store_returns", "store_returns_raw", run_ts=ts)
    bsrc = BronzeSources(wh, src, {"store_returns": ("store_returns_raw",
                                                     bronze.STORE_RETURNS)})
    wh.write(stamp(silver.returns_transactions(bsrc), "silver", ts),
             "silver", "returns_transactions")
    wh.write(stamp(returns_by_reason(wh.read("silver", "returns_transactions")),
                   "gold", ts), "gold", "mart_returns_analysis")
    return wh.read("gold", "mart_returns_analysis").drop(*ALL_STAMPS)


# ---------------------------------------------------------- customer 360
def demographic_segments(profile: DataFrame) -> DataFrame:
    """Customers per birth country and demographic segment."""
    keys = ["country", "gender", "education_status", "credit_rating"]
    return profile.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("total_customers"))


def customer_360_etl_job(spark: SparkSession, source_dir: str,
                         wh: Warehouse | None = None) -> DataFrame:
    """Land customers and demographics, build the profile, count segments."""
    src = Sources(spark, source_dir)
    wh = wh or run_warehouse(spark, "customer_360_etl")
    ts = run_timestamp()
    wh.write_many({
        "customer_raw": bronze.ingest(src.shopper, bronze.SHOPPER_RAW, run_ts=ts),
        "customer_demographics_raw": bronze.ingest(
            src.customer_demographics, bronze.DEMOGRAPHICS, run_ts=ts),
    }, "bronze")
    bsrc = BronzeSources(wh, src, {
        "shopper": ("customer_raw", bronze.SHOPPER_RAW),
        "customer_demographics": ("customer_demographics_raw", bronze.DEMOGRAPHICS)})
    profile = silver.dim_customer_360(bsrc)
    wh.write(stamp(profile, "silver", ts), "silver", "dim_customer_360")
    seg = demographic_segments(wh.read("silver", "dim_customer_360"))
    wh.write(stamp(seg, "gold", ts), "gold", "mart_customer_demographics")
    return wh.read("gold", "mart_customer_demographics").drop(*ALL_STAMPS)


CUSTOMER_360_ETL_SQL = f"""
SELECT country, gender, education_status, credit_rating,
       COUNT(DISTINCT customer_id) AS total_customers
FROM ({silver.DIM_CUSTOMER_360_SQL}) GROUP BY 1, 2, 3, 4
"""


# ----------------------------------------------------------- supply chain
def supply_chain_inventory_etl_job(spark: SparkSession, source_dir: str,
                                   wh: Warehouse | None = None) -> DataFrame:
    """Land warehouses and stock, clean them, publish turnover and utilization."""
    src = Sources(spark, source_dir)
    wh = wh or run_warehouse(spark, "supply_chain_inventory_etl")
    ts = run_timestamp()
    wh.write_many({
        "warehouse_raw": bronze.ingest(src.warehouse, bronze.WAREHOUSE, run_ts=ts),
        "inventory_raw": bronze.ingest(src.inventory, bronze.INVENTORY, run_ts=ts),
    }, "bronze")
    bsrc = BronzeSources(wh, src, {
        "warehouse": ("warehouse_raw", bronze.WAREHOUSE),
        "inventory": ("inventory_raw", bronze.INVENTORY)})
    wh.write_many({
        "dim_warehouse": stamp(silver.dim_warehouse(bsrc), "silver", ts),
        "inventory_snapshot": stamp(silver.inventory_snapshot(bsrc), "silver", ts),
    }, "silver")
    # Gold reads the stored silver snapshot and warehouse dimension, so the
    # inventory rows are not cleaned and priced a second time.
    snapshot = wh.read("silver", "inventory_snapshot")
    warehouses = wh.read("silver", "dim_warehouse").select(
        "warehouse_id", "warehouse_name", "city", "state", "total_sq_ft")
    turnover = kpis.reconcile(kpis.category_month_stock_from_snapshot(snapshot),
                              kpis.category_month_sales(bsrc))
    wh.write_many({
        "mart_inventory_turnover": stamp(kpis.turnover_mart(turnover), "gold", ts),
        "mart_warehouse_utilization": stamp(gold.utilization(
            warehouses, gold.warehouse_stock_from_snapshot(snapshot)), "gold", ts),
    }, "gold")
    return wh.read("gold", "mart_inventory_turnover").drop(*ALL_STAMPS)


SUPPLY_CHAIN_INVENTORY_ETL_SQL = kpis.MART_INVENTORY_TURNOVER_SQL


# ------------------------------------------------------------ quality
def declared_tests(wh: Warehouse, src: Sources, ts: datetime | None = None
                   ) -> DataFrame:
    """Build the tested models, then count NULLs for the nine declared tests."""
    ts = ts or run_timestamp()
    land(wh, src, "store_sales", "stg_store_sales", run_ts=ts)
    b = wh.read("bronze", "stg_store_sales")
    models = {
        "fct_sales_clean": silver.fct_sales_clean(b, src),
        "dim_products": silver.dim_products(src),
        "dim_stores": silver.dim_stores(src),
        "mart_store_sales_kpis": gold.mart_store_sales_kpis(src),
        "mart_omnichannel_performance": gold.mart_omnichannel_performance(src),
        "mart_product_category_kpis": gold.mart_product_category_kpis(src),
        "mart_inventory_health": gold.mart_inventory_health(src),
    }
    layer = {"fct_sales_clean": "silver", "dim_products": "silver",
             "dim_stores": "silver"}
    for lay in ("silver", "gold"):
        wh.write_many({name: stamp(df, lay, ts) for name, df in models.items()
                       if layer.get(name, "gold") == lay}, lay)
    read = {name: wh.read(layer.get(name, "gold"), name) for name in models}
    read["stg_store_sales"] = b
    tests = [("stg_store_sales", "order_id"), ("fct_sales_clean", "order_id"),
             ("fct_sales_clean", "net_revenue"), ("dim_products", "item_id"),
             ("dim_stores", "store_id"), ("mart_store_sales_kpis", "total_orders"),
             ("mart_omnichannel_performance", "channel"),
             ("mart_product_category_kpis", "category"),
             ("mart_inventory_health", "warehouse_name")]
    checks = {f"not_null_{m}_{c}": quality.not_null(read[m], c) for m, c in tests}
    return quality.report(checks, "test_name")


def dq_declared_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the tested models, run the declared tests, fail on any failure."""
    wh = run_warehouse(spark, "dq_declared_tests")
    return quality.gate(declared_tests(wh, Sources(spark, source_dir)), "test_name")


DQ_DECLARED_TESTS_SQL = """
SELECT * FROM (VALUES
  ('not_null_stg_store_sales_order_id', 0::BIGINT, TRUE),
  ('not_null_fct_sales_clean_order_id', 0::BIGINT, TRUE),
  ('not_null_fct_sales_clean_net_revenue', 0::BIGINT, TRUE),
  ('not_null_dim_products_item_id', 0::BIGINT, TRUE),
  ('not_null_dim_stores_store_id', 0::BIGINT, TRUE),
  ('not_null_mart_store_sales_kpis_total_orders', 0::BIGINT, TRUE),
  ('not_null_mart_omnichannel_performance_channel', 0::BIGINT, TRUE),
  ('not_null_mart_product_category_kpis_category', 0::BIGINT, TRUE),
  ('not_null_mart_inventory_health_warehouse_name', 0::BIGINT, TRUE))
  AS t(test_name, failures, passed)
"""


def dq_unique(src: Sources) -> DataFrame:
    """Store lines whose ticket and item occur more than once."""
    return quality.unique(src.store_sales, ["ss_ticket_number", "ss_item_sk"])


DQ_UNIQUE_SQL = """
SELECT ss_ticket_number, ss_item_sk, COUNT(*) AS row_count
FROM store_sales GROUP BY 1, 2 HAVING COUNT(*) > 1
"""


def dq_accepted_values(src: Sources) -> DataFrame:
    """Preferred-customer flags other than exactly 'Y' or 'N', with counts."""
    bad = quality.accepted_values(src.shopper, "c_preferred_cust_flag", ["Y", "N"])
    return bad.groupBy(F.col("c_preferred_cust_flag").alias("flag_value")).agg(
        F.count(F.lit(1)).alias("row_count"))


DQ_ACCEPTED_VALUES_SQL = """
SELECT c_preferred_cust_flag AS flag_value, COUNT(*) AS row_count
FROM shopper
WHERE c_preferred_cust_flag IS NOT NULL AND c_preferred_cust_flag NOT IN ('Y', 'N')
GROUP BY 1
"""


def dq_relationships(src: Sources) -> DataFrame:
    """Store line item keys without an item row, with their line counts.

    Lines are counted per key first (map-side), so the anti join sees one
    row per key instead of every line of the hot item.
    """
    orphans = quality.relationships_counted(src.store_sales, src.item,
                                            "ss_item_sk", "i_item_sk")
    return orphans.select(F.col("ss_item_sk").alias("item_key"),
                          F.col(quality.WEIGHT).alias("row_count"))


DQ_RELATIONSHIPS_SQL = """
SELECT ss_item_sk AS item_key, COUNT(*) AS row_count
FROM store_sales WHERE ss_item_sk NOT IN (SELECT i_item_sk FROM item)
GROUP BY 1
"""


def raw_checks(src: Sources) -> dict[str, DataFrame]:
    """The source quality suite, one violating-row frame per check."""
    ss = src.store_sales
    return {
        "not_null_store_sales_customer": quality.not_null(ss, "ss_customer_sk"),
        "unique_store_sales_ticket_item": quality.unique(
            ss, ["ss_ticket_number", "ss_item_sk"]),
        "accepted_shopper_flag": quality.accepted_values(
            src.shopper, "c_preferred_cust_flag", ["Y", "N"]),
        "rel_store_sales_item": quality.relationships_counted(
            ss, src.item, "ss_item_sk", "i_item_sk"),
        "rel_inventory_warehouse": quality.relationships_counted(
            src.inventory, src.warehouse, "inv_warehouse_sk", "w_warehouse_sk",
            bounded_parent=True),
        "rel_store_sales_store": quality.relationships_counted(
            ss, src.store, "ss_store_sk", "s_store_sk", bounded_parent=True),
    }


def dq_report_job(spark: SparkSession, source_dir: str, strict: bool = False
                  ) -> DataFrame:
    """Run the source checks, write the report; ``strict`` fails on any failure."""
    wh = run_warehouse(spark, "dq_report")
    rep = quality.report(raw_checks(Sources(spark, source_dir)))
    wh.write(rep, "gold", "dq_report", "overwrite")
    stored = wh.read("gold", "dq_report")
    return quality.gate(stored) if strict else stored


DQ_REPORT_SQL = """
WITH c AS (
  SELECT 'not_null_store_sales_customer' AS check_name,
         (SELECT COUNT(*) FROM store_sales WHERE ss_customer_sk IS NULL) AS failures
  UNION ALL SELECT 'unique_store_sales_ticket_item',
         (SELECT COUNT(*) FROM (SELECT 1 FROM store_sales GROUP BY ss_ticket_number,
                                ss_item_sk HAVING COUNT(*) > 1))
  UNION ALL SELECT 'accepted_shopper_flag',
         (SELECT COUNT(*) FROM shopper WHERE c_preferred_cust_flag IS NOT NULL
            AND c_preferred_cust_flag NOT IN ('Y', 'N'))
  UNION ALL SELECT 'rel_store_sales_item',
         (SELECT COUNT(*) FROM store_sales WHERE ss_item_sk IS NOT NULL
            AND ss_item_sk NOT IN (SELECT i_item_sk FROM item))
  UNION ALL SELECT 'rel_inventory_warehouse',
         (SELECT COUNT(*) FROM inventory WHERE inv_warehouse_sk IS NOT NULL
            AND inv_warehouse_sk NOT IN (SELECT w_warehouse_sk FROM warehouse))
  UNION ALL SELECT 'rel_store_sales_store',
         (SELECT COUNT(*) FROM store_sales WHERE ss_store_sk IS NOT NULL
            AND ss_store_sk NOT IN (SELECT s_store_sk FROM store)))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
"""


# Keys every delivery must fill, and dimension keys that must be unique.
FILLED_KEYS = {
    "store_sales": ["ss_ticket_number", "ss_item_sk"],
    "web_sales": ["ws_order_number", "ws_item_sk"],
    "store_returns": ["sr_ticket_number", "sr_item_sk"],
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"],
    "customer_changes": ["change_seq", "customer_sk", "effective_date"],
}
UNIQUE_KEYS = {
    "item": "i_item_sk", "shopper": "c_customer_sk",
    "customer_address": "ca_address_sk", "date_dim": "d_date_sk",
    "store": "s_store_sk", "warehouse": "w_warehouse_sk",
    "customer_demographics": "cd_demo_sk",
}
# Rows sharing these keys must be exact copies of each other.
COPY_KEYS = {
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"],
    "customer_changes": ["change_seq"],
}


def filled_key_counts(src: Sources) -> DataFrame:
    """NULL counts of the filled keys, one scan and one row per table column.

    All key columns of a table are counted in a single aggregation, so each
    fact is read once however many of its keys are checked.
    """
    frames = []
    for table, cols in FILLED_KEYS.items():
        counts = src.table(table).agg(*[
            F.count_if(F.col(c).isNull()).alias(f"not_null_{table}_{c}")
            for c in cols])
        frames.append(counts.unpivot([], counts.columns, "check_name", "failures"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_key_checks(src: Sources) -> dict[str, DataFrame]:
    """Violating rows of the unique-key and copy promises of the raw tables.

    Dimension keys occur once; rows sharing a snapshot or change key are
    copies (one distinct row per key).
    """
    checks: dict[str, DataFrame] = {}
    for table, key in UNIQUE_KEYS.items():
        checks[f"unique_{table}_{key}"] = quality.unique(src.table(table), [key])
    for table, keys in COPY_KEYS.items():
        distinct_rows = src.table(table).distinct()
        checks[f"copies_{table}"] = quality.unique(distinct_rows, keys)
    return checks


def dq_source_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the key promises of the raw tables, one row per check.

    Run before a build, it catches a broken extract before it reaches a
    mart: filled keys have no NULL, dimension keys are unique, and rows
    sharing a snapshot or change key are copies.
    """
    src = Sources(spark, source_dir)
    filled = filled_key_counts(src).select(
        "check_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"))
    return filled.unionByName(quality.report(source_key_checks(src)))


def _key_checks_sql() -> str:
    parts = []
    for table, cols in FILLED_KEYS.items():
        for c in cols:
            parts.append(f"SELECT 'not_null_{table}_{c}' AS check_name, "
                         f"COUNT(*) AS failures FROM {table} WHERE {c} IS NULL")
    for table, key in UNIQUE_KEYS.items():
        parts.append(f"SELECT 'unique_{table}_{key}', COUNT(*) FROM (SELECT {key} "
                     f"FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)")
    for table, keys in COPY_KEYS.items():
        k = ", ".join(keys)
        parts.append(f"SELECT 'copies_{table}', COUNT(*) FROM (SELECT {k} FROM "
                     f"(SELECT DISTINCT * FROM {table}) GROUP BY {k} "
                     f"HAVING COUNT(*) > 1)")
    return ("SELECT check_name, CAST(failures AS BIGINT) AS failures, "
            "failures = 0 AS passed FROM (" + "\nUNION ALL\n".join(parts) + ")")


DQ_SOURCE_KEYS_SQL = _key_checks_sql()


dq_unique_job = source_job(dq_unique)


dq_accepted_values_job = source_job(dq_accepted_values)


dq_relationships_job = source_job(dq_relationships)
