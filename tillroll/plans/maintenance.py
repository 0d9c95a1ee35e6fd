"""Table maintenance and serving: incremental loads, mart upserts, source
copies, the full layered build, approximate dashboards and ad-hoc SQL."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import ParseException, PySparkException

from tillroll.functions.money import approx_distinct, money, to_double
from tillroll.operators import quality
from tillroll.operators.relational import rename, run_timestamp, stamp
from tillroll.plans import bronze, duck, etl, gold, kpis, metrics, silver
from tillroll.plans.gold import STORE_GRAIN, STORE_KPI_LINES_SQL, store_month_lines
from tillroll.plans.publish import run_warehouse, source_job
from tillroll.sources.readers import Sources
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.sinks import Warehouse

log = logging.getLogger(__name__)


# ------------------------------------------------------- approximate KPIs
def approx_store_sales_kpis(src: Sources, lg_k: int = 14) -> DataFrame:
    """Monthly store KPIs with an HLL sketch estimate of distinct orders.

    Units and revenue stay exact.  The estimate needs a fixed-size sketch
    per group instead of a shuffle of every (group, ticket) pair, so it
    stays fast on very large sales tables.
    """
    agg = store_month_lines(src).groupBy(*STORE_GRAIN).agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("paid").alias("rev"),
        approx_distinct("order_id", lg_k).alias("approx_orders"))
    return agg.select(*STORE_GRAIN, "total_units_sold",
                      money("rev").alias("total_revenue"), "approx_orders",
                      to_double(F.try_divide(F.col("rev"), F.col("approx_orders")))
                      .alias("approx_order_value"))


approx_store_sales_kpis_job = source_job(approx_store_sales_kpis)


# ------------------------------------------------------------ KPI upsert
KPI_KEYS = STORE_GRAIN


def store_kpi_rows(src: Sources, since: date | None = None,
                   before: date | None = None) -> DataFrame:
    """Monthly store KPI rows over lines dated in [since, before)."""
    lines = store_month_lines(src)
    if since is not None:
        lines = lines.filter(F.col("order_date") >= F.lit(since))
    if before is not None:
        lines = lines.filter(F.col("order_date") < F.lit(before))
    agg = lines.groupBy(*KPI_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("paid").alias("rev"), F.sum("profit").alias("prof"))
    return agg.select(*KPI_KEYS, "total_orders", "total_units_sold",
                      money("rev").alias("total_revenue"),
                      money("prof").alias("total_profit"))


def upsert_store_kpis_mart_job(spark: SparkSession, source_dir: str,
                               target_before: date = date(2023, 7, 1),
                               source_since: date = date(2023, 6, 1)) -> DataFrame:
    """Merge recomputed recent months into the mart, twice (idempotent)."""
    src = Sources(spark, source_dir)
    wh = run_warehouse(spark, "upsert_store_kpis_mart")
    wh.write(store_kpi_rows(src, before=target_before), "gold",
             "mart_store_sales_kpis", "overwrite")
    recent = store_kpi_rows(src, since=source_since)
    for _ in range(2):
        wh.upsert(recent, "gold", "mart_store_sales_kpis", KPI_KEYS)
    return wh.read("gold", "mart_store_sales_kpis")


UPSERT_STORE_KPIS_MART_SQL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, store_id, store_name, store_state,
       COUNT(DISTINCT ss_ticket_number) AS total_orders,
       CAST(SUM(ss_quantity) AS BIGINT) AS total_units_sold,
       {duck.r('SUM(ss_net_paid)')} AS total_revenue, {duck.r('SUM(profit)')} AS total_profit
FROM ({STORE_KPI_LINES_SQL}) GROUP BY 1, 2, 3, 4, 5
"""


# ------------------------------------------------------ incremental load
def incremental_append(wh: Warehouse, layer: str, name: str, source: DataFrame,
                       cursor: str, keys: list[str] | None = None) -> int:
    """Load the source rows whose ``cursor`` exceeds the loaded maximum.

    Without ``keys`` the new rows are appended; with ``keys`` they are
    merged (a changed row updates its key).  Only one value, the current
    maximum, comes back to the driver.  Rows with a NULL cursor never load,
    and a rerun finds nothing newer.  Returns the rows written: the new rows
    when appending, the whole merged table when merging.
    """
    latest = wh.read(layer, name).agg(F.max(cursor)).first()[0]
    new = source.filter(F.col(cursor).isNotNull())
    if latest is not None:
        new = new.filter(F.col(cursor) > F.lit(latest))
    if keys:
        return wh.upsert(new, layer, name, keys).rows or 0
    return wh.write(new, layer, name, "append").rows or 0


INCREMENTAL_SPLIT = 2460127  # 2023-07-01 as a Julian day key


def incremental_sales_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the bronze lines before a date, then load newer rows twice."""
    src = Sources(spark, source_dir)
    wh = run_warehouse(spark, "incremental_sales_load")
    lines = rename(src.store_sales, bronze.STORE_SALES)
    wh.write(lines.filter(F.col("date_id") < INCREMENTAL_SPLIT), "bronze",
             "stg_store_sales", "overwrite")
    for _ in range(2):
        incremental_append(wh, "bronze", "stg_store_sales", lines, "date_id")
    return wh.read("bronze", "stg_store_sales")


INCREMENTAL_SALES_LOAD_SQL = """
WITH t AS (SELECT * FROM store_sales WHERE ss_sold_date_sk < 2460127),
m AS (SELECT MAX(ss_sold_date_sk) AS hi FROM t)
SELECT ss_ticket_number AS order_id, ss_item_sk AS item_id,
       ss_customer_sk AS customer_id, ss_store_sk AS store_id,
       ss_sold_date_sk AS date_id, ss_quantity AS raw_quantity,
       ss_net_paid AS raw_net_paid, ss_net_profit AS raw_net_profit
FROM store_sales
WHERE ss_sold_date_sk < 2460127
   OR ss_sold_date_sk > (SELECT COALESCE(hi, -1) FROM m)
"""


# --------------------------------------------------------- source copies
COPIED = ("item", "date_dim", "store", "store_sales", "web_sales", "promotion")


def copy_source_tables(spark: SparkSession, source_dir: str, wh: Warehouse,
                       names: Sequence[str] = COPIED) -> DataFrame:
    """Drop and recopy source tables in full; log and skip those that fail.

    A table that this delivery doesn't include, or whose files can't be read,
    is reported as failed and the others are still copied.
    """
    rows = []
    src = Sources(spark, source_dir)
    for name in names:
        try:
            df = src.table(name) if name in SCHEMAS else src.optional(name)
            if df is None:
                raise ValueError("not delivered")
            rows.append((name, "copied", wh.write(df, "bronze", name, "overwrite").rows))
        except (PySparkException, Py4JJavaError, KeyError, ValueError) as exc:
            log.error("copy of %s failed: %s", name, exc)
            rows.append((name, "failed", None))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def copy_source_tables_job(spark, source_dir):
    return copy_source_tables(spark, source_dir, run_warehouse(spark, "copy"))


# ---------------------------------------------------------- layered build
def build_all(wh: Warehouse, src: Sources) -> DataFrame:
    """Build every bronze, silver and gold model in order, then test them.

    Returns the declared test report; ``gate`` on it fails the build.
    """
    ts = run_timestamp()
    wh.write_many({f"stg_{table}": bronze.ingest(src.table(table), mapping, run_ts=ts)
                   for table, mapping in bronze.STAGING.items()}, "bronze")
    silver_models = {
        "dim_date": silver.dim_date(src), "dim_products": silver.dim_products(src),
        "dim_stores": silver.dim_stores(src),
        "dim_warehouses": silver.dim_warehouses(src),
        "dim_customers": silver.dim_customers(src),
        "fct_web_sales_clean": silver.fct_web_sales_clean(
            wh.read("bronze", "stg_web_sales"), src),
        "fct_returns_unified": silver.fct_returns_unified(src),
        "fct_inventory_balance": silver.fct_inventory_balance(src),
        "time_spine": silver.time_spine(src),
    }
    wh.write_many({n: stamp(df, "silver", ts) for n, df in silver_models.items()},
                  "silver")
    gold_models = {
        "mart_customer_segmentation": gold.mart_customer_segmentation(src),
        "mart_inventory_sales_velocity": gold.mart_inventory_sales_velocity(src),
        "mart_product_return_rates": gold.mart_product_return_rates(src),
        "metrics_daily": metrics.metrics_daily(src),
    }
    wh.write_many({n: stamp(df, "gold", ts) for n, df in gold_models.items()}, "gold")
    return etl.declared_tests(wh, src, ts)


def layered_build_and_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer, test it, and fail the run if a declared test fails."""
    wh = run_warehouse(spark, "layered_build")
    return quality.gate(build_all(wh, Sources(spark, source_dir)), "test_name")


LAYERED_BUILD_AND_TEST_SQL = etl.DQ_DECLARED_TESTS_SQL


# ------------------------------------------------------------- ad-hoc SQL
class WriteRejected(ValueError):
    """An ad-hoc statement is not a read-only query."""


# Functions that run any Java method, and so may change anything.
_RUNS_JAVA = re.compile(r"\b(try_reflect|reflect|java_method)\b[`\s]*\(", re.IGNORECASE)


def register_views(spark: SparkSession, src: Sources) -> list[str]:
    """Publish the raw tables and the silver and gold models as views."""
    views = {name: src.table(name) for name in SCHEMAS}
    views.update({
        "sales_transactions": silver.sales_transactions(src),
        "fct_sales_clean": silver.fct_sales_clean(
            bronze.ingest(src.store_sales, bronze.STORE_SALES), src),
        "dim_date": silver.dim_date(src),
        "dim_products": silver.dim_products(src),
        "dim_stores": silver.dim_stores(src),
        "dim_warehouses": silver.dim_warehouses(src),
        "dim_customers": silver.dim_customers(src),
        "semantic_sales_mart": silver.semantic_sales_mart(src),
        "mart_store_sales_kpis": gold.mart_store_sales_kpis(src),
        "mart_omnichannel_performance": gold.mart_omnichannel_performance(src),
        "mart_inventory_turnover": kpis.mart_inventory_turnover(src),
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def run_readonly_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run a user's SELECT or WITH statement; reject anything that writes.

    The statement is wrapped as a subquery, which Spark's parser only accepts
    for a single query; comments and semicolons inside texts are its business.
    Functions that call Java methods are rejected too.
    """
    if _RUNS_JAVA.search(text):
        raise WriteRejected("functions that run Java methods are not allowed")
    try:
        return spark.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n) AS adhoc")
    except ParseException as exc:
        raise WriteRejected(f"not a read-only query: {exc}") from exc


ADHOC_EXAMPLE = """
SELECT category, COUNT(*) AS line_count, ROUND(SUM(net_revenue), 2) AS net_revenue
FROM semantic_sales_mart GROUP BY category
"""


def adhoc_sql_query_job(spark: SparkSession, source_dir: str,
                        text: str = ADHOC_EXAMPLE) -> DataFrame:
    """Publish the views and run one read-only statement over them."""
    register_views(spark, Sources(spark, source_dir))
    return run_readonly_sql(spark, text)


ADHOC_SQL_QUERY_SQL = f"""
SELECT category, COUNT(*) AS line_count, ROUND(SUM(net_revenue), 2) AS net_revenue
FROM ({silver.SEMANTIC_SALES_MART_SQL}) GROUP BY category
"""
