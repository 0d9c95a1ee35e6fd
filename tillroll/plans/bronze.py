"""Bronze ingestion: raw extracts renamed to business columns, stamped.

Nothing is filtered, cast, trimmed or filled, so NULLs and repeated rows
land as they arrive.  Each mapping is ``source column -> bronze column``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.relational import rename, stamp
from tillroll.plans.publish import run_warehouse
from tillroll.sources.readers import Sources
from tillroll.sources.schemas import COMPLETE_SCHEMAS
from tillroll.sources.sinks import Warehouse

STORE_SALES = {
    "ss_ticket_number": "order_id", "ss_item_sk": "item_id",
    "ss_customer_sk": "customer_id", "ss_store_sk": "store_id",
    "ss_sold_date_sk": "date_id", "ss_quantity": "raw_quantity",
    "ss_net_paid": "raw_net_paid", "ss_net_profit": "raw_net_profit"}

# The store sales job's bronze copy keeps every line column.
STORE_SALES_RAW = {**STORE_SALES, "ss_promo_sk": "promo_id",
                   "ss_list_price": "raw_unit_price",
                   "ss_sales_price": "raw_sales_price"}

WEB_SALES = {
    "ws_order_number": "order_id", "ws_item_sk": "item_id",
    "ws_bill_customer_sk": "customer_id", "ws_web_site_sk": "web_site_id",
    "ws_sold_date_sk": "date_id", "ws_quantity": "raw_quantity",
    "ws_net_paid": "raw_net_paid", "ws_net_profit": "raw_net_profit"}

STORE_RETURNS = {
    "sr_ticket_number": "return_order_id", "sr_item_sk": "item_id",
    "sr_customer_sk": "customer_id", "sr_store_sk": "store_id",
    "sr_reason_sk": "reason_id", "sr_returned_date_sk": "return_date_id",
    "sr_return_quantity": "return_quantity", "sr_return_amt": "return_amount"}

INVENTORY = {
    "inv_date_sk": "date_id", "inv_item_sk": "item_id",
    "inv_warehouse_sk": "warehouse_id",
    "inv_quantity_on_hand": "quantity_on_hand"}

WAREHOUSE = {
    "w_warehouse_sk": "warehouse_id", "w_warehouse_id": "warehouse_code",
    "w_warehouse_name": "warehouse_name", "w_warehouse_sq_ft": "sq_ft",
    "w_city": "city", "w_state": "state", "w_country": "country"}

SHOPPER = {
    "c_customer_sk": "customer_sk", "c_customer_id": "customer_code",
    "c_current_cdemo_sk": "cdemo_sk", "c_current_addr_sk": "addr_sk",
    "c_first_name": "first_name", "c_last_name": "last_name",
    "c_email_address": "email", "c_birth_country": "birth_country"}

# The customer job's bronze copy also keeps the flag and review date.
SHOPPER_RAW = {**SHOPPER, "c_preferred_cust_flag": "preferred_flag",
               "c_last_review_date_sk": "last_review_date_id"}

DEMOGRAPHICS = {
    "cd_demo_sk": "demo_sk", "cd_gender": "gender",
    "cd_marital_status": "marital_status",
    "cd_education_status": "education_status",
    "cd_credit_rating": "credit_rating",
    "cd_purchase_estimate": "purchase_estimate", "cd_dep_count": "dep_count"}

WEB_SALES_RAW = {**WEB_SALES, "ws_ship_customer_sk": "ship_customer_id",
                 "ws_ship_mode_sk": "ship_mode_id", "ws_promo_sk": "promo_id",
                 "ws_list_price": "raw_unit_price"}

ITEM = {
    "i_item_sk": "item_id", "i_item_id": "item_code", "i_item_desc": "item_desc",
    "i_current_price": "current_price", "i_wholesale_cost": "wholesale_cost",
    "i_brand": "brand", "i_class": "class", "i_category": "category"}

STORE = {
    "s_store_sk": "store_id", "s_store_id": "store_code",
    "s_store_name": "store_name", "s_number_employees": "number_employees",
    "s_floor_space": "floor_space", "s_city": "city", "s_state": "state",
    "s_country": "country"}

DATE_DIM = {
    "d_date_sk": "date_id", "d_date_id": "date_code", "d_date": "calendar_date",
    "d_month_seq": "month_seq", "d_year": "calendar_year",
    "d_moy": "month_of_year", "d_qoy": "quarter_of_year", "d_day_name": "day_name"}

CUSTOMER = {
    "c_customer_sk": "customer_id", "c_customer_id": "customer_code",
    "c_first_name": "first_name", "c_last_name": "last_name",
    "c_current_addr_sk": "address_id", "c_current_cdemo_sk": "cdemo_id",
    "c_email_address": "email"}

CUSTOMER_ADDRESS = {
    "ca_address_sk": "address_id", "ca_street_name": "street_name",
    "ca_city": "city", "ca_state": "state", "ca_zip": "zip_code",
    "ca_country": "country"}

STG_DEMOGRAPHICS = {
    "cd_demo_sk": "cdemo_id", "cd_gender": "gender",
    "cd_marital_status": "marital_status",
    "cd_education_status": "education_status",
    "cd_credit_rating": "credit_rating"}

STG_WAREHOUSE = {**{k: v for k, v in WAREHOUSE.items() if k != "w_warehouse_sq_ft"},
                 "w_warehouse_sq_ft": "warehouse_sq_ft"}

CATALOG_SALES = {
    "cs_order_number": "order_id", "cs_item_sk": "item_id",
    "cs_bill_customer_sk": "customer_id", "cs_call_center_sk": "call_center_id",
    "cs_sold_date_sk": "date_id", "cs_quantity": "raw_quantity",
    "cs_net_paid": "raw_net_paid", "cs_net_profit": "raw_net_profit"}

WEB_RETURNS = {
    "wr_order_number": "return_order_id", "wr_item_sk": "item_id",
    "wr_refunded_customer_sk": "customer_id", "wr_reason_sk": "reason_id",
    "wr_returned_date_sk": "return_date_id",
    "wr_return_quantity": "return_quantity", "wr_return_amt": "return_amount"}

PROMOTION = {
    "p_promo_sk": "promo_id", "p_promo_id": "promo_code",
    "p_promo_name": "promo_name", "p_cost": "promo_cost"}

REASON = {"r_reason_sk": "reason_id", "r_reason_id": "reason_code",
          "r_reason_desc": "reason_desc"}

# The staging model of every delivered extract: source table -> mapping.
STAGING = {"store_sales": STORE_SALES, "web_sales": WEB_SALES,
           "store_returns": STORE_RETURNS, "inventory": INVENTORY,
           "item": ITEM, "store": STORE, "warehouse": STG_WAREHOUSE,
           "date_dim": DATE_DIM, "shopper": CUSTOMER,
           "customer_address": CUSTOMER_ADDRESS,
           "customer_demographics": STG_DEMOGRAPHICS}

def all_columns(table: str, mapping: dict[str, str]) -> dict[str, str]:
    """``mapping`` with every other column of the extract, named after the source column.

    The table's prefix goes; a key ends in ``_id``, and a business code in ``_code``.
    """
    ends = {"_sk": "_id", "_id": "_code"}
    rest = {c: c.split("_", 1)[1] for c in COMPLETE_SCHEMAS[table].names if c not in mapping}
    return {**mapping, **{c: n[:-3] + ends.get(n[-3:], n[-3:]) for c, n in rest.items()}}


# Every extract of a complete delivery, whole: source table -> mapping.
LANDING = {table: all_columns(table, mapping) for table, mapping in {
    **STAGING, "catalog_sales": CATALOG_SALES, "web_returns": WEB_RETURNS,
    "promotion": PROMOTION, "reason": REASON}.items()}

MAPPINGS = {"store_sales": STORE_SALES, "web_sales": WEB_SALES,
            "store_returns": STORE_RETURNS, "inventory": INVENTORY,
            "warehouse": WAREHOUSE, "shopper": SHOPPER,
            "customer_demographics": DEMOGRAPHICS}


def ingest(raw: DataFrame, mapping: dict[str, str],
           run_ts: datetime | None = None) -> DataFrame:
    """Rename every row's columns and add ``_ingested_at``."""
    return stamp(rename(raw, mapping), "bronze", run_ts)


class BronzeSources(Sources):
    """Raw tables as landed in a bronze layer, under their source names.

    Jobs that build silver from bronze read through this view, so their
    silver logic is the same whether it starts from an extract or from the
    bronze copy; tables not landed are read from the extract folder.
    """

    def __init__(self, wh: Warehouse, src: Sources,
                 landed: dict[str, tuple[str, dict[str, str]]]):
        super().__init__(src.spark, src.source_dir, src.fmt, src.options)
        self.wh = wh
        self.landed = landed

    def table(self, name: str) -> DataFrame:
        if name not in self.landed:
            return super().table(name)
        bronze_name, mapping = self.landed[name]
        back = {dst: src_col for src_col, dst in mapping.items()}
        return rename(self.wh.read("bronze", bronze_name), back)


def land(wh: Warehouse, src: Sources, table: str, name: str | None = None,
         mapping: dict[str, str] | None = None,
         run_ts: datetime | None = None, mode: str = "ignore"):
    """Ingest one raw table into the bronze layer and report its row count."""
    df = ingest(src.table(table), mapping or MAPPINGS[table], run_ts=run_ts)
    return wh.write(df, "bronze", name or table, mode)


def _bronze_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = run_warehouse(spark, f"bronze_{table}")
    land(wh, Sources(spark, source_dir), table)
    return wh.read("bronze", table)


def bronze_store_sales_job(spark, source_dir):
    return _bronze_job(spark, source_dir, "store_sales")


def bronze_web_sales_job(spark, source_dir):
    return _bronze_job(spark, source_dir, "web_sales")


def bronze_store_returns_job(spark, source_dir):
    return _bronze_job(spark, source_dir, "store_returns")


def bronze_inventory_job(spark, source_dir):
    return _bronze_job(spark, source_dir, "inventory")
