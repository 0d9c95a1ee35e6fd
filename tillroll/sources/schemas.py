"""Declared schemas of the raw retail extracts.

Keys ending in ``_sk`` are BIGINT surrogate keys, money is DECIMAL(7,2),
date keys are Julian day numbers that join to ``date_dim.d_date_sk``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(7, 2)
_T = {"bigint": LongType(), "int": IntegerType(), "money": MONEY,
      "string": StringType(), "date": DateType(), "timestamp": TimestampType(),
      "boolean": BooleanType(), "decimal15": DecimalType(15, 2)}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _T[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "store_sales": _schema(
        "ss_ticket_number bigint, ss_item_sk bigint, ss_sold_date_sk bigint,"
        " ss_customer_sk bigint, ss_store_sk bigint, ss_promo_sk bigint,"
        " ss_quantity int, ss_list_price money, ss_sales_price money,"
        " ss_net_paid money, ss_net_profit money"),
    "web_sales": _schema(
        "ws_order_number bigint, ws_item_sk bigint, ws_sold_date_sk bigint,"
        " ws_bill_customer_sk bigint, ws_ship_customer_sk bigint,"
        " ws_web_site_sk bigint, ws_ship_mode_sk bigint, ws_promo_sk bigint,"
        " ws_quantity int, ws_list_price money, ws_net_paid money,"
        " ws_net_profit money"),
    "store_returns": _schema(
        "sr_ticket_number bigint, sr_item_sk bigint, sr_returned_date_sk bigint,"
        " sr_customer_sk bigint, sr_store_sk bigint, sr_reason_sk bigint,"
        " sr_return_quantity int, sr_return_amt money, sr_net_loss money"),
    "inventory": _schema(
        "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint,"
        " inv_quantity_on_hand int"),
    "customer_changes": _schema(
        "change_seq bigint, customer_sk bigint, customer_code string,"
        " customer_name string, city string, loyalty_tier string, email string,"
        " phone string, effective_date date, loaded_at timestamp"),
    "item": _schema(
        "i_item_sk bigint, i_item_id string, i_rec_start_date date,"
        " i_rec_end_date date, i_item_desc string, i_current_price money,"
        " i_wholesale_cost money, i_brand string, i_class string,"
        " i_category string, i_manufact_id int"),
    "shopper": _schema(
        "c_customer_sk bigint, c_customer_id string, c_current_cdemo_sk bigint,"
        " c_current_addr_sk bigint, c_first_name string, c_last_name string,"
        " c_preferred_cust_flag string, c_birth_country string,"
        " c_email_address string, c_last_review_date_sk bigint"),
    "customer_address": _schema(
        "ca_address_sk bigint, ca_address_id string, ca_street_number string,"
        " ca_street_name string, ca_city string, ca_state string, ca_zip string,"
        " ca_country string"),
    "date_dim": _schema(
        "d_date_sk bigint, d_date_id string, d_date date, d_month_seq int,"
        " d_week_seq int, d_year int, d_moy int, d_dom int, d_qoy int,"
        " d_day_name string, d_holiday string, d_weekend string"),
    "store": _schema(
        "s_store_sk bigint, s_store_id string, s_rec_start_date date,"
        " s_store_name string, s_number_employees int, s_floor_space int,"
        " s_city string, s_state string, s_country string"),
    "warehouse": _schema(
        "w_warehouse_sk bigint, w_warehouse_id string, w_warehouse_name string,"
        " w_warehouse_sq_ft int, w_city string, w_state string, w_country string"),
    "customer_demographics": _schema(
        "cd_demo_sk bigint, cd_gender string, cd_marital_status string,"
        " cd_education_status string, cd_purchase_estimate int,"
        " cd_credit_rating string, cd_dep_count int"),
}

# Extracts some deliveries include.  Only the listed columns are required:
# a file may carry more, and the listed ones must have these types.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "catalog_sales": _schema(
        "cs_order_number bigint, cs_item_sk bigint, cs_sold_date_sk bigint,"
        " cs_bill_customer_sk bigint, cs_call_center_sk bigint,"
        " cs_quantity int, cs_net_paid money, cs_net_profit money"),
    "web_returns": _schema(
        "wr_order_number bigint, wr_item_sk bigint, wr_returned_date_sk bigint,"
        " wr_refunded_customer_sk bigint, wr_reason_sk bigint,"
        " wr_return_quantity int, wr_return_amt money"),
    "catalog_returns": _schema(
        "cr_order_number bigint, cr_item_sk bigint, cr_returned_date_sk bigint,"
        " cr_refunded_customer_sk bigint, cr_reason_sk bigint,"
        " cr_return_quantity int, cr_return_amount money"),
    "reason": _schema("r_reason_sk bigint, r_reason_id string, r_reason_desc string"),
    "promotion": _schema(
        "p_promo_sk bigint, p_promo_id string, p_promo_name string,"
        " p_cost decimal15, p_channel_email string, p_channel_tv string,"
        " p_discount_active string"),
}

# The same extracts where a delivery must be complete: every column, in order.
COMPLETE_SCHEMAS: dict[str, StructType] = {
    **SCHEMAS,
    "catalog_sales": _schema(
        "cs_order_number bigint, cs_item_sk bigint, cs_sold_date_sk bigint,"
        " cs_bill_customer_sk bigint, cs_ship_customer_sk bigint,"
        " cs_call_center_sk bigint, cs_ship_mode_sk bigint, cs_promo_sk bigint,"
        " cs_quantity int, cs_list_price money, cs_net_paid money,"
        " cs_net_profit money"),
    "web_returns": _schema(
        "wr_order_number bigint, wr_item_sk bigint, wr_returned_date_sk bigint,"
        " wr_refunded_customer_sk bigint, wr_reason_sk bigint,"
        " wr_return_quantity int, wr_return_amt money, wr_net_loss money"),
    "promotion": _schema(
        "p_promo_sk bigint, p_promo_id string, p_promo_name string,"
        " p_cost decimal15, p_channel_dmail string, p_channel_email string,"
        " p_channel_tv string, p_discount_active string"),
    "reason": _schema("r_reason_sk bigint, r_reason_id string, r_reason_desc string"),
}

# Dimensions whose row count does not grow with the data (a calendar, a
# store list, warehouses, every demographic combination).  Only these are
# broadcast unconditionally; growing dimensions are left to the planner's
# size estimate and to adaptive execution.
BOUNDED_DIMENSIONS = frozenset(
    {"date_dim", "store", "warehouse", "customer_demographics"})
