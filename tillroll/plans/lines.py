"""Clean sales, returns and stock lines shared by the silver and gold jobs.

A *clean store line* is a store_sales row with a net paid amount, a
positive quantity and (when ``dated``) a calendar row for its sold date.
Repeated rows are kept: a resent line counts again, as in the source.
Money stays DECIMAL here so that every later sum and ratio is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.operators.relational import lookup, union_channels
from tillroll.sources.readers import Sources


def calendar(src: Sources) -> DataFrame:
    """The calendar columns the jobs attach to a date key."""
    return src.date_dim.select(
        F.col("d_date_sk").alias("_date_sk"),
        F.col("d_date").alias("order_date"),
        F.col("d_year").alias("sales_year"),
        F.col("d_moy").alias("sales_month"),
        F.col("d_day_name").alias("day_name"),
        F.col("d_holiday").alias("d_holiday"),
    )


def attach_calendar(df: DataFrame, src: Sources, date_key: str) -> DataFrame:
    """Inner join to the calendar; undated and unknown dates drop.

    The calendar is a fixed-size dimension, so it is broadcast and the
    fact keeps its own partitioning.
    """
    return lookup(df, calendar(src), date_key, "_date_sk", "inner",
                  bounded=True)


def valid_sale(paid: str, quantity: str):
    """Paid amount present and quantity positive (a NULL quantity drops)."""
    return F.col(paid).isNotNull() & (F.col(quantity) > 0)


# Column names of a store line in the raw extract and in the bronze layer.
RAW_STORE_LINE = dict(
    order_id="ss_ticket_number", item_id="ss_item_sk",
    customer_key="ss_customer_sk", store_key="ss_store_sk",
    promo_key="ss_promo_sk", date_key="ss_sold_date_sk",
    quantity="ss_quantity", paid="ss_net_paid", profit="ss_net_profit")
BRONZE_STORE_LINE = dict(
    order_id="order_id", item_id="item_id", customer_key="customer_id",
    store_key="store_id", date_key="date_id", quantity="raw_quantity",
    paid="raw_net_paid", profit="raw_net_profit")


def clean_lines(df: DataFrame, names: dict[str, str], src: Sources,
                dated: bool = True) -> DataFrame:
    """Clean sales lines from any frame whose columns ``names`` maps."""
    kept = df.filter(valid_sale(names["paid"], names["quantity"]))
    cols = [F.col(src_col).alias(dst) for dst, src_col in names.items()
            if dst != "profit"]
    cols.append(F.coalesce(F.col(names["profit"]),
                           F.lit(0).cast("decimal(7,2)")).alias("profit"))
    lines = kept.select(cols)
    return attach_calendar(lines, src, "date_key") if dated else lines


def store_lines(src: Sources, dated: bool = True) -> DataFrame:
    """Clean store lines with raw keys and exact money."""
    return clean_lines(src.store_sales, RAW_STORE_LINE, src, dated)


RAW_WEB_LINE = dict(
    order_id="ws_order_number", item_id="ws_item_sk",
    customer_key="ws_bill_customer_sk", site_key="ws_web_site_sk",
    promo_key="ws_promo_sk", date_key="ws_sold_date_sk",
    quantity="ws_quantity", paid="ws_net_paid", profit="ws_net_profit")


def web_lines(src: Sources, dated: bool = True) -> DataFrame:
    """Clean web lines (billed customer) with raw keys and exact money."""
    return clean_lines(src.web_sales, RAW_WEB_LINE, src, dated)


RAW_CATALOG_LINE = dict(
    order_id="cs_order_number", item_id="cs_item_sk",
    customer_key="cs_bill_customer_sk", site_key="cs_call_center_sk",
    date_key="cs_sold_date_sk", quantity="cs_quantity", paid="cs_net_paid",
    profit="cs_net_profit")


def catalog_lines(src: Sources, dated: bool = True) -> DataFrame | None:
    """Clean catalog lines when the catalog extract is delivered, else None."""
    cs = src.optional("catalog_sales")
    return None if cs is None else clean_lines(cs, RAW_CATALOG_LINE, src, dated)


def channel_lines(src: Sources, store_label: str = "Store",
                  web_label: str = "Web", label: str = "channel",
                  catalog_label: str | None = None) -> DataFrame:
    """Dated clean store and web lines stacked under one channel label.

    With ``catalog_label`` the catalog lines join the stack when their
    extract is delivered.
    """
    cols = ["order_id", "item_id", "customer_key", "sales_year",
            "sales_month", "quantity", "paid", "profit"]
    parts = {store_label: store_lines(src).select(cols),
             web_label: web_lines(src).select(cols)}
    catalog = catalog_lines(src) if catalog_label else None
    if catalog is not None:
        parts[catalog_label] = catalog.select(cols)
    return union_channels(parts, label)


def store_labels(src: Sources, name_default: str = L.ONLINE_STORE,
                 state_default: str = L.UNKNOWN_STATE,
                 city_default: str | None = None) -> DataFrame:
    """Store name and state (and city) with defaults for NULL values."""
    cols = [F.col("s_store_sk").alias("_store_sk"),
            F.coalesce("s_store_name", F.lit(name_default)).alias("store_name"),
            F.coalesce("s_state", F.lit(state_default)).alias("store_state")]
    if city_default is not None:
        cols.append(F.coalesce("s_city", F.lit(city_default)).alias("store_city"))
    return src.store.select(cols)


def attach_store(lines: DataFrame, src: Sources,
                 name_default: str = L.ONLINE_STORE,
                 state_default: str = L.UNKNOWN_STATE,
                 city_default: str | None = None) -> DataFrame:
    """Left join to the store list; a missing row gives the defaults too."""
    joined = lookup(lines, store_labels(src, name_default, state_default,
                                        city_default),
                    "store_key", "_store_sk", "left", bounded=True)
    fill = {"store_name": name_default, "store_state": state_default}
    if city_default is not None:
        fill["store_city"] = city_default
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v))
                               for c, v in fill.items()})


def item_labels(src: Sources, category_default: str, brand_default: str,
                product_default: str = L.UNKNOWN_PRODUCT) -> DataFrame:
    """Item category, brand, description and price with NULL defaults.

    ``_known`` is true on every item row, so a left join can tell a
    missing item row from a NULL value.
    """
    return src.item.select(
        F.col("i_item_sk").alias("_item_sk"),
        F.lit(True).alias("_known"),
        F.coalesce("i_item_desc", F.lit(product_default)).alias("product_name"),
        F.coalesce("i_category", F.lit(category_default)).alias("category"),
        F.coalesce("i_brand", F.lit(brand_default)).alias("brand"),
        F.coalesce("i_current_price", F.lit(0).cast("decimal(7,2)"))
        .alias("price"),
    )


def attach_item(lines: DataFrame, src: Sources, category_default: str,
                brand_default: str, how: str = "left",
                product_default: str = L.UNKNOWN_PRODUCT,
                fill_missing: bool = True, key: str = "item_id") -> DataFrame:
    """Join lines to items (a growing dimension; the planner picks the join).

    With ``fill_missing`` a line whose item row is missing takes the same
    defaults as a NULL value; otherwise its labels stay NULL.
    """
    joined = lookup(lines, item_labels(src, category_default, brand_default,
                                       product_default),
                    key, "_item_sk", how)
    if fill_missing and how == "left":
        joined = joined.withColumns({
            "product_name": F.coalesce("product_name", F.lit(product_default)),
            "category": F.coalesce("category", F.lit(category_default)),
            "brand": F.coalesce("brand", F.lit(brand_default)),
            "price": F.coalesce("price", F.lit(0).cast("decimal(7,2)")),
        })
    return joined


def stock_rows(src: Sources, non_negative: bool = False) -> DataFrame:
    """Dated inventory snapshots; optionally only counts of zero or more."""
    inv = src.inventory
    if non_negative:
        inv = inv.filter(F.col("inv_quantity_on_hand") >= 0)
    rows = inv.select(
        F.col("inv_date_sk").alias("date_id"),
        F.col("inv_item_sk").alias("item_id"),
        F.col("inv_warehouse_sk").alias("warehouse_id"),
        F.col("inv_quantity_on_hand").alias("quantity_on_hand"),
    )
    cal = src.date_dim.select(
        F.col("d_date_sk").alias("_date_sk"),
        F.col("d_date").alias("inventory_date"),
        F.col("d_year").alias("inventory_year"),
        F.col("d_moy").alias("inventory_month"))
    return lookup(rows, cal, "date_id", "_date_sk", "inner", bounded=True)


def stock_value(quantity: str = "quantity_on_hand", price: str = "price"):
    """Per-row stock value, rounded half away from zero to cents (exact)."""
    return F.round(F.col(quantity).cast("decimal(10,0)") * F.col(price), 2)
