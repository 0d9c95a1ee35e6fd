"""Cross-mart invariants: the same money agrees wherever it is reported."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillroll.plans import gold, kpis, metrics, silver
from tillroll.sources import Sources


@pytest.fixture(params=["data_dir", "odd_dir"])
def src(spark, request):
    return Sources(spark, request.getfixturevalue(request.param))


def cents(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_store_revenue_agrees_across_fact_marts_and_metrics(spark, src):
    lines = silver.fct_sales_clean(
        spark.read.parquet(os.path.join(src.source_dir, "store_sales.parquet"))
        .selectExpr("ss_ticket_number AS order_id", "ss_item_sk AS item_id",
                    "ss_customer_sk AS customer_id", "ss_store_sk AS store_id",
                    "ss_sold_date_sk AS date_id", "ss_quantity AS raw_quantity",
                    "ss_net_paid AS raw_net_paid", "ss_net_profit AS raw_net_profit",
                    "current_timestamp() AS _ingested_at"), src)
    by_month = defaultdict(Decimal)
    for r in lines.collect():
        by_month[(r.sales_year, r.sales_month)] += cents(r.net_revenue)
    store_kpis = defaultdict(Decimal)
    for r in gold.mart_store_sales_kpis(src).collect():
        store_kpis[(r.sales_year, r.sales_month)] += cents(r.total_revenue)
    channel = {(r.sales_year, r.sales_month): cents(r.total_revenue)
               for r in gold.mart_omnichannel_performance(src).collect()
               if r.channel == "Store"}
    daily = defaultdict(Decimal)
    for r in metrics.metrics_daily(src).collect():
        daily[(r.order_date.year, r.order_date.month)] += cents(r.revenue)
    assert dict(by_month) == dict(store_kpis) == channel == dict(daily)


def test_channel_shares_add_to_one_hundred(src):
    per_month = defaultdict(float)
    for r in kpis.kpi_channel_revenue_share(src).collect():
        if r.revenue_share_pct is not None:
            per_month[(r.sales_year, r.sales_month)] += r.revenue_share_pct
    assert per_month
    for total in per_month.values():
        assert abs(total - 100.0) <= 0.01 * 2


def test_missing_stock_counts_as_healthy(spark, data_dir, tmp_path):
    """A made-up delivery: one item-month whose only stock count is NULL."""
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name in ("date_dim", "item"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), folder)
    item = pq.read_table(os.path.join(data_dir, "item.parquet")).column(
        "i_item_sk")[0].as_py()
    money = pa.decimal128(7, 2)
    pq.write_table(pa.table({
        "ss_ticket_number": pa.array([1], pa.int64()),
        "ss_item_sk": pa.array([item], pa.int64()),
        "ss_sold_date_sk": pa.array([2459216], pa.int64()),
        "ss_customer_sk": pa.array([None], pa.int64()),
        "ss_store_sk": pa.array([None], pa.int64()),
        "ss_promo_sk": pa.array([None], pa.int64()),
        "ss_quantity": pa.array([3], pa.int32()),
        "ss_list_price": pa.array([None], money),
        "ss_sales_price": pa.array([None], money),
        "ss_net_paid": pa.array([Decimal("9.00")], money),
        "ss_net_profit": pa.array([None], money)}), folder / "store_sales.parquet")
    pq.write_table(pa.table({
        "inv_date_sk": pa.array([2459217], pa.int64()),
        "inv_item_sk": pa.array([item], pa.int64()),
        "inv_warehouse_sk": pa.array([1], pa.int64()),
        "inv_quantity_on_hand": pa.array([None], pa.int32())}),
        folder / "inventory.parquet")
    rows = gold.mart_inventory_sales_velocity(Sources(spark, str(folder))).collect()
    assert [(r.total_sold_qty, r.total_stock_on_hand, r.days_of_supply,
             r.inventory_health_status) for r in rows] == [(3, None, None, "HEALTHY")]


def test_scorecard_channel_filter_keeps_only_chosen_channels(src):
    from tillroll.plans import scorecard
    web = scorecard.scorecard_kpis(src, channels=["Web"]).first()
    months = [r for r in gold.channel_months(src).collect() if r.channel == "Web"]
    assert web.total_orders == sum(r.total_orders for r in months)
    assert cents(web.total_revenue) == sum(r.revenue for r in months)
    trend = scorecard.scorecard_monthly_trend(src, channels=["Web"]).collect()
    assert {r.channel for r in trend} == {"Web"}
