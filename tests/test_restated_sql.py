"""Every job with a SQL restatement returns exactly the rows DuckDB computes
from the same raw tables, on the smallest tables and on the odd ones."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql
from tillroll.plans import (
    baskets, configured, customers, etl, gold, identity, kpis, landing, maintenance, metrics,
    quarantine, returns, scorecard, shopping, silver, stockouts,
)

CASES = [
    (silver, "dim_date"), (silver, "dim_products"), (silver, "dim_stores"),
    (silver, "dim_warehouses"), (silver, "dim_customers"),
    (silver, "dim_customer_360"), (silver, "dim_warehouse"),
    (silver, "time_spine"), (silver, "fct_sales_clean"),
    (silver, "fct_web_sales_clean"), (silver, "fct_inventory_balance"),
    (silver, "sales_transactions"), (silver, "clean_transactions"),
    (silver, "omnichannel_sales_transactions"), (silver, "inventory_snapshot"),
    (silver, "semantic_sales_mart"),
    (gold, "mart_store_sales_kpis"), (gold, "mart_product_category_kpis"),
    (gold, "mart_omnichannel_performance"), (gold, "mart_customer_segmentation"),
    (gold, "mart_inventory_health"), (gold, "mart_inventory_sales_velocity"),
    (gold, "mart_product_return_rates"), (gold, "mart_warehouse_utilization"),
    (kpis, "mart_inventory_turnover"), (gold, "mart_inventory_month_end_velocity"), (kpis, "kpi_average_unit_price"),
    (kpis, "kpi_days_sales_of_inventory"), (kpis, "kpi_refund_impact"),
    (kpis, "kpi_channel_revenue_share"), (kpis, "kpi_promotion_aov"),
    (kpis, "sales_by_day_type"),
    (metrics, "metrics_daily"), (metrics, "metrics_by_store_month"),
    (metrics, "metrics_by_customer"), (metrics, "metrics_on_spine"),
    (scorecard, "scorecard_kpis"), (scorecard, "scorecard_monthly_trend"),
    (scorecard, "scorecard_channel_distribution"),
    (scorecard, "scorecard_top_stores"),
    (customers, "scd0_retain"), (customers, "scd1_overwrite"),
    (customers, "scd1_merge"), (customers, "scd2_history"),
    (customers, "scd2_closed_intervals"), (customers, "scd2_snapshot"),
    (customers, "scd3_previous"), (customers, "scd4_split"),
    (customers, "scd6_hybrid"), (customers, "scd_current"),
    (customers, "scd_point_in_time"), (customers, "scd_as_of_join"),
    (etl, "store_sales_etl"), (etl, "omnichannel_sales_etl"),
    (etl, "store_performance_etl"), (etl, "customer_360_etl"),
    (etl, "supply_chain_inventory_etl"), (etl, "audit_row_counts"),
    (etl, "dq_unique"), (etl, "dq_accepted_values"), (etl, "dq_relationships"),
    (etl, "dq_report"), (etl, "dq_declared_tests"), (etl, "dq_source_keys"),
    (configured, "config_store_sales_etl"), (configured, "config_inventory_etl"),
    (maintenance, "incremental_sales_load"), (maintenance, "upsert_store_kpis_mart"),
    (maintenance, "adhoc_sql_query"),
    (returns, "channel_net_sales_etl"), (returns, "returns_audit_etl"),
    (quarantine, "store_sales_quarantine_etl"), (shopping, "mart_customer_value"),
    (shopping, "customer_cohort_retention"), (shopping, "active_customers"),
    (baskets, "mart_product_affinity"), (stockouts, "inventory_stockouts"),
    (metrics, "metrics_by_dimension"), (landing, "bronze_layer_load"),
    (silver, "fct_catalog_sales_clean"), (identity, "customer_identity_resolution"),
]

ORDERED = {"scorecard_monthly_trend", "scorecard_channel_distribution",
           "scorecard_top_stores"}


def _ids(case):
    return case[1]


@pytest.mark.parametrize("case", CASES, ids=_ids)
def test_matches_sql_on_small_tables(spark, data_dir, case):
    module, name = case
    df = getattr(module, f"{name}_job")(spark, data_dir)
    compare_with_sql(df, getattr(module, f"{name.upper()}_SQL"), data_dir,
                     ordered=name in ORDERED)


@pytest.mark.parametrize("case", CASES, ids=_ids)
def test_matches_sql_on_odd_tables(spark, odd_dir, case):
    module, name = case
    df = getattr(module, f"{name}_job")(spark, odd_dir)
    compare_with_sql(df, getattr(module, f"{name.upper()}_SQL"), odd_dir,
                     ordered=name in ORDERED)
