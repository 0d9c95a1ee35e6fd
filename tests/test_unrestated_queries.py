"""Jobs without a SQL restatement, checked by round trips and brute force.

Bronze landings must give back the source rows exactly; labelled returns,
derived promotions, copies and configured runs are recomputed here in
plain Python from the Parquet files.
"""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tillroll.plans import bronze, configured, etl, kpis, maintenance, silver
from tillroll.sources import Sources

DIRS = ["data_dir", "odd_dir"]


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,mapping", [
    ("store_sales", bronze.STORE_SALES), ("web_sales", bronze.WEB_SALES),
    ("store_returns", bronze.STORE_RETURNS), ("inventory", bronze.INVENTORY)])
def test_bronze_landing_round_trips(spark, folder, name, mapping):
    job = getattr(bronze, f"bronze_{name}_job")
    got = job(spark, folder)
    assert got.columns == [*mapping.values(), "_ingested_at"]
    assert got.select("_ingested_at").distinct().count() == 1
    back = Counter(tuple(r) for r in got.drop("_ingested_at").collect())
    want = Counter(tuple(row[c] for c in mapping) for row in table(folder, name))
    assert back == want


def test_returns_jobs_match_brute_force(spark, folder):
    returns = table(folder, "store_returns")
    kept = [r for r in returns
            if r["sr_return_amt"] is not None and r["sr_return_amt"] >= 0]
    got = silver.returns_transactions(Sources(spark, folder)).collect()
    assert len(got) == len(kept)
    per_reason = Counter()
    units = Counter()
    refund = Counter()
    described = {r["r_reason_sk"]: r["r_reason_desc"] for r in table(folder, "reason")}
    for r in kept:
        text = described.get(r["sr_reason_sk"])
        reason = "Not Specified" if text is None else text.strip(" ")
        per_reason[reason] += 1
        units[reason] += r["sr_return_quantity"] or 0
        refund[reason] += r["sr_return_amt"]
    mart = etl.returns_analysis_etl_job(spark, folder).collect()
    assert {m.return_reason: (m.return_instances, m.total_returned_units,
                              Decimal(str(m.total_refunded_amount))) for m in mart} == \
        {k: (per_reason[k], units[k], refund[k]) for k in per_reason}
    unified = silver.fct_returns_unified(Sources(spark, folder))
    counts = {r[0]: r[1] for r in unified.groupBy("return_channel").count().collect()}
    assert counts == {"Store": len(returns), "Web": len(table(folder, "web_returns"))}


def test_promotions_match_brute_force(spark, folder):
    promotions = {p["p_promo_sk"]: p for p in table(folder, "promotion")}
    revenue = Counter()
    for r in table(folder, "store_sales"):
        if (r["ss_promo_sk"] is not None and r["ss_net_paid"] is not None
                and (r["ss_quantity"] or 0) > 0):
            revenue[r["ss_promo_sk"]] += r["ss_net_paid"]
    perf = kpis.mart_promotion_sales_performance(Sources(spark, folder)).collect()
    assert Counter(p.promo_id for p in perf) == Counter(p["p_promo_sk"] for p in table(folder, "promotion"))
    for p in perf:
        given = promotions[p.promo_id]
        assert Decimal(str(p.promo_revenue)) == revenue.get(p.promo_id, 0)
        assert p.promo_name == (given["p_promo_name"] or "Standard Promotion").strip(" ")
        assert p.promo_cost == float(given["p_cost"] or 0)
        assert p.is_active == (given["p_discount_active"] == "Y")
    for p in kpis.kpi_promotion_roi(Sources(spark, folder)).collect():
        cost = float(promotions[p.promo_id]["p_cost"] or 0)
        want = (float(revenue.get(p.promo_id, 0)) - cost) / cost * 100 if cost else None
        assert p.promo_roi_pct == (want if want is None else pytest.approx(want, abs=0.006))


def test_copies_are_whole_and_skip_what_fails(spark, mid_dir, tmp_path):
    from tillroll.sources import Warehouse
    folder = tmp_path / "extracts"
    folder.mkdir()
    for name in ("store", "store_sales"):
        (folder / f"{name}.parquet").symlink_to(os.path.join(mid_dir, f"{name}.parquet"))
    # A deliberately corrupted extract, made up for this test.
    (folder / "item.parquet").write_bytes(b"PAR1 not a table PAR1")
    wh = Warehouse(spark, str(tmp_path / "copies"))
    report = {r.table_name: r for r in maintenance.copy_source_tables(
        spark, str(folder), wh, ["item", "store", "nothing", "promotion", "store_sales"]).collect()}
    assert [report[n].status for n in ("item", "nothing", "promotion")] == ["failed"] * 3
    assert report["store"].row_count == 12
    copied = wh.read("bronze", "store_sales")
    source = spark.read.parquet(os.path.join(mid_dir, "store_sales.parquet"))
    assert report["store_sales"].row_count == source.count() == copied.count()
    assert copied.exceptAll(source).isEmpty()


def test_configured_run_counts_match_brute_force(spark, data_dir):
    counts = {(r.pipeline, r.layer): r.row_count
              for r in configured.config_driven_etl_job(spark, data_dir).collect()}
    sales = table(data_dir, "store_sales")
    inv = table(data_dir, "inventory")
    assert counts[("store_sales_by_store", "bronze")] == len(sales)
    assert counts[("store_sales_by_store", "silver")] == sum(
        1 for r in sales if (r["ss_quantity"] or 0) > 0 and r["ss_net_paid"] is not None)
    assert counts[("inventory_by_warehouse", "silver")] == sum(
        1 for r in inv if r["inv_quantity_on_hand"] is not None
        and r["inv_quantity_on_hand"] >= 0)
    assert counts[("inventory_by_warehouse", "gold")] == len(
        {r["inv_warehouse_sk"] for r in inv if r["inv_quantity_on_hand"] is not None
         and r["inv_quantity_on_hand"] >= 0})


def test_store_sales_job_resumes_after_a_stop(spark, data_dir, tmp_path):
    from tillroll.plans.bronze import STORE_SALES_RAW, land
    from tillroll.sources import Warehouse
    wh = Warehouse(spark, str(tmp_path))
    src = Sources(spark, data_dir)
    land(wh, src, "store_sales", "store_sales_raw", STORE_SALES_RAW)
    landed_at = wh.read("bronze", "store_sales_raw").first()._ingested_at
    first = etl.run_store_sales_etl(wh, src)
    assert wh.read("bronze", "store_sales_raw").first()._ingested_at == landed_at
    gold_rows = sorted(tuple(r) for r in wh.read(
        "gold", "mart_monthly_store_performance").drop("_calculated_at").collect())
    again = etl.run_store_sales_etl(wh, src)
    assert first == again
    assert gold_rows == sorted(tuple(r) for r in wh.read(
        "gold", "mart_monthly_store_performance").drop("_calculated_at").collect())


def test_supply_chain_gold_from_silver_equals_direct_marts(spark, folder, tmp_path):
    from tillroll.plans import gold
    from tillroll.sources import Warehouse
    wh = Warehouse(spark, str(tmp_path))
    etl.supply_chain_inventory_etl_job(spark, folder, wh)
    src = Sources(spark, folder)
    for name, direct in [("mart_inventory_turnover", kpis.mart_inventory_turnover(src)),
                         ("mart_warehouse_utilization",
                          gold.mart_warehouse_utilization(src))]:
        stored = wh.read("gold", name).drop("_calculated_at")
        assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect()))


def test_optional_extracts_widen_returns_and_promotions(spark, data_dir, tmp_path):
    """Made-up web returns, reasons and promotions beside the real tables."""
    import shutil
    import pyarrow as pa
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name in ("store_returns", "store_sales", "web_sales"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), folder)
    money = pa.decimal128(7, 2)
    pq.write_table(pa.table({
        "wr_order_number": pa.array([1, 2], pa.int64()),
        "wr_item_sk": pa.array([5, 6], pa.int64()),
        "wr_returned_date_sk": pa.array([2459500, None], pa.int64()),
        "wr_refunded_customer_sk": pa.array([None, 3], pa.int64()),
        "wr_reason_sk": pa.array([1, 99], pa.int64()),
        "wr_return_quantity": pa.array([1, 2], pa.int32()),
        "wr_return_amt": pa.array([Decimal("1.50"), None], money),
        "wr_extra": ["x", "y"]}), folder / "web_returns.parquet")
    pq.write_table(pa.table({
        "r_reason_sk": pa.array([1], pa.int64()), "r_reason_id": ["R1"],
        "r_reason_desc": ["  Too big  "]}), folder / "reason.parquet")
    pq.write_table(pa.table({
        "p_promo_sk": pa.array([7], pa.int64()), "p_promo_id": [" P7 "],
        "p_promo_name": pa.array([None], pa.string()), "p_cost": pa.array([Decimal("100.00")],
                                                   pa.decimal128(15, 2)),
        "p_channel_email": ["Y"], "p_channel_tv": pa.array([None], pa.string()),
        "p_discount_active": ["N"]}), folder / "promotion.parquet")
    src = Sources(spark, str(folder))
    unified = silver.fct_returns_unified(src)
    web = sorted((r.return_order_id, r.reason_desc, r.return_amount)
                 for r in unified.filter("return_channel = 'Web'").collect())
    assert web == [(1, "  Too big  ", 1.5), (2, "Not Specified", 0.0)]
    assert unified.filter("return_channel = 'Store'").count() == \
        len(table(data_dir, "store_returns"))
    labels = {r.return_reason for r in silver.returns_transactions(src).collect()}
    assert labels <= {"Too big", "Not Specified"}
    promo = kpis.dim_promotion(src).collect()
    assert [(p.promo_id, p.promo_code, p.promo_name, p.promo_cost,
             p.has_email_campaign, p.has_tv_campaign, p.is_active) for p in promo] == \
        [(7, "P7", "Standard Promotion", 100.0, True, False, False)]
    roi = kpis.kpi_promotion_roi(src).collect()
    assert roi[0].promo_roi_pct == round((roi[0].promo_revenue - 100.0), 2)


def test_catalog_channel_joins_on_request(spark, data_dir, tmp_path):
    """A made-up catalog extract with one clean and one unpaid line."""
    import shutil
    import pyarrow as pa
    from tillroll.plans import gold
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name in ("store_sales", "web_sales", "date_dim"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), folder)
    money = pa.decimal128(7, 2)
    pq.write_table(pa.table({
        "cs_order_number": pa.array([1, 2], pa.int64()),
        "cs_item_sk": pa.array([5, 6], pa.int64()),
        "cs_sold_date_sk": pa.array([2459216, 2459216], pa.int64()),
        "cs_bill_customer_sk": pa.array([None, 3], pa.int64()),
        "cs_call_center_sk": pa.array([1, 1], pa.int64()),
        "cs_quantity": pa.array([2, 1], pa.int32()),
        "cs_net_paid": pa.array([Decimal("10.00"), None], money),
        "cs_net_profit": pa.array([None, Decimal("1.00")], money)}),
        folder / "catalog_sales.parquet")
    src = Sources(spark, str(folder))
    plain = gold.mart_omnichannel_performance(src)
    assert {r.channel for r in plain.collect()} == {"Store", "Web"}
    wide = gold.mart_omnichannel_performance(src, with_catalog=True)
    cat = [r for r in wide.collect() if r.channel == "Catalog"]
    assert [(r.total_orders, r.total_units_sold, r.total_revenue, r.total_profit)
            for r in cat] == [(1, 2, 10.0, 0.0)]


@pytest.mark.parametrize("job", [
    etl.omnichannel_sales_etl_job, etl.store_performance_etl_job,
    etl.returns_analysis_etl_job, etl.customer_360_etl_job])
def test_layered_jobs_keep_finished_tables(spark, data_dir, tmp_path, job):
    from tillroll.sources import Warehouse
    wh = Warehouse(spark, str(tmp_path))
    first = sorted(map(str, job(spark, data_dir, wh).collect()))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert first == sorted(map(str, job(spark, data_dir, wh).collect()))
    assert files == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}


def test_ratios_are_rounded_once(spark):
    from tillroll.functions.money import ratio
    rows = [("49999999.99", 10**10, 0.0), ("0.05", 10, 0.01), ("-0.05", 10, -0.01),
            ("-0.04", 10, 0.0), ("1.00", 3, 0.33), ("2.00", -3, -0.67), ("1.00", 0, None), (None, 1, None)]
    df = spark.createDataFrame([(n and Decimal(n), d) for n, d, _ in rows], "n decimal(38,2), d bigint")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [want for *_, want in rows]
