"""Distinct counts that combine, over several deliveries of the same table."""

from __future__ import annotations

from conftest import compare_with_sql
from pyspark.sql import functions as F

from tillroll.functions.bitmaps import key_bitmaps, key_counts, united
from tillroll.plans import order_counts
from tillroll.session import run_dir
from tillroll.sources import Sources, Warehouse


def test_counts_of_any_keys(spark):
    keys = [-70000, -1, 0, 1, 32767, 32768, 32769, 2**40, 2**62, None]
    rows = [(g, k) for i, k in enumerate(keys * 2) for g in ("a", "b") if g == "a" or i % 2]
    maps = key_bitmaps(spark.createDataFrame(rows, "g string, k bigint"), ["g"], "k")
    got = {r["g"]: r["n"] for r in key_counts(maps, ["g"], "n").collect()}
    assert got == {g: len({k for h, k in rows if h == g and k is not None}) for g in ("a", "b")}
    assert key_counts(united(maps, []), [], "n").first()["n"] == len(keys) - 1


def test_deliveries_combine(spark, odd_dir, data_dir):
    for folder in (odd_dir, data_dir):
        src, wh = Sources(spark, folder), Warehouse(spark, run_dir(spark, "bitmap-test"))
        part = F.pmod(F.xxhash64("ss_ticket_number", "ss_item_sk"), F.lit(3))
        for held in ([0], [1, 0], [2]):  # the second delivery repeats the first
            order_counts.add_orders(wh, src, src.store_sales.where(part.isin(held)))
        got = order_counts.orders_by_period(wh.read(order_counts.LAYER, order_counts.TABLE))
        compare_with_sql(got, order_counts.ORDERS_BY_PERIOD_SQL, folder)
