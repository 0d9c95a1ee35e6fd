"""Updates of stored tables: right rows, and only touched files rewritten."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest

from tillroll.plans import erasure
from tillroll.plans.erasure import erase
from tillroll.plans.sync import sync
from tillroll.session import run_dir, shared_dir
from tillroll.sources import Sources, Warehouse
from tillroll.sources.keyed import KeyedTable, RepeatedKeys

SCHEMA = "k bigint, a int, b string"


def rows_in(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def table(spark):
    held = KeyedTable(Warehouse(spark, run_dir(spark, "keyed-test")), "bronze", "held", ["k"], buckets=8)
    held.create(spark.createDataFrame([(i % 40, i, None if i % 3 else "x") for i in range(100)] + [(None, 1, "n")], SCHEMA))
    return held


def files(table):
    path = table.wh.path(table.layer, table.name).removeprefix("file://")
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/_bucket=*/*.parquet")}


def test_only_touched_buckets_are_written(spark, table):
    before = files(table)
    table.update_where("k = 7", {"a": "-a"})
    after = files(table)
    assert len({os.path.dirname(f) for f, _ in before.items() ^ after.items()}) == 1
    assert {r["a"] for r in table.read().where("k = 7").collect()} == {-7, -47, -87}
    table.update_where("k = 999", {"a": "0"})
    assert files(table) == after


def test_merge_updates_inserts_and_rejects_repeated_keys(spark, table):
    want = {r["k"]: r["a"] for r in table.read().where("k >= 20").collect()}
    table.replace(spark.createDataFrame([(i,) for i in range(20)], "k bigint"), spark.createDataFrame([], SCHEMA))
    table.merge(spark.createDataFrame([(25, -1, "new"), (None, -2, "new"), (500, -3, "new")], SCHEMA))
    got = rows_in(table.read().select("k", "a"))
    assert got[(25, -1)] == 2 and got[(None, -2)] == 1 and got[(500, -3)] == 1
    assert {k for k, _ in got} == {*want, None, 500}
    held = rows_in(table.read())
    with pytest.raises(RepeatedKeys):
        table.merge(spark.createDataFrame([(25, 1, "x"), (25, 2, "y")], SCHEMA))
    assert rows_in(table.read()) == held


def test_sync_reaches_the_source_whatever_differs(spark):
    rng = random.Random(1)
    held = [(rng.randrange(60), rng.choice([None, 1, 2]), rng.choice([None, "x", "1"])) for _ in range(400)]
    source = [r for r in held if r[0] % 5] + [(r[0], r[1], "changed") for r in held if r[0] % 9 == 4] + [(99, None, None)] * 3
    table = KeyedTable(Warehouse(spark, run_dir(spark, "sync-test")), "bronze", "held", ["k"], buckets=4)
    table.create(spark.createDataFrame(held, SCHEMA))
    found = {r["k"]: tuple(r)[1:] for r in sync(table, spark.createDataFrame(source, SCHEMA)).collect()}
    for k in {r[0] for r in held + source}:
        a, b = Counter(r for r in held if r[0] == k), Counter(r for r in source if r[0] == k)
        kind = "NEW" if not a else "WITHDRAWN" if not b else "CHANGED"
        assert found.get(k) == (None if a == b else (kind, a.total(), b.total()))
    assert rows_in(table.read()) == Counter(source)
    assert sync(table, spark.createDataFrame(source, SCHEMA)).count() == 0


def test_nulls_that_change_columns_are_a_change(spark):
    table = KeyedTable(Warehouse(spark, run_dir(spark, "sync-test")), "bronze", "held", ["k"], buckets=2)
    schema = "k bigint, a int, b int"
    table.create(spark.createDataFrame([(1, None, 5)], schema))
    assert sync(table, spark.createDataFrame([(1, 5, None)], schema)).first()["change_type"] == "CHANGED"


def test_emptied_buckets_go_and_erasure_ends(spark, table):
    requests = spark.createDataFrame([(i,) for i in range(0, 40, 2)] * 2, "customer bigint")
    assert erase(table, requests, ["k"], True) == (101, 50, 51)
    assert all(r["k"] is None or r["k"] % 2 for r in table.read().collect())
    assert erase(table, requests, ["k"], True) == (51, 0, 51)
    odd = spark.createDataFrame([(i,) for i in range(40)], "customer bigint")
    erase(table, odd, ["k"], True)
    assert rows_in(table.read()) == {(None, 1, "n"): 1}


@pytest.mark.parametrize("sent_whole", [0, 100])
def test_erasure_writes_rows_once(spark, table, monkeypatch, sent_whole):
    monkeypatch.setattr(erasure, "SENT_WHOLE", sent_whole)
    work = f"{shared_dir(spark)}/tillroll".removeprefix("file://")
    folders, want = set(os.listdir(work)), rows_in(table.read().where("k IS NULL OR k % 4 > 0"))
    requests = spark.createDataFrame([(i,) for i in range(0, 40, 4)] + [(None,)], "customer bigint")
    assert erase(table, requests, ["k"], True) == (101, 101 - want.total(), want.total())
    assert rows_in(table.read()) == want
    assert set(os.listdir(work)) == folders  # no other copy of the rows


def test_unlinking_keeps_all_else(spark, data_dir):
    sales = Sources(spark, data_dir).web_sales
    table = KeyedTable(Warehouse(spark, run_dir(spark, "erase-test")), "bronze", "web", ["ws_order_number"], buckets=4)
    table.create(sales)
    requests = sales.where("ws_bill_customer_sk % 3 = 0").selectExpr("ws_bill_customer_sk AS customer").distinct()
    gone = {r[0] for r in requests.collect()}
    columns = ["ws_bill_customer_sk", "ws_ship_customer_sk"]
    before, hits, after = erase(table, requests, columns, False)
    want = Counter(tuple(None if c in columns and v in gone else v for c, v in zip(sales.columns, r)) for r in sales.collect())
    assert rows_in(table.read().select(sales.columns)) == want and before == after == want.total()
    assert hits == sum(r[0] in gone or r[1] in gone for r in sales.select(columns).collect()) > 0
