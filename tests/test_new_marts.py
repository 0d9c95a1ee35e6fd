"""Parts of the newer jobs on rows made for the case: skew, odd text, interrupted loads."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_rank
from tillroll.plans import baskets, extracts, landing, quarantine
from tillroll.session import run_dir
from tillroll.sources import Sources, Warehouse


def test_ranks_are_exact_over_ranges(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    ranked, n = global_rank(df, [F.desc("v"), F.asc("id")])
    want = {i: place for place, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
    assert n == 3000 and {r["id"]: r["rank"] for r in ranked.collect()} == want
    assert global_rank(df.where("id < 0"), [F.asc("id")])[1] == 0


def test_large_baskets_are_paired_whole(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRED_AT_ONCE", 5)
    rng = random.Random(3)
    held = {t: rng.sample(range(60), 45 if t < 4 else rng.randint(1, 6)) for t in range(80)}
    df = spark.createDataFrame([(t, i) for t, items in held.items() for i in items], "basket int, item int")
    want = Counter(p for items in held.values() for p in combinations(sorted(items), 2))
    got = {(r["item_a"], r["item_b"]): r["orders_together"] for r in baskets.frequent_pairs(df, 4).collect()}
    assert got == {p: n for p, n in want.items() if n >= 4} and got


def test_many_pairs_are_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "COUNTED_AT_ONCE", 300)
    rng = random.Random(5)
    held = [(t, sorted(rng.sample(range(300), 20))) for t in range(150)]
    want = Counter(p for _, items in held for p in combinations(items, 2))
    counted = baskets.count_pairs(spark.createDataFrame(held, "basket int, items array<int>"))
    rows = counted.withColumn("task", F.spark_partition_id()).collect()
    assert {(r["item_a"], r["item_b"]): r["orders_together"] for r in rows} == want
    assert max(Counter(r["task"] for r in rows).values()) < 900 < len(want) / 8


def test_copies_are_written_out_in_parts(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_AT_ONCE", 7)
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 50)], "k string, n bigint")
    assert Counter(r["k"] for r in quarantine.repeated(df, "n").collect()) == {"b": 1, "c": 7, "d": 50}


def test_accepted_and_rejected_lines_are_the_source(spark, odd_dir):
    src, wh = Sources(spark, odd_dir), Warehouse(spark, run_dir(spark, "quarantine-test"))
    quarantine.quarantine_sales(wh, src)
    columns = src.store_sales.columns
    both = wh.read("silver", "store_sales_accepted").select(columns).union(
        wh.read("quarantine", "store_sales_rejected").select(columns))
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, src.store_sales.collect()))


def test_a_stopped_load_goes_on(spark, data_dir, monkeypatch):
    src, root = Sources(spark, data_dir), run_dir(spark, "landing-test")
    wh = landing.target_warehouse(spark, root)
    written, write = [], Warehouse.write

    def stopping(self, df, layer, name, *args):
        if name == "stg_item":
            raise RuntimeError("stopped")
        written.append(name)
        return write(self, df, layer, name, *args)

    monkeypatch.setattr(Warehouse, "write", stopping)
    with pytest.raises(RuntimeError):
        landing.load_bronze(wh, src)
    first = set(written)
    monkeypatch.setattr(Warehouse, "write", lambda self, df, layer, name, *a: (written.append(name), write(self, df, layer, name, *a))[1])
    # Made up: a table that was being written when the load stopped, so it has no entry.
    spark.range(3).write.parquet(wh.path("bronze", "stg_item"))
    report = landing.load_bronze(wh, src).collect()
    assert len(written) == 15 == len(set(written)) and first < set(written)
    want = {landing.RENAMED.get(t, f"stg_{t}"): src.table(t).count() for t in landing.LANDING}
    assert {r["table_name"]: r["row_count"] for r in report} == want
    assert spark.sql("SELECT count(*) FROM stg_bronze.stg_item").first()[0] == want["stg_item"]
    other = landing.load_bronze(landing.target_warehouse(spark, root, "dev"), src)
    assert {r["schema_name"] for r in other.collect()} == {"retail_bronze"} and len(written) == 30


def test_landed_values_are_the_sources(spark, odd_dir):
    src, wh = Sources(spark, odd_dir), landing.target_warehouse(spark, run_dir(spark, "landing-test"))
    landing.load_bronze(wh, src)
    for table, mapping in landing.LANDING.items():
        landed = wh.read("bronze", landing.RENAMED.get(table, f"stg_{table}")).select(*mapping.values())
        assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, src.table(table).select(*mapping).collect())), table


def test_records_of_text_extracts(spark):
    # Made-up records, some of them damaged on purpose.
    records = ["1\tA\ta\\tb\tc\\\\tn\t\t\\N", "2\tB\t\\\\N\t\\\\\\n\t\"q\",\tü\r", "x3\tC\tc\td\te\tf", "4\tD\td", "", "5\tE\ta\tb\tc\td\te"]
    got = extracts.parse_customers(spark.createDataFrame([(r,) for r in records], "value string")).collect()
    assert [tuple(r)[:6] for r in got[:2]] == [(1, "A", "a\tb", "c\\tn", "", None), (2, "B", "\\N", "\\\n", '"q",', "ü\r")]
    assert [r["reject_reason"] for r in got] == [None, None, "BAD_KEY", "MISSING_FIELD", "MISSING_FIELD", "EXTRA_FIELD"]
    assert [r["raw_record"] for r in got] == [None, None, *records[2:]]
