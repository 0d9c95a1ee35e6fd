"""Slowly changing dimension rules on a small, made-up change feed.

The customers, names and cities below are invented for the test.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tillroll.operators import scd

SCHEMA = ("change_seq bigint, customer_sk bigint, customer_name string, "
          "city string, loyalty_tier string, effective_date date, loaded_at timestamp")
T = ["customer_name", "city", "loyalty_tier"]


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def d(s):
    return date.fromisoformat(s)


LOAD = datetime(2024, 1, 1, 8, 0)
ROWS = [
    # key 1: a change, a repeat of the same values, a same-day double change
    (1, 1, "Ann", "Hanoi", "Silver", d("2023-01-01"), LOAD),
    (2, 1, "Ann", "Hanoi", "Silver", d("2023-02-01"), LOAD),
    (3, 1, "Ann", "Saigon", "Gold", d("2023-03-01"), LOAD),
    (4, 1, "Ann", "Hue", "Gold", d("2023-03-01"), LOAD),
    # a late change that belongs between 2023-01-01 and 2023-03-01
    (5, 1, "Ann", None, "Silver", d("2023-02-15"), LOAD),
    # replayed copy of change 3
    (3, 1, "Ann", "Saigon", "Gold", d("2023-03-01"), LOAD),
    # key 2: one version only, and a change to NULL tier
    (6, 2, "Bo", "Da Nang", "Bronze", d("2023-05-01"), LOAD),
    (7, 2, "Bo", "Da Nang", None, d("2023-06-01"), LOAD),
]


@pytest.fixture
def history(spark):
    return scd.scd2_history(feed(spark, ROWS), "customer_sk", T)


def test_versions_follow_the_rules(history):
    got = sorted(((r.customer_sk, r.city, r.loyalty_tier, r.valid_from,
                   r.valid_to, r.is_current) for r in history.collect()),
                 key=lambda t: (t[0], t[3]))
    assert got == [
        (1, "Hanoi", "Silver", d("2023-01-01"), d("2023-02-15"), False),
        (1, None, "Silver", d("2023-02-15"), d("2023-03-01"), False),
        (1, "Hue", "Gold", d("2023-03-01"), d("9999-12-31"), True),
        (2, "Da Nang", "Bronze", d("2023-05-01"), d("2023-06-01"), False),
        (2, "Da Nang", None, d("2023-06-01"), d("9999-12-31"), True),
    ]


def test_one_current_row_per_key_and_no_gaps(history):
    rows = sorted(history.collect(), key=lambda r: (r.customer_sk, r.valid_from))
    by_key = {}
    for r in rows:
        by_key.setdefault(r.customer_sk, []).append(r)
    for versions in by_key.values():
        assert sum(v.is_current for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from


def test_surrogate_keys_unique_and_stable(spark, history):
    keys = [r.surrogate_key for r in history.collect()]
    assert len(keys) == len(set(keys))
    again = scd.scd2_history(feed(spark, ROWS + ROWS), "customer_sk", T)
    assert sorted(keys) == sorted(r.surrogate_key for r in again.collect())


def test_closed_intervals_never_overlap(spark):
    h = scd.scd2_history(feed(spark, ROWS), "customer_sk", T, closed=True)
    rows = sorted(h.collect(), key=lambda r: (r.customer_sk, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.customer_sk == b.customer_sk:
            assert (b.valid_from - a.valid_to).days == 1
    assert all((r.valid_to is None) == r.is_current for r in rows)


def test_point_in_time_takes_new_version_on_change_date(history):
    on = scd.scd_point_in_time(history, d("2023-03-01")).collect()
    assert {(r.customer_sk, r.city) for r in on} == {(1, "Hue")}
    before = scd.scd_point_in_time(history, d("2023-02-20")).collect()
    assert {(r.customer_sk, r.city) for r in before} == {(1, None)}


def test_as_of_join_drops_lines_before_first_version(spark, history):
    fact = spark.createDataFrame(
        [(10, 1, d("2022-12-31")), (11, 1, d("2023-02-16")), (12, 2, d("2023-06-01")),
         (13, None, d("2023-06-01"))], "order_id bigint, cust bigint, day date")
    joined = scd.scd_as_of_join(fact, history, "cust", "day", "customer_sk")
    got = sorted((r.order_id, r.city, r.loyalty_tier) for r in joined.collect())
    assert got == [(11, None, "Silver"), (12, "Da Nang", None)]


def test_type0_keeps_the_original(spark):
    t0 = scd.scd0_retain(feed(spark, ROWS), "customer_sk", T)
    got = {r.customer_sk: (r.city, r.first_seen) for r in t0.collect()}
    assert got == {1: ("Hanoi", d("2023-01-01")), 2: ("Da Nang", d("2023-05-01"))}


def test_type1_late_change_never_wins(spark):
    t1 = scd.scd1_overwrite(feed(spark, ROWS), "customer_sk", T)
    got = {r.customer_sk: (r.city, r.loyalty_tier) for r in t1.collect()}
    assert got == {1: ("Hue", "Gold"), 2: ("Da Nang", None)}


def test_type3_remembers_one_change(history):
    t3 = scd.scd3_previous(history, "customer_sk", ["city"]).collect()
    got = {r.customer_sk: (r.city, r.previous_city) for r in t3}
    assert got == {1: ("Hue", None), 2: ("Da Nang", "Da Nang")}


def test_type6_carries_todays_city(history):
    t6 = scd.scd6_hybrid(history, "customer_sk", "city").collect()
    assert {r.current_city for r in t6 if r.customer_sk == 1} == {"Hue"}


def test_snapshot_versions_only_changed_and_new_keys(spark, history):
    extract = spark.createDataFrame(
        [(1, "Ann", "Hue", "Gold"), (2, "Bo", "Hue", None), (3, "Cy", "Vinh", "Gold")],
        "customer_sk bigint, customer_name string, city string, loyalty_tier string")
    out = scd.snapshot_changes(history.drop("surrogate_key"), extract,
                               "customer_sk", T, d("2024-01-01"))
    cur = {r.customer_sk: (r.city, r.valid_from) for r in out.filter("is_current").collect()}
    assert cur == {1: ("Hue", d("2023-03-01")), 2: ("Hue", d("2024-01-01")),
                   3: ("Vinh", d("2024-01-01"))}
    closed = out.filter((F.col("customer_sk") == 2) & ~F.col("is_current")
                        & (F.col("valid_from") == d("2023-06-01"))).collect()
    assert closed[0].valid_to == d("2024-01-01")


def test_replayed_feed_changes_nothing(spark, history):
    again = scd.scd2_history(feed(spark, ROWS + ROWS[:3]), "customer_sk", T)
    assert sorted(rows_of(again), key=str) == sorted(rows_of(history), key=str)


def test_rebuilding_the_history_job_writes_the_same_rows(spark, data_dir):
    from tillroll.plans.customers import scd2_history_job
    first = sorted(rows_of(scd2_history_job(spark, data_dir)), key=str)
    second = sorted(rows_of(scd2_history_job(spark, data_dir)), key=str)
    assert first == second


def test_snapshot_opens_new_keys_without_attributes(spark):
    from datetime import date

    from tillroll.operators.scd import snapshot_changes
    history = spark.createDataFrame(
        [(1, None, date(2023, 1, 1), None, True)],
        "k int, city string, valid_from date, valid_to date, is_current boolean")
    extract = spark.createDataFrame([(1, None), (2, None)], "k int, city string")
    rows = snapshot_changes(history, extract, "k", ["city"], date(2024, 1, 1)).collect()
    assert sorted((r.k, r.valid_from) for r in rows) == [(1, date(2023, 1, 1)), (2, date(2024, 1, 1))]


def test_load_times_are_the_same_instant_in_any_zone(spark, monkeypatch):
    import time

    from tillroll.operators.relational import run_timestamp, stamp
    monkeypatch.setenv("TZ", "Asia/Ho_Chi_Minh")
    time.tzset()
    try:
        stamped = stamp(spark.range(1), "bronze", run_timestamp())
        seconds = stamped.selectExpr("unix_timestamp(_ingested_at)").first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(seconds - time.time()) < 600


def test_a_customer_with_most_lines_is_split(spark):
    """Against a stored history, adaptive execution deals a hot key to several tasks."""
    from tillroll.session import stored
    rows = [(i, i, "x", "y", "z", d("2023-01-01"), LOAD) for i in range(50)]
    versions = stored(scd.scd2_history(feed(spark, rows), "customer_sk", T), "hot-history")
    fact = spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 10 < 9, 7).otherwise(F.col("id") % 50).alias("who"),
        F.lit(d("2023-06-01")).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        joined = scd.scd_as_of_join(fact, versions, "who", "day", "customer_sk")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
