"""The demand forecast against sales it has not seen."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from tillroll.plans.forecast import daily_units, demand_forecast_job, forecast
from tillroll.session import stored
from tillroll.sources import Sources


def test_forecast_beats_going_on_as_before(spark, mid_dir):
    daily = stored(daily_units(Sources(spark, mid_dir)), "forecast-test")
    end = daily.agg(F.max("day")).first()[0]
    wrong = plain = total = 0.0
    for back in (30, 60, 120, 360):  # seasons with and without a change of demand
        last = end - timedelta(days=back)
        expected = forecast(daily, last).groupBy("category").agg(F.sum("units").alias("units")).collect()
        sums = {r["category"]: (r["before"] or 0, r["after"] or 0) for r in daily.groupBy("category").agg(
            F.sum(F.when(F.col("day").between(last - timedelta(days=29), last), F.col("units"))).alias("before"),
            F.sum(F.when(F.col("day").between(last + timedelta(days=1), last + timedelta(days=30)), F.col("units")))
            .alias("after")).collect()}
        for r in expected:
            before, after = sums[r["category"]]
            wrong, plain, total = wrong + abs(r["units"] - after), plain + abs(before - after), total + after
    assert wrong < 0.25 * total and wrong < 0.8 * plain, (wrong / total, plain / total)


def test_steady_and_new_categories(spark):
    first = date(2022, 1, 1)
    rows = [("steady", first + timedelta(days=i), 10.0) for i in range(900)]
    last = rows[-1][1]
    rows += [("new", last - timedelta(days=i), 7.0) for i in range(28)]
    got = forecast(spark.createDataFrame(rows, "category string, day date, units double"), last, 14).collect()
    assert {(r["category"], round(r["units"], 6)) for r in got} == {("steady", 10.0), ("new", 7.0)} and len(got) == 28


def test_range_and_days(spark, odd_dir):
    rows = demand_forecast_job(spark, odd_dir).collect()
    assert rows and all(0 <= r["units_low"] <= r["units"] <= r["units_high"] for r in rows)
    per = {}
    for r in rows:
        per.setdefault(r["category"], set()).add(r["forecast_date"])
    assert all(len(days) == 30 for days in per.values())
