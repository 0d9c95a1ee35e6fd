"""Daily demand per product category, forecast from the same season of earlier years."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.operators.relational import union_channels
from tillroll.plans.lines import RAW_CATALOG_LINE, clean_lines, store_lines, web_lines
from tillroll.plans.publish import source_job
from tillroll.session import stored
from tillroll.sources.readers import Sources

#: A year of whole weeks, so that weekdays fall on weekdays.
YEAR = 364
HORIZON = 30
#: Days on each side of a day whose sales count towards its season.
AROUND = 7
#: Standard deviations that hold 80% of a normal distribution.
RANGE = 1.28


def daily_units(src: Sources) -> DataFrame:
    """Units per category and day over all channels.

    Lines are added up per item and day before the item table is joined.
    """
    cols = ["item_id", "order_date", "quantity"]
    catalog = clean_lines(src.table("catalog_sales"), RAW_CATALOG_LINE, src)
    lines = union_channels({"Store": store_lines(src).select(cols), "Web": web_lines(src).select(cols),
                            "Catalog": catalog.select(cols)})
    items = lines.groupBy("item_id", "order_date").agg(F.sum("quantity").alias("units"))
    names = src.item.select(F.col("i_item_sk").alias("item_id"), F.nullif(F.trim("i_category"), F.lit("")).alias("category"))
    return items.join(names, "item_id", "left").groupBy(
        F.coalesce("category", F.lit(L.UNCATEGORIZED)).alias("category"), F.col("order_date").alias("day")).agg(
        F.sum("units").cast("double").alias("units"))


def forecast(daily: DataFrame, last: date, days: int = HORIZON) -> DataFrame:
    """Expected ``units`` per category on the ``days`` after ``last``, from sales up to then.

    A day takes the share of a year's units that the days around it had in the last two
    years, times what its weekday sells.  Half of the growth that the last quarter shows
    over the same quarter of the year before is added.  A category that sold nothing in
    that season before is expected to go on as in the last four weeks.
    """
    daily = daily.where(F.col("day") <= F.lit(last))
    ago, weekday = F.datediff(F.lit(last), "day"), F.weekday("day")

    def sold(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0.0))

    levels = daily.groupBy("category").agg(
        sold(ago < YEAR).alias("year_1"), sold((ago >= YEAR) & (ago < 2 * YEAR)).alias("year_2"),
        sold(ago < 91).alias("quarter"), sold((ago >= YEAR) & (ago < YEAR + 91)).alias("quarter_before"),
        sold(ago < 28).alias("weeks"),
        F.array(*[sold((ago < YEAR) & (weekday == d)) for d in range(7)]).alias("weekdays"))
    ahead = levels.withColumn("forecast_date", F.explode(F.sequence(
        F.date_add(F.lit(last), 1), F.date_add(F.lit(last), days))))

    # Every day of sales counts towards the days around its date one and two years later.
    season = daily.withColumn("years", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn(
        "forecast_date", F.explode(F.sequence(F.date_add("day", F.col("years") * YEAR - AROUND),
                                              F.date_add("day", F.col("years") * YEAR + AROUND)))).groupBy(
        "category", "forecast_date").agg(sold(F.col("years") == 1).alias("near_1"), sold(F.col("years") == 2).alias("near_2"))
    of_years = sum(F.when(F.col(f"near_{k}") > 0, F.col(f"year_{k}")).otherwise(0.0) for k in (1, 2))
    share = F.try_divide(F.col("near_1") + F.col("near_2"), of_years * (2 * AROUND + 1))
    growth = F.coalesce(F.try_divide("quarter", "quarter_before"), F.lit(1.0))
    growth = F.sqrt(F.greatest(F.lit(0.5), F.least(F.lit(2.0), growth)))
    on_weekday = F.get("weekdays", F.weekday("forecast_date")) * 7
    return ahead.join(season, ["category", "forecast_date"], "left").select(
        "category", "forecast_date", F.coalesce(share * growth * on_weekday, F.col("weeks") / 28).alias("units"))


def demand_forecast(src: Sources) -> DataFrame:
    """Units each category will sell per day over the next 30 days, with a range.

    The range holds about 80% of outcomes, going by how far the same method was off over
    the last 30 days; it has no upper end for a category that is newer than that.
    """
    daily = stored(daily_units(src), "daily-units")
    last = daily.agg(F.max("day")).first()[0] or date(1970, 1, 1)
    tried = forecast(daily, last - timedelta(days=HORIZON))
    actual = daily.select("category", F.col("day").alias("forecast_date"), F.col("units").alias("sold"))
    off = F.col("units") - F.coalesce("sold", F.lit(0.0))
    errors = tried.join(actual, ["category", "forecast_date"], "left").groupBy("category").agg(
        (F.sqrt(F.avg(off * off)) * RANGE).alias("spread"))
    return forecast(daily, last).join(errors, "category", "left").select(
        "category", "forecast_date", F.round("units", 2).alias("units"),
        F.round(F.greatest(F.lit(0.0), F.col("units") - F.col("spread")), 2).alias("units_low"),
        F.round(F.col("units") + F.col("spread"), 2).alias("units_high"))


demand_forecast_job = source_job(demand_forecast)
