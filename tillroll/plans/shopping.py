"""What customers do across all channels: their value, their return, their activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, ratio, to_double
from tillroll.operators.ranking import global_rank
from tillroll.operators.relational import union_channels
from tillroll.plans import duck
from tillroll.plans.lines import RAW_CATALOG_LINE, clean_lines, store_lines, web_lines
from tillroll.plans.publish import source_job
from tillroll.session import stored
from tillroll.sources.readers import Sources


def customer_lines(src: Sources) -> DataFrame:
    """Clean, dated lines of known customers in the store, web and catalog channels."""
    cols = ["order_id", "customer_key", "promo_key", "order_date", "paid"]
    catalog = clean_lines(src.table("catalog_sales"), {**RAW_CATALOG_LINE, "promo_key": "cs_promo_sk"}, src)
    return union_channels({"Store": store_lines(src).select(cols), "Web": web_lines(src).select(cols),
                           "Catalog": catalog.select(cols)}).where("customer_key is not null")


_LINES_SQL = """
SELECT 'Store' AS channel, ss_ticket_number AS order_id, ss_customer_sk AS customer, ss_promo_sk AS promo,
       ss_sold_date_sk AS day, ss_quantity AS q, ss_net_paid AS paid FROM store_sales
UNION ALL SELECT 'Web', ws_order_number, ws_bill_customer_sk, ws_promo_sk, ws_sold_date_sk, ws_quantity, ws_net_paid FROM web_sales
UNION ALL SELECT 'Catalog', cs_order_number, cs_bill_customer_sk, cs_promo_sk, cs_sold_date_sk, cs_quantity, cs_net_paid
FROM catalog_sales
"""
CUSTOMER_LINES_SQL = f"""
SELECT l.*, d_date FROM ({_LINES_SQL}) l JOIN date_dim ON day = d_date_sk
WHERE paid IS NOT NULL AND q > 0 AND customer IS NOT NULL
"""


# ----------------------------------------------------------- customer value
def mart_customer_value(src: Sources) -> DataFrame:
    """Last order, orders, spend, promoted share and value quintile per customer.

    Lines are added up per order, then per customer, both before they are shuffled;
    quintiles come from an exact rank over all customers.
    """
    promoted = F.when(F.col("promo_key").isNotNull(), F.col("paid"))
    orders = customer_lines(src).groupBy("customer_key", "channel", "order_id").agg(
        F.max("order_date").alias("last"), F.sum("paid").alias("paid"), F.sum(promoted).alias("promoted"))
    customers = orders.groupBy(F.col("customer_key").alias("customer_id")).agg(
        F.max("last").alias("last_order_date"), F.count(F.lit(1)).alias("total_orders"),
        F.sum("paid").alias("spend"), F.coalesce(F.sum("promoted"), F.lit(0).cast("decimal(27,2)")).alias("promoted"))
    ranked, n = global_rank(customers, [F.desc("spend"), F.asc("customer_id")])
    quintile = F.expr(f"1 + 5 * (rank - 1) div {max(n, 1)}")
    return ranked.select(
        "customer_id", "last_order_date", "total_orders", money("spend").alias("total_spend"),
        ratio(F.col("promoted").cast("decimal(20,2)"), F.col("spend").cast("decimal(20,2)"), 100).alias("promo_spend_pct"),
        quintile.cast("int").alias("value_quintile"))


mart_customer_value_job = source_job(mart_customer_value)

MART_CUSTOMER_VALUE_SQL = f"""
WITH c AS (SELECT customer, MAX(d_date) AS last, COUNT(DISTINCT (channel, order_id)) AS orders, SUM(paid) AS spend,
                  COALESCE(SUM(paid) FILTER (promo IS NOT NULL), 0) AS promoted
           FROM ({CUSTOMER_LINES_SQL}) GROUP BY 1)
SELECT customer AS customer_id, last AS last_order_date, orders AS total_orders, {duck.r('spend')} AS total_spend,
       {duck.ratio('promoted', 'spend', 2, 2, 100)} AS promo_spend_pct,
       1 + 5 * (ROW_NUMBER() OVER (ORDER BY spend DESC, customer) - 1) // COUNT(*) OVER () AS value_quintile
FROM c
"""


# ---------------------------------------------------------------- retention
def customer_cohort_retention(src: Sources) -> DataFrame:
    """Buyers and revenue of each month's new customers in every month since.

    A customer's months are added up first, which bounds what is compared per customer
    by the calendar.
    """
    months = customer_lines(src).groupBy("customer_key", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("paid").alias("paid"))
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    cells = stored(months.withColumn("cohort_month", cohort).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("paid").alias("paid")), "cohorts")
    last = cells.agg(F.max("month")).first()[0]
    since = F.months_between("month", "cohort_month").cast("int")
    new = cells.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    ahead = F.months_between(F.lit(last).cast("date"), "cohort_month").cast("int")
    grid = new.withColumn("months_since", F.explode(F.sequence(F.lit(0), ahead)))
    found = cells.select("cohort_month", since.alias("months_since"), "active", "paid")
    return grid.join(found, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active", F.lit(0)).alias("active_customers"),
        (F.coalesce("active", F.lit(0)) * 100 / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce(to_double("paid"), F.lit(0.0)).alias("revenue"))


customer_cohort_retention_job = source_job(customer_cohort_retention)

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT customer, DATE_TRUNC('month', d_date) AS m, paid FROM ({CUSTOMER_LINES_SQL})),
     f AS (SELECT customer, MIN(m) AS c FROM l GROUP BY 1),
     g AS (SELECT c, COUNT(*) AS size FROM f GROUP BY 1),
     s AS (SELECT c, size, UNNEST(RANGE(0, 1 + DATE_DIFF('month', c, (SELECT MAX(m) FROM l)))) AS k FROM g),
     a AS (SELECT c, DATE_DIFF('month', c, m) AS k, COUNT(DISTINCT customer) AS n, SUM(paid) AS paid
           FROM l JOIN f USING (customer) GROUP BY 1, 2)
SELECT CAST(c AS DATE) AS cohort_month, k AS months_since, size AS cohort_size, COALESCE(n, 0) AS active_customers,
       COALESCE(n, 0) * 100.0 / size AS retention_pct, CAST(COALESCE(paid, 0) AS DOUBLE) AS revenue
FROM s LEFT JOIN a USING (c, k)
"""


# ----------------------------------------------------------------- activity
WINDOWS = (1, 7, 30)


def active_customers(src: Sources) -> DataFrame:
    """Different customers per day and channel on the day and in the last 7 and 30 days.

    A purchase keeps a customer active until the window has passed or the next purchase
    takes over.  So each purchase day adds one on its day and takes it back later, and the
    sums of these changes up to a day are exact counts; no window is gathered.
    """
    days = customer_lines(src).select(
        F.explode(F.array("channel", F.lit("All"))).alias("channel"), "customer_key", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("channel", "customer_key").orderBy("order_date"))
    days = days.withColumn("following", following)
    begun = F.struct(F.col("order_date").alias("day"), F.lit(1).alias("buyers"), *[F.lit(1).alias(f"active_{w}d") for w in WINDOWS])
    over = [F.struct(F.least(F.date_add("order_date", w), "following").alias("day"), F.lit(0).alias("buyers"),
                     *[F.lit(-1 if v == w else 0).alias(f"active_{v}d") for v in WINDOWS]) for w in WINDOWS]
    counted = ["buyers", *[f"active_{w}d" for w in WINDOWS]]
    changes = stored(days.select("channel", F.explode(F.array(begun, *over)).alias("c"))
                     .groupBy("channel", F.col("c.day").alias("activity_date"))
                     .agg(*[F.sum(f"c.{k}").alias(k) for k in counted]), "activity")
    span = changes.where("buyers > 0").agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    calendar = (span.where("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("activity_date"))
                .select("activity_date", F.explode(F.array(*map(F.lit, ("Store", "Web", "Catalog", "All")))).alias("channel")))
    so_far = Window.partitionBy("channel").orderBy("activity_date")  # a row per calendar day
    return calendar.join(changes, ["activity_date", "channel"], "left").select(
        "activity_date", "channel",
        *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).alias(k) for k in counted[1:]])


active_customers_job = source_job(active_customers)

ACTIVE_CUSTOMERS_SQL = f"""
WITH l AS (SELECT channel, customer, d_date AS day FROM ({CUSTOMER_LINES_SQL})),
     b AS (SELECT * FROM l UNION SELECT 'All', customer, day FROM l),
     c AS (SELECT UNNEST(RANGE(MIN(day), MAX(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day FROM l),
     g AS (SELECT CAST(c.day AS DATE) AS day, channel FROM c, UNNEST(['Store', 'Web', 'Catalog', 'All']) u(channel))
SELECT g.day AS activity_date, g.channel, COUNT(DISTINCT customer) FILTER (b.day = g.day) AS active_1d,
       COUNT(DISTINCT customer) FILTER (b.day > g.day - 7) AS active_7d, COUNT(DISTINCT customer) AS active_30d
FROM g LEFT JOIN b ON b.channel = g.channel AND b.day <= g.day AND b.day > g.day - 30
GROUP BY 1, 2
"""
