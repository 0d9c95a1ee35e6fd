"""Customer dimensions from the customer change feed: SCD types 0 to 6.

Tracked attributes are customer_name, city and loyalty_tier; a version
opens when any of them changes.  Histories are half-open (a version ends
on the day the next begins, the last on 9999-12-31) unless stated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import to_double
from tillroll.operators import scd
from tillroll.plans.duck import CLEAN_STORE_LINES
from tillroll.plans.lines import store_lines
from tillroll.plans.publish import run_warehouse, source_job
from tillroll.session import stored
from tillroll.sources.readers import Sources

KEY = "customer_sk"
TRACKED = ["customer_name", "city", "loyalty_tier"]


def history(src: Sources, closed: bool = False, until: date | None = None
            ) -> DataFrame:
    """Type 2 history of the feed (optionally only changes before ``until``)."""
    changes = src.customer_changes
    if until is not None:
        changes = changes.filter(F.col("effective_date") < F.lit(until))
    return scd.scd2_history(changes, KEY, TRACKED, closed=closed)


VERSIONS_SQL = """
WITH daily AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_sk, effective_date
                                 ORDER BY change_seq DESC) AS rn
    FROM customer_changes {where}) WHERE rn = 1),
marked AS (
  SELECT *, ROW_NUMBER() OVER w AS pos,
         LAG(customer_name) OVER w AS p_name, LAG(city) OVER w AS p_city,
         LAG(loyalty_tier) OVER w AS p_tier
  FROM daily WINDOW w AS (PARTITION BY customer_sk ORDER BY effective_date))
SELECT customer_sk, customer_name, city, loyalty_tier,
       effective_date AS valid_from
FROM marked
WHERE pos = 1 OR customer_name IS DISTINCT FROM p_name
   OR city IS DISTINCT FROM p_city OR loyalty_tier IS DISTINCT FROM p_tier
"""


def _history_sql(where: str = "", closed: bool = False) -> str:
    nxt = "LEAD(valid_from) OVER (PARTITION BY customer_sk ORDER BY valid_from)"
    end = f"CAST({nxt} - INTERVAL 1 DAY AS DATE)" if closed \
        else f"COALESCE({nxt}, DATE '9999-12-31')"
    return f"""
SELECT customer_sk * 10000000 + (valid_from - DATE '1900-01-01') AS surrogate_key,
       customer_sk, customer_name, city, loyalty_tier, valid_from,
       {end} AS valid_to, {nxt} IS NULL AS is_current
FROM ({VERSIONS_SQL.format(where=where)})
"""


SCD2_HISTORY_SQL = _history_sql()
SCD2_CLOSED_INTERVALS_SQL = _history_sql(closed=True)


def scd2_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the type 2 history and return it.

    The history is a function of the feed alone (surrogate keys come from
    the key and the start date, never from row order), so rebuilding it
    from the same feed writes the same rows.
    """
    wh = run_warehouse(spark, "scd2_history")
    wh.write(history(Sources(spark, source_dir)), "silver", "customer_history",
             "overwrite")
    return wh.read("silver", "customer_history")


def scd2_closed_intervals_job(spark, source_dir):
    return history(Sources(spark, source_dir), closed=True)


def scd_current(src: Sources) -> DataFrame:
    return scd.scd_current(history(src)).select(
        KEY, *TRACKED, "valid_from", "valid_to")


SCD_CURRENT_SQL = f"""
SELECT customer_sk, customer_name, city, loyalty_tier, valid_from, valid_to
FROM ({SCD2_HISTORY_SQL}) WHERE is_current
"""

AS_OF = date(2023, 6, 15)


def scd_point_in_time(src: Sources, as_of: date = AS_OF) -> DataFrame:
    return scd.scd_point_in_time(history(src), as_of).select(
        KEY, *TRACKED, "valid_from")


SCD_POINT_IN_TIME_SQL = f"""
SELECT customer_sk, customer_name, city, loyalty_tier, valid_from
FROM ({SCD2_HISTORY_SQL})
WHERE valid_from <= DATE '2023-06-15' AND DATE '2023-06-15' < valid_to
"""


def scd3_previous(src: Sources) -> DataFrame:
    """Current and previous city and tier side by side (one change back)."""
    t3 = scd.scd3_previous(history(src), KEY, ["city", "loyalty_tier"])
    return t3.select(KEY, "customer_name", F.col("city").alias("current_city"),
                     "previous_city", F.col("loyalty_tier").alias("current_tier"),
                     F.col("previous_loyalty_tier").alias("previous_tier"),
                     F.col("valid_from").alias("effective_date"))


SCD3_PREVIOUS_SQL = f"""
SELECT customer_sk, customer_name, city AS current_city, previous_city,
       loyalty_tier AS current_tier, previous_tier, valid_from AS effective_date
FROM (
  SELECT *, LAG(city) OVER w AS previous_city, LAG(loyalty_tier) OVER w AS previous_tier
  FROM ({SCD2_HISTORY_SQL}) WINDOW w AS (PARTITION BY customer_sk ORDER BY valid_from))
WHERE is_current
"""


def scd6_hybrid(src: Sources) -> DataFrame:
    h = scd.scd6_hybrid(history(src), KEY, "city")
    return h.select("surrogate_key", KEY, *TRACKED, "previous_city",
                    "current_city", "valid_from", "valid_to", "is_current")


SCD6_HYBRID_SQL = f"""
SELECT surrogate_key, customer_sk, customer_name, city, loyalty_tier,
       LAG(city) OVER (PARTITION BY customer_sk ORDER BY valid_from) AS previous_city,
       LAST_VALUE(city) OVER (PARTITION BY customer_sk ORDER BY valid_from
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_city,
       valid_from, valid_to, is_current
FROM ({SCD2_HISTORY_SQL})
"""


def scd4_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 4: write the current table and the full history beside it."""
    wh = run_warehouse(spark, "scd4_split")
    h = history(Sources(spark, source_dir))
    wh.write(h, "silver", "customer_history", "overwrite")
    current = scd.scd_current(wh.read("silver", "customer_history")).select(
        KEY, *TRACKED, "valid_from")
    wh.write(current, "silver", "customer_current", "overwrite")
    return wh.read("silver", "customer_current")


SCD4_SPLIT_SQL = f"""
SELECT customer_sk, customer_name, city, loyalty_tier, valid_from
FROM ({SCD2_HISTORY_SQL}) WHERE is_current
"""


def scd0_retain(src: Sources) -> DataFrame:
    return scd.scd0_retain(src.customer_changes, KEY, TRACKED)


SCD0_RETAIN_SQL = """
SELECT customer_sk, customer_name, city, loyalty_tier, effective_date AS first_seen
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_sk
                                   ORDER BY effective_date, change_seq) AS rn
      FROM customer_changes) WHERE rn = 1
"""


def scd1_overwrite(src: Sources) -> DataFrame:
    return scd.scd1_overwrite(src.customer_changes, KEY, TRACKED)


SCD1_OVERWRITE_SQL = """
SELECT customer_sk, customer_name, city, loyalty_tier,
       CAST(loaded_at AS TIMESTAMP) AS updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_sk
                                   ORDER BY effective_date DESC, change_seq DESC) AS rn
      FROM customer_changes) WHERE rn = 1
"""


def customer_table(src: Sources) -> DataFrame:
    """The customer table the merge updates: one row per shopper."""
    name = F.trim(F.concat(F.coalesce(F.trim("c_first_name"), F.lit("")), F.lit(" "),
                           F.coalesce(F.trim("c_last_name"), F.lit(""))))
    return src.shopper.select(
        F.col("c_customer_sk").alias(KEY), name.alias("customer_name"),
        F.col("c_email_address").alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("timestamp").alias("updated_at"))


def contact_changes(src: Sources) -> DataFrame:
    """Latest contact details per customer from the feed."""
    last = scd.latest_change(src.customer_changes, KEY,
                             ["customer_name", "email", "phone", "loaded_at"])
    return last.withColumnRenamed("loaded_at", "updated_at")


def scd1_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert contact details into the customer table, twice (idempotent)."""
    src = Sources(spark, source_dir)
    wh = run_warehouse(spark, "scd1_merge")
    wh.write(customer_table(src), "silver", "customers", "overwrite")
    source = contact_changes(src)
    for _ in range(2):
        wh.upsert(source, "silver", "customers", [KEY],
                  update_columns=["email", "phone", "updated_at"])
    return wh.read("silver", "customers")


SCD1_MERGE_SQL = """
WITH t AS (
  SELECT c_customer_sk AS customer_sk,
         TRIM(COALESCE(TRIM(c_first_name), '') || ' ' || COALESCE(TRIM(c_last_name), ''))
           AS customer_name,
         c_email_address AS email
  FROM shopper),
s AS (
  SELECT customer_sk, customer_name, email, phone, loaded_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_sk
                                 ORDER BY effective_date DESC, change_seq DESC) AS rn
    FROM customer_changes) WHERE rn = 1)
SELECT COALESCE(t.customer_sk, s.customer_sk) AS customer_sk,
       CASE WHEN t.customer_sk IS NOT NULL THEN t.customer_name ELSE s.customer_name END
         AS customer_name,
       CASE WHEN s.customer_sk IS NOT NULL THEN s.email ELSE t.email END AS email,
       CASE WHEN s.customer_sk IS NOT NULL THEN s.phone END AS phone,
       CASE WHEN s.customer_sk IS NOT NULL THEN CAST(s.loaded_at AS TIMESTAMP) END
         AS updated_at
FROM t FULL OUTER JOIN s ON t.customer_sk = s.customer_sk
"""

SNAPSHOT_FROM = date(2023, 1, 1)
SNAPSHOT_ON = date(2024, 1, 1)


def scd2_snapshot(src: Sources) -> DataFrame:
    """Version the history built before 2023 from a full extract on 2024-01-01."""
    before = history(src, until=SNAPSHOT_FROM)
    feed = src.customer_changes.filter(F.col("effective_date") <= F.lit(SNAPSHOT_ON))
    extract = scd.latest_change(feed, KEY, TRACKED)
    return scd.snapshot_changes(before, extract, KEY, TRACKED, SNAPSHOT_ON).select(
        KEY, *TRACKED, "valid_from", "valid_to", "is_current")


SCD2_SNAPSHOT_SQL = f"""
WITH h AS ({_history_sql(where="WHERE effective_date < DATE '2023-01-01'")}),
snap AS (
  SELECT customer_sk, customer_name, city, loyalty_tier FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_sk
                                 ORDER BY effective_date DESC, change_seq DESC) AS rn
    FROM customer_changes WHERE effective_date <= DATE '2024-01-01') WHERE rn = 1),
changed AS (
  SELECT snap.* FROM snap LEFT JOIN h ON h.customer_sk = snap.customer_sk AND h.is_current
  WHERE h.customer_sk IS NULL
     OR snap.customer_name IS DISTINCT FROM h.customer_name
     OR snap.city IS DISTINCT FROM h.city
     OR snap.loyalty_tier IS DISTINCT FROM h.loyalty_tier)
SELECT h.customer_sk, h.customer_name, h.city, h.loyalty_tier, h.valid_from,
       CASE WHEN h.is_current AND c.customer_sk IS NOT NULL THEN DATE '2024-01-01'
            ELSE h.valid_to END AS valid_to,
       h.is_current AND c.customer_sk IS NULL AS is_current
FROM h LEFT JOIN changed c ON c.customer_sk = h.customer_sk
UNION ALL
SELECT customer_sk, customer_name, city, loyalty_tier, DATE '2024-01-01',
       DATE '9999-12-31', TRUE
FROM changed
"""


def scd_as_of_join(src: Sources) -> DataFrame:
    """Each clean store line with the customer version valid on its date.

    The history is written first: joined straight from its window, it would
    bring that window's partitioning along, and adaptive execution could not
    split a customer with very many lines.
    """
    lines = store_lines(src).filter(F.col("customer_key").isNotNull())
    joined = scd.scd_as_of_join(lines, stored(history(src), "customer_history"), "customer_key",
                                "order_date", KEY)
    return joined.select("order_id", "item_id", F.col(f"h.{KEY}").alias(KEY),
                         "order_date", to_double("paid").alias("net_revenue"),
                         "h.customer_name", "h.city", "h.loyalty_tier")


SCD_AS_OF_JOIN_SQL = f"""
SELECT l.ss_ticket_number AS order_id, l.ss_item_sk AS item_id, h.customer_sk,
       l.d_date AS order_date, CAST(l.ss_net_paid AS DOUBLE) AS net_revenue,
       h.customer_name, h.city, h.loyalty_tier
FROM ({CLEAN_STORE_LINES}) l JOIN ({SCD2_HISTORY_SQL}) h
  ON l.ss_customer_sk = h.customer_sk AND h.valid_from <= l.d_date
 AND l.d_date < h.valid_to
"""


scd_current_job = source_job(scd_current)
scd_point_in_time_job = source_job(scd_point_in_time)
scd3_previous_job = source_job(scd3_previous)
scd6_hybrid_job = source_job(scd6_hybrid)
scd0_retain_job = source_job(scd0_retain)
scd1_overwrite_job = source_job(scd1_overwrite)
scd2_snapshot_job = source_job(scd2_snapshot)
scd_as_of_join_job = source_job(scd_as_of_join)
