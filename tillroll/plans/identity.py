"""Customer records that belong to one person, found by shared contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected
from tillroll.plans.publish import source_job
from tillroll.session import stored
from tillroll.sources.readers import Sources

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def email_key(email: str) -> Column:
    """An email as it is compared: no outer spaces, A to Z in lower case, never empty."""
    return F.nullif(F.translate(F.trim(email), UPPER, LOWER), F.lit(""))


def phone_key(phone: str) -> Column:
    """A phone number as it is compared: its digits, never empty."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def shared_contacts(contacts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each customer to the first one with the same ``kind`` and ``contact``.

    A contact with n customers gives n - 1 links, not a link for every pair.  The first
    customers are stored before the join, so one that very many share is split over tasks.
    """
    first = stored(contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).where("first < last"), "first-contacts")
    return contacts.join(first, ["kind", "contact"]).where("customer_id > first").select(
        F.col("customer_id").alias("a"), F.col("first").alias("b"))


def customer_identity_resolution(src: Sources) -> DataFrame:
    """Every customer with its group's lowest id as the master key, and the group's size.

    Customers belong together if they ever had an email or a phone number in common, or
    are joined by a chain of such customers.
    """
    email, phone = F.lit("email"), F.lit("phone")
    feed = src.customer_changes.select(F.col("customer_sk").alias("customer_id"), F.explode(F.array(
        F.struct(email.alias("kind"), email_key("email").alias("contact")),
        F.struct(phone.alias("kind"), phone_key("phone").alias("contact")))).alias("c"))
    table = src.shopper.select(F.col("c_customer_sk").alias("customer_id"), email.alias("kind"),
                               email_key("c_email_address").alias("contact"))
    known = stored(table.union(feed.select("customer_id", "c.kind", "c.contact")).distinct(), "contacts")
    roots = connected(shared_contacts(known.where("contact is not null")), "identities")
    records = known.select("customer_id").distinct().join(
        roots, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("master_id"))
    sizes = stored(roots.groupBy(F.col("root").alias("master_id")).agg((F.count(F.lit(1)) + 1).alias("n")), "group-sizes")
    return records.join(sizes, "master_id", "left").select(
        "customer_id", "master_id", F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"))


customer_identity_resolution_job = source_job(customer_identity_resolution)

CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE
     c AS (SELECT c_customer_sk AS id, 'e' || TRANSLATE(TRIM(c_email_address), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM shopper
           UNION SELECT customer_sk, 'e' || TRANSLATE(TRIM(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM customer_changes
           UNION SELECT customer_sk, 'p' || REGEXP_REPLACE(phone, '[^0-9]', '', 'g') FROM customer_changes),
     l AS (SELECT DISTINCT a.id AS a, b.id AS b FROM c a JOIN c b ON a.k = b.k AND LENGTH(a.k) > 1),
     r AS (SELECT DISTINCT id, id AS seen FROM c UNION SELECT id, b FROM r JOIN l ON seen = a)
SELECT id AS customer_id, MIN(seen) AS master_id, COUNT(*) AS group_size FROM r GROUP BY 1
"""
