"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.lines import valid_sale
from tillroll.plans.publish import source_job
from tillroll.session import stored
from tillroll.sources.readers import Sources

#: Items of one basket that a task pairs with all others of the basket.
PAIRED_AT_ONCE = 200
#: Pairs that a task counts, on average; this bounds its memory, however many pairs there are.
COUNTED_AT_ONCE = 1_000_000


def count_pairs(baskets: DataFrame) -> DataFrame:
    """How many baskets hold both items, from one row per basket with its sorted ``items``.

    Baskets are dealt by how many pairs they make, not by their size, which tells little.
    The items of a very large basket are dealt over several tasks, each of which pairs
    its share with the whole basket.
    """
    size = F.size("items")
    made = baskets.agg(F.sum(size.cast("bigint") * (size - 1) / 2)).first()[0] or 0
    tasks = int(made // COUNTED_AT_ONCE) + 1
    shares = F.ceil(size / PAIRED_AT_ONCE).cast("int")
    shared = baskets.select("basket", "items", shares.alias("shares"), F.explode(F.sequence(F.lit(1), shares)).alias("share"))
    # Several groups per task even out what they hold; a task counts each group without a shuffle of pairs.
    dealt = shared.withColumn("part", F.pmod(F.xxhash64("basket", "share"), F.lit(8 * tasks))).repartition(tasks, "part")
    firsts = dealt.select("part", "items", F.explode(F.sequence("share", size, "shares")).alias("place"))
    pairs = firsts.select("part", F.element_at("items", F.col("place")).alias("item_a"),
                          F.explode(F.slice("items", F.col("place") + 1, size)).alias("item_b"))
    counted = pairs.groupBy("part", "item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
    return (counted.repartition(tasks, "item_a", "item_b").groupBy("item_a", "item_b")
            .agg(F.sum("n").alias("orders_together")))


def frequent_pairs(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Pairs of items in at least ``min_orders`` baskets (``basket``, ``item``, without repeats).

    An item in fewer baskets can't be in such a pair and is dropped before any pairing.
    """
    orders = stored(baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders), "item-orders")
    often = baskets.where("basket IS NOT NULL").join(orders.select("item"), "item", "left_semi")
    whole = stored(often.groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("items")), "frequent-items")
    pairs = count_pairs(whole).where(F.col("orders_together") >= min_orders)
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    return pairs


def mart_product_affinity(src: Sources, min_orders: int = 10) -> DataFrame:
    """Support, confidence both ways and lift of items that share store tickets."""
    lines = src.store_sales.where(valid_sale("ss_net_paid", "ss_quantity"))
    baskets = stored(lines.select(F.col("ss_ticket_number").alias("basket"), F.col("ss_item_sk").alias("item")).distinct(), "baskets")
    n = baskets.select("basket").distinct().count()
    together = F.col("orders_together")
    return frequent_pairs(baskets, min_orders).select(
        "item_a", "item_b", "orders_together", (together / F.lit(n)).alias("support"),
        (together / F.col("orders_a")).alias("confidence_a_to_b"), (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together.cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


mart_product_affinity_job = source_job(mart_product_affinity)

MART_PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales WHERE ss_net_paid IS NOT NULL AND ss_quantity > 0),
     n AS (SELECT i, COUNT(*) AS n FROM b GROUP BY 1),
     p AS (SELECT x.i AS a, y.i AS b, COUNT(*) AS n FROM b x JOIN b y ON x.t = y.t AND x.i < y.i GROUP BY 1, 2 HAVING COUNT(*) >= 10),
     t AS (SELECT COUNT(DISTINCT t) AS n FROM b)
SELECT p.a AS item_a, p.b AS item_b, p.n AS orders_together, p.n / t.n AS support, p.n / na.n AS confidence_a_to_b,
       p.n / nb.n AS confidence_b_to_a, CAST(p.n AS DOUBLE) * t.n / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.i = p.a JOIN n nb ON nb.i = p.b CROSS JOIN t
"""
