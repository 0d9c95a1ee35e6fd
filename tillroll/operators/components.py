"""Groups of rows that hang together through chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import Scratch


def connected(links: DataFrame, job: str = "connected") -> DataFrame:
    """``node`` and ``root``, the smallest id it is connected to, from links ``a``, ``b``.

    Nodes whose only links are to themselves are left out.  Two steps alternate until
    nothing changes: every node passes the smallest neighbour it knows to its larger
    neighbours, then to its smaller ones.  Chains shrink by a factor each time, and only
    minima are gathered per node.  Minima are stored before links are joined to them, which
    lets adaptive execution split the links of a node that has very many.
    """
    scratch = Scratch(links.sparkSession, job)

    def least(df: DataFrame) -> DataFrame:
        return scratch.store(df.groupBy("a").agg(F.min("b").alias("m")), "least")

    links = scratch.store(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            scratch.drop("least", "passed")
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        # Up: the larger neighbours of a node link to its minimum, which may be the node.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        passed = scratch.store(both.join(least(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct(), "passed")
        # Down: the smaller neighbours do, and so does the node.
        low = least(passed)
        down = passed.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = scratch.store(down.union(low).distinct(), "links")
