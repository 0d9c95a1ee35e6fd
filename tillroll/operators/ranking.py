"""Exact ranks over a whole table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> tuple[DataFrame, int]:
    """``df`` with each row's place from 1 under ``order``, and the number of rows.

    Rows are dealt into ranges of the order, numbered within their range, and moved on
    by the sizes of the ranges before, so no task sees more than one range.  Only the
    sizes, one number per range, pass through the driver.  The order must be total.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranks")
    sizes = sorted(map(tuple, ranges.groupBy("_range").count().collect()))
    ends = list(accumulate(n for _, n in sizes))
    before = df.sparkSession.createDataFrame(
        [(r, end - n) for (r, n), end in zip(sizes, ends)], "_range int, _before bigint")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = (ranges.join(F.broadcast(before), "_range")
              .withColumn(name, F.col("_before") + place).drop("_range", "_before"))
    return ranked, ends[-1] if ends else 0
