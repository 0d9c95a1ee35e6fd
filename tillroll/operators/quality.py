"""Data quality checks.  Each check returns its violating rows and passes
when there are none; a report counts the violations of many checks in one
Spark job and a gate fails the run when any check fails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """At least one data quality check failed."""


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count.

    A plain aggregation: map-side partial counts keep a hot key cheap.
    """
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose non-NULL ``column`` is outside ``values`` (exact match)."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def relationships(child: DataFrame, parent: DataFrame, child_key: str,
                  parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti join)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return (child.filter(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_parent_key"), "left_anti"))


def singular(spark, sql: str) -> DataFrame:
    """A business-rule check written as a query returning violating rows."""
    return spark.sql(sql)


WEIGHT = "_rows"


def relationships_counted(child: DataFrame, parent: DataFrame, child_key: str,
                          parent_key: str, bounded_parent: bool = False
                          ) -> DataFrame:
    """Orphan keys of ``child`` with the number of rows carrying each.

    Child rows are counted per key first (map-side), so the anti join sees
    one row per key instead of every row of a hot key.  The result's
    ``_rows`` column weighs each key in a ``report``.
    """
    per_key = (child.filter(F.col(child_key).isNotNull())
               .groupBy(child_key).agg(F.count(F.lit(1)).alias(WEIGHT)))
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    if bounded_parent:
        keys = F.broadcast(keys)
    return per_key.join(keys, F.col(child_key) == F.col("_parent_key"),
                        "left_anti")


def report(checks: Mapping[str, DataFrame], name_col: str = "check_name"
           ) -> DataFrame:
    """One row per check: its name, failures and whether it passed.

    A violation frame with a ``_rows`` column counts that many rows per
    violation; otherwise each row is one violation.
    """
    def failures(df: DataFrame):
        n = F.sum(WEIGHT) if WEIGHT in df.columns else F.count(F.lit(1))
        return F.coalesce(n, F.lit(0)).cast("bigint").alias("failures")

    rows = [df.agg(failures(df)).select(F.lit(name).alias(name_col), "failures")
            for name, df in checks.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == 0)


def gate(result: DataFrame, name_col: str = "check_name") -> DataFrame:
    """Raise ``DataQualityError`` if any check of a report failed.

    The report holds one row per check, so it is collected once; the rows
    that were judged are returned, and nothing is recounted later.
    """
    rows = result.collect()
    failed = [r[name_col] for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError(f"failed checks: {', '.join(failed)}")
    return result.sparkSession.createDataFrame(rows, result.schema)
