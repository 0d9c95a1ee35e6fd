"""Bringing stored sales in line with a source that corrects and withdraws tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored
from tillroll.sources.keyed import KeyedTable


def fingerprints(lines: DataFrame, key: str) -> DataFrame:
    """Number of lines per ``key`` and two sums of line hashes.

    Sums don't depend on the lines' order and count repeated ones, and are added up where
    the lines lie.  NULLs are marked, as the hash itself passes over them.
    """
    cells = [c for name in lines.columns for c in (F.col(name).isNull(), F.col(name))]
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)])


def differences(held: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys whose collections of lines differ: how, and the number of lines on each side."""
    a, b = fingerprints(held, key).alias("a"), fingerprints(source, key).alias("b")
    differ = ~F.struct("a.lines", "a.sum_1", "a.sum_2").eqNullSafe(F.struct("b.lines", "b.sum_1", "b.sum_2"))
    kind = F.when(F.col("a.lines").isNull(), "NEW").when(F.col("b.lines").isNull(), "WITHDRAWN").otherwise("CHANGED")
    return a.join(b, F.col(f"a.{key}") == F.col(f"b.{key}"), "full").where(differ).select(
        F.coalesce(f"a.{key}", f"b.{key}").alias(key), kind.alias("change_type"),
        F.coalesce("a.lines", F.lit(0)).alias("stored_lines"), F.coalesce("b.lines", F.lit(0)).alias("source_lines"))


def sync(table: KeyedTable, source: DataFrame) -> DataFrame:
    """Make ``table`` hold exactly the lines of ``source``; returns what differed before.

    Dates play no part, so late and corrected tickets are found like new ones.  Only
    buckets with a ticket that differs are written.
    """
    key, = table.keys
    found = stored(differences(table.read(), source, key), "differences")
    table.replace(found, source.join(found.select(key), key, "left_semi").select(source.columns))
    return found
