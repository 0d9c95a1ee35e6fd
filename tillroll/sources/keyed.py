"""Stored tables whose rows can be updated without rewriting the rest.

Rows lie in buckets of their key, one partition folder each.  A change copies only the
buckets that hold a changed row; every other file keeps its name and time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.relational import update_where
from tillroll.session import stored
from tillroll.sources.sinks import Warehouse, merge_rows

BUCKET = "_bucket"


class RepeatedKeys(ValueError):
    """The source of a merge has several rows for one key."""


class KeyedTable:
    """A table of ``wh``, dealt by ``keys`` into ``buckets``; the keys of a row never change."""

    def __init__(self, wh: Warehouse, layer: str, name: str, keys: list[str], buckets: int = 64) -> None:
        self.wh, self.layer, self.name, self.keys, self.buckets = wh, layer, name, keys, buckets

    def dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def create(self, df: DataFrame) -> int:
        """Store ``df`` as the whole table; returns its rows."""
        return self.wh.write(self.dealt(df), self.layer, self.name, "overwrite", [BUCKET]).rows

    def stored_rows(self) -> DataFrame:
        """The rows with their bucket."""
        return self.wh.read(self.layer, self.name)

    def read(self) -> DataFrame:
        return self.stored_rows().drop(BUCKET)

    def rewrite(self, rows: DataFrame, touched: list[int], clustered: bool = False) -> None:
        """Put ``rows`` in the place of all rows of the ``touched`` buckets.

        ``rows`` may read the table and are written once.  ``clustered`` says that they
        still lie as they were stored, so they need no shuffle.
        """
        if not touched:
            return
        seen = Observation()
        self.wh.write(rows.observe(seen, F.collect_set(BUCKET).alias("left")),  # as many as buckets at most
                      self.layer, self.name, "append_partition", [BUCKET], clustered)
        for bucket in set(touched) - set(seen.get["left"]):
            self.wh.set_aside(self.layer, self.name, f"{BUCKET}={bucket}")

    @staticmethod
    def buckets_of(rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(BUCKET).distinct().collect()]

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Drop every row with one of ``keys`` and add ``rows``, which have only such keys."""
        keys = self.dealt(keys.select(*self.keys)).distinct()
        touched = self.buckets_of(keys)
        same = [F.col(f"t.{k}").eqNullSafe(F.col(f"k.{k}")) for k in [BUCKET, *self.keys]]
        old = self.stored_rows().where(F.col(BUCKET).isin(touched)).alias("t")
        others = old.join(keys.alias("k"), same, "left_anti")
        self.rewrite(others.unionByName(self.dealt(rows)), touched)

    def merge(self, source: DataFrame, update_columns: list[str] | None = None) -> None:
        """Update rows whose key ``source`` has, and insert its new keys.

        A key that stands twice in ``source`` is an error: which row should win?
        """
        source = stored(self.dealt(source), f"merge-{self.name}")
        twice = source.groupBy(*self.keys).count().where("count > 1").first()
        if twice:
            raise RepeatedKeys(f"{self.name}: several source rows for {twice.asDict()}")
        touched = self.buckets_of(source)
        old = self.stored_rows().where(F.col(BUCKET).isin(touched))
        self.rewrite(merge_rows(old, source, [BUCKET, *self.keys], update_columns), touched)

    def update_where(self, condition: str | Column, sets: Mapping[str, str | Column]) -> None:
        """Set columns of the rows that meet ``condition``."""
        rows = self.stored_rows()
        touched = self.buckets_of(rows.where(condition))
        self.rewrite(update_where(rows.where(F.col(BUCKET).isin(touched)), condition, sets), touched)
