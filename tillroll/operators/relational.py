"""Relational building blocks shared by the jobs.

All of them are thin, declarative DataFrame transformations, so Catalyst
still prunes columns, pushes filters into the scans and fuses the
projections into whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the source columns of ``mapping`` under their new names."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def derive(df: DataFrame, exprs: Mapping[str, str | Column]) -> DataFrame:
    """Compute columns from SQL expression strings or Columns."""
    return df.select([(F.expr(e) if isinstance(e, str) else e).alias(name)
                      for name, e in exprs.items()])


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, such as a channel label, in front."""
    return df.select(F.lit(value).alias(name), "*")


def run_timestamp() -> datetime:
    """One load time for a whole run, the same instant in every time zone."""
    return datetime.now(timezone.utc)


STAMPS = {"bronze": "_ingested_at", "silver": "_transformed_at",
          "gold": "_calculated_at"}


def stamp(df: DataFrame, layer: str, run_ts: datetime | None = None) -> DataFrame:
    """Add the layer's audit timestamp; one value for the whole run."""
    ts = run_ts or run_timestamp()
    return df.withColumn(STAMPS[layer], F.lit(ts).cast("timestamp"))


def impute(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a business default, column by column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v))
                           for c, v in defaults.items()})


def update_where(df: DataFrame, condition: str | Column,
                 sets: Mapping[str, str | Column]) -> DataFrame:
    """Row update as a projection: every right-hand side sees the old row.

    ``sets`` maps a column to its new value (an SQL expression or Column)
    for the rows meeting ``condition``; other rows keep their values.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.withColumns({
        c: F.when(cond, F.expr(v) if isinstance(v, str) else v).otherwise(F.col(c))
        for c, v in sets.items()})


def where_all(df: DataFrame, predicates: Iterable[str | Column]) -> DataFrame:
    """Apply every predicate on its own; an empty list keeps all rows.

    Each predicate is its own filter, so an ``OR`` inside one of them can
    never widen another.
    """
    for p in predicates:
        df = df.filter(F.expr(p) if isinstance(p, str) else p)
    return df


def where_in(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Optional multiselect filter: no selection keeps every row."""
    values = list(values or [])
    return df.filter(F.col(column).isin(values)) if values else df


def union_channels(parts: Mapping[str, DataFrame], label: str = "channel"
                   ) -> DataFrame:
    """``UNION ALL`` of per-channel frames, each tagged with its label."""
    frames = [tag(df, label, name) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           how: str = "left", bounded: bool = False) -> DataFrame:
    """Join a fact to a dimension on one key.

    ``bounded`` marks a dimension whose size does not grow with the data
    (calendar, stores, warehouses, demographics); it is broadcast, so the
    fact is never shuffled for it.  A growing dimension is joined without a
    hint: the planner broadcasts it only when its estimated size is under
    the broadcast limit, and adaptive execution re-plans from the real
    size and splits skewed keys otherwise.
    """
    side = F.broadcast(dim) if bounded else dim
    joined = fact.join(side, fact[fact_key] == side[dim_key], how)
    return joined.drop(side[dim_key]) if dim_key != fact_key else joined


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Highest ``k`` rows by ``order`` (planned as a bounded top-k)."""
    return df.orderBy(*order).limit(k)
