"""Writing a job's result to its layer and reading it back."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.relational import STAMPS, stamp
from tillroll.session import run_dir
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse


def source_job(build: Callable[[Sources], DataFrame]
               ) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a job over ``Sources`` into a job over ``(spark, source_dir)``."""
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Sources(spark, source_dir))
    job.__name__ = f"{build.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = build.__doc__
    return job


def run_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A warehouse in a fresh folder below the shared folder."""
    return Warehouse(spark, run_dir(spark, job))


def publish(wh: Warehouse, df: DataFrame, layer: str, name: str,
            run_ts: datetime | None = None, mode: str = "ignore") -> DataFrame:
    """Stamp ``df`` for its layer, write it, and return the stored table."""
    wh.write(stamp(df, layer, run_ts), layer, name, mode)
    return wh.read(layer, name)


def publish_gold(spark: SparkSession, source_dir: str, name: str,
                 build: Callable[[Sources], DataFrame]) -> DataFrame:
    """Build a gold mart, write it with its calculation time, return its rows."""
    wh = run_warehouse(spark, name)
    stored = publish(wh, build(Sources(spark, source_dir)), "gold", name)
    return stored.drop(STAMPS["gold"])
