"""Landing a complete delivery in the bronze layer of a build target."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.relational import run_timestamp
from tillroll.plans.bronze import LANDING, ingest
from tillroll.session import run_dir
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse

#: Build targets and the prefix of their schemas.
TARGETS = {"stg": "stg", "dev": "retail"}
#: Names of landed tables that don't follow from the source table's.
RENAMED = {"shopper": "stg_customer"}

_ENTRY = "schema_name string, table_name string, row_count bigint"


def target_warehouse(spark: SparkSession, root: str, target: str = "stg") -> Warehouse:
    """The warehouse of one build target: its own folder below ``root`` and its own schemas."""
    return Warehouse(spark, f"{root}/{target}", TARGETS[target])


def load_bronze(wh: Warehouse, src: Sources, parallelism: int = 4) -> DataFrame:
    """Land every extract whole; return the load manifest, one entry per table.

    A table's entry, with its row count, is written once its rows are in place.  A load
    that was stopped goes on where it was: tables with an entry stay, and whatever there
    is of the others is replaced.  A file whose columns or types differ fails the load.
    """
    wh.ensure_layers(["bronze"])
    at = run_timestamp()
    frames = {RENAMED.get(t, f"stg_{t}"): ingest(src.table(t), m, at) for t, m in LANDING.items()}

    def land(name: str) -> None:
        if not wh.exists("manifest", name):
            rows = wh.write(frames[name], "bronze", name, "overwrite").rows
            entry = wh.spark.createDataFrame([(wh.database("bronze"), name, rows)], _ENTRY)
            entry.coalesce(1).write.mode("overwrite").parquet(wh.path("manifest", name))
        else:
            wh.register("bronze", name)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(land, frames))
    return wh.spark.read.schema(_ENTRY).parquet(*[wh.path("manifest", name) for name in frames])


def bronze_layer_load_job(spark: SparkSession, source_dir: str, target: str = "stg", root: str | None = None) -> DataFrame:
    """Land all extracts for ``target`` and report rows per table; the same ``root`` resumes a load."""
    root = root or run_dir(spark, "bronze-layer")
    return load_bronze(target_warehouse(spark, root, target), Sources(spark, source_dir))


BRONZE_LAYER_LOAD_SQL = " UNION ALL ".join(
    f"SELECT 'stg_bronze' AS schema_name, '{RENAMED.get(t, f'stg_{t}')}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in LANDING)
