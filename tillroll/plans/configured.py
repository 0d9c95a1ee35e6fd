"""Configuration-driven bronze, silver and gold jobs.

A configuration names a source table and, per layer, its output table:

* ``bronze.columns``: ``{source, target}`` renames of the copied rows;
* ``silver.filters``: SQL predicates over the bronze names, each applied on
  its own; ``silver.transformations``: ``{target, expr}`` SQL expressions;
* ``gold.group_by`` (optional) and ``gold.metrics``: ``{target, expr}``
  aggregate expressions.

Expressions are Spark SQL, evaluated by Catalyst like any other column.
Each layer is written only if absent, so a rerun keeps existing tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import (
    STAMPS, derive, rename, run_timestamp, stamp, where_all,
)
from tillroll.plans.publish import run_warehouse
from tillroll.sources.readers import read_source
from tillroll.sources.sinks import Warehouse


def load_config(name_or_path: str) -> dict:
    """A packaged configuration by name, or a YAML file by path."""
    if name_or_path.endswith((".yaml", ".yml")):
        with open(name_or_path, encoding="utf-8") as f:
            return yaml.safe_load(f)
    text = resources.files("tillroll.plans.configs").joinpath(
        f"{name_or_path}.yaml").read_text(encoding="utf-8")
    return yaml.safe_load(text)


@dataclass
class PipelineRun:
    name: str
    tables: dict[str, tuple[str, str]]
    counts: list[tuple[str, str, int]]


def build_layers(raw: DataFrame, config: dict):
    """The three layer DataFrames a configuration describes (unstamped)."""
    b = config["bronze"]
    mapping = {c["source"]: c["target"] for c in b["columns"]}
    bronze = rename(raw, mapping)
    s = config["silver"]

    def silver_of(bronze_df: DataFrame) -> DataFrame:
        kept = where_all(bronze_df, s.get("filters") or [])
        return derive(kept, {t["target"]: t["expr"] for t in s["transformations"]})

    g = config["gold"]

    def gold_of(silver_df: DataFrame) -> DataFrame:
        metrics = [F.expr(m["expr"]).alias(m["target"]) for m in g["metrics"]]
        keys = g.get("group_by") or []
        return silver_df.groupBy(*keys).agg(*metrics) if keys \
            else silver_df.agg(*metrics)

    return bronze, silver_of, gold_of


def run_pipeline(spark: SparkSession, config: dict, source_dir: str,
                 wh: Warehouse) -> PipelineRun:
    """Run one configured job into ``wh`` and report row counts per layer."""
    ts = run_timestamp()
    wh.ensure_layers()
    raw = read_source(spark, source_dir, config["source"]["table"])
    bronze, silver_of, gold_of = build_layers(raw, config)
    names = {layer: config[layer]["table"] for layer in ("bronze", "silver", "gold")}
    counts = []
    res = wh.write(stamp(bronze, "bronze", ts), "bronze", names["bronze"])
    counts.append(("bronze", names["bronze"], res.rows))
    silver = silver_of(wh.read("bronze", names["bronze"]).drop(STAMPS["bronze"]))
    res = wh.write(stamp(silver, "silver", ts), "silver", names["silver"])
    counts.append(("silver", names["silver"], res.rows))
    gold = gold_of(wh.read("silver", names["silver"]).drop(STAMPS["silver"]))
    res = wh.write(stamp(gold, "gold", ts), "gold", names["gold"])
    counts.append(("gold", names["gold"], res.rows))
    counts = [(layer, t, n if n is not None else wh.read(layer, t).count())
              for layer, t, n in counts]
    tables = {layer: (layer, name) for layer, name in names.items()}
    return PipelineRun(config.get("pipeline_name", names["gold"]), tables, counts)


def _configured(spark: SparkSession, source_dir: str, config_name: str
                ) -> DataFrame:
    config = load_config(config_name)
    wh = run_warehouse(spark, config_name)
    run_pipeline(spark, config, source_dir, wh)
    return wh.read("gold", config["gold"]["table"]).drop(STAMPS["gold"])


def config_store_sales_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packaged store sales configuration: summary per store key."""
    return _configured(spark, source_dir, "store_sales")


def config_inventory_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packaged inventory configuration: stock per warehouse key."""
    return _configured(spark, source_dir, "inventory")


def config_driven_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every packaged configuration; report row counts per layer."""
    rows = []
    for name in ("store_sales", "inventory"):
        run = run_pipeline(spark, load_config(name), source_dir,
                           run_warehouse(spark, name))
        rows += [(run.name, layer, table, n) for layer, table, n in run.counts]
    return spark.createDataFrame(
        rows, "pipeline string, layer string, table_name string, row_count bigint")


CONFIG_STORE_SALES_ETL_SQL = """
SELECT COALESCE(ss_store_sk, 0) AS store_id,
       COUNT(DISTINCT ss_ticket_number) AS total_orders,
       CAST(SUM(ss_quantity) AS BIGINT) AS total_units_sold,
       CAST(ROUND(SUM(ss_net_paid), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(SUM(COALESCE(ss_net_profit, 0)), 2) AS DOUBLE) AS total_profit
FROM store_sales WHERE ss_quantity > 0 AND ss_net_paid IS NOT NULL
GROUP BY 1
"""

CONFIG_INVENTORY_ETL_SQL = """
SELECT inv_warehouse_sk AS warehouse_id,
       CAST(SUM(inv_quantity_on_hand) AS BIGINT) AS total_stocked_units,
       COUNT(DISTINCT inv_item_sk) AS distinct_items_count
FROM inventory WHERE inv_quantity_on_hand >= 0
GROUP BY 1
"""
