"""The monthly store KPI mart kept current from a stream of store lines.

Distinct ticket counts cannot be merged from per-batch counts, so each
micro-batch is reduced to one partial row per (store-month group, ticket)
and appended to a partials table, written per batch id so that a replayed
batch overwrites itself.  The groups the batch touched are then recomputed
from all their partials and merged into the mart; untouched groups are
never rescanned.  Lines for months already reported simply touch those
months again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money, ratio
from tillroll.plans.gold import STORE_GRAIN
from tillroll.plans.lines import RAW_STORE_LINE, attach_store, clean_lines
from tillroll.session import run_dir
from tillroll.sources.readers import Sources
from tillroll.sources.sinks import Warehouse
from tillroll.streaming.common import read_stream, run_until_caught_up


def ticket_partials(batch: DataFrame, src: Sources) -> DataFrame:
    """One row per (group, ticket) of a batch's clean lines."""
    lines = attach_store(clean_lines(batch, RAW_STORE_LINE, src), src)
    lines = lines.withColumn("store_id",
                             F.coalesce("store_key", F.lit(0).cast("bigint")))
    return lines.groupBy(*STORE_GRAIN, "order_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("paid").alias("paid"), F.sum("profit").alias("profit"))


def kpis_from_partials(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy(*STORE_GRAIN).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
        F.sum("paid").alias("rev"), F.sum("profit").alias("prof"))
    return agg.select(
        *STORE_GRAIN, "total_orders", "total_units_sold",
        money("rev").alias("total_revenue"), money("prof").alias("total_profit"),
        ratio("rev", "total_orders").alias("average_order_value_aov"),
        ratio("prof", "rev", 100).alias("profit_margin_pct"))


PARTIAL_PARTITIONS = ["sales_year", "sales_month", "batch_id"]


def apply_batch(wh: Warehouse, src: Sources, batch: DataFrame, batch_id: int
                ) -> None:
    """Fold one micro-batch into the partials table and the mart.

    Partials are partitioned by month and batch id: a replayed batch
    rewrites exactly its own partitions, and recomputing the touched groups
    reads only the touched months (the semi join prunes partitions).
    """
    part = ticket_partials(batch, src).withColumn("batch_id", F.lit(batch_id))
    if not wh.write(part, "silver", "kpi_partials", "append_partition",
                    partition_by=PARTIAL_PARTITIONS).rows:
        return  # no clean line, so no month changes
    written = wh.read("silver", "kpi_partials")
    touched = (written.filter(F.col("batch_id") == batch_id)
               .select(*STORE_GRAIN).distinct())
    fresh = kpis_from_partials(written.join(touched, STORE_GRAIN, "left_semi"))
    wh.upsert(fresh, "gold", "mart_store_sales_kpis", STORE_GRAIN)


def start_kpi_stream(spark: SparkSession, source_dir: str, wh: Warehouse,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Keep the mart current; ``available_now=False`` runs every minute."""
    src = Sources(spark, source_dir)
    lines = read_stream(spark, source_dir, "store_sales", max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(
                  lambda df, bid: apply_batch(wh, src, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_store_sales_kpis_job(spark: SparkSession, source_dir: str,
                                root: str | None = None) -> DataFrame:
    """Run the stream until caught up; return the mart it maintains.

    A later run with the same ``root`` goes on where the last one stopped;
    without one the stream starts afresh.
    """
    root = root or run_dir(spark, "stream_store_sales_kpis")
    wh = Warehouse(spark, root)
    run_until_caught_up(start_kpi_stream(spark, source_dir, wh,
                                         f"{root}/_checkpoints/kpis"))
    if not wh.exists("gold", "mart_store_sales_kpis"):  # no clean line so far
        return kpis_from_partials(ticket_partials(
            Sources(spark, source_dir).store_sales.where(F.lit(False)), Sources(spark, source_dir)))
    return wh.read("gold", "mart_store_sales_kpis")
