"""Continuous ingestion of store sales files into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import rename
from tillroll.plans.bronze import STORE_SALES
from tillroll.session import run_dir
from tillroll.streaming.common import read_stream, run_until_caught_up


def start_bronze_stream(spark: SparkSession, source_dir: str, target: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Stream store sales lines into a bronze Parquet table.

    The file sink commits each micro-batch through its own log together with
    the checkpointed source offsets, so every source row lands exactly once
    even when the job stops and restarts mid-way.  ``_ingested_at`` is the
    time of the micro-batch that wrote the row.
    """
    lines = rename(read_stream(spark, source_dir, "store_sales",
                               max_files_per_trigger), STORE_SALES)
    lines = lines.withColumn("_ingested_at", F.current_timestamp())
    writer = (lines.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def stream_store_sales_bronze_job(spark: SparkSession, source_dir: str,
                                  root: str | None = None) -> DataFrame:
    """Run the stream until caught up; return the bronze table it wrote.

    A later run with the same ``root`` goes on where the last one stopped;
    without one the stream starts afresh.
    """
    root = root or run_dir(spark, "stream_store_sales_bronze")
    target, checkpoint = f"{root}/bronze/store_sales", f"{root}/_checkpoints/bronze"
    run_until_caught_up(start_bronze_stream(spark, source_dir, target, checkpoint))
    return spark.read.parquet(target)
