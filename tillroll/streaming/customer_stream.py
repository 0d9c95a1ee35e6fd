"""The type 2 customer history maintained from the change feed as a stream.

Each micro-batch is appended to a change log (per batch id, so a replayed
batch overwrites itself).  The history of every key the batch touched is
then rebuilt from that key's full change log, which places late changes in
date order and ignores replays; other keys keep their rows.  A key's log
is bounded by one row per day after de-duplication, so the rebuild never
gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import scd
from tillroll.plans.customers import KEY, TRACKED
from tillroll.session import run_dir
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.sinks import Warehouse
from tillroll.streaming.common import read_stream, run_until_caught_up


BUCKETS = 64


def key_bucket() -> Column:
    """A stable bucket of the customer key, used to partition the change log."""
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(BUCKETS)).cast("int")


def apply_changes(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of changes into the log and the history.

    The log is partitioned by key bucket and batch id: a replayed batch
    rewrites exactly its own partitions, and rebuilding the touched keys
    reads only their buckets.  An empty batch changes nothing.
    """
    if batch.isEmpty():
        return
    logged = batch.withColumns({"_bucket": key_bucket(), "batch_id": F.lit(batch_id)})
    wh.write(logged, "bronze", "customer_change_log", "append_partition",
             partition_by=["_bucket", "batch_id"])
    log = wh.read("bronze", "customer_change_log")
    touched = (log.filter(F.col("batch_id") == batch_id)
               .select("_bucket", KEY).distinct())
    log = log.join(touched, ["_bucket", KEY], "left_semi")
    rebuilt = scd.scd2_history(log, KEY, TRACKED).withColumn("_bucket", key_bucket())
    if wh.exists("silver", "customer_history"):
        history = wh.read("silver", "customer_history")
        kept = (history.join(touched.select("_bucket").distinct(), "_bucket", "left_semi")
                .join(touched.select(KEY), KEY, "left_anti"))
        rebuilt = kept.select(rebuilt.columns).unionByName(rebuilt)
    # Only the touched buckets are rewritten; the others stay as they are.
    wh.write(rebuilt, "silver", "customer_history", "append_partition",
             partition_by=["_bucket"])


def start_customer_stream(spark: SparkSession, source_dir: str, wh: Warehouse,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Keep the history current; ``available_now=False`` runs every minute."""
    changes = read_stream(spark, source_dir, "customer_changes",
                          max_files_per_trigger)
    writer = (changes.writeStream.foreachBatch(
                  lambda df, bid: apply_changes(wh, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_customer_scd2_job(spark: SparkSession, source_dir: str,
                             root: str | None = None) -> DataFrame:
    """Run the stream until caught up; return the history it maintains.

    A later run with the same ``root`` goes on where the last one stopped;
    without one the stream starts afresh.
    """
    root = root or run_dir(spark, "stream_customer_scd2")
    wh = Warehouse(spark, root)
    run_until_caught_up(start_customer_stream(spark, source_dir, wh,
                                              f"{root}/_checkpoints/scd2"))
    if not wh.exists("silver", "customer_history"):  # no change has arrived yet
        none = spark.createDataFrame([], SCHEMAS["customer_changes"])
        return scd.scd2_history(none, KEY, TRACKED)
    return wh.read("silver", "customer_history").drop("_bucket")
