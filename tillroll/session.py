"""Session settings and the shared work folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit large retail facts: adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (the hot item and the
# hot store) and turns sort-merge joins into broadcasts when a side proves small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written tables and stream checkpoints live below it so that they survive
    the loss of any executor.  A local session without that setting uses its
    table warehouse instead; on a cluster that folder may exist on one machine
    only, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tillroll/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from the written files, however many executors are
    lost meanwhile, and the work behind ``df`` is done once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Named intermediate tables of one job in the shared folder.

    Storing a table under a name that is taken deletes the earlier one, after the new one
    is complete.  Loops thus hold one copy of their state.  Only folders made by the same
    object are ever deleted.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.job = spark, job
        self._folders: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once and read back; it must not be read under this name later on."""
        path = run_dir(self.spark, f"{self.job}-{name}")
        df.write.parquet(path)
        self.drop(name)
        self._folders[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that no result reads any more."""
        for path in filter(None, (self._folders.pop(name, None) for name in names)):
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
