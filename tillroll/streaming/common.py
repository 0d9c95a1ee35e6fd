"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of ``table`` with its declared schema.

    ``source_dir/<table>.parquet`` may be one file or a folder that new
    files land in.  The schema is fixed up front and never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob pattern matches the table whether it is one file or a folder
    # of arriving files, and keeps the source folder out of the table.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{table}.parquet}}")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now stream has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
