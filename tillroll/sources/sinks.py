"""Writing layer tables: create-if-absent, overwrite, append, upsert, views.

Tables are Parquet folders below one root, ``<root>/<layer>/<table>``, and
are also registered in the session catalog as ``<prefix>_<layer>.<table>``
so that SQL can name them.  Plain Parquet has no transactions: a full write
goes to a staging folder, which takes the table's place once it is complete.
A failed write so leaves the old table as it was.  Concurrent writers of one
table are not guarded against.
"""

from __future__ import annotations

import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")

log = logging.getLogger(__name__)


@dataclass
class WriteResult:
    table: str
    written: bool
    rows: int | None


class Warehouse:
    """Layered Parquet tables below ``root``, registered in the catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "retail"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._ensured: set[str] = set()
        self._made: set[str] = set()

    # -- naming ---------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    # -- catalog --------------------------------------------------------
    def ensure_layers(self, layers=LAYERS) -> None:
        """Create the layer schemas if absent."""
        for layer in layers:
            if layer in self._ensured:
                continue
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                f"LOCATION '{self.root}/{layer}'")
            self._ensured.add(layer)

    def register(self, layer: str, name: str, schema=None,
                 partition_by: list[str] | None = None) -> None:
        """Name the table in the catalog as ``<prefix>_<layer>.<name>``.

        A table already named is refreshed so that its next read lists the
        new files.  The table keeps pointing at the folder; nothing is copied.
        """
        self.ensure_layers([layer])
        qualified = self.qualified(layer, name)
        if self.spark.catalog.tableExists(qualified):
            if self._location(qualified) == self._location_of(self.path(layer, name)):
                self.spark.catalog.refreshTable(qualified)
                return
            # The name points at another warehouse's folder: re-point it.  The
            # table is external, so dropping the name leaves every file alone.
            self.spark.sql(f"DROP TABLE {qualified}")
        if schema is None or partition_by:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} "
                           f"USING parquet LOCATION '{self.path(layer, name)}'")
        else:
            self.spark.catalog.createTable(qualified, path=self.path(layer, name),
                                           source="parquet", schema=schema)

    def _location(self, qualified: str) -> str:
        rows = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")
                .filter("col_name = 'Location'").collect())
        return self._location_of(rows[0]["data_type"]) if rows else ""

    def _location_of(self, path: str) -> str:
        fs, hpath = self._fs(path)
        return str(fs.makeQualified(hpath)).rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def exists(self, layer: str, name: str) -> bool:
        """A table exists once a write to it has committed.

        A plain write commits a ``_SUCCESS`` marker.  A partition rewrite
        moves finished partition folders into place only at commit, so a
        visible partition folder means a committed write too.
        """
        fs, root = self._fs(self.path(layer, name))
        if not fs.exists(root):
            return False
        if fs.exists(self._fs(f"{self.path(layer, name)}/_SUCCESS")[1]):
            return True
        return any("=" in st.getPath().getName()
                   and not st.getPath().getName().startswith(".")
                   for st in fs.listStatus(root))

    # -- reads ----------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        """The stored rows; a partitioned table without any keeps its schema too."""
        path = self.path(layer, name)
        fs, noted = self._fs(f"{path}/_schema")
        if fs.exists(noted) and not any("=" in st.getPath().getName() for st in fs.listStatus(noted.getParent())):
            schema = StructType.fromJson(json.loads(self.spark.read.text(f"{path}/_schema/*").first()[0]))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    # -- writes ---------------------------------------------------------
    def _write(self, df: DataFrame, path: str, mode: str,
               partition_by: list[str] | None,
               options: dict[str, str] | None = None, clustered: bool = False) -> int:
        obs = Observation()
        if partition_by and not clustered:
            # Rebalance on the partition columns: each partition folder gets
            # few, large files however the input is ordered, and adaptive
            # execution splits a hot partition (a peak month) over tasks.
            df = df.hint("rebalance", *partition_by)
        writer = (df.observe(obs, F.count(F.lit(1)).alias("rows")).write
                  .mode(mode).options(**(options or {})))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        if partition_by and not rows:  # no partition, so no file that tells the schema
            fields = sorted(df.schema.fields, key=lambda f: f.name in partition_by)
            self.spark.createDataFrame([(StructType(fields).json(),)], "schema string").coalesce(1).write.mode(
                "overwrite").text(f"{path}/_schema")
        return rows

    def _replace(self, staging: str, layer: str, name: str) -> None:
        """Put a complete table in the place of an older one.

        The older one is kept below ``_replaced`` unless this object wrote it.
        """
        target = self.path(layer, name)
        fs, new = self._fs(staging)
        place = self._fs(target)[1]
        old = self._fs(f"{self.root}/_replaced/{layer}/{name}-{uuid.uuid4().hex[:8]}")[1]
        there = fs.exists(place)
        fs.mkdirs(place.getParent())
        if there:
            fs.mkdirs(old.getParent())
            if not fs.rename(place, old):
                raise OSError(f"cannot move {target} aside")
        if not fs.rename(new, place):
            if there:
                fs.rename(old, place)
            raise OSError(f"cannot move {staging} to {target}")
        if there and target in self._made:
            fs.delete(old, True)
        self._made.add(target)

    def set_aside(self, layer: str, name: str, partition: str) -> None:
        """Take one partition folder out of a table; it is kept below ``_replaced``."""
        fs, old = self._fs(f"{self.path(layer, name)}/{partition}")
        kept = self._fs(f"{self.root}/_replaced/{layer}/{name}-{uuid.uuid4().hex[:8]}/{partition}")[1]
        fs.mkdirs(kept.getParent())
        if not fs.rename(old, kept):
            raise OSError(f"cannot move {old} aside")
        self.spark.catalog.refreshByPath(self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "ignore",
              partition_by: list[str] | None = None, clustered: bool = False) -> WriteResult:
        """Write ``df`` as a layer table and report its row count.

        ``ignore`` creates the table only if absent, so a rerun keeps a
        table already written; ``append`` adds rows; ``overwrite`` rebuilds
        the table, which ``df`` may read;
        ``append_partition`` replaces only the partitions ``df`` holds, so
        rewriting the same batch is idempotent; ``df`` may read the table, as
        Spark moves new partitions into place when all are written.
        ``clustered`` says that each task of ``df`` holds few partitions
        already, so that its rows are written without a shuffle.
        The count is observed during the write, without a second pass.
        """
        target = self.path(layer, name)
        if mode == "ignore" and self.exists(layer, name):
            return WriteResult(self.qualified(layer, name), False, None)
        # The overwrite flavour is stated on every write, so that a session
        # default never turns a full rebuild into a partial one.
        whole, part = ({"partitionOverwriteMode": m} for m in ("static", "dynamic"))
        staging = f"{self.root}/_staging/{layer}/{name}-{uuid.uuid4().hex[:8]}"
        if mode == "append":
            rows = self._write(df, target, "append", partition_by, whole, clustered)
        elif mode == "append_partition":
            rows = self._write(df, target, "overwrite", partition_by, part, clustered)
        else:
            rows = self._write(df, staging, "overwrite", partition_by, whole, clustered)
            self._replace(staging, layer, name)
        if rows or not partition_by:  # without rows there is no partition to list
            self.register(layer, name, df.schema, partition_by)
        log.info("wrote %s rows to %s (%s)", rows, self.qualified(layer, name), mode)
        return WriteResult(self.qualified(layer, name), True, rows)

    def write_many(self, frames: dict[str, DataFrame], layer: str,
                   mode: str = "ignore", parallelism: int = 4
                   ) -> dict[str, WriteResult]:
        """Write independent tables of one layer as concurrent Spark jobs.

        The models of a layer do not read each other, so their jobs can
        share the cluster at once instead of running one after another.
        """
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {name: pool.submit(self.write, df, layer, name, mode)
                       for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def upsert(self, source: DataFrame, layer: str, name: str,
               keys: list[str], update_columns: list[str] | None = None
               ) -> WriteResult:
        """Merge ``source`` into a table: update matches, insert new keys.

        Matched rows take the source's ``update_columns`` (all non-key
        columns by default) and keep their other values; unmatched source
        rows are inserted; other target rows stay.  Keys compare NULL-safe.
        Merging the same source twice leaves the table unchanged.
        """
        if not self.exists(layer, name):
            return self.write(source, layer, name, "overwrite")
        target = self.read(layer, name)
        merged = merge_rows(target, source, keys, update_columns)
        return self.write(merged, layer, name, "overwrite")

    def create_table(self, rows: list, schema: str, layer: str, name: str
                     ) -> WriteResult:
        """Drop and create a small table from literal rows of a typed schema."""
        return self.write(self.spark.createDataFrame(rows, schema), layer, name,
                          "overwrite")

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as a view that stores no data."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str],
               update_columns: list[str] | None = None) -> DataFrame:
    """Upsert as a DataFrame: one full outer join on ``keys``, which ``source`` must not repeat."""
    columns = target.columns
    updates = set(update_columns or [c for c in columns if c not in keys])
    t = target.select([F.col(c).alias(f"t__{c}") for c in columns]
                      + [F.lit(True).alias("t__present")])
    s = source.select([F.col(c).alias(f"s__{c}") for c in source.columns]
                      + [F.lit(True).alias("s__present")])
    cond: Column | None = None
    for k in keys:
        c = F.col(f"t__{k}").eqNullSafe(F.col(f"s__{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full")
    matched = F.col("s__present").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.when(F.col("t__present").isNotNull(), F.col(f"t__{c}"))
                       .otherwise(F.col(f"s__{c}")).alias(c))
        elif c in updates and c in source.columns:
            out.append(F.when(matched, F.col(f"s__{c}"))
                       .otherwise(F.col(f"t__{c}")).alias(c))
        elif c in source.columns:
            out.append(F.when(F.col("t__present").isNotNull(), F.col(f"t__{c}"))
                       .otherwise(F.col(f"s__{c}")).alias(c))
        else:
            out.append(F.col(f"t__{c}").alias(c))
    return joined.select(out)
