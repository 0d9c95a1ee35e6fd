"""Reading raw extracts with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.schemas import COMPLETE_SCHEMAS, OPTIONAL_SCHEMAS, SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Reject, never coerce, a file whose columns or types differ."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: found {found.simpleString()}, "
            f"declared {declared.simpleString()}")


# Parquet files (path, size, time of change) whose schema has been checked.
_CHECKED: set[tuple[str, int, int]] = set()


def check_files(spark: SparkSession, path: str, declared: StructType, name: str) -> None:
    """Check the schema of every Parquet file at ``path`` that is new or has changed.

    Only footers are read, several at a time; files that state the same schema
    are checked through one of them.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        spark.read.parquet(path)  # says that the path is missing
    listed, new = fs.listFiles(root, True), {}
    while listed.hasNext():
        status = listed.next()
        key = (status.getPath().toString(), status.getLen(), status.getModificationTime())
        if key not in _CHECKED and not status.getPath().getName().startswith(("_", ".")):
            new[key] = status

    def stated(status) -> str:
        file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromStatus(status, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=16) as pool:
        one_of_each = dict(zip(pool.map(stated, new.values()), new))
    for file, *_ in one_of_each.values():
        check_schema(spark.read.parquet(file).schema, declared, name)
    _CHECKED.update(new)


def read_source(spark: SparkSession, source_dir: str, name: str,
                fmt: str = "parquet", options: dict[str, str] | None = None
                ) -> DataFrame:
    """Scan raw table ``name`` below ``source_dir`` and check its schema.

    Parquet files carry their own schema, which must equal the declared one;
    every file is checked once, and again if it changes.  The scan then uses
    the declared schema directly.
    CSV and other text formats are read with the declared schema in
    ``FAILFAST`` mode, so a malformed row stops the read.
    """
    declared = COMPLETE_SCHEMAS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        check_files(spark, path, declared, name)
        return spark.read.options(**(options or {})).schema(declared).parquet(path)
    reader = spark.read.schema(declared).option("mode", "FAILFAST")
    return reader.options(**(options or {})).format(fmt).load(path)


def read_optional(spark: SparkSession, source_dir: str, name: str,
                  fmt: str = "parquet") -> DataFrame | None:
    """Scan an extract that not every delivery includes; None when absent.

    The declared columns must be present with their types; extra columns
    are dropped, so a full-width extract works as well as a narrow one.
    """
    declared = OPTIONAL_SCHEMAS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return None
    df = spark.read.format(fmt).load(path) if fmt == "parquet" else \
        spark.read.schema(declared).option("mode", "FAILFAST").format(fmt).load(path)
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [(f.name, f.dataType.simpleString()) for f in declared.fields
               if found.get(f.name) != f.dataType.simpleString()]
    if missing:
        raise SchemaMismatch(f"{name}: missing or mistyped columns {missing}")
    return df.select([f.name for f in declared.fields])


def read_jdbc(spark: SparkSession, url: str, table: str, name: str,
              properties: dict[str, str] | None = None,
              ranges: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read a raw table from a relational database and check its schema.

    ``ranges`` (a numeric column, its lowest and highest value, and a number of
    parts) reads the table over that many connections; give it for large ones.
    """
    split = dict(zip(("column", "lowerBound", "upperBound", "numPartitions"), ranges or ()))
    df = spark.read.jdbc(url, table, properties=properties or {}, **split)
    check_schema(df.schema, SCHEMAS[name], name)
    return df


class Sources:
    """Lazily scanned raw tables of one source folder.

    Each attribute is a DataFrame over one extract; column pruning and
    filter pushdown reach the scan because nothing is cached.  Extracts are
    Parquet by default; ``fmt`` and ``options`` read CSV or JSON instead.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.options = options
        self._optional: dict[str, DataFrame | None] = {}

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, self.fmt,
                           self.options)

    def optional(self, name: str) -> DataFrame | None:
        """An extract that may be missing from this delivery (else None)."""
        if name not in self._optional:
            self._optional[name] = read_optional(self.spark, self.source_dir,
                                                 name, self.fmt)
        return self._optional[name]

    @cached_property
    def store_sales(self) -> DataFrame:
        return self.table("store_sales")

    @cached_property
    def web_sales(self) -> DataFrame:
        return self.table("web_sales")

    @cached_property
    def store_returns(self) -> DataFrame:
        return self.table("store_returns")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def customer_changes(self) -> DataFrame:
        return self.table("customer_changes")

    @cached_property
    def item(self) -> DataFrame:
        return self.table("item")

    @cached_property
    def shopper(self) -> DataFrame:
        return self.table("shopper")

    @cached_property
    def customer_address(self) -> DataFrame:
        return self.table("customer_address")

    @cached_property
    def date_dim(self) -> DataFrame:
        return self.table("date_dim")

    @cached_property
    def store(self) -> DataFrame:
        return self.table("store")

    @cached_property
    def warehouse(self) -> DataFrame:
        return self.table("warehouse")

    @cached_property
    def customer_demographics(self) -> DataFrame:
        return self.table("customer_demographics")
