"""Sources and sinks: declared raw schemas, readers and layer writers."""

from tillroll.sources.readers import (
    SchemaMismatch, Sources, read_jdbc, read_optional, read_source,
)
from tillroll.sources.schemas import BOUNDED_DIMENSIONS, OPTIONAL_SCHEMAS, SCHEMAS
from tillroll.sources.sinks import Warehouse, WriteResult, merge_rows

__all__ = ["BOUNDED_DIMENSIONS", "OPTIONAL_SCHEMAS", "SCHEMAS", "SchemaMismatch",
           "Sources", "Warehouse", "WriteResult", "merge_rows", "read_jdbc",
           "read_optional", "read_source"]
