r"""Loading customers from text extracts, good and malformed records side by side.

A record is a line; tabs part its fields.  In a field ``\t``, ``\n``, ``\r`` and
``\\`` stand for a tab, a line feed, a carriage return and a backslash, and ``\N`` alone
for NULL, as database exports write them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relational import stamp
from tillroll.sources.sinks import Warehouse

CUSTOMER_FIELDS = ("customer_id", "customer_code", "first_name", "last_name", "email", "birth_country")
SIGNS = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def unescaped(field: Column) -> Column:
    """The value that a field of a record stands for."""
    def part(text: Column) -> Column:  # holds no escaped backslash
        for sign, written in SIGNS.items():
            text = F.replace(text, F.lit(written), F.lit(sign))
        return text
    return F.when(field != "\\N", F.array_join(F.transform(F.split(field, r"\\\\"), part), "\\"))


def parse_customers(records: DataFrame) -> DataFrame:
    """Customers from the lines of ``records`` (``value``), each loaded or with a reason.

    A malformed record keeps what can be read of it, and its text.
    """
    fields = F.split("value", "\t")
    size = len(CUSTOMER_FIELDS)
    values = {name: unescaped(F.get(fields, F.lit(i))) for i, name in enumerate(CUSTOMER_FIELDS)}
    values["customer_id"] = values["customer_id"].try_cast("bigint")
    reason = (F.when(F.size(fields) < size, "MISSING_FIELD").when(F.size(fields) > size, "EXTRA_FIELD")
              .when(values["customer_id"].isNull(), "BAD_KEY"))
    return records.select(*[v.alias(k) for k, v in values.items()], reason.alias("reject_reason"),
                          F.when(reason.isNotNull(), F.col("value")).alias("raw_record"))


def load_customers(wh: Warehouse, path: str) -> DataFrame:
    """Write good records to bronze and malformed ones to the quarantine; returns both."""
    found = parse_customers(wh.spark.read.option("lineSep", "\n").text(path))
    good = F.col("reject_reason").isNull()
    wh.write(stamp(found.where(good).select(*CUSTOMER_FIELDS), "bronze"), "bronze", "customer_extract")
    wh.write(stamp(found.where(~good), "bronze"), "quarantine", "customer_extract")
    return (wh.read("bronze", "customer_extract").unionByName(wh.read("quarantine", "customer_extract"), allowMissingColumns=True)
            .select(*CUSTOMER_FIELDS, "reject_reason", "raw_record"))
