"""Erasing customers on request from every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored
from tillroll.sources.keyed import BUCKET, KeyedTable

#: Requests for up to so many customers (16 MB of keys) go to every executor, and no stored row is shuffled.
SENT_WHOLE = 2_000_000

#: Key by which each table is stored, its customer columns, and whether their rows go.
CUSTOMER_TABLES = {
    "shopper": ("c_customer_sk", ["c_customer_sk"], True),
    "customer_changes": ("customer_sk", ["customer_sk"], True),
    "store_sales": ("ss_ticket_number", ["ss_customer_sk"], False),
    "web_sales": ("ws_order_number", ["ws_bill_customer_sk", "ws_ship_customer_sk"], False),
    "catalog_sales": ("cs_order_number", ["cs_bill_customer_sk", "cs_ship_customer_sk"], False),
    "store_returns": ("sr_ticket_number", ["sr_customer_sk"], False),
    "web_returns": ("wr_order_number", ["wr_refunded_customer_sk"], False),
}


def erase(table: KeyedTable, requests: DataFrame, columns: list[str], delete: bool) -> tuple[int, int, int]:
    """Delete or unlink the rows of customers in ``requests`` (one column, ``customer``).

    Unlinked rows lose the key alone, so totals stay.  Returns the rows before, the rows
    that were hit, and the rows after.  Buckets without a hit aren't written.
    """
    rows, wanted = table.stored_rows(), requests.distinct()
    names = rows.columns
    few = wanted.count() <= SENT_WHOLE
    if few:
        wanted = F.broadcast(wanted)
    for c in columns:
        one = wanted.select(F.col("customer").alias(f"_{c}"))
        rows = rows.join(one, F.col(c) == F.col(f"_{c}"), "left")
    hit = F.greatest(F.lit(False), *[F.col(f"_{c}").isNotNull() for c in columns])
    counts = rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hits")).collect()
    touched = [r[BUCKET] for r in counts if r["hits"]]
    rows = rows.where(F.col(BUCKET).isin(touched))
    if delete:
        rows = rows.where(~hit)
    else:
        rows = rows.withColumns({c: F.when(F.col(f"_{c}").isNull(), F.col(c)) for c in columns})
    table.rewrite(rows.select(names), touched, clustered=few)
    return sum(r["n"] for r in counts), sum(r["hits"] for r in counts), table.stored_rows().count()


def erase_customers(tables: dict[str, KeyedTable], requests: DataFrame) -> DataFrame:
    """Erase ``requests`` from all stored tables; one row of counts per table."""
    rows, requests = [], stored(requests.distinct(), "erasure-requests")
    for name, table in tables.items():
        _, columns, delete = CUSTOMER_TABLES[name]
        before, hits, after = erase(table, requests, columns, delete)
        rows.append((name, before, hits if delete else 0, 0 if delete else hits, after))
    return requests.sparkSession.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_unlinked bigint, rows_after bigint")
