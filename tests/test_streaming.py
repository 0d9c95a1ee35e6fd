"""Streams give the batch answer, across several batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import compare_with_sql, rows_of
from tillroll.plans import customers, gold
from tillroll.plans.bronze import STORE_SALES
from tillroll.sources import Sources, Warehouse
from tillroll.streaming.bronze_stream import start_bronze_stream, stream_store_sales_bronze_job
from tillroll.streaming.common import run_until_caught_up
from tillroll.streaming.customer_stream import start_customer_stream
from tillroll.streaming.kpi_stream import start_kpi_stream

TABLES = ("date_dim", "store", "store_sales", "customer_changes")


def split_source(src_dir: str, parts: int) -> str:
    """Copy the tables; deliver store lines and changes as several files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        if name in ("store_sales", "customer_changes"):
            folder = os.path.join(out, f"{name}.parquet")
            os.makedirs(folder)
            step = -(-table.num_rows // parts)
            for i in range(parts):
                pq.write_table(table.slice(i * step, step),
                               os.path.join(folder, f"part-{i:03d}.parquet"))
        else:
            pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return out


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def arriving(request):
    return split_source(request.getfixturevalue(request.param), 4)


def test_bronze_stream_restart_lands_each_row_once(spark, arriving):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, cp = f"{root}/bronze", f"{root}/cp"
    for _ in range(2):
        run_until_caught_up(start_bronze_stream(spark, arriving, target, cp,
                                                max_files_per_trigger=1))
    got = spark.read.parquet(target).drop("_ingested_at")
    source = spark.read.parquet(f"{arriving}/store_sales.parquet").selectExpr(
        *[f"{src} AS {dst}" for src, dst in STORE_SALES.items()])
    assert got.count() == source.count()
    assert got.exceptAll(source).count() == 0


def test_kpi_stream_over_batches_equals_batch_mart(spark, arriving):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    for _ in range(2):
        q = start_kpi_stream(spark, arriving, wh, f"{root}/cp",
                             max_files_per_trigger=1)
        run_until_caught_up(q)
    compare_with_sql(wh.read("gold", "mart_store_sales_kpis"),
                     gold.MART_STORE_SALES_KPIS_SQL, arriving)


def test_customer_stream_equals_batch_history(spark, arriving):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    run_until_caught_up(start_customer_stream(spark, arriving, wh, f"{root}/cp",
                                              max_files_per_trigger=1))
    streamed = wh.read("silver", "customer_history").drop("_bucket")
    batch = customers.history(Sources(spark, arriving))
    assert sorted(rows_of(streamed), key=str) == sorted(rows_of(batch), key=str)


def test_kpi_stream_passes_batches_without_clean_lines(spark, data_dir):
    folder = split_source(data_dir, 2)
    first = os.path.join(folder, "store_sales.parquet", "part-000.parquet")
    lines = pq.read_table(first)
    at = lines.schema.get_field_index("ss_net_paid")
    # Made-up first delivery in which no line was paid.
    unpaid = pa.nulls(lines.num_rows, lines.schema.field(at).type)
    pq.write_table(lines.set_column(at, lines.schema.field(at), unpaid), first)
    os.utime(first, (1, 1))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    run_until_caught_up(start_kpi_stream(spark, folder, wh, f"{root}/cp", max_files_per_trigger=1))
    compare_with_sql(wh.read("gold", "mart_store_sales_kpis"),
                     gold.MART_STORE_SALES_KPIS_SQL, folder)


def test_streaming_jobs_resume_at_their_root(spark, arriving, tmp_path):
    first = rows_of(stream_store_sales_bronze_job(spark, arriving, str(tmp_path)))
    again = rows_of(stream_store_sales_bronze_job(spark, arriving, str(tmp_path)))
    assert sorted(first, key=str) == sorted(again, key=str)
