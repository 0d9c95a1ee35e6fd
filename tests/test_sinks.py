"""Write modes, upserts and schema checks of the layer writer."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from tillroll.sources import SchemaMismatch, Warehouse, read_source


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def frame(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string")


def test_ignore_keeps_an_existing_table(spark, wh):
    first = wh.write(frame(spark, [(1, "a")]), "gold", "t", "ignore")
    second = wh.write(frame(spark, [(2, "b")]), "gold", "t", "ignore")
    assert (first.written, first.rows) == (True, 1)
    assert not second.written
    assert rows_of(wh.read("gold", "t")) == [(1, "a")]


def test_append_adds_and_overwrite_reads_its_own_target(spark, wh):
    wh.write(frame(spark, [(1, "a")]), "silver", "t", "overwrite")
    wh.write(frame(spark, [(2, "b")]), "silver", "t", "append")
    current = wh.read("silver", "t")
    wh.write(current.filter("k > 1"), "silver", "t", "overwrite")
    assert rows_of(wh.read("silver", "t")) == [(2, "b")]


def test_upsert_updates_inserts_and_is_idempotent(spark, wh):
    wh.write(frame(spark, [(1, "a"), (2, "b")]), "gold", "t", "overwrite")
    source = frame(spark, [(2, "B"), (3, "c")])
    wh.upsert(source, "gold", "t", ["k"])
    once = sorted(rows_of(wh.read("gold", "t")))
    wh.upsert(source, "gold", "t", ["k"])
    assert once == sorted(rows_of(wh.read("gold", "t"))) == [(1, "a"), (2, "B"), (3, "c")]


def test_partition_rewrite_is_idempotent(spark, wh):
    schema = "k bigint, v string, batch_id int"
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], schema)
    second = spark.createDataFrame([(3, "c", 1)], schema)
    for df in (first, first, second, second):
        wh.write(df, "bronze", "log", "append_partition", partition_by=["batch_id"])
    assert sorted(r.k for r in wh.read("bronze", "log").collect()) == [1, 2, 3]


def test_tables_are_registered_for_sql(spark, wh):
    wh.write(frame(spark, [(1, "a")]), "gold", "named", "overwrite")
    assert spark.table(wh.qualified("gold", "named")).count() == 1


def test_mismatched_source_file_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up warehouse extract whose area column has the wrong type.
    table = pa.table({"w_warehouse_sk": pa.array([1], pa.int64()),
                      "w_warehouse_id": ["A"], "w_warehouse_name": ["x"],
                      "w_warehouse_sq_ft": ["big"], "w_city": ["c"],
                      "w_state": ["s"], "w_country": ["n"]})
    pq.write_table(table, os.path.join(folder, "warehouse.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "warehouse")


def test_update_where_sees_the_old_row(spark):
    from tillroll.operators.relational import update_where
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k bigint, v string, n int")
    out = update_where(df, "k = 1", {"n": "n + 1", "v": "CAST(n AS STRING)"})
    assert sorted(rows_of(out)) == [(1, "10", 11), (2, "b", 20)]


def test_create_table_from_rows(spark, wh):
    wh.create_table([(1, "a")], "k bigint, v string", "silver", "small")
    assert rows_of(wh.read("silver", "small")) == [(1, "a")]


def test_overwrite_replaces_every_partition(spark, wh):
    schema = "k bigint, month int"
    wh.write(spark.createDataFrame([(1, 1), (2, 2)], schema), "silver", "p",
             "overwrite", partition_by=["month"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.write(spark.createDataFrame([(3, 2)], schema), "silver", "p",
                 "overwrite", partition_by=["month"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert rows_of(wh.read("silver", "p")) == [(3, 2)]


def test_merge_matches_a_dictionary_model(spark):
    """Upsert against a plain dictionary on made-up keys, NULL key included."""
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st
    from tillroll.sources import merge_rows

    rows = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]),
                              st.sampled_from(["a", "b", None])),
                    max_size=4, unique_by=lambda t: t[0])

    @settings(max_examples=10, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows, rows)
    def check(target, source):
        schema = "k bigint, v string"
        merged = merge_rows(spark.createDataFrame(target, schema),
                            spark.createDataFrame(source, schema), ["k"])
        model = dict(target)
        model.update(dict(source))
        assert sorted(rows_of(merged), key=str) == sorted(model.items(), key=str)

    check()


def test_incremental_load_appends_or_merges_newer_rows(spark, wh):
    from tillroll.plans.maintenance import incremental_append
    schema = "k bigint, v string, day int"
    wh.write(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), "bronze",
             "t", "overwrite")
    source = spark.createDataFrame([(2, "B", 3), (3, "c", 4), (4, "d", None),
                                    (5, "e", 2)], schema)
    assert incremental_append(wh, "bronze", "t", source, "day", keys=["k"]) == 3
    assert incremental_append(wh, "bronze", "t", source, "day", keys=["k"]) == 3
    assert sorted(rows_of(wh.read("bronze", "t"))) == [
        (1, "a", 1), (2, "B", 3), (3, "c", 4)]


def test_extra_or_missing_columns_are_rejected(spark, tmp_path):
    # Made-up store extracts: one with an extra column, one missing a column.
    base = {"s_store_sk": pa.array([1], pa.int64()), "s_store_id": ["A"],
            "s_rec_start_date": pa.array([None], pa.date32()),
            "s_store_name": ["x"], "s_number_employees": pa.array([1], pa.int32()),
            "s_floor_space": pa.array([1], pa.int32()), "s_city": ["c"],
            "s_state": ["s"], "s_country": ["n"]}
    for i, cols in enumerate([{**base, "s_extra": ["e"]},
                              {k: v for k, v in base.items() if k != "s_city"}]):
        folder = tmp_path / f"d{i}"
        folder.mkdir()
        pq.write_table(pa.table(cols), folder / "store.parquet")
        with pytest.raises(SchemaMismatch):
            read_source(spark, str(folder), "store")


def test_a_table_name_follows_the_latest_warehouse(spark, tmp_path):
    first = Warehouse(spark, str(tmp_path / "a"), prefix="moved")
    second = Warehouse(spark, str(tmp_path / "b"), prefix="moved")
    first.write(frame(spark, [(1, "a")]), "gold", "t", "overwrite")
    second.write(frame(spark, [(2, "b")]), "gold", "t", "overwrite")
    assert rows_of(spark.table("moved_gold.t")) == [(2, "b")]
    assert rows_of(first.read("gold", "t")) == [(1, "a")]


def test_failed_overwrite_keeps_the_old_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    from tillroll.sources import Warehouse
    wh = Warehouse(spark, str(tmp_path), prefix="failing")
    wh.write(spark.range(3), "gold", "kept", "overwrite")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped on purpose")).cast("bigint")).alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        wh.write(broken, "gold", "kept", "overwrite")
    wh.upsert(spark.range(3, 4), "gold", "kept", ["id"])
    assert sorted(r.id for r in wh.read("gold", "kept").collect()) == [0, 1, 2, 3]


def test_every_delivered_file_is_checked(spark, tmp_path):
    # Made-up warehouse deliveries; the second lacks its city, then the first is replaced.
    good = pa.table({"w_warehouse_sk": pa.array([1], pa.int64()), "w_warehouse_id": ["A"],
                     "w_warehouse_name": ["x"], "w_warehouse_sq_ft": pa.array([5], pa.int32()),
                     "w_city": ["c"], "w_state": ["s"], "w_country": ["n"]})
    folder = tmp_path / "warehouse.parquet"
    folder.mkdir()
    pq.write_table(good, folder / "a.parquet")
    assert read_source(spark, str(tmp_path), "warehouse").count() == 1
    pq.write_table(good.drop_columns("w_city"), folder / "b.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "warehouse")
    pq.write_table(good, folder / "b.parquet")
    assert read_source(spark, str(tmp_path), "warehouse").count() == 2
    pq.write_table(good.drop_columns("w_state"), folder / "a.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "warehouse")
