"""Configured jobs, quality checks and the read-only SQL entry."""

from __future__ import annotations

import tempfile

import pytest

from conftest import rows_of
from tillroll.operators import quality
from tillroll.plans.configured import build_layers, load_config, run_pipeline
from tillroll.plans.maintenance import WriteRejected, register_views, run_readonly_sql
from tillroll.sources import Sources, Warehouse


def test_each_filter_applies_on_its_own(spark):
    config = load_config("store_sales")
    config["silver"]["filters"] = ["raw_quantity > 0 OR raw_quantity IS NULL",
                                   "raw_net_paid IS NOT NULL"]
    # Made-up sales lines: a negative quantity, a missing amount, a good line.
    raw = spark.createDataFrame(
        [(1, 1, None, None, None, -1, 5.0, 1.0), (2, 1, None, None, None, 2, None, 1.0),
         (3, 1, None, None, None, 2, 3.0, None)],
        "ss_ticket_number bigint, ss_item_sk bigint, ss_customer_sk bigint, "
        "ss_store_sk bigint, ss_sold_date_sk bigint, ss_quantity int, "
        "ss_net_paid double, ss_net_profit double")
    bronze, silver_of, _ = build_layers(raw, config)
    assert [r.order_id for r in silver_of(bronze).collect()] == [3]


def test_rerun_keeps_layer_tables(spark, data_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    config = load_config("inventory")
    first = run_pipeline(spark, config, data_dir, wh)
    gold = sorted(rows_of(wh.read("gold", "inventory_summary")))
    second = run_pipeline(spark, config, data_dir, wh)
    assert first.counts == second.counts
    assert gold == sorted(rows_of(wh.read("gold", "inventory_summary")))


def test_checks_fail_on_bad_rows_and_pass_on_good(spark):
    bad = spark.createDataFrame([(1, "Y"), (1, "y"), (None, "N")], "k bigint, f string")
    good = spark.createDataFrame([(1, "Y"), (2, None)], "k bigint, f string")
    parent = spark.createDataFrame([(1,)], "k bigint")
    rep = quality.report({
        "nn": quality.not_null(bad, "k"), "uq": quality.unique(bad, ["k"]),
        "av": quality.accepted_values(bad, "f", ["Y", "N"]),
        "rel": quality.relationships(bad, parent.withColumnRenamed("k", "p"), "k", "p"),
        "good_nn": quality.not_null(good, "k"),
        "good_av": quality.accepted_values(good, "f", ["Y", "N"]),
    })
    got = {r.check_name: r.failures for r in rep.collect()}
    assert got == {"nn": 1, "uq": 1, "av": 1, "rel": 0, "good_nn": 0, "good_av": 0}
    with pytest.raises(quality.DataQualityError):
        quality.gate(rep)


def test_adhoc_sql_reads_and_rejects_writes(spark, data_dir):
    register_views(spark, Sources(spark, data_dir))
    n = run_readonly_sql(spark, "WITH t AS (SELECT * FROM store) SELECT COUNT(*) FROM t")
    assert n.first()[0] == 12
    assert run_readonly_sql(spark, "-- first\nSELECT 'a;b' AS x -- last").first()[0] == "a;b"
    assert run_readonly_sql(spark, "SELECT order_date FROM fct_sales_clean").count() > 0
    for text in ["INSERT INTO store SELECT * FROM store",
                 "WITH t AS (SELECT 1) INSERT INTO store SELECT * FROM t",
                 "SELECT 1; DROP TABLE store", "DROP VIEW store",
                 "SELECT java_method('java.lang.System', 'setProperty', 'a', 'b')"]:
        with pytest.raises(WriteRejected):
            run_readonly_sql(spark, text)


def test_csv_extract_uses_declared_schema_and_fails_fast(spark, tmp_path):
    from tillroll.sources import read_source
    folder = tmp_path / "extracts"
    (folder / "store.csv").mkdir(parents=True)
    # A made-up store extract: one good row, then one with a bad employee count.
    (folder / "store.csv" / "part-0.csv").write_text(
        "1,AAAA,2020-01-01,Main,10,500,Hue,HU,VN\n"
        "2,BBBB,2020-01-01,Side,many,500,Hue,HU,VN\n")
    df = read_source(spark, str(folder), "store", fmt="csv")
    assert df.schema["s_number_employees"].dataType.simpleString() == "int"
    with pytest.raises(Exception):
        df.collect()


def test_metrics_at_a_coarser_grain_match_sql(spark, data_dir):
    from conftest import compare_with_sql
    from tillroll.plans import duck
    from tillroll.plans.lines import store_lines
    from tillroll.plans.metrics import metrics
    got = metrics(store_lines(Sources(spark, data_dir)), [], ["revenue", "orders"],
                  grain="quarter", where=["quantity > 1"])
    compare_with_sql(got, f"""
        SELECT CAST(date_trunc('quarter', d_date) AS DATE) AS metric_quarter,
               CAST(SUM(ss_net_paid) AS DOUBLE) AS revenue,
               COUNT(DISTINCT ss_ticket_number) AS orders
        FROM ({duck.CLEAN_STORE_LINES}) WHERE ss_quantity > 1 GROUP BY 1""", data_dir)
