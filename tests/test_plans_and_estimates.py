"""Physical plans stay JVM-side, prune and push down; estimates stay close."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from conftest import duck
from tillroll.plans import gold, maintenance
from tillroll.sources import Sources


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_store_kpis_plan(spark, data_dir):
    text = plan_text(gold.mart_store_sales_kpis(Sources(spark, data_dir)))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text
    pushed = text.split("PushedFilters:")[1].splitlines()[0]
    for f in ("IsNotNull(ss_net_paid)", "GreaterThan(ss_quantity,0)",
              "IsNotNull(ss_sold_date_sk)"):
        assert f in pushed
    scan = text.split("ReadSchema:")[1].splitlines()[0]
    assert "ss_list_price" not in scan and "ss_promo_sk" not in scan


def test_approximate_counts_within_five_percent(spark, mid_dir):
    approx = maintenance.approx_store_sales_kpis(Sources(spark, mid_dir)).collect()
    _, exact = duck("""
        SELECT d.d_year, d.d_moy, COALESCE(ss_store_sk, 0),
               COUNT(DISTINCT ss_ticket_number)
        FROM store_sales s JOIN date_dim d ON s.ss_sold_date_sk = d.d_date_sk
        LEFT JOIN store st ON s.ss_store_sk = st.s_store_sk
        WHERE ss_net_paid IS NOT NULL AND ss_quantity > 0
        GROUP BY 1, 2, 3, COALESCE(st.s_store_name, ''), COALESCE(st.s_state, '')
    """, mid_dir)
    assert len(approx) == len(exact)
    total = {}
    for y, m, s, n in exact:
        total.setdefault((y, m, s), []).append(n)
    for r in approx:
        exacts = total[(r.sales_year, r.sales_month, r.store_id)]
        assert any(abs(r.approx_orders - n) <= 0.05 * n for n in exacts)


def test_approximate_segments_within_five_percent(spark, mid_dir):
    approx = {tuple(r[:4]): r for r in
              gold.approx_customer_segmentation_job(spark, mid_dir).collect()}
    exact = {tuple(r[:4]): r for r in
             gold.mart_customer_segmentation_job(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert abs(a.approx_customers - e.total_customers) <= 0.05 * e.total_customers
        assert abs(a.approx_orders - e.total_orders) <= 0.05 * e.total_orders
        assert a.total_spend == e.total_spend


def test_month_end_stock_never_exceeds_summed_stock(spark, data_dir):
    src = Sources(spark, data_dir)
    summed = {tuple(r[:3]): r.stock for r in gold.item_month_stock(src).collect()}
    last = {tuple(r[:3]): r.stock
            for r in gold.item_month_stock(src, True, stock="last").collect()}
    nonneg = {tuple(r[:3]): r.stock
              for r in gold.item_month_stock(src, True).collect()}
    assert set(last) <= set(summed)
    for k, v in last.items():
        assert v <= nonneg[k]


def test_no_plan_pairs_every_row_or_leaves_the_jvm(spark, data_dir):
    """No cartesian or nested-loop join and no Python UDF in any pure job."""
    import inspect
    from test_restated_sql import CASES
    src = Sources(spark, data_dir)
    checked = 0
    for module, name in CASES:
        build = getattr(module, name, None)
        if build is None or list(inspect.signature(build).parameters)[:1] != ["src"]:
            continue
        text = plan_text(build(src))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF",
                    "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, (name, bad)
        checked += 1
    assert checked >= 40
