"""Checks find planted faults; plans stay in the JVM without cartesian products."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.operators import checks as C
from marketstar.warehouse import SPECS, Warehouse


def test_checks_find_planted_faults(spark):
    # made-up rows for the test: a repeated key, a NULL, an orphan
    facts = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "z")], "k int, v string")
    dim = spark.createDataFrame([("a",), ("b",)], "v string")
    assert C.duplicate_key_count(facts, ["k"]).first()[0] == 1
    assert {r.column_name: r.null_count for r in C.null_counts(facts, ["k", "v"]).collect()} == {"k": 0, "v": 1}
    assert C.orphan_count(facts, "v", dim).first()[0] == 1
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert C.duplicate_key_count(clean, ["k"]).first()[0] == 0
    assert C.orphan_count(clean, "v", dim).first()[0] == 0


def test_approximate_mart_within_bounds(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    exact = {tuple(r[:5]): r for r in jobs.mart_sales_performance(spark, src).select(
        "year", "month", "customer_state", "customer_region", "product_category_name_english",
        "order_count", "customer_count", "product_count", "seller_count", "total_revenue").collect()}
    approx = {tuple(r[:5]): r for r in jobs.approx_sales_performance(spark, src).collect()}
    assert set(exact) == set(approx)
    for col in ("order_count", "customer_count", "product_count", "seller_count"):
        errs = [abs(approx[k][col] - exact[k][col]) / exact[k][col] for k in exact if exact[k][col]]
        assert max(errs) <= 0.10
        assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(approx[k].total_revenue == exact[k].total_revenue for k in exact)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_order_item", "mart_sales_performance", "mart_seller_scorecard",
                                  "olap_sales_cube", "seller_performance_segment", "dq_unique_keys"])
def test_plans_have_no_python_or_cartesian_steps(spark, data_root, name):
    src = os.path.join(data_root, "sf0.001")
    wh = Warehouse.for_source(spark, src)
    getattr(jobs, name)(spark, src).collect()
    spec_name = {"mart_sales_performance": "sales_performance", "mart_seller_scorecard": "seller_scorecard",
                 "seller_performance_segment": "seller_performance"}.get(name, name)
    from marketstar.warehouse import SPECS
    plans = [_plan(getattr(jobs, name)(spark, src))]
    if spec_name in SPECS:
        plans.append(_plan(SPECS[spec_name].build(wh)))
    for plan in plans:
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_fact_scan_prunes_columns(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    df = jobs.top_categories(spark, src)
    df.collect()
    wh = Warehouse.for_source(spark, src)
    plan = _plan(wh.table("fact_order_item").where(~F.col("has_invalid_price")).select("price"))
    assert "ReadSchema: struct<price:decimal(18,2),has_invalid_price:boolean>" in plan
    assert "PushedFilters" in plan


def test_item_fact_reads_customer_keys_from_order_context(spark, data_root):
    from marketstar.warehouse import SPECS
    src = os.path.join(data_root, "sf0.001")
    wh = Warehouse.for_source(spark, src)
    jobs.fact_order_item(spark, src).collect()
    import contextlib
    import io
    import re
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        SPECS["fact_order_item"].build(wh).explain(mode="formatted")
    schemas = re.findall(r"ReadSchema: (struct<.*>)", buf.getvalue())
    # items, order context, current products, current sellers; no customer lookup by id
    assert len(schemas) == 4, schemas
    assert not any("customer_id" in sch for sch in schemas)
    assert any("customer_sk" in sch and "order_purchase_date_sk" in sch for sch in schemas)
    mart = SPECS["sales_performance"].build(wh)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(has_invalid_price), IsNotNull(has_invalid_freight)" in mart


@pytest.mark.parametrize("name", ["sales_performance", "delivery_performance", "customer_satisfaction",
                                  "seller_sales", "seller_delivery_review", "fact_order_item",
                                  "order_context", "seller_performance"])
def test_table_builds_never_funnel_into_one_partition(spark, data_root, name):
    import contextlib
    import io

    from marketstar.warehouse import SPECS
    src = os.path.join(data_root, "sf0.001")
    wh = Warehouse.for_source(spark, src)
    wh.table(name)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        SPECS[name].build(wh).explain(mode="formatted")
    assert "SinglePartition" not in buf.getvalue()


def test_cube_reads_the_fact_once(spark, data_root):
    """What reads the fact is stored, so the cube's own parts scan no file."""
    plan = _plan(jobs.olap_sales_cube(spark, os.path.join(data_root, "sf0.001")))
    assert "FileScan" not in plan and plan.count("Scan ExistingRDD") >= 3


def test_item_fact_joins_the_wide_order_context_last(spark, data_root):
    """Every join shuffles the lines anew, so short keys replace product and seller ids first."""
    from marketstar.warehouse import SPECS
    wh = Warehouse.for_source(spark, os.path.join(data_root, "sf0.001"))
    for name in ("stg_order_items", "order_context", "dim_product", "dim_seller"):
        wh.table(name)
    plan = SPECS["fact_order_item"].build(wh)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]  # the last join comes first
    assert [next(k for k in ("order_id", "seller_id", "product_id") if k in j) for j in joins] == ["order_id", "seller_id", "product_id"]


def test_stored_tables_are_packed_with_zstd(spark, data_root):
    files = jobs.stg_order_items(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def _shuffled(df) -> list[str]:
    """The columns that each shuffle of a plan carries."""
    plan = df._jdf.queryExecution().executedPlan()
    found, left = [], [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while left:
        node = left.pop()
        if node.nodeName() == "Exchange":
            found.append(node.output().mkString(","))
        left += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_repeats_collapse_before_columns_are_derived(spark, data_root):
    """Dates, delivery measures and regions follow from other columns and are not shuffled."""
    from marketstar.plans import staging
    wh = Warehouse.for_source(spark, os.path.join(data_root, "sf0.001"))
    orders, = _shuffled(staging.stg_orders(wh.raw("purchases")))
    customers, = _shuffled(staging.stg_customers(wh.raw("buyers")))
    assert "order_purchase_timestamp" in orders and "delivery_days" not in orders
    assert "customer_state" in customers and "customer_region" not in customers


def test_item_summary_shuffles_items_once(spark):
    from marketstar.plans.facts import order_item_summary
    # made-up items for the test: one order from two sellers, one from one seller twice
    items = spark.createDataFrame([("a", "s", 1), ("a", "t", 2), ("b", "s", 3), ("b", "s", 4)],
                                  "order_id string, seller_id string, price int").selectExpr(
        "order_id", "seller_id", "cast(price as decimal(18, 2)) price", "cast(1 as decimal(18, 2)) freight_value")
    summary = order_item_summary(items)
    assert len(_shuffled(summary)) == 1
    assert {r.order_id: (r.item_count, r.seller_count, int(r.total_order_value)) for r in summary.collect()} == {
        "a": (2, 2, 3), "b": (2, 1, 7)}


@pytest.mark.parametrize("table", ["sales_performance", "customer_satisfaction", "seller_delivery_review"])
def test_distinct_counts_do_not_copy_rows(spark, data_root, table):
    wh = Warehouse.for_source(spark, os.path.join(data_root, "sf0.001"))
    plan = SPECS[table].build(wh)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_item_fact_shuffles_packed_ids(spark, data_root):
    wh = Warehouse.for_source(spark, os.path.join(data_root, "sf0.001"))
    plan = SPECS["fact_order_item"].build(wh)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unhex(") >= 3


def test_duplicate_keys_are_counted_on_packed_ids(spark):
    df = spark.createDataFrame([("a" * 32, 1), ("a" * 32, 1), ("A" * 32, 1), (None, 2), (None, 2)], "id string, n int")
    found = C.duplicate_key_count(df, ["id", "n"])
    assert found.first().violation_count == 2
    assert "unhex(" in found._jdf.queryExecution().optimizedPlan().toString()


def test_large_dimensions_are_not_collected(spark, data_root, monkeypatch):
    wh = Warehouse.for_source(spark, os.path.join(data_root, "sf0.001"))
    joins = lambda: SPECS["sales_performance"].build(wh)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in joins()
    monkeypatch.setitem(wh._rows, "dim_customer", 500_001)
    monkeypatch.setitem(wh._rows, "dim_product", 500_001)
    assert joins().count("SortMergeJoin") == 2


def test_partitions_of_sales_groups_are_not_merged(spark, data_root):
    """Merged partitions would have one task sort more rows the larger the tables are."""
    wh = Warehouse.for_source(spark, os.path.join(data_root, "sf0.001"))
    assert "REPARTITION_BY_NUM" in SPECS["sales_performance"].build(wh)._jdf.queryExecution().executedPlan().toString()
