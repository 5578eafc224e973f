"""The whole warehouse over a hand-made order book, against hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketstar import jobs
from marketstar.warehouse import Warehouse

from .fixtures import END_TO_END, write_sources


@pytest.fixture(scope="module")
def src(spark):
    return write_sources(spark, END_TO_END)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_staging_and_calendar(spark, src):
    assert jobs.stg_customers(spark, src).count() == 2
    assert jobs.dim_date(spark, src).count() == 8
    products = by(jobs.dim_product(spark, src), "product_id")
    assert products["p1"].valid_from == dt.date(2018, 1, 1)
    assert products["p2"].valid_from == dt.date(2018, 1, 1)
    assert products["p3"].valid_from == dt.date(2016, 1, 1)
    assert products["p2"].product_category_name_english == "unknown"


def test_seller_segments_and_payment_types(spark, src):
    seg = by(jobs.seller_performance_segment(spark, src), "seller_id")
    assert seg["s1"].seller_performance_segment == "Low Volume Seller"
    assert seg["s2"].seller_performance_segment == "Low Volume Seller"
    assert seg["s3"].seller_performance_segment == "No Sales"
    pairs = {(r.payment_type, r.installment_band) for r in jobs.dim_payment_type(spark, src).collect()}
    assert pairs == {("voucher", "Single Payment"), ("unknown", "7+ Installments")}


def test_delivery_fact(spark, src):
    f = by(jobs.fact_delivery(spark, src), "order_id")
    o1, o2, o3 = f["o1"], f["o2"], f["o3"]
    assert (o1.delivery_days, o1.delay_days, o1.is_late_delivery, o1.seller_count,
            o1.total_order_value) == (Decimal("9.50"), Decimal("0.50"), True, 2, Decimal("150.00"))
    assert (o2.delivery_days, o2.delay_days, o2.is_late_delivery, o2.item_count,
            o2.total_order_value) == (Decimal("3.00"), Decimal("0.00"), False, 2, Decimal("29.00"))
    assert o3.delivery_performance_status == "not_delivered"
    assert (o3.item_count, o3.seller_count, o3.total_order_value) == (0, 0, Decimal("0.00"))


def test_sales_mart_and_reconciliation(spark, src):
    m = by(jobs.mart_sales_performance(spark, src), "product_category_name_english")
    h = m["health"]
    assert (h.order_count, h.total_revenue, h.average_order_value, h.freight_to_revenue_ratio) == (
        2, Decimal("130.00"), Decimal("65.00"), Decimal("0.1000"))
    assert (m["unknown"].order_count, m["unknown"].total_revenue) == (1, Decimal("50.00"))
    k = jobs.kpi_sales(spark, src).first()
    assert (k.total_revenue, k.total_orders) == (Decimal("180.00"), 3)
    rec = {r.source_name: r.total_revenue for r in jobs.dq_revenue_reconciliation(spark, src).collect()}
    assert rec == {"fact_order_item": Decimal("180.00"), "mart.sales_performance": Decimal("180.00")}
    cube = jobs.olap_sales_cube(spark, src).where("grouping_level = 0").first()
    assert cube.total_revenue == Decimal("180.00")


def test_delivery_and_satisfaction_marts(spark, src):
    d = by(jobs.mart_delivery_performance(spark, src), "delivery_performance_status")
    assert len(d) == 3
    assert d["delivered_late"].late_delivery_rate == Decimal("1.0000")
    assert d["delivered_on_time"].late_delivery_rate == Decimal("0.0000")
    s = jobs.mart_customer_satisfaction(spark, src).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.review_count, r.reviewed_order_count, r.negative_review_count, r.negative_review_rate,
            r.avg_review_score, r.avg_delivery_days, r.late_delivery_rate_for_reviewed_orders) == (
        2, 2, 3, Decimal("1.5000"), Decimal("1.33"), Decimal("7.33"), Decimal("1.0000"))


def test_seller_scorecard(spark, src):
    sc = by(jobs.mart_seller_scorecard(spark, src), "seller_id")
    s1, s2, s3 = sc["s1"], sc["s2"], sc["s3"]
    assert s3.total_revenue is None and s3.order_count is None
    assert (s3.revenue_rank, s3.seller_scorecard_segment) == (1, "Standard")
    assert (s1.total_revenue, s1.revenue_rank, s1.late_delivery_rate, s1.avg_review_score,
            s1.seller_scorecard_segment) == (Decimal("130.00"), 2, Decimal("1.0000"), Decimal("1.33"),
                                             "Needs Attention")
    assert (s2.total_revenue, s2.revenue_rank, s2.late_delivery_rate, s2.avg_review_score,
            s2.seller_scorecard_segment) == (Decimal("50.00"), 3, Decimal("2.0000"), Decimal("1.50"),
                                             "Needs Attention")


def test_quality_checks_on_clean_keys(spark, src):
    orphans = {(r.fact_name, r.key_column): r.orphan_count
               for r in jobs.dq_referential_integrity(spark, src).collect()}
    assert set(orphans.values()) == {0}
    missing = {r.check_name: r.missing_count for r in jobs.dq_missing_keys(spark, src).collect()}
    assert len(missing) == 8 and set(missing.values()) == {0}
    wh = Warehouse.for_source(spark, src)
    assert wh.rows("fact_order_item") == 4


def test_kpi_filter_context(spark, src):
    from pyspark.sql import functions as F

    from marketstar.plans import kpis as K
    wh = Warehouse.for_source(spark, src)
    mart = wh.table("delivery_performance")
    by_status = {r.delivery_performance_status: r for r in K.kpi_delivery(
        mart, by=["delivery_performance_status"]).collect()}
    assert by_status["delivered_late"].late_delivery_rate == 1.0
    assert by_status["not_delivered"].delivery_orders == 1
    southeast = K.kpi_delivery(mart, where=F.col("customer_region") == "Southeast").first()
    assert (southeast.delivery_orders, southeast.late_orders) == (2, 1)
    sales = K.kpi_sales(wh.table("sales_performance"), by=["product_category_name_english"]).collect()
    assert {r.product_category_name_english: r.total_orders for r in sales} == {"health": 2, "unknown": 1}
