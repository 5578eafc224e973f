"""Payment and review facts, star views and seller reports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marketstar import jobs
from marketstar.plans import kpis, reports

from .compare import rows_of
from .fixtures import D, T, write_sources

SCORECARD = ("seller_sk long, seller_id string, seller_state string, seller_region string, seller_performance_segment string, "
             "seller_scorecard_segment string, order_count long, total_revenue decimal(28,2), avg_review_score decimal(18,2), "
             "late_delivery_rate decimal(18,4), negative_review_rate decimal(18,4), revenue_rank long")


@pytest.fixture(scope="module")
def src(spark):
    """c1 is listed with two zip codes and o2 with two statuses, so their rows double; o9 is unknown."""
    return write_sources(spark, {
        "buyers": [{"customer_id": "c1", "customer_zip_code_prefix": 1, "customer_state": "SP"},
                   {"customer_id": "c1", "customer_zip_code_prefix": 2, "customer_state": "RJ"},
                   {"customer_id": "c2", "customer_state": "PR"}],
        "purchases": [{"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": T("2024-01-05 10:00")},
                      {"order_id": "o2", "customer_id": "c2", "order_status": "shipped", "order_purchase_timestamp": T("2024-02-01")},
                      {"order_id": "o2", "customer_id": "c2", "order_status": "Canceled", "order_purchase_timestamp": T("2024-02-01")}],
        "order_lines": [{"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": D("9.00"),
                         "freight_value": D("1.50")},
                        {"order_id": "o9", "order_item_id": 1, "product_id": "p9", "seller_id": "s9", "price": None}],
        "merchants": [{"seller_id": "s1", "seller_state": "BA"}], "products": [{"product_id": "p1"}],
        "order_payments": [{"order_id": "o1", "payment_sequential": 1, "payment_type": " Credit_Card", "payment_installments": 3,
                            "payment_value": D("10.50")},
                           {"order_id": "o2", "payment_sequential": 1}, {"order_id": "o9", "payment_sequential": 1,
                            "payment_type": "boleto", "payment_installments": 1, "payment_value": D("-5.00")}],
        "order_reviews": [{"review_id": "r1", "order_id": "o1", "review_score": 5, "review_comment_message": "\n",
                           "review_creation_date": T("2024-01-10"), "review_answer_timestamp": T("2024-01-11 12:00")},
                          {"review_id": "r2", "order_id": "o9", "review_comment_message": " ", "review_creation_date": T("2024-01-12")}]})


def named(spark, src, fact):
    """The fact with its keys replaced by what they stand for."""
    for key, dim, name in (("customer_sk", jobs.dim_customer, "customer_state"), ("order_status_sk", jobs.dim_order_status, "order_status")):
        fact = fact.join(dim(spark, src).select(key, name), key, "left").drop(key)
    return fact


def test_payment_fact(spark, src):
    fact = named(spark, src, jobs.fact_payment(spark, src))
    assert fact.select("payment_sk").distinct().count() == 5
    fact = fact.join(jobs.dim_payment_type(spark, src), "payment_type_sk", "left")
    card = ("o1", 1, 20240105, "credit_card", "2-3 Installments", 3, 10.5, "delivered")
    assert rows_of(fact.select("order_id", "payment_sequential", "order_purchase_date_sk", "payment_type", "installment_band",
                               "payment_installments", "payment_value", "order_status", "customer_state")) == [
        (*card, "RJ"), (*card, "SP"), ("o2", 1, 20240201, "unknown", "Unknown", None, None, "canceled", "PR"),
        ("o2", 1, 20240201, "unknown", "Unknown", None, None, "shipped", "PR"),
        ("o9", 1, None, "boleto", "Single Payment", 1, -5.0, None, None)]


def test_review_fact(spark, src):
    fact = named(spark, src, jobs.fact_review(spark, src))
    assert not {"review_comment_title", "review_comment_message"} & set(fact.columns)
    liked = ("r1", "o1", 20240110, 20240111, 20240105, 5, "Positive", True, 1.5, "delivered")
    assert rows_of(fact.select("review_id", "order_id", "review_creation_date_sk", "review_answer_date_sk", "order_purchase_date_sk",
                               "review_score", "review_sentiment", "has_review_comment", "review_response_days", "order_status",
                               "customer_state")) == [
        (*liked, "RJ"), (*liked, "SP"), ("r2", "o9", 20240112, None, None, None, "Unknown", False, None, None, None)]


def test_star_views(spark, src):
    items = [tuple(r) for r in jobs.order_item_star_view(spark, src).collect()]
    assert sorted(r[3] for r in items[:2]) == ["RJ", "SP"]
    assert {r[:3] + r[5:] for r in items[:2]} == {("o1", 1, dt.date(2024, 1, 5), "unknown", "BA", "Low Volume Seller", "delivered",
                                                   D("9.00"), D("1.50"), D("10.50"), "not_delivered")}
    assert items[2][:12] == ("o9", 1, *[None] * 10)
    payments = jobs.payment_star_view(spark, src).collect()
    assert [r.order_id for r in payments] == ["o1", "o1", "o2", "o2", "o9"]
    assert tuple(payments[4]) == ("o9", None, None, None, "boleto", "Single Payment", 1, D("-5.00"))


def test_not_null_checks(spark, src):
    counts = {(r.table_name, r.column_name): r.null_count for r in jobs.dq_not_null(spark, src).collect()}
    assert len(counts) == 31 and set(counts.values()) == {0}
    holes = write_sources(spark, {"buyers": [{}, {"customer_id": "c"}], "order_reviews": [{"order_id": "o"}, {"review_id": "r"}, {}],
                                  "order_lines": [{"order_id": "o"}]})
    counts = {(r.table_name, r.column_name): r.null_count for r in jobs.dq_not_null(spark, holes).collect() if r.null_count}
    assert counts == {("dim_customer", "customer_id"): 1, ("fact_review", "review_id"): 2, ("fact_review", "order_id"): 2,
                      ("fact_order_item", "order_item_id"): 1}


def test_seller_reports(spark):
    row = lambda sk, seller, segment, revenue, score, late: (sk, seller, "SP", "Southeast", "Standard Seller", segment, 1,
                                                            revenue and D(revenue), score and D(score), late and D(late), None, sk)
    card = spark.createDataFrame([row(1, "b", "Needs Attention", "5.00", "2.00", "0.5000"), row(2, "a", "Needs Attention", "5.00", None, None),
                                  row(3, "c", "Top", "9.00", "4.00", "0.0000"), row(4, "d", "Needs Attention", None, None, None),
                                  row(5, "a", None, "1.00", None, None)], SCORECARD)
    assert [r.revenue_rank for r in reports.top_sellers(card).collect()] == [3, 2, 1, 5, 4]
    assert [r.revenue_rank for r in reports.top_sellers(card, limit=2).collect()] == [3, 2]
    assert [r.seller_id for r in reports.sellers_needing_attention(card).collect()] == ["a", "b", "d"]
    assert rows_of(kpis.kpi_sellers(card)) == [(4, 20.0, 3.0, 0.25)]
    assert rows_of(kpis.kpi_sellers(card.where("false"))) == [(0, None, None, None)]
    assert rows_of(kpis.kpi_seller_segments(card)) == [("Needs Attention", 3), ("Top", 1), (None, 1)]
    assert rows_of(kpis.kpi_seller_revenue_vs_score(card.where("seller_sk > 3"))) == [(4, "d", None, None), (5, "a", 1.0, None)]
