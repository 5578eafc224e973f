"""Repeat customers, payment methods and late dispatch on small order books made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketstar import jobs
from marketstar.plans.kpis import repeat_customer_cohorts
from marketstar.plans.marts import seller_late_dispatch
from tests.fixtures import D, T


def test_repeat_customers(spark):
    buyers = spark.createDataFrame(
        [("c1", "u1"), ("c2", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3"), ("c5", None)],
        "customer_id string, customer_unique_id string")
    rows = [("o1", "c1", T("2020-01-01 10:00")), ("o1", "c1", T("2020-01-05")),  # one order, sent twice
            ("o2", "c2", T("2020-01-31 10:00")),                                 # exactly 30 days later
            ("o3", "c3", T("2020-01-02")), ("o4", "c3", T("2020-02-01 00:00:01")),  # a second too late
            ("o5", "c4", T("2020-04-20")), ("o6", "c5", T("2020-03-01")), ("o7", "gone", T("2020-05-01")),
            ("o8", "c4", None)]
    purchases = spark.createDataFrame(rows, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in repeat_customer_cohorts(buyers, purchases).collect())
    assert got == [(2020, 1, 2, D("0.5000"), D("1.0000"), None), (2020, 4, 1, None, None, None)]


def test_late_dispatch(spark):
    day = dt.datetime(2020, 1, 10)
    later = day + dt.timedelta(seconds=1)
    items = spark.createDataFrame(
        [("s1", "o1", day), ("s1", "o1", day), ("s1", "o2", later), ("s1", "o3", None), ("s1", "o4", day), ("s2", "o4", day)],
        "seller_id string, order_id string, shipping_limit_date timestamp_ntz")
    orders = spark.createDataFrame(
        [("o1", later, True), ("o1", day, False), ("o2", later, True), ("o3", later, False), ("o4", None, True)],
        "order_id string, order_delivered_carrier_date timestamp_ntz, is_late_delivery boolean")
    assert [tuple(r) for r in seller_late_dispatch(items, orders).collect()] == [("s1", 3, 1, D("0.3333"), 2, 1)]


def test_payment_methods_add_up_to_the_fact(spark, data_root):
    source = f"{data_root}/sf0.001"
    mart = jobs.mart_payment_methods(spark, source).collect()
    paid = jobs.fact_payment(spark, source).collect()
    assert sum(r.payment_count for r in mart) == len(paid)
    assert sum(r.total_payment_value or Decimal(0) for r in mart) == sum(r.payment_value or Decimal(0) for r in paid)
    keys = [tuple(r)[:7] for r in mart]
    assert len(set(keys)) == len(keys)
