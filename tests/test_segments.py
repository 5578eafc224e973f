"""Threshold rules at their boundaries: category translation, seller and scorecard segments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketstar.plans.dimensions import seller_performance
from marketstar.plans.marts import scorecard_segment
from marketstar.plans.staging import stg_products
from marketstar.sources.schemas import CATEGORY_NAMES, PRODUCTS


def test_category_translation_uses_the_raw_name(spark):
    # made-up category names for the test
    products = spark.createDataFrame(
        [("p1", "saude") + (None,) * 7, ("p2", " saude") + (None,) * 7, ("p3", "outro") + (None,) * 7,
         ("p4", "   ") + (None,) * 7, ("p5", None) + (None,) * 7, ("p6", "vazio") + (None,) * 7], PRODUCTS)
    names = spark.createDataFrame([("saude", "health"), ("vazio", None)], CATEGORY_NAMES)
    got = {r.product_id: (r.product_category_name, r.product_category_name_english)
           for r in stg_products(products, names).collect()}
    assert got == {"p1": ("saude", "health"), "p2": ("saude", "saude"), "p3": ("outro", "outro"),
                   "p4": ("unknown", "unknown"), "p5": ("unknown", "unknown"), "p6": ("vazio", "vazio")}


def _orders(spark, n_late: int, n_total: int, prefix: str):
    late = dt.datetime(2020, 1, 10)
    on_time = dt.datetime(2020, 1, 5)
    est = dt.datetime(2020, 1, 8)
    return [(f"{prefix}{i}", late if i < n_late else on_time, est, i < n_late) for i in range(n_total)]


def test_seller_performance_thresholds(spark):
    sellers = spark.createDataFrame([(s,) for s in ("top", "late", "std", "low", "none", "nullprice")],
                                    "seller_id string")
    rows, orders = [], []
    # 100 items each; 'top' has exactly 15 late items (rate 0.15), 'late' has 16
    for seller, total, late in (("top", Decimal("50000.00"), 15), ("late", Decimal("50000.00"), 16),
                                ("std", Decimal("10000.00"), 100), ("low", Decimal("9999.99"), 0)):
        for o_id, delivered, est, _ in _orders(spark, late, 100, f"{seller}-"):
            orders.append((o_id, delivered, est, delivered > est, dt.date(2020, 1, 1)))
        unit = (total / 100).quantize(Decimal("0.01"))
        prices = [unit] * 99 + [total - unit * 99]
        rows += [(f"{seller}-{i}", seller, p) for i, p in enumerate(prices)]
    rows.append(("np-0", "nullprice", None))
    items = spark.createDataFrame(rows, "order_id string, seller_id string, price decimal(18,2)")
    orders_df = spark.createDataFrame(
        orders, "order_id string, order_delivered_customer_date timestamp_ntz, "
                "order_estimated_delivery_date timestamp_ntz, is_late_delivery boolean, order_purchase_date date")
    seg = {r.seller_id: r.seller_performance_segment
           for r in seller_performance(sellers, items.withColumn("product_id", F.lit("p")), orders_df).collect()}
    assert seg == {"top": "Top Seller", "late": "Standard Seller", "std": "Standard Seller",
                   "low": "Low Volume Seller", "none": "No Sales", "nullprice": "No Sales"}


def test_scorecard_segment_boundaries(spark):
    rows = [(Decimal("50000"), Decimal("0.15"), Decimal("4")), (Decimal("50000"), None, None),
            (Decimal("10000"), Decimal("0.9"), Decimal("3.5")), (Decimal("100"), Decimal("0.30"), Decimal("3")),
            (Decimal("100"), Decimal("0.3001"), Decimal("5")), (None, None, None)]
    df = spark.createDataFrame(rows, "r decimal(28,2), l decimal(18,4), s decimal(18,2)")
    got = [x[0] for x in df.select(scorecard_segment(F.col("r"), F.col("l"), F.col("s"))).collect()]
    assert got == ["Excellent", "Excellent", "Good", "Standard", "Needs Attention", "Standard"]
