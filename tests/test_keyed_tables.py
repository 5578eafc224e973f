"""Tables with surrogate keys: round trips to staging and key-free SQL comparisons."""

from __future__ import annotations

import os

import pytest

from marketstar import jobs
from marketstar.warehouse import Warehouse

from .compare import  rows_of

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dimensions_round_trip_to_staging(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    wh = Warehouse.for_source(spark, src)
    for dim, stg, sk in [("dim_customer", "stg_customers", "customer_sk"),
                         ("dim_product", "stg_products", "product_sk"),
                         ("dim_seller", "stg_sellers", "seller_sk")]:
        d = wh.table(dim)
        assert d.select(sk).distinct().count() == d.count()
        cols = wh.table(stg).columns
        assert rows_of(d.select(*cols)) == rows_of(wh.table(stg))
    statuses = wh.table("dim_order_status")
    assert rows_of(statuses.select("order_status")) == rows_of(
        wh.table("stg_orders").select("order_status").distinct())


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_sale_dates_match_brute_force(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    wh = Warehouse.for_source(spark, src)
    dates = {}
    for o in wh.table("stg_orders").select("order_id", "order_purchase_date").collect():
        dates.setdefault(o.order_id, []).append(o.order_purchase_date)
    first = {}
    for it in wh.table("stg_order_items").select("order_id", "product_id").collect():
        for d in dates.get(it.order_id, []):
            if d is not None and (it.product_id not in first or d < first[it.product_id]):
                first[it.product_id] = d
    import datetime as dt
    for r in wh.table("dim_product").select("product_id", "valid_from").collect():
        assert r.valid_from == first.get(r.product_id, dt.date(2016, 1, 1))


def test_revenue_rank_job_agrees_with_scorecard(spark, data_root):
    src = os.path.join(data_root, "odd")
    rank = {r.seller_sk: (r.total_revenue, r.revenue_rank) for r in jobs.seller_revenue_rank(spark, src).collect()}
    card = {r.seller_sk: (r.total_revenue, r.revenue_rank)
            for r in jobs.mart_seller_scorecard(spark, src).collect()}
    assert rank == card
