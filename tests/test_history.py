"""Dimension history: the laws of a replayed history and the as-of lookup."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketstar.plans.history import History, snapshot_dates
from marketstar.warehouse import Warehouse

OPEN = dt.date(9999, 12, 31)


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "odd"))


def check_laws(rows, key, initial_current_counts):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    for k, versions in by_key.items():
        current = [v for v in versions if v.is_current]
        if initial_current_counts.get(k, 0) <= 1:
            assert len(current) == 1, (k, versions)
            versions = sorted(versions, key=lambda v: v.valid_from)
            for a, b in zip(versions, versions[1:]):
                assert a.valid_to == b.valid_from, (k, a, b)
                assert a.valid_from < a.valid_to
            assert versions[-1].valid_to == OPEN and versions[-1].is_current


@pytest.mark.parametrize("kind,key,sk", [("product", "product_id", "product_sk"),
                                         ("seller", "seller_id", "seller_sk")])
def test_replay_laws_and_idempotence(spark, wh, kind, key, sk):
    h = History(wh, kind)
    initial = h.initial()
    init_counts = {r[key]: r["n"] for r in initial.where("is_current").groupBy(key)
                   .agg(F.count("*").alias("n")).collect()}
    top = initial.agg(F.max(sk)).first()[0]
    final = h.replay()
    rows = final.collect()
    check_laws(rows, key, init_counts)
    assert len({r[sk] for r in rows}) == len(rows)
    new_keys = {r[sk] for r in rows} - {r[sk] for r in initial.collect()}
    assert all(k > top for k in new_keys)
    # reapplying every snapshot to the final state changes nothing
    table = "product_updates" if kind == "product" else "merchant_updates"
    state = h.apply(final, snapshot_dates(wh, table))[0]
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, rows))


def test_update_applies_tracked_and_untracked_changes(spark, wh):
    h = History(wh, "product")
    first = snapshot_dates(wh, "product_updates")[0]
    before = {r.product_sk: r for r in h.initial().collect()}
    after = h.update(first).collect()
    closed = [r for r in after if r.product_sk in before and not r.is_current]
    for r in closed:
        assert r.valid_to == first and before[r.product_sk].is_current
    opened = [r for r in after if r.product_sk not in before]
    assert all(r.valid_from == first and r.is_current and r.valid_to == OPEN for r in opened)


def test_as_of_lookup_matches_interval_rule(spark, wh):
    from marketstar.plans.history import items_as_of_purchase
    hist = History(wh, "product").replay()
    items = wh.table("stg_order_items")
    orders = wh.table("stg_orders")
    got = items_as_of_purchase(items, orders, hist).collect()
    versions = {}
    for v in hist.collect():
        versions.setdefault(v.product_id, []).append(v)
    for r in got[:2000]:
        vs = versions.get(r.product_id, [])
        if not vs:
            assert r.product_sk is None
            continue
        d = r.order_purchase_date
        first = min(v.valid_from for v in vs)
        if d is None:
            want = {v.product_sk for v in vs if v.is_current}
        else:
            want = {v.product_sk for v in vs
                    if (v.valid_from <= d < v.valid_to) or (v.valid_from == first and d < first)}
        assert r.product_sk in want, (r, want)


def test_seller_sales_as_of_sale_matches_brute_force(spark, wh):
    from decimal import Decimal

    from marketstar import jobs
    hist = [r for r in History(wh, "seller").replay().collect()]
    versions = {}
    for v in hist:
        versions.setdefault(v.seller_id, []).append(v)
    orders = {}
    for o in wh.table("stg_orders").select("order_id", "order_purchase_date").collect():
        orders.setdefault(o.order_id, []).append(o.order_purchase_date)
    want = {}
    for it in wh.table("stg_order_items").collect():
        if it.price is None or it.freight_value is None or it.price < 0 or it.freight_value < 0:
            continue
        for d in orders.get(it.order_id, [None]):
            vs = versions.get(it.seller_id, [])
            first = min((v.valid_from for v in vs), default=None)
            match = [v for v in vs if (v.is_current if d is None else
                                       (v.valid_from <= d < v.valid_to or (v.valid_from == first and d < first)))]
            for v in match or [None]:
                key = (d.year if d else None, d.month if d else None,
                       v.seller_region if v else None)
                agg = want.setdefault(key, [set(), 0, Decimal(0)])
                agg[0].add(it.order_id)
                agg[1] += 1
                agg[2] += it.price
    got = {(r.year, r.month, r.seller_region):
           (r.order_count, r.order_item_count, r.total_revenue)
           for r in jobs.seller_sales_as_of_sale(spark, wh.source_dir).collect()}
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in want.items()}


def test_scd1_overwrite_corrects_all_versions_in_place(spark):
    from marketstar.operators.scd import scd1_overwrite
    dim = spark.createDataFrame(
        [(1, "s1", "old city", False), (2, "s1", "old city", True), (3, "s2", "keep", True)],
        "seller_sk long, seller_id string, seller_city string, is_current boolean")
    snap = spark.createDataFrame([("s1", "new city"), ("s9", "ignored")], "seller_id string, seller_city string")
    got = {r.seller_sk: tuple(r) for r in scd1_overwrite(dim, snap, "seller_id", ["seller_city"]).collect()}
    assert got == {1: (1, "s1", "new city", False), 2: (2, "s1", "new city", True),
                   3: (3, "s2", "keep", True)}


def test_seller_snapshot_apply_rules(spark):
    from marketstar.functions.expressions import record_hash
    from marketstar.operators.scd import scd2_apply
    # made-up sellers for the test
    start, d = dt.date(2021, 5, 1), dt.date(2024, 1, 31)
    dim = spark.createDataFrame(
        [(1, "s1", 100, "Campinas", "SP", "Southeast", "Top Seller", start, OPEN, True),
         (2, "s2", 200, "Recife", "PE", "Northeast", "No Sales", start, OPEN, True),
         (3, "s3", 300, "Belem", "PA", "North", "Standard Seller", start, OPEN, True)],
        "seller_sk long, seller_id string, seller_zip_code_prefix int, seller_city string, "
        "seller_state string, seller_region string, seller_performance_segment string, "
        "valid_from date, valid_to date, is_current boolean")
    dim = dim.withColumn("record_hash", record_hash("seller_region", "seller_performance_segment"))
    snap = spark.createDataFrame(
        [("s1", 101, "Curitiba", "PR", "South"),       # moved region: new version
         ("s2", 201, "Olinda", "PE", "Northeast"),     # same region: corrected in place
         ("s3", 301, "Manaus", "AM", "North"),         # two differing rows: rejected
         ("s3", 302, "Manaus", "AM", "North"),
         ("s9", 900, "Natal", "RN", "Northeast")],     # new seller
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string, "
        "seller_region string")
    args = ("seller_id", "seller_sk", ("seller_region", "seller_performance_segment"),
            ("seller_zip_code_prefix", "seller_city", "seller_state"), d)
    carry = {"seller_performance_segment": "No Sales"}
    new, rejected, outcomes = scd2_apply(dim, snap, *args, carry_current=carry)
    rows = {(r.seller_id, r.valid_from): r for r in new.collect()}
    old_s1, new_s1 = rows[("s1", start)], rows[("s1", d)]
    assert (old_s1.valid_to, old_s1.is_current, old_s1.seller_city) == (d, False, "Campinas")
    assert (new_s1.seller_region, new_s1.seller_performance_segment, new_s1.is_current) == (
        "South", "Top Seller", True)
    assert new_s1.seller_sk > 3 and new_s1.seller_sk != rows[("s9", d)].seller_sk
    s2 = rows[("s2", start)]
    assert (s2.seller_sk, s2.seller_city, s2.seller_zip_code_prefix, s2.is_current) == (2, "Olinda", 201, True)
    assert ("s2", d) not in rows
    assert rows[("s3", start)].seller_city == "Belem"
    s9 = rows[("s9", d)]
    assert (s9.seller_performance_segment, s9.is_current, s9.seller_sk > 3) == ("No Sales", True, True)
    assert sorted(r.seller_zip_code_prefix for r in rejected.collect()) == [301, 302]
    assert {r.snapshot_key: r.outcome for r in outcomes.collect()} == {
        "s1": "changed", "s2": "unchanged", "s3": "rejected", "s9": "added"}
    again = scd2_apply(new, snap, *args, carry_current=carry).dimension
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))


def test_current_rows_that_start_on_or_after_the_snapshot(spark):
    from marketstar.functions.expressions import record_hash
    from marketstar.operators.scd import scd2_apply
    # made-up products for the test
    d, later, earlier = dt.date(2024, 1, 5), dt.date(2024, 1, 10), dt.date(2023, 1, 1)
    dim = spark.createDataFrame(
        [(1, "late", "toys", 1, later, OPEN, True),      # starts after the snapshot, without older versions
         (2, "today", "toys", 1, earlier, d, False), (3, "today", "books", 2, d, OPEN, True)],
        "sk long, id string, category string, photos int, valid_from date, valid_to date, is_current boolean")
    dim = dim.withColumn("record_hash", record_hash("category"))
    snap = spark.createDataFrame([("late", "books", 9), ("today", "music", 7)], "id string, category string, photos int")
    new, rejected, outcomes = scd2_apply(dim, snap, "id", "sk", ["category"], ["photos"], d)
    rows = {r.sk: r for r in new.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].category, rows[1].photos, rows[1].valid_from) == ("toys", 1, later)
    assert (rows[2].category, rows[2].photos, rows[2].valid_to) == ("toys", 1, d)
    assert (rows[3].category, rows[3].photos, rows[3].valid_from, rows[3].is_current) == ("music", 7, d, True)
    assert [r.id for r in rejected.collect()] == ["late"]
    assert {r.snapshot_key: r.outcome for r in outcomes.collect()} == {"late": "rejected", "today": "changed"}
