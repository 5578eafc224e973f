"""Demand forecasts and the words of negative reviews."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar.plans import complaints, demand
from marketstar.warehouse import Warehouse

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def daily(spark, data_root):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.1"))
    return demand.daily_items(wh.table("fact_order_item"), wh.table("dim_product")).checkpoint()


def rows(df):
    return {tuple(r)[:2]: r[2] for r in df.collect()}


def test_forecast_is_closer_than_repeating_the_last_week(daily):
    first = daily.agg(F.max("day")).first()[0] - 27 * DAY
    sold = defaultdict(int)
    for category, day, n in daily.collect():
        sold[category, (day - first).days // 7] += n
    got = rows(demand.forecast(daily, first))
    assert {c for c, _ in got} == {c for c, w in sold if w < 0} and len(got) % 4 == 0
    off = {k: (n - sold[k[0], (k[1] - first).days // 7]) ** 2 for k, n in got.items()}
    naive = {k: (sold[k[0], -1] - sold[k[0], (k[1] - first).days // 7]) ** 2 for k in got}
    assert sum(sold[c, w] for c, w in sold if w >= 0) >= 1000 and sum(off.values()) < 0.8 * sum(naive.values())


def test_later_items_change_no_forecast(daily):
    first = daily.agg(F.max("day")).first()[0] - 27 * DAY
    alone = rows(demand.forecast(daily.where(F.col("day") < first), first))
    assert alone == pytest.approx(rows(demand.forecast(daily, first)))


def test_forecast_bridges_a_gap_and_follows_growth(spark):
    start, days = dt.date(2023, 1, 1), 7 * 60
    steady = [("steady", start + i * DAY, 3) for i in range(days)]
    growing = [(None, start + i * DAY, 10 * (i // 7)) for i in range(days)]
    once = [("once", start, 1), ("later", start + 2000 * DAY, 5)]
    daily = spark.createDataFrame(steady + growing + once, f"{demand.CATEGORY} string, day date, items long")
    first = start + (days + 70) * DAY
    got = rows(demand.forecast(daily, first))
    assert {k[1] for k in got} == {first + 7 * i * DAY for i in range(4)} and {k[0] for k in got} == {"steady", "once", None}
    assert all(n >= 0 for n in got.values()) and got["steady", first] == pytest.approx(21)
    assert got[None, first] > 70 * 60 and got[None, first + 21 * DAY] > got[None, first]
    assert rows(demand.forecast(daily, start)) == {}


def test_words_of_negative_reviews(spark):
    # Review texts made up for the test.
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, "PÉSSIMO, pessimo!"), ("r1", "o1", 1, "é lento 2x"), ("r2", "o2", 5, "e lento"),
        ("r3", "o2", None, "lento"), ("r4", "o3", 2, "😡"), ("r5", "o3", 2, "Lento"), ("r6", "o2", 4, None)],
        "review_id string, order_id string, review_score int, review_comment_message string")
    lines = spark.createDataFrame([("o1", "p1"), ("o1", "p2"), ("o1", "p1"), ("o2", "p1"), ("o3", "gone")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "toys"), ("p2", "books")],
                                     f"product_id string, {complaints.CATEGORY} string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in complaints.complaint_words(reviews, lines, products).collect()}
    one, two = Decimal("1.0000"), Decimal("2.0000")
    assert got == {(None, "lento"): (1, 1, one), **{("books", w): (1, 1, one) for w in ("pessimo", "e", "lento", "2x")},
                   ("toys", "pessimo"): (1, 1, two), ("toys", "2x"): (1, 1, two),
                   ("toys", "e"): (2, 1, one), ("toys", "lento"): (2, 1, one)}
