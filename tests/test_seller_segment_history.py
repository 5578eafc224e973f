"""Seller segments over time against a day-by-day count, on an order book made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from marketstar.plans.history import seller_segment_history

DAY = dt.timedelta(days=1)
OPEN = dt.date(9999, 12, 31)


def segment_on(day, rows):
    """The segment by the definition, from (price, purchase day, delivery day, late) rows."""
    known = [r for r in rows if r[1] <= day]
    prices = [r[0] for r in known if r[0] is not None]
    late = sum(r[3] and r[2] <= day for r in known)
    if not prices:
        return "No Sales"
    if sum(prices) >= 50000 and late * 100 <= 15 * len(known):
        return "Top Seller"
    return "Standard Seller" if sum(prices) >= 10000 else "Low Volume Seller"


def test_segments_follow_what_was_known_each_day(spark):
    rng, start = random.Random(11), dt.date(2022, 1, 1)
    sellers = ["idle", "orphan", *[f"s{k % 9}" for k in range(11)]]  # two sellers have two rows
    orders = []
    for k in range(150):
        bought = start + rng.randrange(40) * DAY
        delivered = rng.choice([None, bought - DAY, bought + rng.randrange(30) * DAY])
        orders.append((f"o{k}", bought, delivered, delivered is not None and rng.random() < 0.3))
    orders += [(o, b + DAY, d, late) for o, b, d, late in orders[:10]]  # conflicting rows of one order
    items = [(f"o{rng.randrange(150)}", f"s{rng.randrange(9)}", rng.choice([None, Decimal(700), Decimal(5000), Decimal(9300)]))
             for _ in range(300)] + [("gone", "orphan", Decimal(90000)), ("o1", "unlisted", Decimal(5))]

    expected = set()
    for seller, n in Counter(sellers).items():
        rows = [(p, b, d, late) for o, s, p in items if s == seller for i, b, d, late in orders if i == o] * n
        if not rows:
            expected.add((seller, "No Sales", dt.date(2016, 1, 1), OPEN, True))
            continue
        first = min(r[1] for r in rows)
        days = [first + k * DAY for k in range(100)]
        runs = [(d, segment_on(d, rows)) for d in days]
        runs = [runs[0], *[b for a, b in zip(runs, runs[1:]) if a[1] != b[1]]]
        ends = [*[d for d, _ in runs[1:]], OPEN]
        expected |= {(seller, s, d, end, end == OPEN) for (d, s), end in zip(runs, ends)}

    got = seller_segment_history(
        spark.createDataFrame([(s,) for s in sellers], "seller_id string"),
        spark.createDataFrame(items, "order_id string, seller_id string, price decimal(18,2)"),
        spark.createDataFrame(orders, "order_id string, order_purchase_date date, "
                                      "order_delivered_customer_date_only date, is_late_delivery boolean")).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected) > 25


def test_orders_without_purchase_date_never_count(spark):
    got = seller_segment_history(
        spark.createDataFrame([("s",)], "seller_id string"),
        spark.createDataFrame([("o", "s", Decimal(700))], "order_id string, seller_id string, price decimal(18,2)"),
        spark.createDataFrame([("o", None, dt.date(2022, 1, 5), True)],
                              "order_id string, order_purchase_date date, "
                              "order_delivered_customer_date_only date, is_late_delivery boolean")).collect()
    assert [tuple(r) for r in got] == [("s", "No Sales", dt.date(2016, 1, 1), OPEN, True)]
