"""Cleaned orders, on a few orders made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketstar.plans.staging import stg_orders


def test_dates_delays_and_outcomes(spark):
    at = lambda day, *clock: dt.datetime(2022, 3, day, *clock)
    bought, due = at(1, 23, 59), at(10)
    rows = [("open", "c", " Shipped", bought, None, None, None, due),
            ("early", "c", "delivered", bought, at(2), at(3), at(9, 12), due),
            ("on the dot", "c", "DELIVERED ", bought, at(2), at(3), due, due),
            ("late", "c", "canceled", bought, at(2), at(3), at(10, 0, 7, 12), due),
            ("no estimate", "c", None, bought, None, None, at(20), None),
            ("open", "c", "shipped ", bought, None, None, None, due)]
    names = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
             "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    purchases = spark.createDataFrame(rows, ", ".join(
        f"{n} {'string' if i < 3 else 'timestamp_ntz'}" for i, n in enumerate(names)))
    found = stg_orders(purchases).collect()
    assert len(found) == 5  # the two rows of the open order are one after cleaning
    got = {r.order_id: (r.order_status, r.delay_days, r.is_late_delivery, r.delivery_performance_status) for r in found}
    assert got == {"open": ("shipped", None, False, "not_delivered"),
                   "early": ("delivered", Decimal("-0.50"), False, "delivered_on_time"),
                   "on the dot": ("delivered", Decimal("0.00"), False, "delivered_on_time"),
                   "late": ("canceled", Decimal("0.01"), True, "delivered_late"),
                   "no estimate": (None, None, False, "delivered_on_time")}
    early = next(r for r in found if r.order_id == "early")
    assert (early.order_purchase_date, early.order_delivered_carrier_date_only, early.delivery_days) == (
        dt.date(2022, 3, 1), dt.date(2022, 3, 3), Decimal("7.50"))
