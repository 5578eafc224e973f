"""Drift of monthly distributions: exact figures, planted shifts and rows that arrive later."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketstar.plans import drift
from marketstar.plans.refresh import RunLog
from marketstar.warehouse import Warehouse
from .fixtures import D, T, write_sources


def by_month(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


def test_planted_shift_is_reported_and_later_rows_are_merged(spark):
    # Made-up orders of four months; from March on, prices are sent in another unit.
    months = [T(f"2024-0{m}-10") for m in (1, 2, 3, 4)]
    orders = [{"order_id": f"{m}-{i}", "order_purchase_timestamp": day} for m, day in enumerate(months) for i in range(400)]
    lines = [{"order_id": o["order_id"], "price": D(str((i * 7 % 100 + 1) * (100 if i >= 800 else 1))),
              "freight_value": None if i % 9 else D("5")} for i, o in enumerate(orders)]
    wh = Warehouse(spark, write_sources(spark, {"purchases": orders, "order_lines": lines + [{"order_id": "unknown"}]}))
    whole = by_month(drift.quality_drift(wh))
    assert {k for k, (*_, drifted) in whole.items() if drifted} == {("order_lines", "price", 2024, 3)}
    assert whole["order_lines", "price", 2024, 1] == (400, None, False)
    failed = RunLog(wh).quality().where("check_status = 'FAIL'").select("check_name", "failed_rows").collect()
    assert [tuple(r) for r in failed] == [("drift_price_2024_03", 400)]

    in_parts = Warehouse(spark, wh.source_dir)
    early = F.col("order_id") < "2-2"
    drift.quality_drift(in_parts, {"order_lines": wh.raw("order_lines").where(early)})
    assert by_month(drift.quality_drift(in_parts, {"order_lines": wh.raw("order_lines").where(~early)})) == whole
