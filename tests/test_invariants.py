"""Invariants: exact rounding against Decimal, and results independent of partitioning."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marketstar.functions import expressions as X
from marketstar.warehouse import Warehouse

from .compare import rows_of


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**7)), min_size=1, max_size=200))
def test_ratio_matches_decimal_half_up(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d bigint")
    got = df.select(X.ratio("n", "d", 2), X.ratio("n", "d", 4)).collect()
    for (n, d), (g2, g4) in zip(rows, got):
        if d == 0:
            assert g2 is None and g4 is None
        else:
            assert g2 == _half_up(n, d, 2)
            assert g4 == _half_up(n, d, 4)
            assert g2 == (n / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _half_up(n: Decimal, d: int, places: int) -> Decimal:
    """n / d rounded half away from zero, computed with integers only."""
    scaled = int(n.scaleb(2))                      # n in units of 0.01
    num, den = abs(scaled) * 10 ** places, d * 100
    q = (2 * num + den) // (2 * den)
    sign = -1 if scaled < 0 else 1
    return Decimal(sign * q).scaleb(-places)


def test_marts_do_not_depend_on_partitioning(spark, data_root):
    src = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            wh = Warehouse(spark, src)
            results.append([rows_of(wh.table(t)) for t in
                            ("sales_performance", "delivery_performance", "customer_satisfaction")]
                           + [rows_of(wh.table("seller_scorecard").drop("seller_sk"))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
