"""History that outlives a refresh: snapshots spread over runs and sessions equal one run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketstar.plans import history as H
from marketstar.storage import TableStore
from marketstar.warehouse import Warehouse


def warehouse(spark, folder, store, until=None):
    """A new warehouse object, as a new session has it, that sees the snapshots up to a date."""
    wh = Warehouse(spark, folder, store)
    if until is not None:
        raw = wh.raw
        wh.raw = lambda name: (raw(name).where(F.col("snapshot_date") <= until) if name.endswith("_updates") else raw(name))
    return wh


def versions(wh, kind):
    return sorted((tuple(r) for r in H.published_history(wh, kind).drop(f"{kind}_sk").collect()), key=str)


def test_snapshots_over_several_runs_equal_one(spark, data_root):
    folder = os.path.join(data_root, "odd")
    once = Warehouse(spark, folder)
    want = sorted(map(tuple, H.refresh_history(once).collect()))
    dates = H.snapshot_dates(once, "product_updates")
    assert len(dates) > 1 and {r[1] for r in want if r[0] == "dim_product"} == set(dates)

    store = TableStore.scratch(spark)
    for date in dates:
        wh = warehouse(spark, folder, store, date)
        keys = {r.product_sk for r in H.published_history(wh, "product").collect()} if date > dates[0] else set()
        got = H.refresh_history(wh).collect()
        assert keys <= {r.product_sk for r in H.published_history(wh, "product").collect()}
    assert sorted(map(tuple, got)) == want
    for kind in ("product", "seller"):
        assert versions(wh, kind) == versions(once, kind)

    state = store.versions("history", "published")
    assert sorted(map(tuple, H.refresh_history(warehouse(spark, folder, store)).collect())) == want
    assert store.versions("history", "published") == state  # nothing new, nothing written


def test_failed_run_leaves_both_dimensions(spark, data_root, monkeypatch):
    folder, store = os.path.join(data_root, "odd"), TableStore.scratch(spark)
    first = H.snapshot_dates(Warehouse(spark, folder), "product_updates")[0]
    H.refresh_history(warehouse(spark, folder, store, first))
    wh = warehouse(spark, folder, store)
    before = [versions(wh, kind) for kind in ("product", "seller")]
    monkeypatch.setattr(H, "seller_snapshot", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        H.refresh_history(wh)
    assert [versions(wh, kind) for kind in ("product", "seller")] == before
