"""Facts by purchase month, and the risk of late deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketstar.plans import delivery_risk as DR
from marketstar.plans import fact_months as FM
from marketstar.storage import TableStore
from marketstar.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.01"))


def counts(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_months_are_stored_read_and_rebuilt_alone(spark, wh):
    stored = counts(FM.store_months(wh))
    for name in FM.FACTS:
        assert sum(n for (t, *_), (n, _) in stored.items() if t == name) == wh.table(name).count()
    year, month = next(k[1:] for k in stored if k[0] == "fact_delivery" and k[1] is not None)

    one = FM.read_months(wh, "fact_delivery", [(year, month)])
    files = one.inputFiles()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and one.count() == stored["fact_delivery", year, month][0]
    read = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert read and all(f"year={year}/month={month}/" in f for f in read) and len(read) < len(files)

    versions = {tuple(r)[:3]: r.version for r in FM._stored_months(wh)}
    assert counts(FM.store_months(wh, [(year, month)])) == stored
    now = {tuple(r)[:3]: r.version for r in FM._stored_months(wh)}
    assert {k for k in now if now[k] != versions[k]} == {k for k in now if k[1:] == (year, month)}
    everything = FM.read_months(wh, "fact_delivery")
    assert everything.drop("year", "month").exceptAll(wh.table("fact_delivery").select(
        *everything.drop("year", "month").columns)).count() == 0


def test_late_orders_have_a_higher_risk(spark, wh):
    risk = {r.order_id: r.late_risk for r in DR.score_recent_orders(wh).collect()}
    orders = wh.table("stg_orders").where("order_delivered_customer_date IS NOT NULL").groupBy("order_id").agg(
        F.max("is_late_delivery").alias("late")).collect()
    late, fine = ([risk[r.order_id] for r in orders if r.order_id in risk and r.late == x] for x in (True, False))
    assert len(late) >= 30 and all(0 <= r <= 1 for r in risk.values())
    higher = sum((a > b) + (a == b) / 2 for a in late for b in fine)
    assert higher >= 0.65 * len(late) * len(fine)


def test_later_events_change_no_risk(spark, wh):
    before = dict(map(tuple, DR.score_recent_orders(wh).collect()))
    changed = Warehouse(spark, wh.source_dir, TableStore.scratch(spark))
    cutoff = wh.table("stg_orders").select(F.expr("max(order_purchase_timestamp) - interval 90 days")).first()[0]
    recent, raw = F.col("order_purchase_timestamp") >= F.lit(cutoff), changed.raw

    def other_events(name):
        if name != "purchases":
            return raw(name)
        return raw(name).withColumns({
            "order_status": F.when(recent, "canceled").otherwise(F.col("order_status")),
            "order_delivered_customer_date": F.when(~recent, F.col("order_delivered_customer_date"))})

    changed.raw = other_events
    after = dict(map(tuple, DR.score_recent_orders(changed).collect()))
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-9 for k in before)
