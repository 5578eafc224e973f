"""What is served after loads, refreshes, failures and changes of the source."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketstar import jobs
from marketstar.plans import quality, staging
from marketstar.plans import marts as M
from marketstar.plans import refresh as R
from marketstar.sources.reader import conform
from marketstar.sources.schemas import PURCHASES
from marketstar.streaming.incremental import run_until_caught_up
from marketstar.streaming.jobs import stage_orders
from marketstar.warehouse import ROOT_CONF, Warehouse


@pytest.fixture
def source(data_root, tmp_path):
    folder = str(tmp_path / "source")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    return folder


def test_value_with_more_places_than_declared_fails(spark):
    schema = StructType([StructField("price", DecimalType(18, 2))])
    read = lambda value, kind: conform(spark.createDataFrame([(value,), (None,)], f"price {kind}"), schema).collect()
    assert [r.price for r in read(Decimal("1.010"), "decimal(18,3)")] == [Decimal("1.01"), None]
    assert [r.price for r in read("1.5", "string")] == [Decimal("1.50"), None]
    for value, kind in ((Decimal("1.005"), "decimal(18,3)"), ("1.005", "string"), ("one", "string")):
        with pytest.raises(Exception, match="price does not fit"):
            read(value, kind)


def test_orders_a_microsecond_apart_both_survive_the_stream(spark, tmp_path):
    at = dt.datetime(2023, 5, 1, 12, 0, 0, 1)
    rows = [("o1", "c1", "created", t, None, None, None, None) for t in (at, at.replace(microsecond=2), at)]
    spark.createDataFrame(rows, PURCHASES).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(PURCHASES).parquet(str(tmp_path / "in"))
    assert stage_orders(spark, stream, str(tmp_path / "out")).count() == 2


def test_stream_that_times_out_is_an_error():
    class Slow:
        stopped = False

        def awaitTermination(self, timeout):
            return False

        def stop(self):
            self.stopped = True

    query = Slow()
    with pytest.raises(TimeoutError):
        run_until_caught_up(query, 0.1)
    assert query.stopped


def test_source_folders_under_one_root_stay_apart(spark, data_root, source, tmp_path):
    spark.conf.set(ROOT_CONF, str(tmp_path / "root"))
    try:
        jobs.raw_load(spark, source).collect()
        other = os.path.join(data_root, "odd")
        Warehouse._by_source.pop((id(spark), other), None)
        want = spark.read.parquet(f"{other}/order_lines.parquet").count()
        assert jobs.stg_order_items(spark, other).count() == want
    finally:
        spark.conf.unset(ROOT_CONF)
        Warehouse._by_source.pop((id(spark), os.path.join(data_root, "odd")), None)


def test_changed_source_is_noticed(spark, source):
    before = jobs.stg_payments(spark, source).count()
    path = f"{source}/order_payments.parquet"
    spark.read.parquet(path).limit(7).toPandas().to_parquet(path + ".new")
    os.replace(path + ".new", path)
    spark.catalog.refreshByPath(path)
    assert before > 7 and jobs.stg_payments(spark, source).count() == 7


def test_failed_refresh_serves_the_old_tables_and_marts_follow_new_keys(spark, source, monkeypatch):
    jobs.full_refresh(spark, source).collect()
    wh = Warehouse.for_source(spark, source)
    old = dict(wh._built)
    build = Warehouse.build
    monkeypatch.setattr(Warehouse, "build", lambda self, name: 1 / 0 if name == "fact_review" else build(self, name))
    with pytest.raises(ZeroDivisionError):
        jobs.warehouse_refresh(spark, source)
    assert wh._built == old
    monkeypatch.undo()
    jobs.warehouse_refresh(spark, source).collect()
    sales = {r.seller_sk: r.total_revenue for r in jobs.seller_sales(spark, source).collect()}
    fresh = {r.seller_sk: r.total_revenue for r in M.seller_sales(wh.table("fact_order_item")).collect()}
    assert sales == fresh


def test_long_error_message_is_stored_whole(spark, source, monkeypatch):
    def fail(*_):
        raise ValueError("x" * 9000)
    monkeypatch.setattr(R, "load_raw_layer", fail)
    wh = Warehouse(spark, source)
    with pytest.raises(ValueError):
        R.raw_load(wh)
    assert R.RunLog(wh).runs().first().error_message == "ValueError: " + "x" * 9000


def test_order_with_an_unknown_amount_is_incomplete(spark):
    orders = spark.createDataFrame([("a",), ("b",)], "order_id string")
    items = spark.createDataFrame([("a", Decimal(11)), ("a", None), ("b", Decimal(5))],
                                  "order_id string, item_total_value decimal(19,2)")
    paid = spark.createDataFrame([("a", Decimal(33)), ("b", Decimal(5))], "order_id string, payment_value decimal(18,2)")
    got = {r.order_id: r.reconciliation_status for r in quality.payment_reconciliation(orders, items, paid).collect()}
    assert got == {"a": "incomplete", "b": "match"}


def test_products_by_hand(spark):
    columns = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
               "product_length_cm", "product_height_cm", "product_width_cm"]
    ddl = "product_id string, product_category_name string, " + ", ".join(f"{c} decimal(10,2)" for c in columns)
    d = lambda *xs: tuple(None if x is None else Decimal(x) for x in xs)
    rows = [("p1", "moveis", *d(1, 2, 3, 499, 10, 10, 9)), ("p1", "moveis", *d(1, 2, 3, 499, 10, 10, 9)),
            ("p2", " moveis", *d(1, 2, 3, 5000, 10, 10, 100)), ("p3", None, *d(1, 2, 3, None, None, 10, 10)),
            ("p4", "outros", *d(1, 2, 3, 500, 10, 10, 10))]
    names = spark.createDataFrame([("moveis", " furniture "), ("outros", None)],
                                  "product_category_name string, product_category_name_english string")
    got = {r.product_id: (r.product_category_name, r.product_category_name_english, r.product_volume_cm3,
                          r.product_weight_band, r.product_size_band)
           for r in staging.stg_products(spark.createDataFrame(rows, ddl), names).collect()}
    assert got == {"p1": ("moveis", "furniture", 900, "Light", "Small"), "p2": ("moveis", "moveis", 10000, "Heavy", "Large"),
                   "p3": ("unknown", "unknown", 0, "Unknown", "Unknown"), "p4": ("outros", "outros", 1000, "Medium", "Medium")}


def test_seller_sales_by_hand(spark):
    ddl = ("seller_sk long, order_id string, product_sk long, customer_sk long, price decimal(18,2), "
           "freight_value decimal(18,2), item_total_value decimal(19,2), has_invalid_price boolean, has_invalid_freight boolean")
    row = lambda s, o, p, price, bad=False: (s, o, p, 1, Decimal(price), Decimal(1), Decimal(price) + 1, bad, False)
    items = spark.createDataFrame([row(1, "a", 1, 10), row(1, "a", 2, 20), row(1, "b", 1, 30), row(2, "a", 1, 5),
                                   row(2, "c", 1, -5, True)], ddl)
    got = {r.seller_sk: (r.order_count, r.order_item_count, r.product_count, r.total_revenue, r.total_freight_value)
           for r in M.seller_sales(items).collect()}
    assert got == {1: (2, 3, 2, 60, 3), 2: (1, 1, 1, 5, 1)}
