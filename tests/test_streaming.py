"""Streaming jobs: batch-size independence, late repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marketstar.sources.reader import read_source
from marketstar.sources.schemas import ORDER_LINES, ORDER_REVIEWS, PURCHASES
from marketstar.streaming import jobs as ST
from marketstar.streaming.incremental import daily_batch_writer, read_daily, table_stream
from marketstar.warehouse import Warehouse

from .compare import  rows_of
from .fixtures import T


def split_into_files(spark, df, folder: str, name: str, parts: int) -> str:
    """Write `df` as `parts` files in arrival order, one write per file."""
    path = os.path.join(folder, f"{name}.parquet")
    rows = df.withColumn("_n", F.monotonically_increasing_id())
    total = df.count()
    bounds = [total * i // parts for i in range(parts + 1)]
    indexed = rows.withColumn("_i", F.row_number().over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("_n")) - 1)
    for i in range(parts):
        chunk = indexed.where((F.col("_i") >= bounds[i]) & (F.col("_i") < bounds[i + 1])).drop("_n", "_i")
        chunk.coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "odd")


def test_orders_stream_equals_batch_staging_with_late_repeats(spark, src):
    landing = tempfile.mkdtemp(prefix="landing-")
    purchases = read_source(spark, src, "purchases")
    path = split_into_files(spark, purchases, landing, "purchases", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = table_stream(spark, landing, "purchases", PURCHASES, max_files_per_trigger=1)
    first = rows_of(ST.stage_orders(spark, stream, out))
    want = rows_of(Warehouse(spark, src).table("stg_orders").select(*ST.STAGED_ORDER_COLUMNS))
    assert first == want
    # a much later batch repeating earlier rows adds nothing; a restart resumes
    purchases.limit(200).coalesce(1).write.mode("append").parquet(path)
    stream = table_stream(spark, landing, "purchases", PURCHASES, max_files_per_trigger=1)
    assert rows_of(ST.stage_orders(spark, stream, out)) == want


def test_daily_sales_stream_matches_batch(spark, src):
    landing = tempfile.mkdtemp(prefix="landing-")
    lines = read_source(spark, src, "order_lines")
    split_into_files(spark, lines, landing, "order_lines", 3)
    purchases = read_source(spark, src, "purchases")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = table_stream(spark, landing, "order_lines", ORDER_LINES, max_files_per_trigger=1)
    got = rows_of(ST.daily_sales(spark, stream, purchases, out))
    days = purchases.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date")).distinct()
    valid = lines.where("price >= 0 AND freight_value >= 0").join(days, "order_id")
    want = rows_of(valid.groupBy("purchase_date").agg(
        F.count_distinct("order_id"), F.count("*"), F.sum("price"), F.sum("freight_value")))
    assert got == want
    # restart without new data changes nothing
    stream = table_stream(spark, landing, "order_lines", ORDER_LINES, max_files_per_trigger=1)
    assert rows_of(ST.daily_sales(spark, stream, purchases, out)) == want


def test_review_stream_matches_batch(spark, src):
    landing = tempfile.mkdtemp(prefix="landing-")
    reviews = read_source(spark, src, "order_reviews")
    split_into_files(spark, reviews, landing, "order_reviews", 2)
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = table_stream(spark, landing, "order_reviews", ORDER_REVIEWS, max_files_per_trigger=1)
    got = rows_of(ST.review_sentiment_daily(spark, stream, out))
    stg = Warehouse(spark, src).table("stg_reviews")
    want = rows_of(stg.groupBy(F.col("review_creation_date").cast("date"), "review_sentiment").agg(
        F.count("*"), F.count_if("has_review_comment")))
    assert got == want


def test_replayed_batch_leaves_months_it_no_longer_touches(spark):
    out = tempfile.mkdtemp(prefix="stream-out-")
    per_day = lambda rows: rows.groupBy("day").agg(F.sum("n").alias("n"))
    write = daily_batch_writer(f"{out}/log", f"{out}/table", "day", per_day, per_day)
    batch = lambda *rows: spark.createDataFrame([(dt.date.fromisoformat(d) if d else None, n) for d, n in rows], "day date, n long")
    write(batch(("2024-01-05", 1), (None, 7)), 0)
    write(batch(("2024-02-05", 2), ("2024-01-05", 3)), 1)
    write(batch(("2024-03-05", 2), (None, 3)), 1)  # the same batch once more, its dates corrected meanwhile
    assert rows_of(read_daily(spark, f"{out}/table", "day date, n long").select("day", "n")) == [
        ("2024-01-05", 1), ("2024-03-05", 2), (None, 10)]
