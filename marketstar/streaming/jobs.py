"""Streaming jobs: staged orders, daily sales and daily review sentiment.

Each job reads a source table as a stream, runs until it has caught up with the data
present (`availableNow`), and returns its result table. The checkpoint and output live
under a folder passed in (or a fresh one under the shared checkpoint folder), so a
restart with the same folder continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.plans.staging import clean_orders
from marketstar.sources.schemas import ORDER_LINES, ORDER_REVIEWS, PURCHASES
from marketstar.storage import TableStore
from marketstar.streaming.incremental import (daily_batch_writer, read_daily, run_until_caught_up,
                                              table_stream)

STAGED_ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_delivered_customer_date", "order_estimated_delivery_date",
                        "delivery_days", "delay_days", "is_late_delivery",
                        "delivery_performance_status")


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    return folder or TableStore.scratch(spark, purpose).root


def stage_orders(spark: SparkSession, purchases: DataFrame, folder: str,
                 timeout_sec: float | None = None) -> DataFrame:
    """Clean streamed order rows and append one copy of each distinct cleaned row.

    Deduplication keys on an MD5 of the whole cleaned row, all of its columns and not only
    the ones kept (JSON of the columns as text, so NULL and '' differ and timestamps keep their microseconds),
    so the state holds 32 characters per distinct row, in RocksDB, whatever the row
    width. No watermark: a repeat arriving much later is still recognised.
    """
    use_rocksdb(spark)
    cleaned = clean_orders(purchases)
    keyed = cleaned.select(*STAGED_ORDER_COLUMNS,
                           F.md5(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cleaned.columns])))
                           .alias("_row_md5"))
    q = (keyed.dropDuplicates(["_row_md5"]).drop("_row_md5")
         .writeStream.format("parquet").outputMode("append")
         .option("path", f"{folder}/stg_orders_stream")
         .option("checkpointLocation", f"{folder}/_checkpoints/stg_orders_stream")
         .trigger(availableNow=True).start())
    run_until_caught_up(q, timeout_sec)
    return spark.read.parquet(f"{folder}/stg_orders_stream").select(*STAGED_ORDER_COLUMNS)


def _valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()
                       & (F.col("price") >= 0) & (F.col("freight_value") >= 0))


DAILY_SALES_DDL = ("purchase_date date, order_count bigint, item_count bigint, "
                   "revenue decimal(28,2), freight decimal(28,2)")


def daily_sales(spark: SparkSession, lines: DataFrame, purchases: DataFrame, folder: str,
                timeout_sec: float | None = None) -> DataFrame:
    """Valid-line revenue and distinct orders per purchase day, updated per micro-batch.

    `purchases` is the order reference, read again by every batch so orders added to it
    are seen. A batch first narrows the reference to its own order ids by a semi join, so
    only matching reference rows are deduplicated to (order_id, purchase date).
    """
    reference = purchases.select(
        "order_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))

    def partial(batch: DataFrame) -> DataFrame:
        lines = _valid_lines(batch)
        ids = lines.select("order_id").distinct()
        order_days = (reference.join(ids, "order_id", "left_semi")
                      .distinct())
        return (lines.join(order_days, "order_id")
                .groupBy("purchase_date", "order_id")
                .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                     F.sum("freight_value").alias("freight")))

    def final(log: DataFrame) -> DataFrame:
        per_order = log.groupBy("purchase_date", "order_id").agg(
            F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"))
        return per_order.groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("items").cast("long").alias("item_count"),
            F.sum("revenue").cast(DecimalType(28, 2)).alias("revenue"),
            F.sum("freight").cast(DecimalType(28, 2)).alias("freight"))

    table = f"{folder}/daily_sales"
    writer = daily_batch_writer(f"{folder}/daily_sales_log", table, "purchase_date", partial, final)
    q = (lines.writeStream.foreachBatch(writer)
         .option("checkpointLocation", f"{folder}/_checkpoints/daily_sales")
         .trigger(availableNow=True).start())
    run_until_caught_up(q, timeout_sec)
    return read_daily(spark, table, DAILY_SALES_DDL).select(
        "purchase_date", "order_count", "item_count", "revenue", "freight")


REVIEW_DAILY_DDL = "review_date date, review_sentiment string, review_count bigint, comment_count bigint"


def review_sentiment_daily(spark: SparkSession, reviews: DataFrame, folder: str,
                           timeout_sec: float | None = None) -> DataFrame:
    """Reviews and commented reviews per creation day and sentiment, updated per batch."""
    def partial(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.col("review_creation_date").cast("date").alias("review_date"),
                              X.review_sentiment("review_score").alias("review_sentiment"))
                .agg(F.count(F.lit(1)).alias("review_count"),
                     F.count_if(X.has_text("review_comment_message")).alias("comment_count")))

    def final(log: DataFrame) -> DataFrame:
        return log.groupBy("review_date", "review_sentiment").agg(
            F.sum("review_count").cast("long").alias("review_count"),
            F.sum("comment_count").cast("long").alias("comment_count"))

    table = f"{folder}/review_sentiment_daily"
    writer = daily_batch_writer(f"{folder}/review_sentiment_log", table, "review_date", partial, final)
    q = (reviews.writeStream.foreachBatch(writer)
         .option("checkpointLocation", f"{folder}/_checkpoints/review_sentiment")
         .trigger(availableNow=True).start())
    run_until_caught_up(q, timeout_sec)
    return read_daily(spark, table, REVIEW_DAILY_DDL).select(
        "review_date", "review_sentiment", "review_count", "comment_count")


# ---------------------------------------------------------------- jobs over a source folder
def orders_stream_staging(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Stage the purchases table as a stream; the deduplicated staged rows."""
    folder = _folder(spark, folder, "orders-stream")
    return stage_orders(spark, table_stream(spark, source_dir, "purchases", PURCHASES), folder)


def daily_sales_stream(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Stream order lines against the purchases reference; the daily sales table."""
    from marketstar.sources.reader import read_source
    folder = _folder(spark, folder, "daily-sales-stream")
    lines = table_stream(spark, source_dir, "order_lines", ORDER_LINES)
    return daily_sales(spark, lines, read_source(spark, source_dir, "purchases"), folder)


def review_sentiment_stream(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Stream reviews; the daily review counts per sentiment."""
    folder = _folder(spark, folder, "review-stream")
    return review_sentiment_daily(spark, table_stream(spark, source_dir, "order_reviews", ORDER_REVIEWS),
                                  folder)
