"""Alerts for orders that are still undelivered when their estimated delivery date passes.

Spark's state store merges every order's rows as they stream in. After each batch, the
changed orders go to a log by month of their due time, and a table of the orders to watch is
recomputed for those months only. The clock is the latest purchase seen; an order to watch
is an alert once the clock has passed its due time, so reading the table raises alerts for
orders without further rows too, and an order that later rows clear has left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions import expressions as X
from marketstar.sources.schemas import PURCHASES
from marketstar.storage import TableStore, path_exists
from marketstar.streaming.incremental import daily_batch_writer, read_daily, run_until_caught_up, table_stream
from marketstar.streaming.jobs import use_rocksdb

DUE, DELIVERED = "order_estimated_delivery_date", "order_delivered_customer_date"
WATCHED_DDL = f"order_id string, {DUE} timestamp_ntz, {DELIVERED} timestamp_ntz"


def _merged(purchases: DataFrame) -> DataFrame:
    """Each order over all its rows, with every month that it was ever due in. No watermark:
    a row arriving much later still counts."""
    canceled = F.lower(X.trim_spaces("order_status")) == "canceled"
    return purchases.groupBy("order_id").agg(
        F.max(DUE).alias(DUE), F.min(DELIVERED).alias(DELIVERED),
        F.max(F.coalesce(canceled, F.lit(False))).alias("canceled"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.collect_set(F.trunc(DUE, "month")).alias("due_months"))


def _watched(log: DataFrame) -> DataFrame:
    """Orders due in a month and not known to be delivered in time, by their latest entry there.
    A changed order is logged in all its months, so an order that moved leaves the old one."""
    latest = log.where("_month IS NOT NULL").groupBy("_month", "order_id").agg(
        F.max_by(F.struct(DUE, DELIVERED, "canceled"), "batch_id").alias("now"))
    in_time = F.coalesce(F.col(f"now.{DELIVERED}") <= F.col(f"now.{DUE}"), F.lit(False))
    return (latest.where(~F.col("now.canceled") & ~in_time & (F.trunc(f"now.{DUE}", "month") == F.col("_month")))
            .select("order_id", f"now.{DUE}", f"now.{DELIVERED}"))


def overdue_orders(spark: SparkSession, purchases: DataFrame, folder: str,
                   timeout_sec: float | None = None) -> DataFrame:
    """Orders due before the latest purchase seen, not delivered by then and never canceled.

    Run again with the same `folder` to go on where the last run stopped. Repeated rows, their
    order and the size of batches make no difference.
    """
    use_rocksdb(spark)
    log, table = f"{folder}/orders_log", f"{folder}/watched_orders"
    by_month = lambda batch: batch.select("*", F.explode_outer("due_months").alias("due_month")).drop("due_months")
    q = (_merged(purchases).writeStream.outputMode("update")
         .foreachBatch(daily_batch_writer(log, table, "due_month", by_month, _watched, table_day=DUE))
         .option("checkpointLocation", f"{folder}/_checkpoints/overdue_orders")
         .trigger(availableNow=True).start())
    run_until_caught_up(q, timeout_sec)
    watched = read_daily(spark, table, WATCHED_DDL)
    if not path_exists(spark, log):
        return watched
    clock = spark.read.parquet(log).agg(F.max("last_purchase")).scalar()
    return watched.select("order_id", DUE, DELIVERED).where(F.col(DUE) < clock)


def overdue_order_alerts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the purchases table; the orders that are overdue at its latest purchase."""
    folder = folder or TableStore.scratch(spark, "overdue-orders").root
    return overdue_orders(spark, table_stream(spark, source_dir, "purchases", PURCHASES), folder)
