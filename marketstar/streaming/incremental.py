"""Streaming plumbing: file-table streams, exactly-once batch logs and daily tables.

A daily table is maintained with `foreachBatch`: each micro-batch writes its partial
aggregates to a log partitioned by (batch_id, month), then recomputes only the months it
touched and replaces those partitions of the daily table. A batch replayed after a
restart replaces all it had logged, also in months that it no longer touches, so nothing
is lost or counted twice, and the state lives in shared storage rather than executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketstar.storage import _hadoop_fs, path_exists


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source table stored as `<dir>/<name>.parquet` (a file or a folder of files).

    New files are picked up in arrival order; `max_files_per_trigger` bounds a batch.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def run_until_caught_up(query: StreamingQuery, timeout_sec: float | None = None) -> None:
    """Wait for an `availableNow` query to process everything present at its start.

    A query that is not done in time is stopped and raises TimeoutError; run again with the
    same folder, it goes on where it stopped.
    """
    done = query.awaitTermination(timeout_sec)
    if timeout_sec is not None and not done:
        query.stop()
        raise TimeoutError(f"the stream had not caught up after {timeout_sec} seconds")
    if query.exception() is not None:
        raise query.exception()


def _month(day: str):
    return F.trunc(F.col(day), "month")


def write_log(batch: DataFrame, batch_id: int, log_path: str, day: str) -> list:
    """Write a batch's partial rows to its own part of the log, by month, replacing a replay.

    Returns the months to recompute: those of the batch and of its earlier attempts, whose
    rows may have been in other months. They are noted before the log is replaced.
    """
    spark, noted = batch.sparkSession, f"{log_path}_months/batch_id={batch_id}"
    rows = batch.withColumn("_month", _month(day))
    rows.select("_month").distinct().coalesce(1).write.mode("append").parquet(noted)
    rows.write.mode("overwrite").partitionBy("_month").parquet(f"{log_path}/batch_id={batch_id}")
    return [r._month for r in spark.read.schema("_month date").parquet(noted).distinct().collect()]


def refresh_months(spark: SparkSession, log_path: str, table_path: str, day: str,
                   months: list, final: Callable[[DataFrame], DataFrame]) -> None:
    """Recompute the daily rows of the touched months from the log and replace them.

    The touched months are a short list (bounded by the calendar), so the filter prunes
    log partitions statically. A month left without rows is replaced by a row that
    `read_daily` leaves out.
    """
    log = spark.read.option("basePath", log_path).parquet(f"{log_path}/batch_id=*")
    log = log.withColumn("_month", F.col("_month").cast("date"))
    present = [m for m in months if m is not None]
    cond = F.col("_month").isin(present) if present else F.lit(False)
    if len(present) < len(months):
        cond = cond | F.col("_month").isNull()
    daily = final(log.where(cond)).withColumns({"_of": _month(day), "_filled": F.lit(True)})
    touched = F.broadcast(spark.createDataFrame([(m,) for m in months], "_month date"))
    (daily.join(touched, F.col("_of").eqNullSafe(F.col("_month")), "right").drop("_of")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_month").parquet(table_path))


def daily_batch_writer(log_path: str, table_path: str, day: str,
                       partial: Callable[[DataFrame], DataFrame],
                       final: Callable[[DataFrame], DataFrame], table_day: str | None = None):
    """A `foreachBatch` function maintaining a daily table through a partial-aggregate log.

    `day` is the log's date column, `table_day` the table's where it has another name.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = partial(batch).checkpoint(eager=True)
        months = write_log(parts, batch_id, log_path, day)
        if months:
            refresh_months(spark, log_path, table_path, table_day or day, months, final)
    return process


def read_daily(spark: SparkSession, table_path: str, schema_ddl: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.parquet(table_path).where("_filled").drop("_month", "_filled")
