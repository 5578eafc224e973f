"""Surrogate keys and a global rank, computed in parallel.

A `ROW_NUMBER()` or `RANK()` over the whole table without a partition runs in a single
task. Here every partition numbers its own rows and a prefix sum over the per-partition
counts (one small row per partition) shifts them into one global sequence. The input is
checkpointed first, so a recomputed task after an executor loss sees the same rows in
the same order and produces the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partition_offsets(positioned: DataFrame, pid: str, size: Column) -> DataFrame:
    """(pid, offset): the number of rows in all earlier partitions.

    One row per partition, so the window below sorts at most a few thousand rows.
    """
    counts = positioned.groupBy(pid).agg(size.alias("_n"))
    w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(pid, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def with_dense_key(df: DataFrame, name: str, start: int | Column = 1) -> DataFrame:
    """Add `name`: consecutive LongType keys start, start+1, ... one per row.

    Key order follows the stored partitions and is not meaningful. `start` may be a
    scalar Column (for example one above the highest existing key).
    """
    mid = "_ms_mid"
    positioned = df.withColumn(mid, F.monotonically_increasing_id()).checkpoint(eager=True)
    pid, pos = F.shiftright(F.col(mid), _POS_BITS), F.col(mid).bitwiseAND((1 << _POS_BITS) - 1)
    framed = positioned.withColumn("_pid", pid).withColumn("_pos", pos)
    offsets = _partition_offsets(framed, "_pid", F.max("_pos") + 1)
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = framed.join(F.broadcast(offsets), "_pid", "left").withColumn(
        name, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
    return keyed.select(name, *df.columns)


def with_unique_key(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add `name`: unique LongType keys from `start` on, with gaps between partitions.

    For tables that are written once: there is no extra pass, and uniqueness comes from
    the partition index, so it holds even when a task is recomputed.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(name), *df.columns)


def with_global_rank(df: DataFrame, value: str, name: str, descending: bool = True,
                     nulls_first: bool = True, partitions: int | None = None) -> DataFrame:
    """Add `name`: 1 + the number of rows whose `value` sorts strictly before this row's.

    Equal values share a rank and the next rank skips, like SQL RANK(). Rows are first
    collapsed to (value, count) with a map-side combine, so a value held by a third of
    the rows is one row; the distinct values are range-partitioned, ranked per
    partition and shifted by the counts of earlier partitions, then joined back.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    v = F.col(value)
    if descending:
        order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = (values.repartitionByRange(n, order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    offsets = _partition_offsets(ranged, "_pid", F.sum("_cnt"))
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.withColumn("_local", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
             .join(F.broadcast(offsets), "_pid", "left")
             .select(F.col(value).alias("_rank_value"),
                     (F.col("_offset") + F.col("_local") + 1).cast("long").alias(name)))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left")
    return joined.select(*[df[c] for c in df.columns], ranks[name])
