"""Months in which prices, payments or scores are distributed unlike the month before.

Every watched column has a stored profile per purchase month: its rows, its filled rows and a
quantile sketch of its values. Profiles of rows that arrive later are merged into the stored
ones, so comparing months never reads old rows again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.plans.refresh import RunLog
from marketstar.storage import new_version

WATCHED = {"order_lines": ("price", "freight_value"), "order_payments": ("payment_value", "payment_installments"),
           "order_reviews": ("review_score",)}
# Sketches of this size misjudge a share by about 0.0013, and reading them in steps adds 0.0005.
SKETCH_SIZE, STEPS = 4000, 1000
KEYS = ("table_name", "column_name", "year", "month")


def profile(purchases: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of the watched columns of `tables`. A row belongs to the month of its order's
    earliest purchase row; rows without one are left out."""
    first = purchases.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    months = first.select("order_id", F.year("at").alias("year"), F.month("at").alias("month"))
    parts = []
    for name, rows in tables.items():
        columns = WATCHED[name]
        sketch = lambda c: F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE))
        by_month = (rows.select("order_id", *columns).join(months, "order_id").groupBy("year", "month")
                    .agg(F.count(F.lit(1)).alias("row_count"),
                         *[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("value_count"), sketch(c).alias("sketch"))
                           .alias(c) for c in columns]))
        parts.append(by_month.select(F.lit(name).alias("table_name"), "year", "month", "row_count",
                                     F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)


def merged(profiles: DataFrame) -> DataFrame:
    """One profile per column and month, out of several."""
    return profiles.groupBy(*KEYS).agg(
        F.sum("row_count").alias("row_count"), F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def _shares(of: str, sign: int) -> Column:
    """Where a month's values lie, as (value, share of the rows); NULLs come before all numbers."""
    filled = F.col(f"{of}.value_count") / F.col(f"{of}.row_count")
    point = lambda x, share: F.struct(x.alias("x"), (share * sign).alias("share"))
    return F.concat(F.array(point(F.lit(float("-inf")), 1 - filled)),
                    F.transform(f"{of}.quantiles", lambda x: point(x, filled / STEPS)))


def compared(profiles: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Each month's largest difference in cumulative shares from the latest month before it that has
    rows, and whether it exceeds `tolerance` by more than chance explains."""
    ranks = F.lit([(i + 0.5) / STEPS for i in range(STEPS)])
    quantiles = F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", ranks))
    now = F.struct("row_count", "value_count", F.coalesce(quantiles, F.array().cast("array<double>")).alias("quantiles"))
    in_order = Window.partitionBy("table_name", "column_name").orderBy("year", "month")
    pairs = profiles.select(*KEYS, now.alias("now")).withColumn("before", F.lag("now").over(in_order))
    points = F.concat(_shares("now", 1), F.coalesce(_shares("before", -1), F.array().cast("array<struct<x:double,share:double>>")))
    up_to = Window.partitionBy(*KEYS).orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    n, m = F.col("row_count"), F.col("rows_before")
    chance = 2 * F.sqrt(1 / n + 1 / m)
    return (pairs.select(*KEYS, F.col("now.row_count").alias("row_count"), F.col("before.row_count").alias("rows_before"),
                         F.inline(points))
            .withColumn("apart", F.abs(F.sum("share").over(up_to)))
            .groupBy(*KEYS, "row_count", "rows_before").agg(F.round(F.max("apart"), 6).alias("apart"))
            .withColumn("drift", F.when(m.isNotNull(), F.least("apart", F.lit(1.0))))
            .select(*KEYS, "row_count", "drift", F.coalesce(F.col("drift") > tolerance + chance, F.lit(False)).alias("has_drifted")))


def quality_drift(wh, added: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Store the profiles, compare the months and append the outcome to the quality results.

    Without `added`, the profiles are built from the source tables; with it, the rows of those
    tables alone are read and merged into the stored profiles.
    """
    found = profile(wh.raw("purchases"), added if added is not None else {t: wh.raw(t) for t in WATCHED})
    if added is not None and wh.store.exists("quality", "column_profiles"):
        found = merged(wh.store.read("quality", "column_profiles").unionByName(found))
    version = wh.store.write(found.coalesce(1), "quality", "column_profiles")
    outcome = compared(wh.store.read("quality", "column_profiles", version))
    version = wh.store.write(outcome, "quality", "column_drift")
    outcome = wh.store.read("quality", "column_drift", version)
    month = F.format_string("%04d_%02d", "year", "month")
    RunLog(wh).log_quality(new_version(), outcome.select(
        "table_name", F.concat_ws("_", F.lit("drift"), "column_name", month).alias("check_name"),
        F.when(F.col("has_drifted"), F.col("row_count")).otherwise(0).alias("failed_rows"),
        F.when(F.col("has_drifted"), "FAIL").otherwise("PASS").alias("check_status")))
    return outcome
