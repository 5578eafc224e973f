"""The facts stored by purchase month, so that one month can be read or rebuilt alone.

A rebuild writes its months into a new version folder of the fact, partitioned by year and month.
A small table names, for every month of every fact, the version that holds it. It is written
last: until then readers see the months as they were, and months that a rebuild does not name
stay where they are. Facts without purchase date are kept under a month of their own.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTS = ("fact_order_item", "fact_payment", "fact_review", "fact_delivery")
LAYER = "fact_months"
Month = tuple[int | None, int | None]  # (year, month); (None, None) has the rows without purchase date

_MONTHS = "table_name string, year int, month int, row_count bigint, order_count bigint, version bigint"


def _stored_months(wh) -> list:
    return wh.store.read(LAYER, "months").collect() if wh.store.exists(LAYER, "months") else []


def _of_months(months: Iterable[Month], year: Column, month: Column) -> Column:
    return reduce(lambda a, b: a | b, [year.eqNullSafe(F.lit(y).cast("int")) & month.eqNullSafe(F.lit(m).cast("int"))
                                       for y, m in months], F.lit(False))


def _by_month(fact: DataFrame, months: Iterable[Month] | None) -> DataFrame:
    """The fact's rows of the wanted months (default all) with year and month."""
    day = F.col("order_purchase_date_sk")
    if months is not None:
        ranges = [day.isNull() if y is None else day.between(y * 10000 + m * 100, y * 10000 + m * 100 + 99)
                  for y, m in months]
        fact = fact.where(reduce(lambda a, b: a | b, ranges, F.lit(False)))
    return fact.withColumns({"year": F.floor(day / 10000).cast("int"), "month": (F.floor(day / 100) % 100).cast("int")})


def store_months(wh, months: Iterable[Month] | None = None) -> DataFrame:
    """Store the given purchase months of the four facts anew, by default all; months that have no
    rows any more disappear. Returns, for every month stored, its rows and distinct orders."""
    months = None if months is None else list(dict.fromkeys(months))
    before, rows = _stored_months(wh), []
    for name in FACTS:
        chosen = _by_month(wh.table(name), months)
        # Spark deals rows out by month and splits months too large for one task.
        version = wh.store.write(chosen.hint("rebalance", "year", "month"), LAYER, name, partition_by=["year", "month"])
        path = wh.store.version_path(LAYER, name, version)
        found = (wh.spark.read.schema(chosen.schema).parquet(path).groupBy("year", "month")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("orders")).collect())
        rows += [(name, r.year, r.month, r.n, r.orders, version) for r in found]
        if months is not None:
            rows += [r for r in before if r.table_name == name and (r.year, r.month) not in months]
    stored = wh.spark.createDataFrame([tuple(r) for r in rows], _MONTHS)
    wh.store.write(stored.coalesce(1), LAYER, "months")
    return stored.drop("version")


def read_months(wh, name: str, months: Iterable[Month] | None = None) -> DataFrame:
    """A fact's rows of some stored purchase months (default all), reading only their files."""
    of_version: dict[int, list[Month]] = {}
    wanted = None if months is None else set(months)
    for r in _stored_months(wh):
        if r.table_name == name and (wanted is None or (r.year, r.month) in wanted):
            of_version.setdefault(r.version, []).append((r.year, r.month))
    parts = [wh.store.read(LAYER, name, version).where(_of_months(own, F.col("year"), F.col("month")))
             for version, own in sorted(of_version.items())]
    if not parts:
        return _by_month(wh.table(name), []).limit(0)
    return reduce(DataFrame.unionByName, parts)
