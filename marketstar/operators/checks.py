"""Generic data-quality operators: duplicate keys, NULL counts and orphaned references.

Each returns a small DataFrame (one row per check) computed by Spark; results of many
checks combine with `unionByName`. Several checks over one table share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.expressions import with_packed_ids


def duplicate_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULL compared as a value) on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the number of distinct key values occurring on more than one row."""
    texts = [c for c, kind in df.select(*keys).dtypes if kind == "string"]
    return duplicate_values(with_packed_ids(df.select(*keys), *texts), keys).agg(F.count(F.lit(1)).alias("violation_count"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_count) for each column, from one scan of `df`."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return unpivot_counts(agg, columns, "column_name", "null_count")


def count_checks(df: DataFrame, checks: dict[str, F.Column], name_col: str = "check_name",
                 value_col: str = "failed_rows") -> DataFrame:
    """(check name, rows where its condition is true) for each check, from one scan."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                   for name, cond in checks.items()])
    return unpivot_counts(agg, list(checks), name_col, value_col)


def unpivot_counts(one_row: DataFrame, columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], list(columns), name_col, value_col).select(
        name_col, F.col(value_col).cast("long").alias(value_col))


def orphan_count(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """One row: fact rows whose non-NULL key matches no dimension row."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias("_dim_key")).distinct()
    orphans = fact.select(key).where(F.col(key).isNotNull()).join(
        keys, F.col(key) == F.col("_dim_key"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_count"))
