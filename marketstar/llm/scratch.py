"""Intermediate tables in the cluster's shared folder.

A stage that is read more than once, or that ends a long lineage, is written as Parquet
under `spark.checkpoint.dir` and read back, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketstar.storage import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder; nothing is created yet."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{os.getpid()}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write `df` once to the shared folder and return a DataFrame that reads it. `options` are
    those of the Parquet writer."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
