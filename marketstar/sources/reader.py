"""Readers for source tables: Parquet by name, and typed CSV files.

Both bind each column to its declared name and type, so later layers never depend on
what a file happens to contain. Parquet reads prune to the declared columns and let
Catalyst push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketstar.sources.schemas import ALL_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _unchanged(df: DataFrame, field: StructField) -> Column:
    """A column in its declared type; a value that the type cannot hold as it is, a decimal
    with more places for instance, fails the read."""
    given, value = df.schema[field.name].dataType, F.col(field.name)
    if given == field.dataType:
        return value
    typed = value.try_cast(field.dataType)
    if isinstance(given, StringType):
        exact = DecimalType(38, 18)
        same = typed.cast(exact) == value.try_cast(exact) if isinstance(field.dataType, DecimalType) else typed.isNotNull()
    else:
        same = typed.try_cast(given) == value
    problem = F.concat(F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | F.coalesce(same, F.lit(False)), typed).otherwise(
        F.raise_error(problem).cast(field.dataType))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order and in the declared types."""
    return df.select(*[_unchanged(df, f).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, source_dir: str, name: str,
                schema: StructType | None = None) -> DataFrame:
    """One source table stored as `<source_dir>/<name>.parquet`, conformed to its schema."""
    schema = schema or ALL_TABLES[name]
    return conform(spark.read.parquet(table_path(source_dir, name)), schema)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   free_text: bool = False) -> DataFrame:
    """A comma-separated UTF-8 file with a header, typed by position.

    An unquoted empty field is NULL while a quoted "" stays an empty string; one value
    that does not fit its type fails the read. Quoted newlines need `free_text=True`,
    which makes the file unsplittable, so only sources with free text set it.
    """
    # Decimals are read as text, because the CSV reader would round further places away.
    as_text = StructType([StructField(f.name, StringType() if isinstance(f.dataType, DecimalType) else f.dataType)
                          for f in schema.fields])
    return conform(spark.read.schema(as_text)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("multiLine", free_text)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", True)
            .csv(path), schema)
