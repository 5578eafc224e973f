"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact, mix.

`STAGES` names the steps in order. Each takes (spark, docs, folder), where docs is what the
step before left and folder holds the other tables, and all but the last return the columns
of documents. `run` applies them to a folder's documents, storing what each step leaves.

Steps judge rows, not ids: documents without id, or with the id of another one, stay or go
by their own text. No step joins texts back to its findings by shuffling them, and each stores
at most one copy of them. Documents without text count as too short and go in the first step;
later steps leave such rows alone. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import decontamination, mixing, near_dedup, pii, quality
from marketstar.llm.scratch import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.without_rejected(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a notable share of benchmark text go."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data and credentials give way to their kind."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: documents as often as it takes them, numbered by `mix_epoch`. The last copy of a
    document at a source's cut has only the words that the budget leaves. A column
    of documents that has that name gives way."""
    whole = docs.select("doc_id", "source", "text", F.struct(*[f"`{c}`" for c in docs.columns]).alias("_doc"))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    left = F.col("taken") - (F.col("mix_epoch") - 1) * F.col("size")
    text = F.when(left < F.col("size"), F.array_join(
        F.slice(quality.words(F.col("_doc.text")), F.lit(1), left.cast("int")), " ")).otherwise(F.col("_doc.text"))
    return (mixing.mix(whole, keep=["_doc"]).filter("taken > 0").withColumn("mix_epoch", copies)
            .select(*[text.alias("text") if c == "text" else F.col(f"_doc.`{c}`")
                      for c in docs.columns if c != "mix_epoch"], "mix_epoch"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("private data", redact_private_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
