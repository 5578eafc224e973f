"""One query per corpus operator: run it over a folder's whole table and digest its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import (alignment, chat, chunked_bpe, decontamination, mixing, near_dedup, page_text, pii, quality,
                            repeats, resampling, url_filter, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the keep decision of every document."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "soft_failed", F.col("failure_rate").alias("host_failure_rate"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix weighted 5 : 2 : 1 takes."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, over shingles of four words."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=4, similarity=0.8)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds."""
    found = decontamination.find_benchmark_text(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


#: Site policy: the longest rule that fits a page decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by site policy or by its address."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES, model)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as tokens and digest what reads back from them."""
    tokenizer = chat.read_tokenizer()
    return chat.digests(chat.format_conversations(conversations, tokenizer), tokenizer)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, and report its record as read back."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or credentials."""
    found = pii.find_private_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in pii.PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "secret")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = page_text.extract(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align(_table(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and what they decode to, as digests."""
    found = chunked_bpe.encode(_table(spark, folder, "documents"), decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
