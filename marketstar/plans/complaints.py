"""Which words set negative reviews apart, per product category."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketstar.functions import expressions as X

CATEGORY = "product_category_name_english"


def _bare(text: str | None) -> str | None:
    if text is None or text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts decomposed canonically, without their combining marks; Spark has no such function."""
    return texts.map(_bare)


def complaint_words(order_reviews: DataFrame, order_lines: DataFrame, stg_products: DataFrame,
                    negative_up_to: int = 2) -> DataFrame:
    """Per category and word of its negative reviews: the reviews with the word, the negative ones
    among them, and how much more often than usual in the category they are negative (`lift`).

    Words are runs of letters and digits, whatever their case and accents. The rows of a review of
    an order count as one review with the lowest score; reviews without score or without a word
    are left out. A review counts once for each category its order holds, or for NULL if none is
    known. Texts are shuffled once, by order.
    """
    words = F.array_distinct(F.regexp_extract_all(
        without_accents(F.lower("review_comment_message")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    lowest = F.min("review_score").over(Window.partitionBy("review_id", "order_id"))
    # The word NULL stands for any word: its counts are those of the whole category.
    with_any = F.when(F.size("words") > 0, F.array_append("words", F.lit(None).cast("string")))
    reviews = (order_reviews.select("review_id", "order_id", "review_score", words.alias("words"))
               .repartition("order_id").withColumn("score", lowest).where("score IS NOT NULL")
               .select("review_id", "order_id", (F.col("score") <= negative_up_to).alias("negative"),
                       F.explode(with_any).alias("word")).distinct())
    categories = (order_lines.select("order_id", "product_id").distinct()
                  .join(stg_products.select("product_id", CATEGORY).distinct(), "product_id")
                  .select("order_id", CATEGORY).distinct())
    counts = (reviews.join(categories, "order_id", "left").groupBy(CATEGORY, "word")
              .agg(F.count(F.lit(1)).alias("review_count"), F.count_if("negative").alias("negative_count")))
    usual = lambda c: F.max(F.when(F.col("word").isNull(), F.col(c))).over(Window.partitionBy(CATEGORY))
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    lift = X.whole_ratio(whole("negative_count") * whole("all_reviews"), whole("review_count") * whole("all_negative"), 4)
    return (counts.withColumns({"all_reviews": usual("review_count"), "all_negative": usual("negative_count")})
            .where("word IS NOT NULL AND negative_count > 0")
            .select(CATEGORY, "word", "review_count", "negative_count", lift.alias("lift")))
