"""Reports read by analysts: distributions, star-schema samples and top-k lists.

Each takes the stored tables it reads and returns a small, ordered result. Top-k lists
sort with a full tie-breaker so the rows returned do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.operators.joins import lookup


def _sum2(c: str) -> F.Column:
    return F.round(F.sum(c), 2).cast(DecimalType(38, 2))


def delivery_status_distribution(stg_orders: DataFrame) -> DataFrame:
    return (stg_orders.groupBy("delivery_performance_status")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc("delivery_performance_status")))


def sentiment_distribution(stg_reviews: DataFrame) -> DataFrame:
    return (stg_reviews.groupBy("review_sentiment")
            .agg(F.count(F.lit(1)).alias("review_count"))
            .orderBy(F.desc("review_count"), F.asc("review_sentiment")))


def payment_type_distribution(stg_payments: DataFrame) -> DataFrame:
    return (stg_payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("payment_value").cast(DecimalType(28, 2)).alias("total_payment_value"))
            .orderBy(F.desc("payment_count"), F.asc("payment_type")))


def order_item_star_view(fact_order_item: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                         dim_product: DataFrame, dim_seller: DataFrame, dim_order_status: DataFrame,
                         limit: int = 20) -> DataFrame:
    """The first `limit` fact rows by grain, resolved to readable attributes.

    The limit is taken before the dimension joins, so only those rows are looked up.
    """
    first = (fact_order_item
             .orderBy(F.asc_nulls_last("order_id"), F.asc_nulls_last("order_item_id"),
                      F.asc_nulls_last("order_item_sk"))
             .limit(limit))
    f = lookup(first, dim_date.select("date_sk", F.col("full_date").alias("purchase_date")),
               ["order_purchase_date_sk"], ["date_sk"], ["purchase_date"])
    f = lookup(f, dim_customer, ["customer_sk"], ["customer_sk"], ["customer_state", "customer_region"])
    f = lookup(f, dim_product, ["product_sk"], ["product_sk"], ["product_category_name_english"])
    f = lookup(f, dim_seller, ["seller_sk"], ["seller_sk"], ["seller_state", "seller_performance_segment"])
    f = lookup(f, dim_order_status, ["order_status_sk"], ["order_status_sk"], ["order_status"])
    return (f.orderBy(F.asc_nulls_last("order_id"), F.asc_nulls_last("order_item_id"),
                      F.asc_nulls_last("order_item_sk"))
            .select("order_id", "order_item_id", "purchase_date", "customer_state", "customer_region",
                    "product_category_name_english", "seller_state", "seller_performance_segment",
                    "order_status", "price", "freight_value", "item_total_value",
                    "delivery_performance_status"))


def review_score_distribution(fact_review: DataFrame) -> DataFrame:
    return (fact_review.groupBy("review_score", "review_sentiment")
            .agg(F.count(F.lit(1)).alias("review_count"))
            .orderBy(F.asc_nulls_last("review_score"), F.asc("review_sentiment")))


def delivery_status_profile(fact_delivery: DataFrame) -> DataFrame:
    return (fact_delivery.groupBy("delivery_performance_status")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 X.exact_mean("delivery_days").alias("avg_delivery_days"),
                 X.exact_mean("delay_days").alias("avg_delay_days"))
            .orderBy(F.desc("order_count"), F.asc("delivery_performance_status")))


def payment_star_view(fact_payment: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                      dim_payment_type: DataFrame, limit: int = 20) -> DataFrame:
    first = (fact_payment
             .orderBy(F.asc_nulls_last("order_id"), F.asc_nulls_last("payment_sequential"),
                      F.asc_nulls_last("payment_sk"))
             .limit(limit))
    f = lookup(first, dim_date.select("date_sk", F.col("full_date").alias("purchase_date")),
               ["order_purchase_date_sk"], ["date_sk"], ["purchase_date"])
    f = lookup(f, dim_customer, ["customer_sk"], ["customer_sk"], ["customer_state", "customer_region"])
    f = lookup(f, dim_payment_type, ["payment_type_sk"], ["payment_type_sk"],
               ["payment_type", "installment_band"])
    return (f.orderBy(F.asc_nulls_last("order_id"), F.asc_nulls_last("payment_sequential"),
                      F.asc_nulls_last("payment_sk"))
            .select("order_id", "purchase_date", "customer_state", "customer_region", "payment_type",
                    "installment_band", "payment_installments", "payment_value"))


def top_categories(sales_performance: DataFrame, limit: int = 10) -> DataFrame:
    """Which product categories earn the most: valid-item revenue per category, top `limit`."""
    return (sales_performance.groupBy("product_category_name_english")
            .agg(F.sum("order_count").cast("long").alias("order_count"),
                 _sum2("total_revenue").alias("total_revenue"),
                 _sum2("total_freight_value").alias("total_freight_value"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_category_name_english"))
            .limit(limit))


def sales_by_region(sales_performance: DataFrame) -> DataFrame:
    return (sales_performance.groupBy("customer_region")
            .agg(F.sum("order_count").cast("long").alias("order_count"),
                 _sum2("total_revenue").alias("total_revenue"),
                 _sum2("total_freight_value").alias("total_freight_value"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_region")))


def delivery_overview(delivery_performance: DataFrame) -> DataFrame:
    """Per status: summed orders and unweighted means of the mart's rounded figures."""
    return (delivery_performance.groupBy("delivery_performance_status")
            .agg(F.sum("order_count").cast("long").alias("order_count"),
                 X.exact_mean("avg_delivery_days").alias("avg_delivery_days"),
                 X.exact_mean("avg_delay_days").alias("avg_delay_days"),
                 X.exact_mean("late_delivery_rate", places=4, scale=4).alias("avg_late_delivery_rate"))
            .orderBy(F.desc("order_count"), F.asc("delivery_performance_status")))


def satisfaction_overview(customer_satisfaction: DataFrame) -> DataFrame:
    return (customer_satisfaction.groupBy("review_sentiment")
            .agg(F.sum("review_count").cast("long").alias("review_count"),
                 X.exact_mean("avg_review_score").alias("avg_review_score"),
                 X.exact_mean("negative_review_rate", places=4, scale=4).alias("avg_negative_review_rate"),
                 X.exact_mean("late_delivery_rate_for_reviewed_orders", places=4, scale=4)
                 .alias("avg_late_delivery_rate"))
            .orderBy(F.desc("review_count"), F.asc("review_sentiment")))


def _by_revenue(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("seller_id"),
                      F.asc_nulls_last("seller_sk"))


def top_sellers(seller_scorecard: DataFrame, limit: int = 10) -> DataFrame:
    return (_by_revenue(seller_scorecard).limit(limit)
            .select("seller_id", "seller_state", "seller_region", "seller_performance_segment",
                    "seller_scorecard_segment", "order_count",
                    F.round("total_revenue", 2).cast(DecimalType(28, 2)).alias("total_revenue"),
                    "avg_review_score", "late_delivery_rate", "revenue_rank"))


def sellers_needing_attention(seller_scorecard: DataFrame, limit: int = 20) -> DataFrame:
    flagged = seller_scorecard.where(F.col("seller_scorecard_segment") == "Needs Attention")
    return (_by_revenue(flagged).limit(limit)
            .select("seller_id", "seller_state", "seller_region", "seller_scorecard_segment",
                    "order_count",
                    F.round("total_revenue", 2).cast(DecimalType(28, 2)).alias("total_revenue"),
                    "avg_review_score", "late_delivery_rate", "negative_review_rate"))
