"""Staging layer: typed raw rows cleaned, flagged and enriched, one function per table.

Bad values are flagged and kept; only exact repeats of a cleaned row collapse, and only
for tables whose rows describe an entity (customers, sellers, products, orders). Rows
of one key that still differ after cleaning all stay, as in the source systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import expressions as X


def stg_customers(buyers: DataFrame) -> DataFrame:
    state = X.clean_state("customer_state")
    ids = "customer_id", "customer_unique_id"
    rows = X.with_packed_ids(buyers.select(
        *ids, "customer_zip_code_prefix",
        X.clean_city("customer_city").alias("customer_city"),
        state.alias("customer_state"),
    ), *ids).distinct()
    return X.with_unpacked_ids(rows, *ids).withColumn("customer_region", X.state_to_region(F.col("customer_state")))


def stg_sellers(merchants: DataFrame) -> DataFrame:
    state = X.clean_state("seller_state")
    return merchants.select(
        "seller_id", "seller_zip_code_prefix",
        X.clean_city("seller_city").alias("seller_city"),
        state.alias("seller_state"),
        X.state_to_region(state).alias("seller_region"),
    ).distinct()


def clean_products(products: DataFrame, category_names: DataFrame, *keep: str) -> DataFrame:
    """Product rows translated and banded; `keep` names extra columns to carry along.

    The match uses the raw, untrimmed name, so a padded name misses its translation. No
    broadcast hint: the planner broadcasts the lookup when its measured size is small.
    """
    lookup = category_names.select(
        F.col("product_category_name").alias("_lookup_name"),
        F.col("product_category_name_english").alias("_lookup_english"))
    p = products.join(lookup, F.col("product_category_name") == F.col("_lookup_name"), "left")
    name = X.blank_to("product_category_name", "unknown")
    length, height, width = "product_length_cm", "product_height_cm", "product_width_cm"
    return p.select(
        "product_id",
        name.alias("product_category_name"),
        F.coalesce(F.nullif(X.trim_spaces("_lookup_english"), F.lit("")), name)
        .alias("product_category_name_english"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", length, height, width,
        X.product_volume(length, height, width).alias("product_volume_cm3"),
        X.weight_band("product_weight_g").alias("product_weight_band"),
        X.size_band(length, height, width).alias("product_size_band"),
        *keep,
    )


def stg_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    return clean_products(products, category_names).distinct()


def _normalised_orders(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        "order_id", "customer_id",
        F.lower(X.trim_spaces("order_status")).alias("order_status"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")


def _with_delivery_measures(orders: DataFrame) -> DataFrame:
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    is_late, status = X.delivery_flags(delivered, estimated)
    return orders.select(
        "*",
        F.col("order_purchase_timestamp").cast("date").alias("order_purchase_date"),
        F.col("order_approved_at").cast("date").alias("order_approved_date"),
        F.col("order_delivered_carrier_date").cast("date").alias("order_delivered_carrier_date_only"),
        F.col(delivered).cast("date").alias("order_delivered_customer_date_only"),
        F.col(estimated).cast("date").alias("order_estimated_delivery_date_only"),
        X.elapsed_days("order_purchase_timestamp", delivered).alias("delivery_days"),
        X.elapsed_days(estimated, delivered).alias("delay_days"),
        is_late.alias("is_late_delivery"),
        status.alias("delivery_performance_status"),
    )


def clean_orders(purchases: DataFrame) -> DataFrame:
    """Order rows with normalised status, calendar dates and delivery measures (no dedup)."""
    return _with_delivery_measures(_normalised_orders(purchases))


def stg_orders(purchases: DataFrame) -> DataFrame:
    """Repeats collapse before dates and measures are derived, so these are not shuffled."""
    ids = "order_id", "customer_id"
    rows = X.with_packed_ids(_normalised_orders(purchases), *ids).distinct()
    return _with_delivery_measures(X.with_unpacked_ids(rows, *ids))


def stg_order_items(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value",
        F.col("price").alias("item_revenue"),
        (F.col("price") + F.col("freight_value")).alias("item_total_value"),
        X.invalid_amount("price").alias("has_invalid_price"),
        X.invalid_amount("freight_value").alias("has_invalid_freight"),
    )


def stg_payments(order_payments: DataFrame) -> DataFrame:
    return order_payments.select(
        "order_id", "payment_sequential",
        X.payment_type_clean("payment_type").alias("payment_type"),
        "payment_installments", "payment_value",
        X.installment_band("payment_installments").alias("installment_band"),
    )


def stg_reviews(order_reviews: DataFrame) -> DataFrame:
    return order_reviews.select(
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
        F.col("review_creation_date").cast("date").alias("review_creation_date_only"),
        F.col("review_answer_timestamp").cast("date").alias("review_answer_date_only"),
        X.has_text("review_comment_message").alias("has_review_comment"),
        X.review_sentiment("review_score").alias("review_sentiment"),
        X.elapsed_days("review_creation_date", "review_answer_timestamp").alias("review_response_days"),
    )


def stg_geolocation(zip_points: DataFrame) -> DataFrame:
    """One row per zip prefix; city and state are independent minimums, cleaned afterwards.

    The aggregation combines map-side, so a zip holding most points is a single partial
    row per task before the shuffle.
    """
    zp = "geolocation_zip_code_prefix"
    agg = zip_points.groupBy(zp).agg(
        F.min("geolocation_city").alias("_city"),
        F.min("geolocation_state").alias("_state"),
        F.sum("geolocation_lat").alias("_lat_sum"),
        F.sum("geolocation_lng").alias("_lng_sum"),
        F.count("geolocation_lat").alias("_lat_n"),
        F.count("geolocation_lng").alias("_lng_n"),
        F.count(F.lit(1)).alias("raw_geolocation_records"),
    )
    return agg.select(
        zp,
        X.clean_city("_city").alias("geolocation_city"),
        X.clean_state("_state").alias("geolocation_state"),
        (F.col("_lat_sum") / F.col("_lat_n")).cast("double").alias("avg_latitude"),
        (F.col("_lng_sum") / F.col("_lng_n")).cast("double").alias("avg_longitude"),
        "raw_geolocation_records",
    )


STAGING_TABLES = ("stg_customers", "stg_sellers", "stg_products", "stg_orders",
                  "stg_order_items", "stg_payments", "stg_reviews", "stg_geolocation")
