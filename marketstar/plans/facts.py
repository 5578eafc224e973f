"""Facts: order items, payments, reviews and deliveries, keyed to the dimensions.

Order-level keys (customer, status, dates) and delivery measures are resolved once in
`order_context` and joined to each fact by order_id. Every lookup is a left join, so a failed lookup keeps the row with a NULL key, and a
key matching several dimension rows multiplies the row, as in the source model. Date
keys are computed from the dates (yyyymmdd) and need no calendar join. Small lookups
(status, payment type) are broadcast behind a row-count check; customer, product and
seller joins shuffle on their natural key, where adaptive execution splits a hot key. Ids are
most of what is shuffled, so they travel packed (see `expressions.packed_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.operators.joins import lookup
from marketstar.operators.keys import with_unique_key


def order_context(stg_orders: DataFrame, dim_customer: DataFrame, dim_order_status: DataFrame,
                  status_rows: int | None = None) -> DataFrame:
    """Order-level keys and measures, resolved once for all facts.

    One row per cleaned order row × matching customer row (the fan-out every fact
    inherits), with customer and status keys, the five date keys and the delivery
    measures. The customer join shuffles orders once here instead of shuffling each
    fact's rows (order lines are the largest table) for it.
    """
    o = lookup(X.with_packed_ids(stg_orders, "order_id", "customer_id"), X.with_packed_ids(dim_customer, "customer_id"),
               ["customer_id"], ["customer_id"], ["customer_sk"])
    o = lookup(o, dim_order_status, ["order_status"], ["order_status"], ["order_status_sk"], status_rows)
    return o.select(
        X.unpacked_id("order_id").alias("order_id"), "customer_sk", "order_status_sk",
        X.date_key("order_purchase_date").alias("order_purchase_date_sk"),
        X.date_key("order_approved_date").alias("order_approved_date_sk"),
        X.date_key("order_delivered_carrier_date_only").alias("order_delivered_carrier_date_sk"),
        X.date_key("order_delivered_customer_date_only").alias("order_delivered_customer_date_sk"),
        X.date_key("order_estimated_delivery_date_only").alias("order_estimated_delivery_date_sk"),
        "delivery_days", "delay_days", "is_late_delivery", "delivery_performance_status")


def _with_order(rows: DataFrame, context: DataFrame, *cols: str) -> DataFrame:
    """Left join on the packed order_id: an unmatched row keeps NULL order attributes."""
    ctx = context.select(X.packed_id("order_id").alias("_o_order_id"), *cols)
    return rows.join(ctx, F.col("order_id") == F.col("_o_order_id"), "left").drop("_o_order_id")


def fact_order_item(stg_order_items: DataFrame, context: DataFrame, dim_product: DataFrame,
                    dim_seller: DataFrame) -> DataFrame:
    """Each join shuffles the lines again, so those that trade an id for a short key come first and
    the order's many columns last."""
    f = X.with_packed_ids(stg_order_items, "order_id", "product_id", "seller_id")
    products = X.with_packed_ids(dim_product.where("is_current"), "product_id")
    sellers = X.with_packed_ids(dim_seller.where("is_current"), "seller_id")
    f = lookup(f, products, ["product_id"], ["product_id"], ["product_sk"]).drop("product_id")
    f = lookup(f, sellers, ["seller_id"], ["seller_id"], ["seller_sk"]).drop("seller_id")
    f = _with_order(f, context, "customer_sk", "order_status_sk",
                    "order_purchase_date_sk", "order_approved_date_sk",
                    "order_delivered_customer_date_sk", "order_estimated_delivery_date_sk",
                    "delivery_days", "delay_days", "is_late_delivery", "delivery_performance_status")
    f = f.select(
        X.unpacked_id("order_id").alias("order_id"), "order_item_id", "order_purchase_date_sk", "order_approved_date_sk",
        "order_delivered_customer_date_sk", "order_estimated_delivery_date_sk",
        X.date_key("shipping_limit_date").alias("shipping_limit_date_sk"),
        "customer_sk", "product_sk", "seller_sk", "order_status_sk",
        "price", "freight_value", "item_revenue", "item_total_value",
        "delivery_days", "delay_days", "is_late_delivery", "delivery_performance_status",
        "has_invalid_price", "has_invalid_freight")
    return with_unique_key(f, "order_item_sk")


def fact_payment(stg_payments: DataFrame, context: DataFrame, dim_payment_type: DataFrame,
                 payment_type_rows: int | None = None) -> DataFrame:
    f = _with_order(X.with_packed_ids(stg_payments, "order_id"), context, "order_purchase_date_sk", "customer_sk", "order_status_sk")
    f = lookup(f, dim_payment_type, ["payment_type", "installment_band"],
               ["payment_type", "installment_band"], ["payment_type_sk"], payment_type_rows)
    f = f.select(X.unpacked_id("order_id").alias("order_id"), "payment_sequential", "order_purchase_date_sk", "customer_sk",
                 "payment_type_sk", "order_status_sk", "payment_installments", "payment_value")
    return with_unique_key(f, "payment_sk")


def fact_review(stg_reviews: DataFrame, context: DataFrame) -> DataFrame:
    r = X.with_packed_ids(stg_reviews.drop("review_comment_title", "review_comment_message"), "review_id", "order_id")
    f = _with_order(r, context, "order_purchase_date_sk", "customer_sk", "order_status_sk")
    f = X.with_unpacked_ids(f, "review_id", "order_id").select(
        "review_id", "order_id",
        X.date_key("review_creation_date_only").alias("review_creation_date_sk"),
        X.date_key("review_answer_date_only").alias("review_answer_date_sk"),
        "order_purchase_date_sk", "customer_sk", "order_status_sk", "review_score",
        "review_sentiment", "has_review_comment", "review_response_days")
    return with_unique_key(f, "review_sk")


def order_item_summary(stg_order_items: DataFrame) -> DataFrame:
    """Per order: items, distinct sellers, summed price and freight (invalid rows included).

    Items meet by order once; both steps of the distinct count then find them there.
    """
    items = X.with_packed_ids(stg_order_items.select("order_id", "seller_id", "price", "freight_value"),
                              "order_id", "seller_id").repartition("order_id")
    summary = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").cast(DecimalType(28, 2)).alias("total_order_value"),
        F.sum("freight_value").cast(DecimalType(28, 2)).alias("total_freight_value"),
    )
    return X.with_unpacked_ids(summary, "order_id")


def fact_delivery(context: DataFrame, summary: DataFrame) -> DataFrame:
    """Every cleaned order (× customer rows) with its item summary; no items gives zeros."""
    f = lookup(X.with_packed_ids(context, "order_id"), X.with_packed_ids(summary, "order_id"), ["order_id"], ["order_id"],
               ["item_count", "seller_count", "total_order_value", "total_freight_value"])
    zero = F.lit(0)
    f = f.select(
        X.unpacked_id("order_id").alias("order_id"), "order_purchase_date_sk", "order_approved_date_sk",
        "order_delivered_carrier_date_sk", "order_delivered_customer_date_sk",
        "order_estimated_delivery_date_sk", "customer_sk", "order_status_sk", "delivery_days",
        "delay_days", "is_late_delivery", "delivery_performance_status",
        F.coalesce("item_count", zero).cast("long").alias("item_count"),
        F.coalesce("seller_count", zero).cast("long").alias("seller_count"),
        F.coalesce("total_order_value", zero).cast(DecimalType(28, 2)).alias("total_order_value"),
        F.coalesce("total_freight_value", zero).cast(DecimalType(28, 2)).alias("total_freight_value"))
    return with_unique_key(f, "delivery_sk")
