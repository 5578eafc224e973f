"""Marts: monthly sales, delivery and satisfaction, and the seller scorecard.

Group keys are resolved through the dimensions (calendar by date key, customer by
customer key); NULL keys form their own groups. Means and rates use exact decimal
division with half-away-from-zero rounding (see `marketstar.functions.expressions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.operators.joins import lookup
from marketstar.operators.keys import with_global_rank

MONTH_KEYS = ("year", "month", "month_name", "customer_state", "customer_region")
# The month's name follows from its number, so it need not travel with every row to be grouped.
GROUP_KEYS = tuple(k for k in MONTH_KEYS if k != "month_name")


def _valid(fact_order_item: DataFrame) -> DataFrame:
    return fact_order_item.where(~F.col("has_invalid_price") & ~F.col("has_invalid_freight"))


def with_month_and_place(fact: DataFrame, date_key: str, dim_date: DataFrame,
                         dim_customer: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Add year, month, trimmed month name (calendar) and customer state and region."""
    cal = dim_date.select("date_sk", "year", "month",
                          F.rtrim(F.col("month_name")).alias("month_name"))
    f = lookup(fact, cal, [date_key], ["date_sk"], ["year", "month", "month_name"], date_rows)
    return lookup(f, dim_customer, ["customer_sk"], ["customer_sk"],
                  ["customer_state", "customer_region"])


def _named_months(groups: DataFrame) -> DataFrame:
    return groups.withColumn("month_name", F.rtrim(X.padded_name(F.make_date("year", "month", F.lit(1)), "MMMM")))


def is_first(keys: Sequence[str], c: str) -> Column:
    """True on one row for each value of `c` within a group, so that counting these rows counts the
    values. It needs no shuffle where a group, or all rows with the value, are together already."""
    w = Window.partitionBy(*keys, c).orderBy(c)
    return F.col(c).isNotNull() & (F.row_number().over(w) == 1)


def sales_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("order_item_count"),
        F.sum("price").cast(DecimalType(28, 2)).alias("total_revenue"),
        F.sum("freight_value").cast(DecimalType(28, 2)).alias("total_freight_value"),
        F.sum("item_total_value").cast(DecimalType(29, 2)).alias("total_order_item_value"),
        X.exact_mean("price").alias("avg_item_price"),
        X.exact_mean("freight_value").alias("avg_freight_value"),
    ]


def mart_sales_performance(fact_order_item: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                           dim_product: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Each item is sent to its group once; distinct counts would send it once more for every column.

    The number of partitions is given, so that they are not merged: rows are sorted there once per count.
    """
    f = _valid(fact_order_item).select(X.packed_id("order_id").alias("order_id"), "order_purchase_date_sk",
                                       "customer_sk", "product_sk", "seller_sk", "price", "freight_value",
                                       "item_total_value")
    f = with_month_and_place(f, "order_purchase_date_sk", dim_date, dim_customer, date_rows)
    f = lookup(f, dim_product, ["product_sk"], ["product_sk"], ["product_category_name_english"])
    keys = [*GROUP_KEYS, "product_category_name_english"]
    counted = {"order_id": "order_count", "customer_sk": "customer_count", "product_sk": "product_count",
               "seller_sk": "seller_count"}
    partitions = int(f.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    f = f.repartition(partitions, *keys).withColumns({f"_first_{c}": is_first(keys, c) for c in counted})
    g = f.groupBy(*keys).agg(*[F.count_if(f"_first_{c}").alias(name) for c, name in counted.items()], *sales_sums())
    return _named_months(g).select(
        *MONTH_KEYS, "product_category_name_english", "order_count", "order_item_count",
        "customer_count", "product_count", "seller_count", "total_revenue", "total_freight_value",
        "total_order_item_value", "avg_item_price", "avg_freight_value",
        X.ratio("total_revenue", "order_count", 2).alias("average_order_value"),
        X.ratio("total_freight_value", "total_revenue", 4, den_scale=2)
        .alias("freight_to_revenue_ratio"))


def mart_delivery_performance(fact_delivery: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                              date_rows: int | None = None) -> DataFrame:
    f = fact_delivery.select("order_id", "order_purchase_date_sk", "customer_sk",
                             "delivery_performance_status", "is_late_delivery", "delivery_days",
                             "delay_days", "total_order_value", "total_freight_value",
                             "item_count", "seller_count")
    f = with_month_and_place(f, "order_purchase_date_sk", dim_date, dim_customer, date_rows)
    status = F.col("delivery_performance_status")
    g = f.groupBy(*GROUP_KEYS, "delivery_performance_status").agg(
        F.count_distinct("order_id").alias("order_count"),
        X.count_when(F.col("is_late_delivery")).alias("late_order_count"),
        X.count_when(status == "delivered_on_time").alias("on_time_order_count"),
        X.count_when(status == "not_delivered").alias("not_delivered_order_count"),
        X.exact_mean("delivery_days").alias("avg_delivery_days"),
        X.exact_mean("delay_days").alias("avg_delay_days"),
        F.sum("total_order_value").cast(DecimalType(38, 2)).alias("total_order_value"),
        F.sum("total_freight_value").cast(DecimalType(38, 2)).alias("total_freight_value"),
        X.exact_mean("item_count", scale=0).alias("avg_items_per_order"),
        X.exact_mean("seller_count", scale=0).alias("avg_sellers_per_order"),
    )
    return _named_months(g).select(
        *MONTH_KEYS, "delivery_performance_status", "order_count", "late_order_count",
        "on_time_order_count", "not_delivered_order_count", "avg_delivery_days", "avg_delay_days",
        X.ratio("late_order_count", "order_count", 4, num_scale=0).alias("late_delivery_rate"),
        X.ratio("on_time_order_count", "order_count", 4, num_scale=0).alias("on_time_delivery_rate"),
        "total_order_value", "total_freight_value", "avg_items_per_order", "avg_sellers_per_order")


def mart_customer_satisfaction(fact_review: DataFrame, fact_delivery: DataFrame, dim_date: DataFrame,
                               dim_customer: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Reviews joined to every delivery row of their order; joined rows are the unit.

    Deliveries are joined last, which leaves the rows of an order together to be counted.
    """
    r = X.with_packed_ids(fact_review.select(
        "review_id", "order_id", "review_creation_date_sk", "customer_sk", "review_score", "review_sentiment",
        "has_review_comment", "review_response_days"), "review_id", "order_id")
    d = fact_delivery.select(X.packed_id("order_id").alias("_d_order_id"), "delivery_days", "delay_days",
                             "is_late_delivery")
    f = with_month_and_place(r, "review_creation_date_sk", dim_date, dim_customer, date_rows)
    f = f.join(d, F.col("order_id") == F.col("_d_order_id"), "left")
    for c in ("order_id", "review_id"):
        f = f.withColumn(f"_first_{c}", is_first([*GROUP_KEYS, "review_sentiment"], c))
    score = F.col("review_score")
    g = f.groupBy(*GROUP_KEYS, "review_sentiment").agg(
        F.count_if("_first_review_id").alias("review_count"),
        F.count_if("_first_order_id").alias("reviewed_order_count"),
        X.exact_mean("review_score", scale=0).alias("avg_review_score"),
        X.count_when(score >= 4).alias("positive_review_count"),
        X.count_when(score == 3).alias("neutral_review_count"),
        X.count_when(score <= 2).alias("negative_review_count"),
        X.count_when(F.col("has_review_comment")).alias("review_with_comment_count"),
        X.exact_mean("review_response_days").alias("avg_review_response_days"),
        X.exact_mean("delivery_days").alias("avg_delivery_days"),
        X.exact_mean("delay_days").alias("avg_delay_days"),
        X.count_when(F.col("is_late_delivery")).alias("_late_rows"),
    )
    return _named_months(g).select(
        *MONTH_KEYS, "review_sentiment", "review_count", "reviewed_order_count", "avg_review_score",
        "positive_review_count", "neutral_review_count", "negative_review_count",
        X.ratio("positive_review_count", "review_count", 4, num_scale=0).alias("positive_review_rate"),
        X.ratio("negative_review_count", "review_count", 4, num_scale=0).alias("negative_review_rate"),
        "review_with_comment_count", "avg_review_response_days", "avg_delivery_days", "avg_delay_days",
        X.ratio("_late_rows", "reviewed_order_count", 4, num_scale=0)
        .alias("late_delivery_rate_for_reviewed_orders"))


SELLER_SALES_COLUMNS = ("order_count", "order_item_count", "product_count", "customer_count",
                        "total_revenue", "total_freight_value", "total_item_value",
                        "avg_item_price", "avg_freight_value")
SELLER_SERVICE_COLUMNS = ("avg_delivery_days", "avg_delay_days", "late_delivery_rate",
                          "avg_review_score", "negative_review_rate", "review_count")


def seller_sales(fact_order_item: DataFrame) -> DataFrame:
    """Sales measures per seller key over items with valid price and freight."""
    f = X.with_packed_ids(_valid(fact_order_item), "order_id")
    return f.groupBy("seller_sk").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("order_item_count"),
        F.count_distinct("product_sk").alias("product_count"),
        F.count_distinct("customer_sk").alias("customer_count"),
        F.sum("price").cast(DecimalType(28, 2)).alias("total_revenue"),
        F.sum("freight_value").cast(DecimalType(28, 2)).alias("total_freight_value"),
        F.sum("item_total_value").cast(DecimalType(29, 2)).alias("total_item_value"),
        X.exact_mean("price").alias("avg_item_price"),
        X.exact_mean("freight_value").alias("avg_freight_value"),
    )


def seller_delivery_review(fact_order_item: DataFrame, fact_delivery: DataFrame,
                           fact_review: DataFrame) -> DataFrame:
    """Service measures per seller key over its distinct orders, all items included.

    The pairs, deliveries and reviews all join on order_id, so one shuffle on order_id
    serves the distinct pairs, both joins and the count of orders; the seller aggregation then
    combines map-side.
    """
    pairs = (X.with_packed_ids(fact_order_item.select("seller_sk", "order_id"), "order_id")
             .repartition("order_id").distinct())
    d = fact_delivery.select(X.packed_id("order_id").alias("_d_order_id"), "delivery_days", "delay_days",
                             "is_late_delivery")
    r = fact_review.select(X.packed_id("order_id").alias("_r_order_id"), X.packed_id("review_id").alias("review_id"),
                           "review_score")
    j = (pairs.join(d, F.col("order_id") == F.col("_d_order_id"), "left")
         .join(r, F.col("order_id") == F.col("_r_order_id"), "left"))
    j = j.withColumn("_first_of_order", is_first(["seller_sk"], "order_id") & F.col("_d_order_id").isNotNull())
    j = j.withColumn("_first_of_review", is_first(["seller_sk"], "review_id"))
    g = j.groupBy("seller_sk").agg(
        X.exact_mean("delivery_days").alias("avg_delivery_days"),
        X.exact_mean("delay_days").alias("avg_delay_days"),
        X.count_when(F.col("is_late_delivery")).alias("_late_rows"),
        F.count_if("_first_of_order").alias("_delivery_orders"),
        X.exact_mean("review_score", scale=0).alias("avg_review_score"),
        X.count_when(F.col("review_score") <= 2).alias("_negative_rows"),
        F.count_if("_first_of_review").alias("review_count"),
    )
    return g.select(
        "seller_sk", "avg_delivery_days", "avg_delay_days",
        X.ratio("_late_rows", "_delivery_orders", 4, num_scale=0).alias("late_delivery_rate"),
        "avg_review_score",
        X.ratio("_negative_rows", "review_count", 4, num_scale=0).alias("negative_review_rate"),
        "review_count")


def scorecard_segment(revenue: Column, late_rate: Column, score: Column,
                      excellent_revenue: float = 50000, excellent_late: float = 0.15,
                      excellent_score: float = 4, good_revenue: float = 10000,
                      good_score: float = 3.5, attention_late: float = 0.30,
                      attention_score: float = 3) -> Column:
    """First match on rounded values; a NULL rate counts as 0 and a NULL score as 5."""
    rate = F.coalesce(late_rate, F.lit(0))
    sc = F.coalesce(score, F.lit(5))
    return (F.when((revenue >= excellent_revenue) & (rate <= excellent_late) & (sc >= excellent_score),
                   "Excellent")
            .when((revenue >= good_revenue) & (sc >= good_score), "Good")
            .when((rate > attention_late) | (sc < attention_score), "Needs Attention")
            .otherwise("Standard"))


def seller_revenue_rank(current_sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every current seller ranked by valid-item revenue, highest first, NULL revenue first."""
    s = current_sellers.select("seller_sk", "seller_id").join(
        sales.select("seller_sk", "total_revenue"), "seller_sk", "left")
    return with_global_rank(s, "total_revenue", "revenue_rank", descending=True, nulls_first=True)


def mart_seller_scorecard(dim_seller: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    current = dim_seller.where("is_current").select(
        "seller_sk", "seller_id", "seller_city", "seller_state", "seller_region",
        "seller_performance_segment")
    joined = (current.join(sales, "seller_sk", "left").join(service, "seller_sk", "left"))
    ranked = with_global_rank(joined, "total_revenue", "revenue_rank", descending=True, nulls_first=True)
    return ranked.select(
        "seller_sk", "seller_id", "seller_city", "seller_state", "seller_region",
        "seller_performance_segment", *SELLER_SALES_COLUMNS, *SELLER_SERVICE_COLUMNS, "revenue_rank",
        scorecard_segment(F.col("total_revenue"), F.col("late_delivery_rate"), F.col("avg_review_score"))
        .alias("seller_scorecard_segment"))


def approx_sales_performance(fact_order_item: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                             dim_product: DataFrame, date_rows: int | None = None,
                             sketch_bits: int = 12) -> DataFrame:
    """The monthly sales mart with sketched distinct counts.

    Exact distinct counts expand every row once per distinct column before the shuffle;
    sketches combine map-side in fixed memory, so each group ships one small buffer per
    task. With 2^12 registers the estimates stay within a few percent; small groups come out exact.
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_bits))
    f = _valid(fact_order_item).select("order_id", "order_purchase_date_sk", "customer_sk",
                                       "product_sk", "seller_sk", "price", "freight_value")
    f = with_month_and_place(f, "order_purchase_date_sk", dim_date, dim_customer, date_rows)
    f = lookup(f, dim_product, ["product_sk"], ["product_sk"], ["product_category_name_english"])
    keys = ("year", "month", "customer_state", "customer_region", "product_category_name_english")
    return f.groupBy(*keys).agg(
        distinct("order_id").alias("order_count"),
        distinct("customer_sk").alias("customer_count"),
        distinct("product_sk").alias("product_count"),
        distinct("seller_sk").alias("seller_count"),
        F.count(F.lit(1)).alias("order_item_count"),
        F.sum("price").cast(DecimalType(28, 2)).alias("total_revenue"),
        F.sum("freight_value").cast(DecimalType(28, 2)).alias("total_freight_value"))


def delivery_routes(fact_order_item: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivery outcomes per route from seller state to customer state.

    A route's unit is a distinct (order, seller state, customer state) with the order's
    delivery measures, so an order with several items from one seller counts once.
    Means are exact and rounded half away from zero; the late rate is late orders over
    orders on the route, 4 places.
    """
    f = fact_order_item.select("order_id", "seller_sk", "customer_sk", "delivery_days", "delay_days",
                               "is_late_delivery")
    f = lookup(f, dim_seller, ["seller_sk"], ["seller_sk"], ["seller_state"])
    f = lookup(f, dim_customer, ["customer_sk"], ["customer_sk"], ["customer_state"])
    legs = f.select("seller_state", "customer_state", "order_id", "delivery_days", "delay_days",
                    "is_late_delivery").distinct()
    g = legs.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("delivery_days").alias("delivered_count"),
        X.exact_mean("delivery_days").alias("avg_delivery_days"),
        X.exact_mean("delay_days").alias("avg_delay_days"),
        X.count_when(F.col("is_late_delivery")).alias("late_count"))
    return g.select("seller_state", "customer_state", "order_count", "delivered_count",
                    "avg_delivery_days", "avg_delay_days",
                    X.ratio("late_count", "order_count", 4, num_scale=0).alias("late_delivery_rate"))


def mart_payment_methods(fact_payment: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                         dim_payment_type: DataFrame, date_rows: int | None = None,
                         payment_type_rows: int | None = None) -> DataFrame:
    """Monthly payments by customer place, payment type and installment band.

    Every payment counts, whatever its order's status; an order paid in several ways counts
    in each of their groups.
    """
    f = fact_payment.select("order_id", "order_purchase_date_sk", "customer_sk", "payment_type_sk", "payment_value")
    f = with_month_and_place(f, "order_purchase_date_sk", dim_date, dim_customer, date_rows)
    f = lookup(f, dim_payment_type, ["payment_type_sk"], ["payment_type_sk"],
               ["payment_type", "installment_band"], payment_type_rows)
    return f.groupBy(*MONTH_KEYS, "payment_type", "installment_band").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").cast(DecimalType(28, 2)).alias("total_payment_value"),
        X.exact_mean("payment_value").alias("avg_payment_value"))


def seller_late_dispatch(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller: orders handed to the carrier after the shipping limit, and late deliveries
    with and without such a late dispatch.

    Only orders with a carrier date count, each once per seller. An order is dispatched late
    if its latest carrier date is after the seller's earliest limit in it, so lines and orders
    are reduced to one row each before they are joined.
    """
    orders = (stg_orders.where("order_delivered_carrier_date IS NOT NULL").groupBy("order_id")
              .agg(F.max("order_delivered_carrier_date").alias("dispatched"),
                   F.max("is_late_delivery").alias("late_delivery")))
    late = F.col("dispatched") > F.col("limit")
    return (stg_order_items.where("seller_id IS NOT NULL").groupBy("seller_id", "order_id")
            .agg(F.min("shipping_limit_date").alias("limit"))
            .join(orders, "order_id").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 X.count_when(late).alias("late_dispatch_count"),
                 X.count_when(F.col("late_delivery")).alias("late_delivery_count"),
                 X.count_when(late & F.col("late_delivery")).alias("late_delivery_after_late_dispatch_count"))
            .select("seller_id", "order_count", "late_dispatch_count",
                    X.ratio("late_dispatch_count", "order_count", 4, num_scale=0).alias("late_dispatch_rate"),
                    "late_delivery_count", "late_delivery_after_late_dispatch_count"))
