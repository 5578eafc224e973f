"""Dimensions: calendar, customer, product, seller, order status and payment type.

Product and seller carry history columns (valid_from, valid_to, is_current, record_hash);
this module builds their first version, `marketstar.operators.scd` evolves them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.operators.keys import with_dense_key, with_unique_key

FIRST_VALID_FROM = dt.date(2016, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

PRODUCT_TRACKED = ("product_category_name_english", "product_weight_band", "product_size_band")
SELLER_TRACKED = ("seller_region", "seller_performance_segment")


def calendar_rows(dates: DataFrame, column: str = "full_date") -> DataFrame:
    d = F.col(column)
    dow = X.iso_weekday(d)
    return dates.select(
        X.date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        X.padded_name(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        X.padded_name(d, "EEEE").alias("weekday_name"),
        (dow >= 6).alias("is_weekend"),
    )


def dim_date(stg_orders: DataFrame, stg_order_items: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Every date that occurs in orders, items and reviews; dates that occur nowhere stay out.

    Each input is reduced to its distinct dates before the union, so the shuffle carries
    one row per date and task rather than one per event.
    """
    def dates(df: DataFrame, cols: list[str]) -> DataFrame:
        return (df.select(F.explode(F.array(*[F.col(c).cast("date") for c in cols])).alias("full_date"))
                .where(F.col("full_date").isNotNull()).distinct())

    all_dates = (dates(stg_orders, ["order_purchase_timestamp", "order_approved_at",
                                    "order_delivered_carrier_date", "order_delivered_customer_date",
                                    "order_estimated_delivery_date"])
                 .union(dates(stg_order_items, ["shipping_limit_date"]))
                 .union(dates(stg_reviews, ["review_creation_date", "review_answer_timestamp"]))
                 .distinct())
    return calendar_rows(all_dates)


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    return with_unique_key(stg_customers, "customer_sk")


def order_profile(stg_orders: DataFrame) -> DataFrame:
    """Per order_id: cleaned rows, late rows and earliest purchase date.

    Conflicting rows of one order multiply joined items; these counts let item-level
    aggregates weight each item instead of materialising the fan-out.
    """
    return stg_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        X.count_when(F.col("is_late_delivery")).alias("late_rows"),
        F.min("order_purchase_date").alias("first_purchase_date"),
    )


def items_with_orders(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Items with the weight of their order match: an item without order counts once, not late.

    Ids stay packed (see `expressions.packed_id`).
    """
    ids = "order_id", "product_id", "seller_id"
    prof = order_profile(X.with_packed_ids(stg_orders, "order_id"))
    return (X.with_packed_ids(stg_order_items.select(*ids, "price"), *ids)
            .join(prof, "order_id", "left")
            .select(*ids, "price", "first_purchase_date",
                    F.coalesce("order_rows", F.lit(1)).alias("w"),
                    F.coalesce("late_rows", F.lit(0)).alias("w_late")))


def performance_segment(revenue: Column, late: Column, rows: Column, top_revenue: float = 50000,
                        top_late_rate: float = 0.15, standard_revenue: float = 10000) -> Column:
    """A seller's segment by its revenue and the share of its rows that were late."""
    # rate <= t  <=>  late <= t * rows, tested exactly on decimals
    late_ok = late.cast(DecimalType(38, 6)) <= F.lit(top_late_rate).cast(DecimalType(10, 6)) * rows
    return (F.when((revenue >= top_revenue) & late_ok, "Top Seller")
            .when(revenue >= standard_revenue, "Standard Seller")
            .when(revenue.isNull(), "No Sales")
            .otherwise("Low Volume Seller"))


def seller_performance(stg_sellers: DataFrame, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Revenue, orders, per-item late rate and segment of every seller_id.

    The rows are those of sellers ⟕ items ⟕ orders, but each aggregate is computed
    from weights (seller rows × order rows) rather than by materialising that join,
    so a seller holding a tenth of all items is one partial sum per task.
    """
    per_seller = items_with_orders(stg_order_items, stg_orders).groupBy("seller_id").agg(
        F.sum(F.col("price") * F.col("w")).alias("_rev"),
        F.sum("w").alias("_rows"),
        F.sum("w_late").alias("_late"),
        F.count_distinct("order_id").alias("_orders"),
        F.min("first_purchase_date").alias("first_sale_date"),
    )
    seller_rows = X.with_packed_ids(stg_sellers, "seller_id").groupBy("seller_id").agg(F.count(F.lit(1)).alias("_k"))
    m = seller_rows.join(per_seller, "seller_id", "left")
    revenue = (F.col("_rev") * F.col("_k")).cast(DecimalType(28, 2))
    rows = F.coalesce(F.col("_rows"), F.lit(1))
    late = F.coalesce(F.col("_late"), F.lit(0))
    return m.select(
        X.unpacked_id("seller_id").alias("seller_id"),
        revenue.alias("seller_revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("seller_order_count"),
        (late / rows).cast("double").alias("late_delivery_rate"),
        performance_segment(revenue, late, rows).alias("seller_performance_segment"),
        "first_sale_date",
    )


def _history(df: DataFrame, first_sale: str, tracked: tuple[str, ...]) -> DataFrame:
    return df.withColumns({
        "valid_from": F.coalesce(F.col(first_sale), F.lit(FIRST_VALID_FROM)),
        "valid_to": F.lit(OPEN_END),
        "is_current": F.lit(True),
        "record_hash": X.record_hash(*tracked),
    }).drop(first_sale)


def first_sale_by_product(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    return (items_with_orders(stg_order_items, stg_orders)
            .groupBy("product_id").agg(F.min("first_purchase_date").alias("_first_sale"))
            .withColumn("product_id", X.unpacked_id("product_id")))


def dim_product(stg_products: DataFrame, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """First product version: valid from the first sale (2016-01-01 without one)."""
    first = first_sale_by_product(stg_order_items, stg_orders)
    rows = stg_products.join(first, "product_id", "left")
    return with_unique_key(_history(rows, "_first_sale", PRODUCT_TRACKED), "product_sk")


def dim_seller(stg_sellers: DataFrame, performance: DataFrame) -> DataFrame:
    """First seller version with its performance segment, valid from the first sale."""
    perf = performance.select("seller_id", "seller_performance_segment",
                              F.col("first_sale_date").alias("_first_sale"))
    rows = stg_sellers.join(perf, "seller_id", "left")
    cols = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "seller_region",
            "seller_performance_segment", "_first_sale"]
    return with_unique_key(_history(rows.select(*cols), "_first_sale", SELLER_TRACKED), "seller_sk")


def dim_order_status(stg_orders: DataFrame) -> DataFrame:
    statuses = stg_orders.select("order_status").distinct()
    return with_dense_key(statuses.select(
        "order_status", X.order_status_description("order_status").alias("order_status_description")),
        "order_status_sk")


def dim_payment_type(stg_payments: DataFrame) -> DataFrame:
    return with_dense_key(stg_payments.select("payment_type", "installment_band").distinct(),
                          "payment_type_sk")
