"""Data-quality checks over the staging, warehouse and mart layers.

The checks take a warehouse (anything with `table(name)` and `rows(name)`), so they read
the stored tables; row counts come from the counts taken while writing them. Several
conditions over one table are evaluated in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.operators import checks as C

ROW_COUNT_TABLES = (
    [("staging", n) for n in ("stg_customers", "stg_sellers", "stg_products", "stg_orders",
                              "stg_order_items", "stg_payments", "stg_reviews", "stg_geolocation")]
    + [("warehouse", n) for n in ("dim_date", "dim_customer", "dim_product", "dim_seller",
                                  "dim_order_status", "dim_payment_type", "fact_order_item",
                                  "fact_payment", "fact_review", "fact_delivery")]
    + [("mart", n) for n in ("sales_performance", "delivery_performance", "customer_satisfaction",
                             "seller_scorecard")])


def _rows_frame(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def dq_row_counts(wh) -> DataFrame:
    rows = [(f"{layer}.{name}", wh.rows(name)) for layer, name in ROW_COUNT_TABLES]
    return _rows_frame(wh.spark, rows, "table_name string, row_count bigint")


def dq_staging_rules(wh) -> DataFrame:
    o = wh.table("stg_orders").agg(X_count(F.col("order_delivered_customer_date")
                                           < F.col("order_purchase_timestamp"))
                                   .alias("invalid_delivery_date_count"))
    i = wh.table("stg_order_items").agg(
        X_count(F.col("has_invalid_price")).alias("invalid_price_count"),
        X_count(F.col("has_invalid_freight")).alias("invalid_freight_count"))
    p = wh.table("stg_products").agg(
        X_count(F.col("product_category_name_english") == "unknown").alias("unknown_product_category_count"))
    return _side_by_side([o, i, p])


def X_count(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def dq_duplicate_grain(wh) -> DataFrame:
    return C.duplicate_values(wh.table("fact_order_item"), ["order_id", "order_item_id"]).select(
        "order_id", "order_item_id", F.col("duplicate_count").cast("long"))


MISSING_KEY_CHECKS = (
    ("fact_order_item", "customer_sk", "missing_customer_sk"),
    ("fact_order_item", "product_sk", "missing_product_sk"),
    ("fact_order_item", "seller_sk", "missing_seller_sk"),
    ("fact_order_item", "order_status_sk", "missing_order_status_sk"),
    ("fact_payment", "customer_sk", "fact_payment_missing_customer_sk"),
    ("fact_payment", "payment_type_sk", "fact_payment_missing_payment_type_sk"),
    ("fact_review", "customer_sk", "fact_review_missing_customer_sk"),
    ("fact_delivery", "customer_sk", "fact_delivery_missing_customer_sk"),
)


def dq_missing_keys(wh) -> DataFrame:
    parts = []
    for fact in dict.fromkeys(f for f, _, _ in MISSING_KEY_CHECKS):
        checks = {name: F.col(key).isNull() for f, key, name in MISSING_KEY_CHECKS if f == fact}
        parts.append(C.count_checks(wh.table(fact), checks, "check_name", "missing_count"))
    return _union(parts)


def dq_amount_sanity(wh) -> DataFrame:
    f = wh.table("fact_order_item").agg(
        X_count((F.col("item_revenue") < 0) | (F.col("freight_value") < 0)).alias("invalid_revenue_rows"))
    p = wh.table("fact_payment").agg(
        X_count(F.col("payment_value").isNull() | (F.col("payment_value") < 0))
        .alias("invalid_payment_value_count"))
    return _side_by_side([f, p])


def dq_count_reconciliation(wh) -> DataFrame:
    rows = [("payments", wh.rows("stg_payments"), wh.rows("fact_payment")),
            ("reviews", wh.rows("stg_reviews"), wh.rows("fact_review")),
            ("deliveries / orders", wh.rows("stg_orders"), wh.rows("fact_delivery"))]
    return _rows_frame(wh.spark, rows, "object_name string, staging_count bigint, warehouse_count bigint")


def dq_revenue_reconciliation(wh) -> DataFrame:
    fact = (wh.table("fact_order_item")
            .where(~F.col("has_invalid_price") & ~F.col("has_invalid_freight"))
            .agg(F.round(F.sum("price"), 2).cast(DecimalType(38, 2)).alias("total_revenue"))
            .select(F.lit("fact_order_item").alias("source_name"), "total_revenue"))
    mart = (wh.table("sales_performance")
            .agg(F.round(F.sum("total_revenue"), 2).cast(DecimalType(38, 2)).alias("total_revenue"))
            .select(F.lit("mart.sales_performance").alias("source_name"), "total_revenue"))
    return fact.unionByName(mart)


UNIQUE_KEY_CHECKS = (
    ("dim_date", ("date_sk",)),
    ("dim_customer", ("customer_id",)),
    ("dim_order_status", ("order_status",)),
    ("dim_payment_type", ("payment_type", "installment_band")),
    ("fact_order_item", ("order_id", "order_item_id")),
    ("fact_payment", ("order_id", "payment_sequential")),
    ("fact_delivery", ("order_id",)),
    ("dim_customer", ("customer_sk",)),
    ("dim_product", ("product_sk",)),
    ("dim_seller", ("seller_sk",)),
    ("dim_order_status", ("order_status_sk",)),
    ("dim_payment_type", ("payment_type_sk",)),
    ("fact_order_item", ("order_item_sk",)),
    ("fact_payment", ("payment_sk",)),
    ("fact_review", ("review_sk",)),
    ("fact_delivery", ("delivery_sk",)),
)


def dq_unique_keys(wh) -> DataFrame:
    parts = [C.duplicate_key_count(wh.table(t), list(keys)).select(
        F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.col("violation_count").cast("long"))
        for t, keys in UNIQUE_KEY_CHECKS]
    return _union(parts)


REFERENCES = (
    ("fact_order_item", "customer_sk", "dim_customer"),
    ("fact_order_item", "product_sk", "dim_product"),
    ("fact_order_item", "seller_sk", "dim_seller"),
    ("fact_order_item", "order_status_sk", "dim_order_status"),
    ("fact_payment", "customer_sk", "dim_customer"),
    ("fact_payment", "payment_type_sk", "dim_payment_type"),
    ("fact_payment", "order_status_sk", "dim_order_status"),
    ("fact_review", "customer_sk", "dim_customer"),
    ("fact_review", "order_status_sk", "dim_order_status"),
    ("fact_delivery", "customer_sk", "dim_customer"),
    ("fact_delivery", "order_status_sk", "dim_order_status"),
)


def dq_referential_integrity(wh) -> DataFrame:
    parts = [C.orphan_count(wh.table(fact), key, wh.table(dim)).select(
        F.lit(fact).alias("fact_name"), F.lit(key).alias("key_column"),
        F.col("orphan_count").cast("long"))
        for fact, key, dim in REFERENCES]
    return _union(parts)


NOT_NULL_COLUMNS = (
    ("dim_date", ("date_sk", "full_date", "year", "quarter", "month", "month_name", "day",
                  "day_of_week", "weekday_name", "is_weekend")),
    ("dim_customer", ("customer_id",)),
    ("dim_product", ("product_id", "valid_from", "valid_to", "is_current", "record_hash")),
    ("dim_seller", ("seller_id", "valid_from", "valid_to", "is_current", "record_hash")),
    ("dim_order_status", ("order_status",)),
    ("dim_payment_type", ("payment_type", "installment_band")),
    ("fact_order_item", ("order_id", "order_item_id")),
    ("fact_payment", ("order_id", "payment_sequential")),
    ("fact_review", ("review_id", "order_id")),
    ("fact_delivery", ("order_id",)),
)


def dq_not_null(wh) -> DataFrame:
    parts = [C.null_counts(wh.table(t), list(cols)).select(
        F.lit(t).alias("table_name"), "column_name", "null_count")
        for t, cols in NOT_NULL_COLUMNS]
    return _union(parts)


def _side_by_side(one_row_frames: list[DataFrame]) -> DataFrame:
    """Place the columns of several one-row results in one row (no join needed)."""
    cols = [c for df in one_row_frames for c in df.columns]
    stacked = one_row_frames[0]
    for df in one_row_frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_checks(wh) -> DataFrame:
    """(table_name, check_name, failed_rows, check_status) for the run's quality checks."""
    late_delivery = F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")
    parts = [
        _named("stg_orders", C.count_checks(wh.table("stg_orders"),
                                            {"invalid_delivery_date": late_delivery})),
        _named("stg_order_items", C.count_checks(wh.table("stg_order_items"), {
            "invalid_price": F.col("has_invalid_price"),
            "invalid_freight": F.col("has_invalid_freight")})),
        _named("stg_products", C.count_checks(wh.table("stg_products"), {
            "unknown_product_category": F.col("product_category_name_english") == "unknown"})),
        _named("fact_order_item", C.duplicate_key_count(
            wh.table("fact_order_item"), ["order_id", "order_item_id"])
            .select(F.lit("duplicate_grain").alias("check_name"),
                    F.col("violation_count").cast("long").alias("failed_rows"))),
        _named("fact_order_item", C.count_checks(wh.table("fact_order_item"), {
            "missing_customer_sk": F.col("customer_sk").isNull(),
            "missing_product_sk": F.col("product_sk").isNull(),
            "missing_seller_sk": F.col("seller_sk").isNull(),
            "missing_order_status_sk": F.col("order_status_sk").isNull(),
            "invalid_revenue_rows": (F.col("price") < 0) | (F.col("freight_value") < 0)})),
        _named("fact_payment", C.count_checks(wh.table("fact_payment"), {
            "missing_customer_sk": F.col("customer_sk").isNull(),
            "missing_payment_type_sk": F.col("payment_type_sk").isNull(),
            "invalid_payment_value": F.col("payment_value").isNull() | (F.col("payment_value") < 0)})),
        _named("fact_review", C.count_checks(wh.table("fact_review"), {
            "missing_customer_sk": F.col("customer_sk").isNull()})),
        _named("fact_delivery", C.count_checks(wh.table("fact_delivery"), {
            "missing_customer_sk": F.col("customer_sk").isNull()})),
        _named("fact_delivery", C.duplicate_key_count(wh.table("fact_delivery"), ["order_id"])
               .select(F.lit("duplicate_grain").alias("check_name"),
                       F.col("violation_count").cast("long").alias("failed_rows"))),
    ]
    return _union(parts).withColumn(
        "check_status", F.when(F.col("failed_rows") == 0, "PASS").otherwise("FAIL"))


def _named(table: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "check_name", "failed_rows")


NATURAL_KEYS = {
    "dim_date": ("full_date",),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "dim_order_status": ("order_status",),
    "dim_payment_type": ("payment_type", "installment_band"),
    "fact_order_item": ("order_id", "order_item_id"),
    "fact_payment": ("order_id", "payment_sequential"),
    "fact_review": ("review_id", "order_id"),
    "fact_delivery": ("order_id",),
}
CURRENT_ONLY = ("dim_product", "dim_seller")


def natural_key_duplicates(wh) -> DataFrame:
    """(table_name, row_count, duplicate_key_count) for each dimension and fact."""
    parts = []
    for t, keys in NATURAL_KEYS.items():
        df = wh.table(t)
        if t in CURRENT_ONLY:
            df = df.where("is_current")
        parts.append(C.duplicate_key_count(df, list(keys)).select(
            F.lit(t).alias("table_name"), F.lit(wh.rows(t)).cast("long").alias("row_count"),
            F.col("violation_count").cast("long").alias("duplicate_key_count")))
    return _union(parts)


def payment_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame, stg_payments: DataFrame,
                           tolerance: str = "0.01") -> DataFrame:
    """Per order: what was paid against what the items and freight cost.

    One row per distinct order_id of the cleaned orders. Payments and items are each
    aggregated per order first (map-side combined), so the join is one row per order on
    each side. Status: no_items, no_payment, incomplete (an amount is unknown), match
    (within the tolerance), underpaid or overpaid.
    """
    # A total is known only if all of its amounts are.
    known_total = lambda c: F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
    orders = stg_orders.select("order_id").distinct()
    items = stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        known_total("item_total_value").cast(DecimalType(29, 2)).alias("item_total"))
    pays = stg_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        known_total("payment_value").cast(DecimalType(28, 2)).alias("payment_total"))
    j = orders.join(items, "order_id", "left").join(pays, "order_id", "left")
    item_count = F.coalesce(F.col("item_count"), F.lit(0))
    payment_count = F.coalesce(F.col("payment_count"), F.lit(0))
    diff = (F.col("payment_total") - F.col("item_total")).cast(DecimalType(30, 2))
    tol = F.lit(tolerance).cast(DecimalType(10, 2))
    status = (F.when(item_count == 0, "no_items").when(payment_count == 0, "no_payment")
              .when(diff.isNull(), "incomplete").when(F.abs(diff) <= tol, "match")
              .when(diff < 0, "underpaid").otherwise("overpaid"))
    return j.select("order_id", item_count.cast("long").alias("item_count"), "item_total",
                    payment_count.cast("long").alias("payment_count"), "payment_total",
                    diff.alias("difference"), status.alias("reconciliation_status"))


def geolocation_coverage(stg_customers: DataFrame, stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Per party type and cleaned state: how many customers and sellers can be located.

    A party is located when a zip prefix of one of its rows has geolocation points.
    """
    from marketstar.functions.expressions import ratio
    parties = (stg_customers.select(F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"),
                                    F.col("customer_state").alias("state"),
                                    F.col("customer_zip_code_prefix").alias("zip"))
               .unionByName(stg_sellers.select(F.lit("seller").alias("party"),
                                               F.col("seller_id").alias("party_id"),
                                               F.col("seller_state").alias("state"),
                                               F.col("seller_zip_code_prefix").alias("zip"))))
    zips = (stg_geolocation.select(F.col("geolocation_zip_code_prefix").alias("_zip"))
            .where(F.col("_zip").isNotNull()))
    located = parties.join(zips, F.col("zip") == F.col("_zip"), "left")
    g = located.groupBy("party", "state").agg(
        F.count_distinct("party_id").alias("party_count"),
        F.count_distinct(F.when(F.col("_zip").isNotNull(), F.col("party_id"))).alias("located_count"))
    return g.select("party", "state", "party_count", "located_count",
                    ratio("located_count", "party_count", 4, num_scale=0).alias("coverage_rate"))
