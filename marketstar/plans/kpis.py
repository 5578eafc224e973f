"""Dashboard figures over the marts, and the sales cube.

Each headline KPI takes optional grouping columns (`by`) and a row filter (`where`),
which stand for the dashboard's filter context; by default it returns one row over
the whole mart. Divisions are exact and unrounded, NULL when the divisor is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.operators.joins import lookup


def _context(df: DataFrame, by: Sequence[str], where: Column | str | None):
    if where is not None:
        df = df.where(where)
    return df.groupBy(*by)


def _sum38(c: str) -> Column:
    return F.sum(c).cast(DecimalType(38, 2))


def _avg(c: str, scale: int = 2) -> Column:
    return X.exact_avg(c, scale)


def kpi_sales(sales_performance: DataFrame, by: Sequence[str] = (), where=None) -> DataFrame:
    g = _context(sales_performance, by, where).agg(
        _sum38("total_revenue").alias("total_revenue"),
        _sum38("total_freight_value").alias("total_freight"),
        F.sum("order_count").cast("long").alias("total_orders"))
    return g.select(*by, "total_revenue", "total_freight", "total_orders",
                    X.plain_ratio("total_revenue", "total_orders", num_scale=2).alias("average_order_value"))


def kpi_revenue_by_month(sales_performance: DataFrame) -> DataFrame:
    return (sales_performance.groupBy("year", "month")
            .agg(_sum38("total_revenue").alias("total_revenue"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def kpi_delivery(delivery_performance: DataFrame, by: Sequence[str] = (), where=None) -> DataFrame:
    g = _context(delivery_performance, by, where).agg(
        F.sum("order_count").cast("long").alias("delivery_orders"),
        F.sum("late_order_count").cast("long").alias("late_orders"),
        F.sum("on_time_order_count").cast("long").alias("_on_time"),
        _avg("avg_delivery_days").alias("avg_delivery_days"))
    return g.select(*by, "delivery_orders", "late_orders",
                    X.plain_ratio("late_orders", "delivery_orders").alias("late_delivery_rate"),
                    X.plain_ratio("_on_time", "delivery_orders").alias("on_time_delivery_rate"),
                    "avg_delivery_days")


def kpi_satisfaction(customer_satisfaction: DataFrame, by: Sequence[str] = (), where=None) -> DataFrame:
    g = _context(customer_satisfaction, by, where).agg(
        F.sum("review_count").cast("long").alias("total_reviews"),
        _avg("avg_review_score").alias("average_review_score"),
        F.sum("negative_review_count").cast("long").alias("negative_reviews"),
        F.sum("positive_review_count").cast("long").alias("_positive"))
    return g.select(*by, "total_reviews", "average_review_score", "negative_reviews",
                    X.plain_ratio("negative_reviews", "total_reviews").alias("negative_review_rate"),
                    X.plain_ratio("_positive", "total_reviews").alias("positive_review_rate"))


def kpi_delay_vs_score(customer_satisfaction: DataFrame, by: Sequence[str] = ("customer_state",),
                       where=None) -> DataFrame:
    return _context(customer_satisfaction, by, where).agg(
        _avg("avg_delay_days").alias("avg_delay_days"),
        _avg("avg_review_score").alias("avg_review_score"))


def kpi_sellers(seller_scorecard: DataFrame, by: Sequence[str] = (), where=None) -> DataFrame:
    return _context(seller_scorecard, by, where).agg(
        F.count_distinct("seller_id").alias("seller_count"),
        _sum38("total_revenue").alias("seller_total_revenue"),
        _avg("avg_review_score").alias("avg_seller_review_score"),
        _avg("late_delivery_rate", 4).alias("avg_seller_late_delivery_rate"))


def kpi_seller_revenue_vs_score(seller_scorecard: DataFrame) -> DataFrame:
    return seller_scorecard.select("seller_sk", "seller_id", "total_revenue", "avg_review_score")


def kpi_seller_segments(seller_scorecard: DataFrame) -> DataFrame:
    return (seller_scorecard.groupBy("seller_scorecard_segment")
            .agg(F.count_distinct("seller_id").alias("seller_count")))


def kpi_late_rate_by_region(delivery_performance: DataFrame) -> DataFrame:
    g = delivery_performance.groupBy("customer_region").agg(
        F.sum("order_count").cast("long").alias("delivery_orders"),
        F.sum("late_order_count").cast("long").alias("late_orders"))
    return (g.select("customer_region", "delivery_orders", "late_orders",
                     X.plain_ratio("late_orders", "delivery_orders").alias("late_delivery_rate"))
            .orderBy(F.desc_nulls_last("late_delivery_rate"), F.asc_nulls_last("customer_region")))


def kpi_orders_by_delivery_status(delivery_performance: DataFrame) -> DataFrame:
    """Orders per status and their share of all mart orders.

    The grand total is a window over the few status rows, not a second scan.
    """
    g = delivery_performance.groupBy("delivery_performance_status").agg(
        F.sum("order_count").cast("long").alias("delivery_orders"))
    total = F.sum("delivery_orders").over(_whole())
    return g.select("delivery_performance_status", "delivery_orders",
                    X.plain_ratio(F.col("delivery_orders"), total).alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(1))


def kpi_reviews_by_sentiment(customer_satisfaction: DataFrame) -> DataFrame:
    return customer_satisfaction.groupBy("review_sentiment").agg(
        F.sum("review_count").cast("long").alias("total_reviews"),
        _avg("avg_review_score").alias("average_review_score"))


# Grouping sets of the sales cube: time (none, year, year+month) x place (none, region,
# region+state) x category (none, category), with their level numbers.
_TIME_LEVELS = ((), ("year",), ("year", "month"))
_PLACE_LEVELS = ((), ("customer_region",), ("customer_region", "customer_state"))
_CATEGORY_LEVELS = ((), ("product_category_name_english",))
CUBE_COLUMNS = ("year", "month", "customer_region", "customer_state", "product_category_name_english")


def olap_sales_cube(fact_order_item: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                    dim_product: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Sales with subtotals along the time, place and category hierarchies (18 sets).

    The fact is read once, into a stored row per finest cell, order and customer. Sums are
    computed on the finest cells and rolled up; each distinct count is recomputed at every
    level from its own deduplicated (cell, value) pairs, so distinct subtotals are never
    summed from finer rows.
    """
    f = fact_order_item.where(~F.col("has_invalid_price") & ~F.col("has_invalid_freight")).select(
        "order_id", "order_purchase_date_sk", "customer_sk", "product_sk", "price", "freight_value")
    cal = dim_date.select("date_sk", "year", "month")
    f = lookup(f, cal, ["order_purchase_date_sk"], ["date_sk"], ["year", "month"], date_rows)
    f = lookup(f, dim_customer, ["customer_sk"], ["customer_sk"], ["customer_state", "customer_region"])
    f = lookup(f, dim_product, ["product_sk"], ["product_sk"], ["product_category_name_english"])
    f = (f.groupBy(*CUBE_COLUMNS, "order_id", "customer_sk")
         .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")).checkpoint(eager=True))
    sets, level = [], None
    for ti, t in enumerate(_TIME_LEVELS):
        for pi, p in enumerate(_PLACE_LEVELS):
            for ci, c in enumerate(_CATEGORY_LEVELS):
                cols = t + p + c
                sets.append([F.col(x) for x in cols])
                # grouping_id has bit (4 - i) set when CUBE_COLUMNS[i] is aggregated away
                gid = sum(1 << (len(CUBE_COLUMNS) - 1 - i)
                          for i, name in enumerate(CUBE_COLUMNS) if name not in cols)
                cond = F.grouping_id(*CUBE_COLUMNS) == gid
                lvl = F.lit(6 * ti + 2 * pi + ci)
                level = F.when(cond, lvl) if level is None else level.when(cond, lvl)
    level = level.cast("int").alias("grouping_level")

    # Sums are additive: aggregate to the finest cells first, then roll the cells up.
    cells = f.groupBy(*CUBE_COLUMNS).agg(F.sum("price").alias("_rev"), F.sum("freight_value").alias("_frt"))
    sums = cells.groupingSets(sets, *CUBE_COLUMNS).agg(
        level, F.sum("_rev").cast(DecimalType(38, 2)).alias("total_revenue"),
        F.sum("_frt").cast(DecimalType(38, 2)).alias("total_freight_value"))

    # Distinct counts are not: each is recomputed per set from its deduplicated pairs,
    # one distinct column per aggregation instead of a threefold expansion of every row.
    def distinct_per_set(col: str, name: str) -> DataFrame:
        pairs = f.select(*CUBE_COLUMNS, col).distinct()
        return pairs.groupingSets(sets, *CUBE_COLUMNS).agg(level, F.count_distinct(col).alias(name))

    keys = ["grouping_level", *CUBE_COLUMNS]

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = [a[k].eqNullSafe(b[k]) for k in keys]
        return a.join(b, cond).select(*[a[k] for k in keys],
                                      *[a[c] for c in a.columns if c not in keys],
                                      *[b[c] for c in b.columns if c not in keys])

    g = join(join(sums, distinct_per_set("order_id", "order_count")),
             distinct_per_set("customer_sk", "customer_count"))
    return g.select(*CUBE_COLUMNS, "grouping_level", "order_count", "customer_count",
                    "total_revenue", "total_freight_value")


def repeat_customer_cohorts(buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per month of first purchase: customers, and the share that order again within 30, 90
    and 365 days.

    A customer is a customer_unique_id; an order counts once, at its earliest purchase time,
    for every customer that its customer_ids belong to. A rate leaves out customers whose days
    are not yet over at the latest purchase. Only a customer's first two orders are kept
    before the shuffle by customer, so very frequent buyers cost no more than others.
    """
    at = "order_purchase_timestamp"
    orders = purchases.groupBy("order_id").agg(F.min(at).alias("ordered_at")).where("ordered_at IS NOT NULL")
    owners = (purchases.select("order_id", "customer_id").distinct()
              .join(buyers.select("customer_id", "customer_unique_id").distinct(), "customer_id")
              .where("customer_unique_id IS NOT NULL").select("order_id", "customer_unique_id").distinct())
    nth = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("ordered_at", "order_id"))
    firsts = (owners.join(orders, "order_id").withColumn("nth", nth).where("nth <= 2")
              .groupBy("customer_unique_id")
              .agg(F.min("ordered_at").alias("first"),
                   F.max(F.when(F.col("nth") == 2, F.col("ordered_at"))).alias("second"))
              .withColumn("latest", purchases.select(F.max(at)).scalar()))
    rates = []
    for days in (30, 90, 365):
        span = days * X.MICROS_PER_DAY
        over = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("latest")) >= span
        again = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("second")) <= span
        rates.append(X.ratio(X.count_when(over & again), F.count_if(over), 4, num_scale=0)
                     .alias(f"repeat_rate_{days}d"))
    return (firsts.groupBy(F.year("first").alias("year"), F.month("first").alias("month"))
            .agg(F.count(F.lit(1)).alias("customer_count"), *rates))
