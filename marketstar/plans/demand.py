"""How many items each product category will sell in the coming weeks.

Forecasts follow a category's weekly sales by exponential smoothing of their level and trend. How
fast level and trend adapt is learned from the data: of several pairs of rates, the one that would
have foretold past weeks best over all categories is used.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators.joins import lookup

CATEGORY = "product_category_name_english"
LEVEL_RATES = (0.02, 0.05, 0.1, 0.2, 0.4)
TREND_RATES = (0.0, 0.01, 0.05)


def daily_items(fact_order_item: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Items sold per category and purchase day, whatever their status and price. Repeated rows
    of an item count once; items without a date are left out."""
    items = fact_order_item.where("order_purchase_date_sk IS NOT NULL").select(
        "order_id", "order_item_id", "order_purchase_date_sk", "product_sk")
    day = F.to_date(F.col("order_purchase_date_sk").cast("string"), "yyyyMMdd")
    return (lookup(items, dim_product, ["product_sk"], ["product_sk"], [CATEGORY])
            .select("order_id", "order_item_id", day.alias("day"), CATEGORY).distinct()
            .groupBy(CATEGORY, "day").agg(F.count(F.lit(1)).alias("items")))


def _smoothed(weekly: Column, level_rate: Column, trend_rate: Column) -> Column:
    """Level and trend after the last of the weekly counts, and the summed squares of what each
    week's forecast by the weeks before it was off."""
    state = lambda level, trend, error: F.struct(level.alias("level"), trend.alias("trend"), error.alias("error"))

    def after(s: Column, sold: Column) -> Column:
        off = sold - s["level"] - s["trend"]
        return state(s["level"] + s["trend"] + level_rate * off, s["trend"] + level_rate * trend_rate * off,
                     s["error"] + off * off)

    return F.aggregate(weekly, state(weekly[0], F.lit(0.0), F.lit(0.0)), after)


def forecast(daily: DataFrame, first_day: dt.date, weeks: int = 4) -> DataFrame:
    """Items expected per category in each of the `weeks` weeks from `first_day`, learned from the
    days before it. `daily` is as `daily_items` gives it.

    Weeks are counted back from the last day with sales before `first_day`, so a gap between the
    two is time to bridge and not a time without sales. Categories without earlier items have no
    forecast. What is kept per category is a number for each week of its history.
    """
    known = daily.where(F.col("day") < F.lit(first_day)).checkpoint(eager=True)
    last = known.agg(F.max("day")).first()[0] or first_day
    week = F.floor(F.datediff("day", F.lit(last + dt.timedelta(days=1))) / 7).cast("int")  # -1 is the latest
    sold = (known.groupBy(CATEGORY, week.alias("week")).agg(F.sum("items").cast("double").alias("items"))
            .groupBy(CATEGORY).agg(F.min("week").alias("first"),
                                   F.map_from_entries(F.collect_list(F.struct("week", "items"))).alias("by_week")))
    weekly = F.transform(F.sequence("first", F.lit(-1)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0.0)))
    rates = F.array(*[F.struct(F.lit(a).alias("level"), F.lit(b).alias("trend")) for a, b in product(LEVEL_RATES, TREND_RATES)])
    tried = (sold.select(CATEGORY, weekly.alias("weekly"), F.explode(rates).alias("rates"))
             .select(CATEGORY, "rates", _smoothed(F.col("weekly"), F.col("rates.level"), F.col("rates.trend")).alias("s"))
             .checkpoint(eager=True))
    best = tried.groupBy("rates").agg(F.sum("s.error").alias("error")).agg(F.min_by("rates", F.struct("error", "rates"))).scalar()
    ahead = (F.datediff("week_start", F.lit(last)) + 6) / 7
    starts = F.array(*[F.lit(first_day + dt.timedelta(days=7 * i)) for i in range(weeks)])
    return (tried.where(F.col("rates") == best).select(CATEGORY, F.explode(starts).alias("week_start"), "s")
            .select(CATEGORY, "week_start",
                    F.greatest(F.col("s.level") + ahead * F.col("s.trend"), F.lit(0.0)).alias("expected_items")))


def demand_forecast(wh, first_day: dt.date | None = None) -> DataFrame:
    """The forecast from `first_day`; by default it covers the last four weeks of the data, to be
    compared with what was sold. Without any order there is none."""
    if first_day is None:
        latest = wh.table("stg_orders").agg(F.max("order_purchase_date")).first()[0]
        first_day = (latest or dt.date(1970, 1, 28)) - dt.timedelta(days=27)
    return forecast(daily_items(wh.table("fact_order_item"), wh.table("dim_product")), first_day)
