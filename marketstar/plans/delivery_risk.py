"""The risk that an order arrives late, learned from earlier deliveries.

An order is described by what is known when it is bought: the time promised for delivery, the
calendar, its lines, and how often earlier orders of the same sellers, seller states, buyer
states and routes between them came late. These rates only count orders whose outcome was known
at the cutoff, lean towards the overall rate where there are few, and leave an order's own
outcome out while the model is trained on it. Rates and model are stored, so that later orders
can be scored without training again.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIES = ("seller_id", "seller_state", "customer_state", "route")
USUAL_ORDERS = 20.0  # earlier orders that weigh as much as the overall rate
FEATURES = (*[f"rate_{p}" for p in PARTIES], "promised_days", "no_promise", "winter", "weekend", "lines", "sellers",
            "log_price", "log_freight")


class RiskModel(NamedTuple):
    """A trained model: late rates by party (party, value, late, n), the overall rate, the classifier."""
    rates: DataFrame
    overall: float
    classifier: PipelineModel


def known_at_purchase(stg_orders: DataFrame, stg_order_items: DataFrame, stg_customers: DataFrame,
                      stg_sellers: DataFrame) -> DataFrame:
    """One row per order_id: when it was bought, its features known then, and its `parties`.

    Of several rows of an order the earliest purchase counts, with the smallest estimate of that
    time, whatever their status. Orders without lines have no sellers.
    """
    when = F.col("order_purchase_timestamp")
    orders = (stg_orders.groupBy("order_id").agg(F.min(F.struct(when.alias("bought"), F.col("order_estimated_delivery_date")
                                                               .alias("promised"), "customer_id")).alias("o"))
              .select("order_id", "o.*"))
    customers = stg_customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    sellers = stg_sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    lines = (stg_order_items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
        .join(sellers, "seller_id", "left").groupBy("order_id").agg(
            F.sum("n").alias("lines"), F.count(F.lit(1)).alias("sellers"), F.sum("price").alias("price"),
            F.sum("freight").alias("freight"), F.collect_set("seller_id").alias("seller_ids"),
            F.collect_set("seller_state").alias("seller_states")))
    days = F.timestamp_diff("HOUR", F.col("bought"), F.col("promised")) / 24.0
    party = lambda kind, value: F.struct(F.lit(kind).alias("party"), value.alias("value"))
    parties = F.filter(F.concat(
        F.transform("seller_ids", lambda s: party("seller_id", s)),
        F.transform("seller_states", lambda s: party("seller_state", s)),
        F.transform("seller_states", lambda s: party("route", F.concat_ws(">", s, F.col("customer_state")))),
        F.array(party("customer_state", F.col("customer_state")))), lambda p: p["value"].isNotNull())
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    return (orders.join(customers, "customer_id", "left").join(lines, "order_id", "left")
            .withColumns({c: F.coalesce(F.col(c), F.array().cast("array<string>")) for c in ("seller_ids", "seller_states")})
            .select("order_id", "bought", parties.alias("parties"), F.coalesce(days, F.lit(0.0)).alias("promised_days"),
                    days.isNull().cast("double").alias("no_promise"),
                    F.month("bought").isin(11, 12, 1).cast("double").alias("winter"),
                    F.dayofweek("bought").isin(1, 6, 7).cast("double").alias("weekend"),
                    number("lines").alias("lines"), number("sellers").alias("sellers"),
                    F.log1p(F.greatest(number("price"), F.lit(0.0))).alias("log_price"),
                    F.log1p(F.greatest(number("freight"), F.lit(0.0))).alias("log_freight")))


def _with_rates(orders: DataFrame, rates: DataFrame, overall: float) -> DataFrame:
    """`orders` with the worst late rate among its parties of each kind. An order with a column
    `late` is part of the rates, so its own outcome is taken out of them."""
    own_late, own = (F.col("late"), F.lit(1)) if "late" in orders.columns else (F.lit(0), F.lit(0))
    rate = ((F.coalesce("r_late", own_late) - own_late + overall * USUAL_ORDERS)
            / (F.coalesce("r_n", own) - own + USUAL_ORDERS))
    known = rates.select(F.struct("party", "value").alias("of"), F.col("late").alias("r_late"), F.col("n").alias("r_n"))
    found = (orders.withColumn("p", F.explode("parties")).join(known, F.col("p") == F.col("of"), "left")
             .groupBy("order_id").agg(*[F.max(F.when(F.col("p.party") == p, rate)).alias(f"rate_{p}") for p in PARTIES]))
    return (orders.join(found, "order_id", "left")
            .fillna(overall, [f"rate_{p}" for p in PARTIES]))


def train(orders: DataFrame, outcomes: DataFrame) -> RiskModel:
    """Learn from `orders` (as `known_at_purchase` gives them) and their `outcomes` (order_id and
    late, 0 or 1). Without late orders, or without others, every order has the overall rate."""
    known = orders.join(outcomes, "order_id").checkpoint(eager=True)
    overall = known.agg(F.avg("late")).first()[0] or 0.0
    rates = (known.select(F.explode("parties").alias("p"), "late").groupBy("p.party", "p.value")
             .agg(F.sum("late").alias("late"), F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
             StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
             LogisticRegression(featuresCol="scaled", labelCol="late", regParam=0.01, maxIter=50)]
    rows = _with_rates(known, rates, overall)
    return RiskModel(rates, overall, Pipeline(stages=steps if 0 < overall < 1 else steps[:2]).fit(rows))


def score(orders: DataFrame, model: RiskModel) -> DataFrame:
    """order_id and late_risk (0 to 1, never null) for orders as `known_at_purchase` gives them."""
    rows = model.classifier.transform(_with_rates(orders, model.rates, model.overall))
    risk = vector_to_array("probability")[1] if "probability" in rows.columns else F.lit(float(model.overall))
    return rows.select("order_id", risk.alias("late_risk"))


def save(wh, model: RiskModel) -> None:
    """Store a model; it is in use once its overall rate is written, which comes last."""
    version = wh.store.write(model.rates, "models", "late_delivery_rates")
    model.classifier.save(f"{wh.store.table_dir('models', 'late_delivery_classifier')}/{version}")
    overall = wh.spark.createDataFrame([(float(model.overall),)], "overall double")
    wh.store.write(overall.coalesce(1), "models", "late_delivery", version=version)


def load(wh) -> RiskModel:
    """The model stored last."""
    version = wh.store.versions("models", "late_delivery")[-1]
    return RiskModel(wh.store.read("models", "late_delivery_rates", version),
                     wh.store.read("models", "late_delivery", version).first()[0],
                     PipelineModel.load(f"{wh.store.table_dir('models', 'late_delivery_classifier')}/{version}"))


def score_recent_orders(wh, days: int = 90) -> DataFrame:
    """order_id and late_risk of every order bought in the last `days` days of the data.

    The model is trained on orders bought before and delivered by then, and stored; `load` and
    `score` apply it to later orders. Nothing that happened to a scored order after its purchase
    is used. An empty order table gives no rows.
    """
    orders = wh.table("stg_orders")
    last = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    if last is None:
        return wh.spark.createDataFrame([], "order_id string, late_risk double")
    cutoff = F.lit(last - dt.timedelta(days=days))
    known = known_at_purchase(orders, wh.table("stg_order_items"), wh.table("stg_customers"), wh.table("stg_sellers"))
    delivered = F.col("order_delivered_customer_date") <= cutoff
    outcomes = orders.where(delivered).groupBy("order_id").agg(F.max(F.col("is_late_delivery").cast("int")).alias("late"))
    save(wh, train(known.where(F.col("bought") < cutoff), outcomes))
    return score(known.where(F.col("bought") >= cutoff), load(wh))
