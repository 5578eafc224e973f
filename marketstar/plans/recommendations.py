"""Which products sell together, and which customers live within reach of a seller."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions import expressions as X

EARTH_KM = 6371.0


def bought_together(order_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least `min_orders` orders hold, in both directions, with the
    pair's confidence and lift.

    A pair is at most as frequent as either product, so rarer products go before orders are
    joined with themselves; each pair is then counted once and mirrored at the end.
    """
    baskets = order_lines.select("order_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count")).where(F.col("order_count") >= min_orders)
    frequent = baskets.join(sold, "product_id")
    one = frequent.select("order_id", F.col("product_id").alias("a"), F.col("order_count").alias("n_a"))
    other = frequent.select("order_id", F.col("product_id").alias("b"), F.col("order_count").alias("n_b"))
    pairs = (one.join(other, "order_id").where("a < b").groupBy("a", "b", "n_a", "n_b")
             .agg(F.count(F.lit(1)).alias("pair_order_count")).where(F.col("pair_order_count") >= min_orders))
    orders = order_lines.agg(F.count_distinct("order_id")).scalar()
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    lift = X.whole_ratio(whole("pair_order_count") * orders.cast("decimal(16,0)"), whole("n_a") * whole("n_b"), 4)
    way = lambda x, y: F.struct(F.col(x).alias("product_id"), F.col(y).alias("with_product_id"),
                                F.col(f"n_{x}").alias("order_count"))
    return (pairs.select("pair_order_count", lift.alias("lift"), F.explode(F.array(way("a", "b"), way("b", "a"))).alias("p"))
            .select("p.*", "pair_order_count", X.whole_ratio("pair_order_count", "p.order_count", 4).alias("confidence"), "lift"))


def _places(stg_geolocation: DataFrame) -> DataFrame:
    """Every zip prefix with a position, in km from the centre of the earth. Unlike degrees, such
    positions have no poles or date line."""
    lat, lng = F.radians("avg_latitude"), F.radians("avg_longitude")
    place = F.struct((F.cos(lat) * F.cos(lng) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lng) * EARTH_KM).alias("y"),
                     (F.sin(lat) * EARTH_KM).alias("z"))
    return stg_geolocation.where("avg_latitude IS NOT NULL AND avg_longitude IS NOT NULL").select(
        F.col("geolocation_zip_code_prefix").alias("zip"), place.alias("place"))


def _homes(people: DataFrame, who: str, zip_code: str, places: DataFrame) -> DataFrame:
    """Each person with a place, and all their places."""
    return (people.select(who, F.col(zip_code).alias("zip")).distinct().join(places, "zip")
            .groupBy(who).agg(F.sort_array(F.collect_set("place")).alias("places")))


def _near(a: Column, b: Column, km: float) -> Column:
    """Whether the great circle between two places is at most `km` long."""
    straight = F.sqrt(sum((F.pow(a[c] - b[c], 2) for c in "yz"), F.pow(a["x"] - b["x"], 2)))
    return 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0))) <= km


def _cell(place: Column, km: float) -> Column:
    return F.struct(*[F.floor(place[c] / km).alias(c) for c in "xyz"])


def _cells_around(cell: Column) -> Column:
    """The cell and its 26 neighbours, which hold every place within a cell's length."""
    return F.array(*[F.struct(*[(cell[c] + s).alias(c) for c, s in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)])


def _customers_in_reach(customers: DataFrame, sellers: DataFrame, km: float) -> DataFrame:
    """Per set of sellers' places (`from`): the customers with a place within `km` of one of them.

    Customers who differ only in places far from a seller count alike there. A region is the cells
    that hold a seller's places; each customer's places around it are gathered, and equal
    gatherings are counted together before distances are taken. So no customer is met twice, and
    one with thousands of places is never copied whole.
    """
    cells = F.array_sort(F.array_distinct(F.transform("from", lambda p: _cell(p, km))))
    regions = sellers.select(F.col("places").alias("from")).distinct().withColumn("region", cells)
    covered = regions.select("region").distinct().select(
        "region", F.explode(F.array_distinct(F.flatten(F.transform("region", _cells_around)))).alias("cell"))
    homes = (customers.groupBy("places").agg(F.count(F.lit(1)).alias("n"), F.min("customer_unique_id").alias("one"))
             .select("one", "n", F.explode("places").alias("place")).withColumn("cell", _cell(F.col("place"), km)))
    gathered = (homes.join(covered, "cell").groupBy("region", "one", "n").agg(F.sort_array(F.collect_list("place")).alias("to"))
                .groupBy("region", "to").agg(F.sum("n").alias("n")))
    return (regions.join(gathered, "region").where(_any_near(F.col("from"), F.col("to"), km))
            .groupBy("from").agg(F.sum("n").alias("customers_in_reach")))


def _any_near(some: Column, others: Column, km: float) -> Column:
    return F.exists(some, lambda a: F.exists(others, lambda b: _near(a, b, km)))


def seller_reach(stg_customers: DataFrame, stg_sellers: DataFrame, purchases: DataFrame, order_lines: DataFrame,
                 stg_geolocation: DataFrame, km: float = 100.0) -> DataFrame:
    """Per seller: customers living within `km`, customers who bought there, and how many are both.

    Distances are taken between sets of places, not between people, so they do not grow with
    customers times sellers. Sellers without a place have no reach (NULL).
    """
    places = _places(stg_geolocation)
    customers = _homes(stg_customers, "customer_unique_id", "customer_zip_code_prefix", places)
    sellers = _homes(stg_sellers, "seller_id", "seller_zip_code_prefix", places)
    reached = _customers_in_reach(customers, sellers, km)

    bought = (order_lines.select("seller_id", "order_id").distinct()
              .join(purchases.select("order_id", "customer_id").distinct(), "order_id")
              .join(stg_customers.select("customer_id", "customer_unique_id").distinct(), "customer_id")
              .select("seller_id", "customer_unique_id").distinct())
    # A customer's places come last and go at once: they may be thousands, and are not shuffled per purchase.
    buyers = (bought.join(sellers.withColumnRenamed("places", "from"), "seller_id", "left")
              .groupBy("customer_unique_id", "from").agg(F.collect_list("seller_id").alias("sellers"))
              .join(customers, "customer_unique_id", "left")
              .select("sellers", _any_near(F.col("from"), F.col("places"), km).alias("both"))
              .select(F.explode("sellers").alias("seller_id"), "both")
              .groupBy("seller_id").agg(F.count(F.lit(1)).alias("buyer_count"), X.count_when(F.col("both")).alias("buyers_in_reach")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    placed = F.col("from").isNotNull()
    return (stg_sellers.select("seller_id").distinct()
            .join(sellers.withColumnRenamed("places", "from"), "seller_id", "left")
            .join(reached, "from", "left").join(buyers, "seller_id", "left")
            .select("seller_id", F.when(placed, count("customers_in_reach")).alias("customers_in_reach"),
                    count("buyer_count").alias("buyer_count"),
                    F.when(placed, count("buyers_in_reach")).alias("buyers_in_reach")))
