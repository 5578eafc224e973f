"""Product and seller history: dated snapshots applied to the dimensions, and as-of reports.

A new state of a dimension is written as a new version of a history table, so earlier
states stay readable. Rejected snapshot rows go to a side table per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketstar.functions import expressions as X
from marketstar.operators.scd import Applied, as_of_lookup, scd2_apply
from marketstar.plans.dimensions import (FIRST_VALID_FROM, OPEN_END, PRODUCT_TRACKED, SELLER_TRACKED,
                                         performance_segment)
from marketstar.plans.staging import clean_products

PRODUCT_UNTRACKED = ("product_category_name", "product_name_length", "product_description_length",
                     "product_photos_qty", "product_weight_g", "product_length_cm",
                     "product_height_cm", "product_width_cm", "product_volume_cm3")
SELLER_UNTRACKED = ("seller_zip_code_prefix", "seller_city", "seller_state")

PRODUCT_HISTORY_COLUMNS = ("product_sk", "product_id", "product_category_name",
                           "product_category_name_english", "product_photos_qty", "product_weight_g",
                           "product_weight_band", "product_size_band", "valid_from", "valid_to",
                           "is_current", "record_hash")
SELLER_HISTORY_COLUMNS = ("seller_sk", "seller_id", "seller_zip_code_prefix", "seller_city",
                          "seller_state", "seller_region", "seller_performance_segment",
                          "valid_from", "valid_to", "is_current", "record_hash")


def product_snapshot(wh, date: dt.date) -> DataFrame:
    """product_updates rows of one date, cleaned like stg_products."""
    upd = wh.raw("product_updates")
    cleaned = clean_products(upd, wh.raw("category_names"), "snapshot_date")
    return cleaned.where(F.col("snapshot_date") == F.lit(date)).drop("snapshot_date")


def seller_snapshot(wh, date: dt.date) -> DataFrame:
    """merchant_updates rows of one date, cleaned like stg_sellers.

    The segment is not part of a snapshot: the apply keeps the seller's current segment
    (new sellers get 'No Sales').
    """
    upd = wh.raw("merchant_updates").where(F.col("snapshot_date") == F.lit(date))
    state = X.clean_state("seller_state")
    return upd.select("seller_id", "seller_zip_code_prefix",
                      X.clean_city("seller_city").alias("seller_city"),
                      state.alias("seller_state"), X.state_to_region(state).alias("seller_region"))


def snapshot_dates(wh, table: str) -> list[dt.date]:
    """The distinct snapshot dates, ascending (one small row per date)."""
    rows = wh.raw(table).select("snapshot_date").distinct().orderBy("snapshot_date").collect()
    return [r.snapshot_date for r in rows if r.snapshot_date is not None]


OUTCOMES = ("added", "changed", "unchanged", "rejected")


class History:
    """The history of one dimension inside a warehouse store."""

    def __init__(self, wh, kind: str):
        self.wh = wh
        self.kind = kind  # "product" or "seller"
        self.name = f"dim_{kind}_history"
        self.updates = "product_updates" if kind == "product" else "merchant_updates"
        self.key, self.sk = f"{kind}_id", f"{kind}_sk"

    def initial(self) -> DataFrame:
        return self.wh.table(f"dim_{self.kind}")

    def _step(self, state: DataFrame, date: dt.date, first_new_key: int | None = None) -> Applied:
        if self.kind == "product":
            return scd2_apply(state, product_snapshot(self.wh, date), self.key, self.sk, PRODUCT_TRACKED,
                              PRODUCT_UNTRACKED, date, first_new_key=first_new_key)
        return scd2_apply(state, seller_snapshot(self.wh, date), self.key, self.sk, SELLER_TRACKED, SELLER_UNTRACKED,
                          date, {"seller_performance_segment": "No Sales"}, first_new_key)

    def apply(self, state: DataFrame, dates: list[dt.date]) -> tuple[DataFrame, int, dict[dt.date, dict[str, int]]]:
        """Apply the snapshots of `dates` in this order. The new state as stored, its version,
        and how many keys had each outcome, by date. Rejected rows go to a side table per date.

        Only rows whose keys occur in some snapshot go through the steps; all others are read
        and written once, however many dates there are.
        """
        store = self.wh.store
        keys = (self.wh.raw(self.updates).where(F.col("snapshot_date").isin(dates))
                .select(F.col(self.key).alias("_touched")).distinct())
        is_touched = F.col(self.key) == F.col("_touched")
        part = state.join(keys, is_touched, "left_semi").checkpoint(eager=True)
        top = state.agg(F.max(self.sk)).first()[0] or 0
        counts = {}
        for date in dates:
            step = self._step(part, date, top + 1)
            part = step.dimension.checkpoint(eager=True)
            top = max(top, part.agg(F.max(self.sk)).first()[0] or 0)
            counts[date] = {r.outcome: r["count"] for r in step.outcomes.groupBy("outcome").count().collect()}
            store.write(step.rejected.withColumn("snapshot_date", F.lit(date)), "history",
                        f"{self.name}_rejects_{date.isoformat()}")
        rest = state.join(keys, is_touched, "left_anti").select(*part.columns)
        version = store.write(rest.unionByName(part), "history", self.name)
        return store.read("history", self.name, version), version, counts

    def update(self, date: dt.date | None = None) -> DataFrame:
        """Apply one snapshot (default: the earliest) to the initial dimension."""
        date = date or next(iter(snapshot_dates(self.wh, self.updates)), None)
        return self.initial() if date is None else self.apply(self.initial(), [date])[0]

    def replay(self) -> DataFrame:
        """Apply every snapshot in ascending date order, starting from the initial dimension."""
        dates = snapshot_dates(self.wh, self.updates)
        return self.apply(self.initial(), dates)[0] if dates else self.initial()


_PUBLISHED = ("table_name string, snapshot_date date, added_count bigint, changed_count bigint, "
              "unchanged_count bigint, rejected_count bigint, version bigint")


def published_history(wh, kind: str) -> DataFrame | None:
    """The dimension as the last successful `refresh_history` left it; None before the first."""
    rows = _published(wh)
    versions = {r.table_name: r.version for r in rows}
    name = f"dim_{kind}"
    return wh.store.read("history", f"{name}_history", versions[name]) if name in versions else None


def _published(wh) -> list:
    return wh.store.read("history", "published").collect() if wh.store.exists("history", "published") else []


def refresh_history(wh) -> DataFrame:
    """Carry product and seller history forward by every snapshot not applied yet.

    The first run starts from the warehouse's dimensions, later ones, also in other sessions,
    from the stored history; rebuilding the warehouse does not touch it. One small table names
    the stored version of each dimension and the snapshots in it. It is written last, so both
    dimensions change together or, if the run fails, not at all.

    Returns a row per dimension and snapshot applied so far: how many of the snapshot's keys were
    added, changed, unchanged and rejected.
    """
    before = _published(wh)
    rows = []
    for kind in ("product", "seller"):
        history, name = History(wh, kind), f"dim_{kind}"
        own = [r for r in before if r.table_name == name]
        applied = {r.snapshot_date for r in own}
        dates = [d for d in snapshot_dates(wh, history.updates) if d not in applied]
        if own and not dates:
            rows += own
            continue
        state = published_history(wh, kind) if own else history.initial()
        _, version, counts = history.apply(state, dates)
        # A row without date stands for the dimension itself, which may have no snapshots yet.
        rows += [(*r[:-1], version) for r in own] or [(name, None, None, None, None, None, version)]
        rows += [(name, date, *[n.get(o, 0) for o in OUTCOMES], version) for date, n in counts.items()]
    published = wh.spark.createDataFrame(rows, _PUBLISHED)
    if rows != before:
        wh.store.write(published.coalesce(1), "history", "published")
    return published.where("snapshot_date IS NOT NULL").drop("version")


def built_history(wh, kind: str, replay: bool = True, date: dt.date | None = None) -> DataFrame:
    """The stored history of this warehouse run, built on first use like any other table."""
    cache = wh.__dict__.setdefault("_history", {})
    key = (kind, replay, date)
    if key not in cache:
        h = History(wh, kind)
        cache[key] = h.replay() if replay else h.update(date)
    return cache[key]


def product_history(wh, replay: bool = True, date: dt.date | None = None) -> DataFrame:
    return built_history(wh, "product", replay, date).select(*PRODUCT_HISTORY_COLUMNS)


def seller_history(wh, replay: bool = True, date: dt.date | None = None) -> DataFrame:
    return built_history(wh, "seller", replay, date).select(*SELLER_HISTORY_COLUMNS)


def items_as_of_purchase(stg_order_items: DataFrame, stg_orders: DataFrame,
                         product_history_df: DataFrame, *carry: str) -> DataFrame:
    """Each item (× matching order rows) with the product version valid at purchase."""
    orders = stg_orders.select(F.col("order_id").alias("_o_order_id"), "order_purchase_date")
    items = stg_order_items.select("order_id", "order_item_id", "product_id", *carry)
    with_date = items.join(orders, F.col("order_id") == F.col("_o_order_id"), "left").drop("_o_order_id")
    return as_of_lookup(with_date, "product_id", "order_purchase_date", product_history_df,
                        "product_id", ["product_sk", "product_category_name_english"])


def sales_by_category_as_of_purchase(as_of_items: DataFrame) -> DataFrame:
    """Monthly valid-item revenue per category as classified when the item was bought."""
    valid = as_of_items.where((F.col("price") >= 0) & (F.col("freight_value") >= 0))
    d = F.col("order_purchase_date")
    return (valid.groupBy(F.year(d).alias("year"), F.month(d).alias("month"),
                          "product_category_name_english")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("order_item_count"),
                 F.sum("price").cast(DecimalType(28, 2)).alias("total_revenue")))


def items_with_seller_as_of_sale(stg_order_items: DataFrame, stg_orders: DataFrame,
                                 seller_history_df: DataFrame) -> DataFrame:
    """Each item (× matching order rows) with the seller version valid at purchase."""
    orders = stg_orders.select(F.col("order_id").alias("_o_order_id"), "order_purchase_date")
    items = stg_order_items.select("order_id", "order_item_id", "seller_id", "price", "freight_value")
    with_date = items.join(orders, F.col("order_id") == F.col("_o_order_id"), "left").drop("_o_order_id")
    return as_of_lookup(with_date, "seller_id", "order_purchase_date", seller_history_df, "seller_id",
                        ["seller_sk", "seller_region"])


def seller_sales_as_of_sale(as_of_items: DataFrame) -> DataFrame:
    """Monthly valid-item revenue per seller region as it was at the sale.

    A seller that moved keeps its old region for earlier sales; reports on current
    seller rows would move those sales too.
    """
    valid = as_of_items.where((F.col("price") >= 0) & (F.col("freight_value") >= 0))
    d = F.col("order_purchase_date")
    return (valid.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "seller_region")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("order_item_count"),
                 F.sum("price").cast(DecimalType(28, 2)).alias("total_revenue")))


def seller_segment_history(stg_sellers: DataFrame, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each seller's performance segment over time: one row per run of days with the same one.

    A day's segment counts orders purchased up to that day, and an order as late only once it
    has been delivered, so later events never change it. Items without order or purchase date
    have no day and do not count; a seller without others is 'No Sales' throughout. Sales are summed per
    seller and day before the running totals, so a seller has at most one row per day there.
    """
    bought, delivered = F.col("order_purchase_date"), F.col("order_delivered_customer_date_only")
    event = lambda day, rows, late: F.struct(day.alias("day"), F.lit(rows).alias("rows"), F.lit(late).alias("late"))
    events = F.array(event(bought, 1, 0), F.when(F.col("is_late_delivery"), event(F.greatest(bought, delivered), 0, 1)))
    orders = (stg_orders.where("order_purchase_date IS NOT NULL").select("order_id", F.explode(events).alias("e")).where("e.day IS NOT NULL")
              .groupBy("order_id", "e.day").agg(F.sum("e.rows").alias("rows"), F.sum("e.late").alias("late")))
    items = (stg_order_items.groupBy("seller_id", "order_id")
             .agg(F.sum("price").alias("price"), F.count(F.lit(1)).alias("n")))
    per_day = (items.join(orders, "order_id").groupBy("seller_id", "day")
               .agg(F.sum(F.col("price") * F.col("rows")).alias("revenue"),
                    F.sum(F.col("n") * F.col("rows")).alias("rows"), F.sum(F.col("n") * F.col("late")).alias("late")))
    sellers = stg_sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("seller_rows"))
    by_day = Window.partitionBy("seller_id").orderBy("day")
    so_far = lambda c: F.sum(c).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    segment = performance_segment(so_far("revenue") * F.col("seller_rows"), so_far("late"), so_far("rows"))
    starts = (sellers.join(per_day, "seller_id", "left").withColumn("seller_performance_segment", segment)
              .withColumn("before", F.lag("seller_performance_segment").over(by_day))
              .where("before IS NULL OR before <> seller_performance_segment"))
    next_start = F.lead("day").over(by_day)
    return starts.select("seller_id", "seller_performance_segment",
                         F.coalesce("day", F.lit(FIRST_VALID_FROM)).alias("valid_from"),
                         F.coalesce(next_start, F.lit(OPEN_END)).alias("valid_to"),
                         next_start.isNull().alias("is_current"))
