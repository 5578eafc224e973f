"""The warehouse: builds each layer from the one below and stores it whole.

`Warehouse.table(name)` returns a stored table, building it (and what it depends on)
the first time. Every build reads stored inputs, so surrogate keys stay consistent
between dimensions and the facts that reference them, and each table is computed once
per refresh however many reports read it. Row counts are taken while writing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketstar.plans import dimensions as D
from marketstar.plans import facts as FA
from marketstar.plans import marts as M
from marketstar.plans import staging as S
from marketstar.sources.reader import read_source, table_path
from marketstar.sources.schemas import ALL_TABLES
from marketstar.storage import TableStore, file_states


@dataclass(frozen=True)
class TableSpec:
    layer: str
    build: Callable[["Warehouse"], DataFrame]
    stamped: bool = False  # carries created_at, the run's load time


def _stg(fn, *sources):
    return lambda w: fn(*[w.raw(s) for s in sources])


# Stored inputs of each table; tables whose inputs are all built can be built concurrently.
DEPENDS: dict[str, tuple[str, ...]] = {
    "seller_performance": ("stg_sellers", "stg_order_items", "stg_orders"),
    "dim_date": ("stg_orders", "stg_order_items", "stg_reviews"),
    "dim_customer": ("stg_customers",),
    "dim_product": ("stg_products", "stg_order_items", "stg_orders"),
    "dim_seller": ("stg_sellers", "seller_performance"),
    "dim_order_status": ("stg_orders",),
    "dim_payment_type": ("stg_payments",),
    "order_item_summary": ("stg_order_items",),
    "order_context": ("stg_orders", "dim_customer", "dim_order_status"),
    "fact_order_item": ("stg_order_items", "order_context", "dim_product", "dim_seller"),
    "fact_payment": ("stg_payments", "order_context", "dim_payment_type"),
    "fact_review": ("stg_reviews", "order_context"),
    "fact_delivery": ("order_context", "order_item_summary"),
    "sales_performance": ("fact_order_item", "dim_date", "dim_customer", "dim_product"),
    "delivery_performance": ("fact_delivery", "dim_date", "dim_customer"),
    "customer_satisfaction": ("fact_review", "fact_delivery", "dim_date", "dim_customer"),
    "seller_sales": ("fact_order_item",),
    "seller_delivery_review": ("fact_order_item", "fact_delivery", "fact_review"),
    "seller_scorecard": ("dim_seller", "seller_sales", "seller_delivery_review"),
}


# Raw tables that staging tables are cleaned from.
RAW_INPUTS = {"stg_customers": ("buyers",), "stg_sellers": ("merchants",), "stg_products": ("products", "category_names"),
              "stg_orders": ("purchases",), "stg_order_items": ("order_lines",), "stg_payments": ("order_payments",),
              "stg_reviews": ("order_reviews",), "stg_geolocation": ("zip_points",)}


def inputs_of(name: str) -> tuple[str, ...]:
    return DEPENDS.get(name, ()) + RAW_INPUTS.get(name, ())


def waves(names) -> list[list[str]]:
    """Group `names` into successive sets whose members depend only on earlier sets."""
    pending, done, out = list(names), set(), []
    while pending:
        ready = [n for n in pending if all(d in done or d not in pending for d in DEPENDS.get(n, ()))]
        if not ready:
            raise ValueError(f"dependency cycle among {pending}")
        out.append(ready)
        done.update(ready)
        pending = [n for n in pending if n not in done]
    return out


SPECS: dict[str, TableSpec] = {
    **{name: TableSpec("staging", _stg(getattr(S, name), *sources)) for name, sources in RAW_INPUTS.items()},
    "seller_performance": TableSpec("warehouse", lambda w: D.seller_performance(
        w.table("stg_sellers"), w.table("stg_order_items"), w.table("stg_orders"))),
    "dim_date": TableSpec("warehouse", lambda w: D.dim_date(
        w.table("stg_orders"), w.table("stg_order_items"), w.table("stg_reviews"))),
    "dim_customer": TableSpec("warehouse", lambda w: D.dim_customer(w.table("stg_customers")), True),
    "dim_product": TableSpec("warehouse", lambda w: D.dim_product(
        w.table("stg_products"), w.table("stg_order_items"), w.table("stg_orders")), True),
    "dim_seller": TableSpec("warehouse", lambda w: D.dim_seller(
        w.table("stg_sellers"), w.table("seller_performance")), True),
    "dim_order_status": TableSpec("warehouse", lambda w: D.dim_order_status(w.table("stg_orders"))),
    "dim_payment_type": TableSpec("warehouse", lambda w: D.dim_payment_type(w.table("stg_payments"))),
    "order_item_summary": TableSpec("warehouse", lambda w: FA.order_item_summary(
        w.table("stg_order_items"))),
    "order_context": TableSpec("warehouse", lambda w: FA.order_context(
        w.table("stg_orders"), w.table("dim_customer"), w.table("dim_order_status"),
        status_rows=w.rows("dim_order_status"))),
    "fact_order_item": TableSpec("warehouse", lambda w: FA.fact_order_item(
        w.table("stg_order_items"), w.table("order_context"), w.table("dim_product"),
        w.table("dim_seller")), True),
    "fact_payment": TableSpec("warehouse", lambda w: FA.fact_payment(
        w.table("stg_payments"), w.table("order_context"), w.table("dim_payment_type"),
        payment_type_rows=w.rows("dim_payment_type")), True),
    "fact_review": TableSpec("warehouse", lambda w: FA.fact_review(
        w.table("stg_reviews"), w.table("order_context")), True),
    "fact_delivery": TableSpec("warehouse", lambda w: FA.fact_delivery(
        w.table("order_context"), w.table("order_item_summary")), True),
    "sales_performance": TableSpec("mart", lambda w: M.mart_sales_performance(
        w.table("fact_order_item"), w.table("dim_date"), w.table("dim_customer"),
        w.table("dim_product"), date_rows=w.rows("dim_date"))),
    "delivery_performance": TableSpec("mart", lambda w: M.mart_delivery_performance(
        w.table("fact_delivery"), w.table("dim_date"), w.table("dim_customer"),
        date_rows=w.rows("dim_date"))),
    "customer_satisfaction": TableSpec("mart", lambda w: M.mart_customer_satisfaction(
        w.table("fact_review"), w.table("fact_delivery"), w.table("dim_date"),
        w.table("dim_customer"), date_rows=w.rows("dim_date"))),
    "seller_sales": TableSpec("mart", lambda w: M.seller_sales(w.table("fact_order_item"))),
    "seller_delivery_review": TableSpec("mart", lambda w: M.seller_delivery_review(
        w.table("fact_order_item"), w.table("fact_delivery"), w.table("fact_review"))),
    "seller_scorecard": TableSpec("mart", lambda w: M.mart_seller_scorecard(
        w.table("dim_seller"), w.table("seller_sales"), w.table("seller_delivery_review"))),
}

# The planner judges a table by its packed size, which is a small part of what it takes in memory. A dimension
# of more rows than this is joined by a shuffle instead of being collected and sent to every executor.
COLLECTED_ROWS = 500_000

ROOT_CONF = "spark.marketstar.warehouse.root"
REUSE_CONF = "spark.marketstar.warehouse.reuse"

STAGING = S.STAGING_TABLES
DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order_status",
              "dim_payment_type")
FACTS = ("fact_order_item", "fact_payment", "fact_review", "fact_delivery")
WAREHOUSE = DIMENSIONS + FACTS
MARTS = ("sales_performance", "delivery_performance", "customer_satisfaction", "seller_scorecard")


class Warehouse:
    """Layers built from one folder of source tables into one table store."""

    _by_source: dict[tuple[int, str], "Warehouse"] = {}

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 run_ts: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store or TableStore.scratch(spark)
        self.run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
        self._built: dict[str, int] = {}   # table -> version written by this object
        self._rows: dict[str, int] = {}
        self._raw_versions: dict[str, int] | None = None
        self._outdated: set[str] = set()   # committed versions that newer inputs have overtaken
        self._source_state: tuple | None = None
        self.last_run_id: int | None = None
        self.reuse_committed = False

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse of this session over `source_dir`, created on first use.

        `spark.marketstar.warehouse.root` names a persistent store (otherwise a new
        folder under the shared checkpoint folder is used), in which every source folder
        has a folder of its own; with
        `spark.marketstar.warehouse.reuse=true` tables already committed there are read
        instead of rebuilt. When source files have changed since the last call, nothing
        built from them before is served again.
        """
        key = (id(spark), source_dir.rstrip("/"))
        wh = cls._by_source.get(key)
        if wh is None or wh.spark is not spark:
            root = spark.conf.get(ROOT_CONF, None)
            own = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
            store = TableStore(spark, f"{root.rstrip('/')}/source-{own}") if root else None
            wh = cls(spark, source_dir, store)
            wh.reuse_committed = (spark.conf.get(REUSE_CONF, "false") or "").lower() == "true"
            cls._by_source[key] = wh
        state = file_states(spark, [table_path(source_dir, t) for t in ALL_TABLES])
        if wh._source_state not in (None, state):
            wh.forget()
        wh._source_state = state
        return wh

    def forget(self) -> None:
        """Serve nothing built so far; tables are built again from the sources as they are."""
        self._outdated |= set(SPECS)
        self._built.clear()
        self._rows.clear()
        self._raw_versions = {}
        self.__dict__.pop("_history", None)

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Serve the tables from before again if the block fails."""
        built, rows, outdated = dict(self._built), dict(self._rows), set(self._outdated)
        try:
            yield
        except BaseException:
            self._built, self._rows, self._outdated = built, rows, outdated
            raise

    @contextmanager
    def previous_kept(self) -> Iterator[None]:
        """If the block fails, go on serving the earlier tables of the layers it did not reach."""
        built, rows = dict(self._built), dict(self._rows)
        try:
            yield
        except BaseException:
            self._outdated -= set(built)
            self._built, self._rows = built | self._built, rows | self._rows
            raise

    def outdate_dependants(self, names) -> None:
        """Have every other table that was built from the named ones rebuilt on its next use."""
        stale, new = set(names), set(names)
        while new:
            new = {n for n in SPECS if n not in stale and new & set(inputs_of(n))}
            stale |= new
        for n in stale - set(names):
            self._built.pop(n, None)
            self._rows.pop(n, None)
            self._outdated.add(n)
        self.__dict__.pop("_history", None)

    # ------------------------------------------------------------ sources
    def raw(self, name: str) -> DataFrame:
        """A raw table: the committed raw layer if one was loaded, else the source as declared."""
        versions = self._raw_versions if self._raw_versions is not None else self.committed_layer("raw")
        if versions and name in versions:
            return self.store.read("raw", name, versions[name])
        return read_source(self.spark, self.source_dir, name, ALL_TABLES[name])

    # ------------------------------------------------------------ layer commits
    def commit_layer(self, layer: str, versions: dict[str, int], rows: dict[str, int]) -> None:
        """Publish a consistent set of table versions as the layer's current state."""
        manifest = self.spark.createDataFrame(
            [(n, v, rows.get(n)) for n, v in versions.items()],
            "table_name string, version bigint, row_count bigint")
        self.store.write(manifest.coalesce(1), layer, "_manifest")
        if layer == "raw":
            self._raw_versions = dict(versions)
            self.outdate_dependants(versions)

    def committed_layer(self, layer: str) -> dict[str, int]:
        if not self.store.exists(layer, "_manifest"):
            return {}
        return {r.table_name: r.version for r in self.store.read(layer, "_manifest").collect()}

    def version_of(self, name: str) -> int:
        return self._built[name]

    # ------------------------------------------------------------ layers
    def layer_of(self, name: str) -> str:
        return SPECS[name].layer

    def table(self, name: str) -> DataFrame:
        """The stored table, built on first use; created_at is not part of the result."""
        if name not in self._built and not self._adopt_committed(name):
            self.build(name)
        df = self.store.read(self.layer_of(name), name, self._built[name])
        if name in DIMENSIONS and self._rows.get(name, 0) > COLLECTED_ROWS:
            df = df.hint("shuffle_merge")
        return df.drop("created_at") if SPECS[name].stamped else df

    def build(self, name: str) -> int:
        """Build `name` from its stored inputs, publish it as a new version, return its rows."""
        spec = SPECS[name]
        df = spec.build(self)
        if spec.stamped:
            df = df.withColumn("created_at", F.lit(self.run_ts).cast("timestamp_ntz"))
        rows = self.write(df, spec.layer, name)
        return rows

    def write(self, df: DataFrame, layer: str, name: str) -> int:
        return self.write_version(df, layer, name, None)

    def write_version(self, df: DataFrame, layer: str, name: str, version: int | None) -> int:
        """Write a new version of a table, counting its rows in the same pass."""
        obs = Observation(f"rows_{layer}_{name}_{id(df)}")
        version = self.store.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), layer, name,
                                   version=version)
        rows = int(obs.get["rows"])
        if layer != "raw":
            self._built[name] = version
            self._rows[name] = rows
            self._outdated.discard(name)
        return rows

    def _adopt_committed(self, name: str) -> bool:
        """Use the committed version of `name` from an earlier run, when reuse is enabled."""
        if not self.reuse_committed or name in self._outdated:
            return False
        layer = self.layer_of(name)
        if not self.store.exists(layer, "_manifest"):
            return False
        for r in self.store.read(layer, "_manifest").collect():
            if r.table_name == name:
                if any(v > r.version for v in self._input_versions(name)):
                    return False  # built before its inputs were
                self._built[name] = r.version
                if r.row_count is not None:
                    self._rows[name] = r.row_count
                return True
        return False

    def _input_versions(self, name: str) -> list[int]:
        """The committed versions of a table's inputs."""
        committed = {n: v for layer in ("raw", "staging", "warehouse", "mart")
                     for n, v in self.committed_layer(layer).items()}
        return [committed[n] for n in inputs_of(name) if n in committed]

    def rows(self, name: str) -> int:
        if name not in self._rows:
            if name not in self._built:
                self.table(name)
            if name not in self._rows:
                self.build(name)
        return self._rows[name]

    def rebuild(self, names, parallel: int = 8) -> dict[str, int]:
        """Rebuild the named tables, each replacing its previous version whole.

        Inputs outside `names` are built first if missing; then tables whose inputs are
        ready are built concurrently (separate Spark jobs share the executors).
        """
        names = list(names)
        for n in names:
            for d in DEPENDS.get(n, ()):
                if d not in names and d not in self._built:
                    self.table(d)
        out: dict[str, int] = {}
        for wave in waves(names):
            if parallel <= 1 or len(wave) == 1:
                for n in wave:
                    out[n] = self.build(n)
                continue
            with ThreadPoolExecutor(max_workers=min(parallel, len(wave))) as pool:
                for n, rows in zip(wave, pool.map(self.build, wave)):
                    out[n] = rows
        return {n: out[n] for n in names}
