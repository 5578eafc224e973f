"""Audited refresh jobs: raw load, staging, warehouse, marts, quality checks, end to end.

The run log is an append-only event table: a RUNNING event when a run starts and one
final SUCCESS or FAILED event; the latest event per run is the run's state. Each layer
is rebuilt as new table versions and then committed with a small layer manifest, so a
failed refresh leaves the previously committed layer readable and whole.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.plans import quality as Q
from marketstar.sources.reader import conform, read_csv_typed, table_path
from marketstar.sources.schemas import (DATA_QUALITY_RESULTS, ETL_RUN_LOG, FILE_LOAD_LOG,
                                        SOURCE_TABLES)
from marketstar.storage import new_version, path_exists

RAW_PIPELINE = "load_raw_csv"
# Intermediate warehouse tables rebuilt with the dimensions and facts.
WAREHOUSE_SUPPORT = ("seller_performance", "order_item_summary", "order_context")
FULL_PIPELINE = "full_refresh"


def _now() -> dt.datetime:
    return dt.datetime.now()


class RunLog:
    """Run, file and quality logs of one warehouse store."""

    def __init__(self, wh):
        self.wh = wh
        self.spark = wh.spark
        self.store = wh.store

    def start(self, pipeline: str) -> tuple[int, dt.datetime]:
        run_id, started = new_version(), _now()
        self._event(run_id, pipeline, "RUNNING", started, None, None, None, None, None, 0)
        return run_id, started

    def finish(self, run_id: int, pipeline: str, started: dt.datetime, ok: bool,
               rows: int | None = None, error: str | None = None) -> None:
        finished = max(_now(), started + dt.timedelta(microseconds=1))
        self._event(run_id, pipeline, "SUCCESS" if ok else "FAILED", started, finished,
                    rows if ok else None, rows if ok else None, 0, error, 1)

    def _event(self, run_id, pipeline, status, started, finished, read, loaded, rejected, error, phase):
        row = [(run_id, pipeline, status, started, finished, read, loaded, rejected, error,
                _now() + dt.timedelta(microseconds=phase))]
        self.store.append(self.spark.createDataFrame(row, ETL_RUN_LOG), "audit", "etl_run_log")

    def runs(self) -> DataFrame:
        """The latest event of every run."""
        ev = self.store.read_log("audit", "etl_run_log", ETL_RUN_LOG)
        w = Window.partitionBy("run_id").orderBy(F.desc("event_time"))
        return (ev.withColumn("_n", F.row_number().over(w)).where("_n = 1")
                .select([f.name for f in ETL_RUN_LOG.fields if f.name != "event_time"]))

    def log_files(self, run_id: int, counts: dict[str, int]) -> None:
        now = _now()
        rows = [(run_id * 100 + i, run_id, name, f"raw.{name}", n, now)
                for i, (name, n) in enumerate(counts.items())]
        self.store.append(self.spark.createDataFrame(rows, FILE_LOAD_LOG), "audit", "file_load_log")

    def files(self) -> DataFrame:
        return self.store.read_log("audit", "file_load_log", FILE_LOAD_LOG)

    def log_quality(self, run_id: int, results: DataFrame) -> None:
        """Append check results (table_name, check_name, failed_rows, check_status)."""
        now = _now()
        out = results.select(
            (F.lit(run_id) * 1000 + F.row_number().over(
                Window.orderBy("table_name", "check_name"))).cast("long").alias("check_id"),
            F.lit(run_id).cast("long").alias("run_id"), "table_name", "check_name", "check_status",
            F.col("failed_rows").cast("long"), F.lit(now).cast("timestamp_ntz").alias("checked_at"))
        self.store.append(out, "audit", "data_quality_results")

    def quality(self) -> DataFrame:
        return self.store.read_log("audit", "data_quality_results", DATA_QUALITY_RESULTS)


def check_sources(wh) -> None:
    """Fail before anything is replaced when a source is missing or lacks a column."""
    for name, schema in SOURCE_TABLES.items():
        path = table_path(wh.source_dir, name)
        if not path_exists(wh.spark, path):
            raise FileNotFoundError(f"source table {name} not found at {path}")
        present = set(wh.spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"source table {name} lacks columns {missing}")


# Tables whose CSV files carry free text with quoted line breaks (read unsplit).
FREE_TEXT_TABLES = ("order_reviews",)


def csv_manifest(tables=SOURCE_TABLES) -> dict[str, str]:
    """The default manifest: `<table>.csv` for every source table."""
    return {f"{t}.csv": t for t in tables}


def check_csv_files(wh, manifest: dict[str, str]) -> None:
    for file_name, table in manifest.items():
        if table not in SOURCE_TABLES:
            raise ValueError(f"manifest names unknown table {table}")
        path = f"{wh.source_dir.rstrip('/')}/{file_name}"
        if not path_exists(wh.spark, path):
            raise FileNotFoundError(f"source file {file_name} for {table} not found at {path}")
    missing = set(SOURCE_TABLES) - set(manifest.values())
    if missing:
        raise ValueError(f"manifest lacks tables {sorted(missing)}")


def load_raw_layer(wh, manifest: dict[str, str] | None = None) -> dict[str, int]:
    """Copy the nine sources into a new raw layer version and commit it; return row counts.

    Sources are `<table>.parquet` in the source folder, or CSV files named by `manifest`
    (file name -> table). Every source is checked before anything is written. Values
    are cast to the declared types under ANSI rules, so a value that does not fit fails
    the load before the layer is committed.
    """
    if manifest is None:
        check_sources(wh)
        readers = {name: (lambda name=name, schema=schema: conform(
            wh.spark.read.parquet(table_path(wh.source_dir, name)), schema))
            for name, schema in SOURCE_TABLES.items()}
    else:
        check_csv_files(wh, manifest)
        readers = {table: (lambda f=f, table=table: read_csv_typed(
            wh.spark, f"{wh.source_dir.rstrip('/')}/{f}", SOURCE_TABLES[table],
            free_text=table in FREE_TEXT_TABLES))
            for f, table in manifest.items()}
    version = new_version()

    def copy(item):
        name, read = item
        return name, wh.write_version(read(), "raw", name, version)

    with ThreadPoolExecutor(max_workers=len(readers)) as pool:
        counts = dict(pool.map(copy, readers.items()))
    wh.commit_layer("raw", {n: version for n in SOURCE_TABLES}, counts)
    return counts


def raw_load(wh, run_id: int | None = None, manifest: dict[str, str] | None = None) -> DataFrame:
    """Load the raw layer under an audited run; the file log rows of the run."""
    log = RunLog(wh)
    own_run = run_id is None
    if own_run:
        run_id, started = log.start(RAW_PIPELINE)
    try:
        counts = load_raw_layer(wh, manifest)
    except Exception as e:
        if own_run:
            log.finish(run_id, RAW_PIPELINE, started, False, error=f"{type(e).__name__}: {e}")
        raise
    log.log_files(run_id, counts)
    if own_run:
        log.finish(run_id, RAW_PIPELINE, started, True, rows=sum(counts.values()))
    wh.last_run_id = run_id
    return (log.files().where(F.col("run_id") == run_id)
            .select("source_file", "target_table", "rows_loaded"))


def etl_run_log(wh) -> DataFrame:
    """The run-log row of the latest raw load into this store, failed or not; without one, a raw
    load is run first. Other pipelines, such as a full refresh, are not reported."""
    raw_loads = lambda: RunLog(wh).runs().where(F.col("pipeline_name") == RAW_PIPELINE)
    latest = raw_loads().agg(F.max("run_id")).first()[0]
    if latest is None:
        try:
            raw_load(wh)
        except Exception:  # reported by the log itself
            if not raw_loads().head(1):
                raise
        latest = raw_loads().agg(F.max("run_id")).first()[0]
    return raw_loads().where(F.col("run_id") == latest)


def refresh_layer(wh, layer: str, names) -> dict[str, int]:
    """Rebuild and commit a layer; if that fails, the tables served before stay in place."""
    with wh.all_or_nothing():
        counts = wh.rebuild(names)
        wh.commit_layer(layer, {n: wh.version_of(n) for n in names}, counts)
    wh.outdate_dependants(names)
    return counts


def staging_refresh(wh) -> DataFrame:
    """Rebuild the eight staging tables from the raw layer; (table_name, row_count)."""
    from marketstar.warehouse import STAGING
    counts = refresh_layer(wh, "staging", STAGING)
    return _counts_frame(wh, counts)


def _log_key_checks(wh, run_id: int) -> DataFrame:
    """Record natural-key uniqueness of the warehouse tables; the per-table report."""
    report = Q.natural_key_duplicates(wh).checkpoint(eager=True)
    results = report.select(
        "table_name", F.lit("duplicate_natural_key").alias("check_name"),
        F.col("duplicate_key_count").alias("failed_rows"),
        F.when(F.col("duplicate_key_count") == 0, "PASS").otherwise("FAIL").alias("check_status"))
    RunLog(wh).log_quality(run_id, results)
    return report


def warehouse_refresh(wh, run_id: int | None = None) -> DataFrame:
    """Rebuild dimensions and facts; rows and duplicate natural keys per table.

    Duplicate keys are recorded as failed checks in the quality results; they do not
    stop the build, every table is still written.
    """
    from marketstar.warehouse import WAREHOUSE
    refresh_layer(wh, "warehouse", WAREHOUSE_SUPPORT + WAREHOUSE)
    return _log_key_checks(wh, run_id if run_id is not None else new_version())


def mart_refresh(wh) -> DataFrame:
    """Rebuild the four marts from the warehouse; (table_name, row_count)."""
    from marketstar.warehouse import MARTS
    support = ("seller_sales", "seller_delivery_review")
    counts = refresh_layer(wh, "mart", support + MARTS)
    return _counts_frame(wh, {n: counts[n] for n in MARTS})


def quality_check_run(wh, run_id: int | None = None) -> DataFrame:
    """Run the quality checks, append them (run id, check time) to the results table."""
    run_id = run_id if run_id is not None else new_version()
    results = Q.quality_checks(wh)
    log = RunLog(wh)
    log.log_quality(run_id, results)
    return (log.quality().where((F.col("run_id") == run_id) & (F.col("check_name") != "duplicate_natural_key"))
            .select("table_name", "check_name", "failed_rows", "check_status"))


def full_refresh(wh) -> DataFrame:
    """Raw load, staging, warehouse, marts and quality checks under one audited run."""
    from marketstar.warehouse import MARTS, STAGING, WAREHOUSE
    log = RunLog(wh)
    run_id, started = log.start(FULL_PIPELINE)
    try:
        with wh.previous_kept():
            raw_counts = load_raw_layer(wh)
            log.log_files(run_id, raw_counts)
            stg = refresh_layer(wh, "staging", STAGING)
            whc = refresh_layer(wh, "warehouse", WAREHOUSE_SUPPORT + WAREHOUSE)
            _log_key_checks(wh, run_id)
            mart = refresh_layer(wh, "mart", ("seller_sales", "seller_delivery_review") + MARTS)
            quality_check_run(wh, run_id)
    except Exception as e:
        log.finish(run_id, FULL_PIPELINE, started, False, error=f"{type(e).__name__}: {e}")
        raise
    log.finish(run_id, FULL_PIPELINE, started, True, rows=sum(raw_counts.values()))
    wh.last_run_id = run_id
    rows = ([("raw", n, c) for n, c in raw_counts.items()]
            + [("staging", n, stg[n]) for n in STAGING]
            + [("warehouse", n, whc[n]) for n in WAREHOUSE]
            + [("mart", n, mart[n]) for n in MARTS])
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def _counts_frame(wh, counts: dict[str, int]) -> DataFrame:
    return wh.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
