"""Audited refreshes: counts, run log, and failure that leaves the committed layer whole."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from marketstar.plans import refresh as RF
from marketstar.warehouse import Warehouse


def test_raw_load_logs_and_failure_keeps_previous_layer(spark, data_root):
    good = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, good)
    files = {r.source_file: r.rows_loaded for r in RF.raw_load(wh).collect()}
    assert len(files) == 9
    assert files["buyers"] == spark.read.parquet(os.path.join(good, "buyers.parquet")).count()
    run = RF.etl_run_log(wh).first()
    assert (run.status, run.pipeline_name, run.rows_rejected) == ("SUCCESS", "load_raw_csv", 0)
    assert run.rows_read == run.rows_loaded == sum(files.values())
    assert run.started_at < run.finished_at
    committed = wh.committed_layer("raw")

    broken = tempfile.mkdtemp(prefix="broken-src-")
    for f in os.listdir(good):
        if f != "zip_points.parquet":
            src = os.path.join(good, f)
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, os.path.join(broken, f))
    wh.source_dir = broken
    try:
        RF.raw_load(wh)
        raise AssertionError("load of an incomplete source folder must fail")
    except FileNotFoundError:
        pass
    runs = RF.RunLog(wh).runs().orderBy(F.desc("run_id")).collect()
    assert runs[0].status == "FAILED" and "zip_points" in runs[0].error_message
    assert runs[1].status == "SUCCESS"
    assert wh.committed_layer("raw") == committed


def test_staging_refresh_counts_match_queries(spark, data_root):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    counts = {r.table_name: r.row_count for r in RF.staging_refresh(wh).collect()}
    assert len(counts) == 8
    for name, n in counts.items():
        assert wh.table(name).count() == n
    again = {r.table_name: r.row_count for r in RF.staging_refresh(wh).collect()}
    assert again == counts


def test_persistent_root_reuses_committed_layers(spark, data_root):
    import tempfile as _tf

    from marketstar.storage import TableStore
    root = _tf.mkdtemp(prefix="wh-root-")
    src = os.path.join(data_root, "sf0.001")
    first = Warehouse(spark, src, TableStore(spark, root))
    RF.full_refresh(first)
    version = first.version_of("sales_performance")
    second = Warehouse(spark, src, TableStore(spark, root))
    second.reuse_committed = True
    assert second.table("sales_performance").count() == first.rows("sales_performance")
    assert second.version_of("sales_performance") == version
    assert second.rows("fact_order_item") == first.rows("fact_order_item")


def test_refreshes_append_audit_rows(spark, data_root):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    out = RF.full_refresh(wh).collect()
    assert len(out) == 31
    assert {r.layer for r in out} == {"raw", "staging", "warehouse", "mart"}
    log = RF.RunLog(wh)
    run = log.runs().where(F.col("run_id") == wh.last_run_id).first()
    assert (run.pipeline_name, run.status, run.error_message) == ("full_refresh", "SUCCESS", None)
    files = log.files().where(F.col("run_id") == wh.last_run_id).count()
    assert files == 9
    checks = log.quality().where(F.col("run_id") == wh.last_run_id).collect()
    assert len(checks) == 16 + 10  # quality checks plus one natural-key check per warehouse table
    assert all(c.check_status == ("PASS" if c.failed_rows == 0 else "FAIL") for c in checks)
    assert all(c.checked_at is not None for c in checks)

    report = {r.table_name: r for r in RF.warehouse_refresh(wh).collect()}
    assert len(report) == 10
    natural = log.quality().where(F.col("check_name") == "duplicate_natural_key").collect()
    assert {r.table_name for r in natural} == set(report)
    assert all(r.failed_rows == report[r.table_name].duplicate_key_count for r in natural)


def test_run_log_reports_the_latest_raw_load_only(spark, data_root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="no-sources-"))
    failed = RF.etl_run_log(wh).first()
    assert (failed.status, failed.pipeline_name) == ("FAILED", "load_raw_csv") and "buyers" in failed.error_message
    wh.source_dir = os.path.join(data_root, "sf0.001")
    RF.raw_load(wh)
    loaded = RF.etl_run_log(wh).first()
    assert loaded.status == "SUCCESS" and loaded.run_id > failed.run_id
    log = RF.RunLog(wh)
    log.finish(*log.start(RF.FULL_PIPELINE)[:1], RF.FULL_PIPELINE, loaded.started_at, True, rows=1)
    assert RF.etl_run_log(wh).first().run_id == loaded.run_id
