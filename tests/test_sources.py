"""Typed CSV reading: header, quoting, NULL versus empty text, and type failures."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketstar.sources.reader import read_csv_typed
from marketstar.sources.schemas import BUYERS, ORDER_REVIEWS


def write(text: str, name: str = "t.csv") -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_buyers_csv_binds_by_position_and_keeps_empty_text(spark):
    # made-up customer rows for the test
    path = write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
                 'a1,u1,01037,sao paulo,SP\n'
                 'a2,u2,,"",\n')
    rows = read_csv_typed(spark, path, BUYERS).orderBy("customer_id").collect()
    assert rows[0].customer_zip_code_prefix == 1037
    assert rows[1].customer_zip_code_prefix is None
    assert rows[1].customer_city == ""
    assert rows[1].customer_state is None


def test_review_text_keeps_quoted_newlines_and_quotes(spark):
    # made-up review text for the test
    path = write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n"
                 'r1,o1,5,,"line one\nline ""two""",2018-01-11 00:00:00,2018-01-12 10:00:00\n')
    row = read_csv_typed(spark, path, ORDER_REVIEWS, free_text=True).first()
    assert row.review_comment_message == 'line one\nline "two"'
    assert row.review_comment_title is None


def test_value_that_does_not_fit_fails(spark):
    path = write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
                 "a1,u1,zz,x,SP\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, path, BUYERS).collect()


def test_raw_load_from_csv_manifest(spark, data_root):
    from marketstar.plans import refresh as RF
    from marketstar.sources.reader import read_source
    from marketstar.sources.schemas import SOURCE_TABLES
    from marketstar.warehouse import Warehouse

    src = os.path.join(data_root, "sf0.001")
    csv_dir = tempfile.mkdtemp(prefix="csv-src-")
    manifest = {}
    for t in SOURCE_TABLES:
        out = os.path.join(csv_dir, f"{t}.csv")
        (read_source(spark, src, t).coalesce(1).write.option("header", True).option("escape", '"')
         .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(out))
        manifest[f"{t}.csv"] = t
    wh = Warehouse(spark, csv_dir)
    files = {r.source_file: r.rows_loaded for r in RF.raw_load(wh, manifest=manifest).collect()}
    for t in SOURCE_TABLES:
        assert files[t] == read_source(spark, src, t).count()
    got = wh.raw("order_reviews").orderBy("review_id", "order_id").collect()
    want = read_source(spark, src, "order_reviews").orderBy("review_id", "order_id").collect()
    assert [r.review_comment_message for r in got] == [r.review_comment_message for r in want]


def test_byte_order_mark_in_header_is_ignored(spark):
    from marketstar.sources.schemas import CATEGORY_NAMES
    path = write("\ufeffproduct_category_name,product_category_name_english\nsaude,health\n")
    rows = read_csv_typed(spark, path, CATEGORY_NAMES).collect()
    assert [tuple(r) for r in rows] == [("saude", "health")]
