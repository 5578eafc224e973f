"""Declared schemas of the source tables, the snapshot feeds and the audit tables.

Sources bind by these names and types; nothing is inferred. Raw columns are all nullable
because the source systems enforce no keys.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

_SIMPLE_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A nullable StructType from 'name TYPE, ...' with the column types used here."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, type_name = part.split(None, 1)
        m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", type_name.strip())
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name.strip()]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


BUYERS = _schema(
    "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
    "customer_city STRING, customer_state STRING")

MERCHANTS = _schema(
    "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING")

CATEGORY_NAMES = _schema(
    "product_category_name STRING, product_category_name_english STRING")

_PRODUCT_COLUMNS = (
    "product_id STRING, product_category_name STRING, product_name_lenght DECIMAL(10,2), "
    "product_description_lenght DECIMAL(10,2), product_photos_qty DECIMAL(10,2), "
    "product_weight_g DECIMAL(10,2), product_length_cm DECIMAL(10,2), "
    "product_height_cm DECIMAL(10,2), product_width_cm DECIMAL(10,2)")

PRODUCTS = _schema(_PRODUCT_COLUMNS)

PURCHASES = _schema(
    "order_id STRING, customer_id STRING, order_status STRING, "
    "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
    "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
    "order_estimated_delivery_date TIMESTAMP_NTZ")

ORDER_LINES = _schema(
    "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
    "shipping_limit_date TIMESTAMP_NTZ, price DECIMAL(18,2), freight_value DECIMAL(18,2)")

ORDER_PAYMENTS = _schema(
    "order_id STRING, payment_sequential INT, payment_type STRING, payment_installments INT, "
    "payment_value DECIMAL(18,2)")

ORDER_REVIEWS = _schema(
    "review_id STRING, order_id STRING, review_score INT, review_comment_title STRING, "
    "review_comment_message STRING, review_creation_date TIMESTAMP_NTZ, "
    "review_answer_timestamp TIMESTAMP_NTZ")

ZIP_POINTS = _schema(
    "geolocation_zip_code_prefix INT, geolocation_lat DECIMAL(20,16), "
    "geolocation_lng DECIMAL(20,16), geolocation_city STRING, geolocation_state STRING")

PRODUCT_UPDATES = _schema(_PRODUCT_COLUMNS + ", snapshot_date DATE")

MERCHANT_UPDATES = _schema(
    "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING, "
    "snapshot_date DATE")

# The nine tables of a raw load, in load order.
SOURCE_TABLES: dict[str, StructType] = {
    "buyers": BUYERS,
    "merchants": MERCHANTS,
    "category_names": CATEGORY_NAMES,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "zip_points": ZIP_POINTS,
}

SNAPSHOT_TABLES: dict[str, StructType] = {
    "product_updates": PRODUCT_UPDATES,
    "merchant_updates": MERCHANT_UPDATES,
}

ALL_TABLES: dict[str, StructType] = {**SOURCE_TABLES, **SNAPSHOT_TABLES}

ETL_RUN_LOG = _schema(
    "run_id BIGINT, pipeline_name STRING, status STRING, started_at TIMESTAMP_NTZ, "
    "finished_at TIMESTAMP_NTZ, rows_read BIGINT, rows_loaded BIGINT, rows_rejected BIGINT, "
    "error_message STRING, event_time TIMESTAMP_NTZ")

FILE_LOAD_LOG = _schema(
    "file_load_id BIGINT, run_id BIGINT, source_file STRING, target_table STRING, "
    "rows_loaded BIGINT, loaded_at TIMESTAMP_NTZ")

DATA_QUALITY_RESULTS = _schema(
    "check_id BIGINT, run_id BIGINT, table_name STRING, check_name STRING, "
    "check_status STRING, failed_rows BIGINT, checked_at TIMESTAMP_NTZ")
