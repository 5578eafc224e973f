"""Small hand-made source tables written as Parquet folders for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from marketstar.sources.schemas import ALL_TABLES


def write_sources(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (rows as dicts, unlisted columns NULL) to a new folder; return it.

    Tables not given are written empty, so every source exists.
    """
    folder = tempfile.mkdtemp(prefix="marketstar-src-")
    for name, schema in ALL_TABLES.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"{name}.parquet")))
    return folder


def D(x: str) -> Decimal:
    return Decimal(x)


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# A small order book made up for the tests, with one instance of most traps: a customer sent twice
# with differently padded state, an untranslated product, a late and an on-time order,
# a cancelled undelivered order, an invalid negative price, a review id shared by two
# orders and an order with two reviews.
END_TO_END = {
    "buyers": [{"customer_id": "c1", "customer_state": " sp "},
               {"customer_id": "c1", "customer_state": "SP"},
               {"customer_id": "c2", "customer_state": "PR"}],
    "merchants": [{"seller_id": "s1", "seller_state": "SP"},
                  {"seller_id": "s2", "seller_state": "BA"},
                  {"seller_id": "s3", "seller_state": "AM"}],
    "category_names": [{"product_category_name": "saude", "product_category_name_english": "health"}],
    "products": [{"product_id": "p1", "product_category_name": "saude"},
                 {"product_id": "p2"},
                 {"product_id": "p3", "product_category_name": "saude"}],
    "purchases": [
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
         "order_purchase_timestamp": T("2018-01-01"), "order_delivered_customer_date": T("2018-01-10 12:00"),
         "order_estimated_delivery_date": T("2018-01-10")},
        {"order_id": "o2", "customer_id": "c1", "order_status": "delivered",
         "order_purchase_timestamp": T("2018-01-05"), "order_delivered_customer_date": T("2018-01-08"),
         "order_estimated_delivery_date": T("2018-01-08")},
        {"order_id": "o3", "customer_id": "c2", "order_status": " Canceled",
         "order_purchase_timestamp": T("2018-02-01"), "order_estimated_delivery_date": T("2018-02-20")},
    ],
    "order_lines": [
        {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
         "price": D("100.00"), "freight_value": D("10.00")},
        {"order_id": "o1", "order_item_id": 2, "product_id": "p2", "seller_id": "s2",
         "price": D("50.00"), "freight_value": D("5.00")},
        {"order_id": "o2", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
         "price": D("30.00"), "freight_value": D("3.00")},
        {"order_id": "o2", "order_item_id": 2, "product_id": "p1", "seller_id": "s1",
         "price": D("-1.00"), "freight_value": D("0.00")},
    ],
    "order_payments": [
        {"order_id": "o1", "payment_sequential": 1, "payment_type": " Voucher",
         "payment_installments": 1, "payment_value": D("165.00")},
        {"order_id": "o2", "payment_sequential": 1, "payment_installments": 0,
         "payment_value": D("33.00")},
    ],
    "order_reviews": [
        {"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": T("2018-01-11")},
        {"review_id": "r2", "order_id": "o1", "review_score": 2, "review_creation_date": T("2018-01-12")},
        {"review_id": "r1", "order_id": "o2", "review_score": 1, "review_creation_date": T("2018-01-11")},
    ],
}
