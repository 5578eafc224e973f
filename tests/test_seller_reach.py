"""Customers within reach of sellers, on places made up for the tests."""

from __future__ import annotations

import re

import pytest

from marketstar.plans.recommendations import seller_reach

# Zip prefixes on the equator: 1 and 2 are 56 km apart, 3 lies 1,100 km further east, 4 beside it.
PLACES = [(1, 0.0, 0.0), (2, 0.0, 0.5), (3, 0.0, 10.0), (4, 0.0, 10.2)]


@pytest.fixture(scope="module")
def reach(spark):
    customers = spark.createDataFrame(
        [("c1", "moved", 1), ("c2", "moved", 2), ("c3", "moved", 3),  # near both places of "two", counted once
         ("c4", "east", 4), ("c5", "west", 1), ("c6", "west too", 1), ("c7", "nowhere", 99)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int")
    sellers = spark.createDataFrame([("one", 1), ("two", 1), ("two", 3), ("lost", 99)],
                                    "seller_id string, seller_zip_code_prefix int")
    purchases = spark.createDataFrame([("o1", "c1"), ("o2", "c3"), ("o3", "c4"), ("o4", "c7")], "order_id string, customer_id string")
    lines = spark.createDataFrame([("one", "o1"), ("one", "o2"), ("one", "o3"), ("two", "o3"), ("two", "o4"), ("lost", "o1")],
                                  "seller_id string, order_id string")
    places = spark.createDataFrame(PLACES, "geolocation_zip_code_prefix int, avg_latitude double, avg_longitude double")
    return seller_reach(customers, sellers, purchases, lines, places)


def test_customers_with_several_places_count_once(reach):
    assert sorted(tuple(r) for r in reach.collect()) == [("lost", None, 1, None), ("one", 3, 2, 1), ("two", 4, 2, 1)]


def test_all_places_of_a_customer_are_not_copied_for_each(reach):
    """One with thousands of places would otherwise take memory and shuffles by their square."""
    plan = reach._jdf.queryExecution().optimizedPlan().toString()
    kept = re.findall(r"Generate (?:pos)?explode\((?:to|places)#\d+\), (\[.*?\]|false)", plan)
    assert kept and not {"[]", "false"} & set(kept), kept
