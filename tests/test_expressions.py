"""Column rules at their boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketstar.functions import expressions as X


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_title_case_and_state(spark):
    # made-up place names for the test
    df = one_col(spark, [" vila d'agua ", "RIO-CLARO", "éxito", None, ""], "string")
    got = [r[0] for r in df.select(X.clean_city("v")).collect()]
    assert got == ["Vila D'Agua", "Rio-Claro", "ÉXito", None, ""]
    st = one_col(spark, [" sp ", "zz", None, "ba"], "string")
    got = [tuple(r) for r in st.select(X.clean_state("v"), X.state_to_region(X.clean_state("v"))).collect()]
    assert got == [("SP", "Southeast"), ("ZZ", "Unknown"), (None, "Unknown"), ("BA", "Northeast")]


def test_trim_removes_only_spaces(spark):
    df = one_col(spark, ["\t a \n", "  b  "], "string")
    assert [r[0] for r in df.select(X.trim_spaces("v")).collect()] == ["\t a \n", "b"]


def test_bands(spark):
    w = one_col(spark, [Decimal("499"), Decimal("500"), Decimal("4999"), Decimal("5000"), None], "decimal(10,2)")
    assert [r[0] for r in w.select(X.weight_band("v")).collect()] == [
        "Light", "Medium", "Medium", "Heavy", "Unknown"]
    sides = spark.createDataFrame(
        [(Decimal("999"), Decimal("1"), Decimal("1")), (Decimal("1000"), Decimal("1"), Decimal("1")),
         (Decimal("9999"), Decimal("1"), Decimal("1")), (Decimal("10000"), Decimal("1"), Decimal("1")),
         (Decimal("5"), None, Decimal("2"))], "l decimal(10,2), h decimal(10,2), w decimal(10,2)")
    got = [tuple(r) for r in sides.select(X.size_band("l", "h", "w"), X.product_volume("l", "h", "w")).collect()]
    assert [g[0] for g in got] == ["Small", "Medium", "Medium", "Large", "Unknown"]
    assert got[4][1] == 0
    n = one_col(spark, [None, 0, 1, 3, 4, 6, 7, -2], "int")
    assert [r[0] for r in n.select(X.installment_band("v")).collect()] == [
        "Unknown", "7+ Installments", "Single Payment", "2-3 Installments", "4-6 Installments",
        "4-6 Installments", "7+ Installments", "7+ Installments"]
    s = one_col(spark, [None, 0, 2, 3, 4, 6], "int")
    assert [r[0] for r in s.select(X.review_sentiment("v")).collect()] == [
        "Unknown", "Negative", "Negative", "Neutral", "Positive", "Positive"]
    a = one_col(spark, [None, Decimal("-0.01"), Decimal("0")], "decimal(18,2)")
    assert [r[0] for r in a.select(X.invalid_amount("v")).collect()] == [True, True, False]
    t = one_col(spark, [None, "   ", "\n", "ok"], "string")
    assert [r[0] for r in t.select(X.has_text("v")).collect()] == [False, False, True, True]
    p = one_col(spark, [None, "", "  ", " Credit_Card "], "string")
    assert [r[0] for r in p.select(X.payment_type_clean("v")).collect()] == [
        "unknown", "unknown", "unknown", "credit_card"]


def test_elapsed_days_and_lateness(spark):
    base = dt.datetime(2020, 3, 8, 1, 0)
    rows = [(base, base + dt.timedelta(seconds=431)), (base, base + dt.timedelta(seconds=432)),
            (base, base - dt.timedelta(seconds=432)), (base, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(X.elapsed_days("a", "b")).collect()] == [
        Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]
    est = dt.datetime(2018, 1, 10)
    rows = [(est, est), (est + dt.timedelta(seconds=1), est), (est, None), (None, est)]
    df = spark.createDataFrame(rows, "d timestamp_ntz, e timestamp_ntz")
    late, status = X.delivery_flags("d", "e")
    assert [tuple(r) for r in df.select(late, status).collect()] == [
        (False, "delivered_on_time"), (True, "delivered_late"), (False, "delivered_on_time"),
        (False, "not_delivered")]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    rows = [(Decimal("0.005"), 1), (Decimal("-0.005"), 1), (Decimal("0.01"), 2), (Decimal("1.00"), 0)]
    df = spark.createDataFrame(rows, "n decimal(18,3), d bigint")
    got = [r[0] for r in df.select(X.ratio("n", "d", 2, num_scale=3)).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.01"), None]
    # a mean just below a half: Spark's avg would round to 6 places first and land on .005
    vals = spark.createDataFrame([(Decimal("0.01"),)] * 19999 + [(Decimal("-0.01"),)] * 0 +
                                 [(Decimal("0.00"),)] * 20001, "v decimal(18,2)")
    assert vals.agg(X.exact_mean("v")).first()[0] == Decimal("0.00")


def test_calendar_names_and_keys(spark):
    from marketstar.plans.dimensions import calendar_rows
    df = spark.createDataFrame([(dt.date(2018, 3, 4),), (dt.date(2021, 5, 5),)], "full_date date")
    r = {x.date_sk: x for x in calendar_rows(df).collect()}
    a = r[20180304]
    assert (a.quarter, a.day_of_week, a.is_weekend, a.month_name, a.weekday_name) == (
        1, 7, True, "March    ", "Sunday   ")
    assert (r[20210505].month_name, r[20210505].weekday_name) == ("May      ", "Wednesday")


def test_record_hash_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    got = df.select(X.record_hash("x", "y"), F.md5(F.lit("a|"))).first()
    assert got[0] == got[1]


def test_packed_ids_stay_apart_and_come_back(spark):
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "30" * 16, "0" * 16, "0" * 15, "", "é" * 8, "x" * 40, "x" * 40 + ".", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", X.packed_id("id").alias("packed"))
    rows = df.select("id", "packed", X.unpacked_id("packed").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({r.packed and bytes(r.packed) if r.packed is not None else None for r in rows}) == len(ids)
    assert len(rows[0].packed) == 16
