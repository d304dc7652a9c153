"""Expression builders checked value by value, against Python where Python defines the rule.

The names and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from loomledger.functions.dates import parse_mdy
from loomledger.functions.numbers import exact_pct, float_text, mean_half_up, parse_decimal, whole_int
from loomledger.functions.sizes import normalize_size
from loomledger.functions.text import strip_ws, upper_trim_spaces
from loomledger.operators.cleaning import business_key_hash, fill_missing_sku
from loomledger.operators.marts import date_spine


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_matches_python_strip(spark):
    values = ["  Acme\t ", " X　", "​Y ", "\x1c\x85z ", "   ", "", "in  side", None]
    assert _one(spark, values, strip_ws) == [None if v is None else v.strip() for v in values]
    assert _one(spark, _one(spark, values, strip_ws), strip_ws) == _one(spark, values, strip_ws)


def test_upper_trim_spaces_only(spark):
    assert _one(spark, [" café ", "\tab ", None], upper_trim_spaces) == ["CAFÉ", "\tAB", None]


def test_parse_dates(spark):
    values = ["6-7-22", "06-07-22", "06-07-2022", "02-30-22", "13-01-22", "1-1-69", "12-31-68", "", "N/A", None]
    assert _one(spark, values, parse_mdy) == [
        dt.date(2022, 6, 7), dt.date(2022, 6, 7), None, None, None, dt.date(1969, 1, 1), dt.date(2068, 12, 31),
        None, None, None]


def test_parse_numbers(spark):
    values = ["1,000.00", "abc", "-", "#VALUE!", "", "1e3", "inf", "NaN", "-2.5", ".5", "5.", "1.2345675", None]
    assert _one(spark, values, parse_decimal) == [
        Decimal("1000"), None, None, None, None, Decimal("1000"), None, None, Decimal("-2.5"), Decimal("0.5"),
        Decimal("5"), Decimal("1.234568"), None]


def test_whole_int(spark):
    values = [Decimal("7"), Decimal("7.000000"), Decimal("2.5"), Decimal("-3"), None]
    assert _one(spark, values, whole_int, "decimal(18,6)") == [7, 7, None, -3, None]


def test_sizes(spark):
    values = ["s", "xl", "Free", "free", "FREE", "Pcs", "xs", "Xl", "Small", "", None]
    assert _one(spark, values, normalize_size) == ["S", "XL", "FREE", "FREE", "FREE", "PCS", "xs", "Xl", "Small", "", None]
    assert _one(spark, _one(spark, values, normalize_size), normalize_size) == _one(spark, values, normalize_size)


def test_fill_missing_sku(spark):
    rows = [("AB1", "M", ""), (None, "M", None), ("AB1", None, ""), ("AB1", "L", "-KR-L"), ("AB1", "L", "x-kr-l")]
    df = spark.createDataFrame(rows, "style string, size string, sku string")
    got = [r[0] for r in df.select(fill_missing_sku(F.col("sku"), F.col("style"), F.col("size"))).collect()]
    assert got == ["AB1-KR-M", None, None, None, "x-kr-l"]


def _python_hash(date, customer, sku, size, qty, price):
    def text(v):
        return "nan" if v is None else v

    def num(v):
        return "nan" if v is None else repr(float(v))

    day = "nan" if date is None else f"{date:%Y-%m-%d} 00:00:00"
    key = "|".join([day, text(customer), text(sku), text(size), num(qty), num(price)])
    return hashlib.md5(key.encode("utf-8")).hexdigest()[:16]


def test_business_key_hash_matches_python(spark):
    rows = [
        (dt.date(2021, 6, 5), "Acme", "AB1-KR-L", "L", Decimal("2"), Decimal("500")),
        (dt.date(2021, 6, 5), "Crème Ltd", None, None, Decimal("1806.5"), Decimal("0.25")),
        (dt.date(2022, 1, 1), "", "X", "Xs", None, Decimal("12.125")),
    ]
    schema = "d date, c string, k string, s string, q decimal(18,6), p decimal(18,6)"
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(business_key_hash(*[F.col(c) for c in "dcksqp"])).collect()]
    assert got == [_python_hash(*r) for r in rows]


def test_float_text(spark):
    values = [Decimal("2"), Decimal("1806.5"), Decimal("0.25"), Decimal("-3.5"), Decimal("0")]
    assert _one(spark, values, float_text, "decimal(18,6)") == ["2.0", "1806.5", "0.25", "-3.5", "0.0"]


def test_mean_half_up_is_exact(spark):
    # 0.0049998 rounded at 6 places first would become 0.01; the exact mean rounds to 0.00.
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (Decimal("0.00"),)], "x decimal(12,2)")
    assert df.agg(mean_half_up("x")).first()[0] == Decimal("0.00")
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "x decimal(12,2)")
    assert df.agg(mean_half_up("x")).first()[0] == Decimal("0.01")
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "x decimal(12,2)")
    assert df.agg(mean_half_up("x")).first()[0] == Decimal("-0.01")


def test_exact_pct(spark):
    rows = [(Decimal("1"), Decimal("3")), (Decimal("-1"), Decimal("3")), (Decimal("1"), Decimal("0")),
            (Decimal("1"), None), (Decimal("1"), Decimal("8"))]
    df = spark.createDataFrame(rows, "n decimal(14,2), d decimal(14,2)")
    got = [r[0] for r in df.select(exact_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("33.33"), Decimal("-33.33"), None, None, Decimal("12.50")]


def test_date_spine_units(spark):
    d = dt.date
    assert date_spine(spark).count() == 7670
    assert [r[0] for r in date_spine(spark, d(2021, 1, 30), d(2021, 2, 2)).collect()] == [
        d(2021, 1, 30), d(2021, 1, 31), d(2021, 2, 1), d(2021, 2, 2)]
    assert [r[0] for r in date_spine(spark, d(2021, 1, 1), d(2021, 1, 20), "week").collect()] == [
        d(2021, 1, 1), d(2021, 1, 8), d(2021, 1, 15)]
    assert [r[0] for r in date_spine(spark, d(2021, 1, 31), d(2021, 4, 15), "month").collect()] == [
        d(2021, 1, 31), d(2021, 2, 28), d(2021, 3, 31)]
    assert date_spine(spark, d(2021, 2, 1), d(2021, 1, 1)).count() == 0
