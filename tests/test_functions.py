"""Value vectors of the column normalizers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedworks.functions import (
    clean_text,
    parse_currency,
    parse_flag,
    parse_timestamp,
    phone_digits,
    postal_code,
    text_to_date,
    text_to_double,
    text_to_int,
    wall_time_to_utc,
)


def one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw, want", [
    ("  O'Brien & Sons ", "obrien  sons"),
    ("José", "jos"),
    ("A.B@X.com", "a.b@x.com"),
    ("Customer#007", "customer007"),
    ("# a", " a"),
    ("\tTab", "\ttab"),
    ("!!!", ""),
    (None, None),
])
def test_clean_text(spark, raw, want):
    assert one(spark, clean_text, raw) == want


def test_clean_text_ignores_case(spark):
    assert one(spark, clean_text, "C-7 ") == one(spark, clean_text, " c-7")


@pytest.mark.parametrize("raw, want", [
    ("+1 (202) 555-0100 x7", "120255501007"),
    ("n/a", ""),
    (None, None),
])
def test_phone_digits(spark, raw, want):
    assert one(spark, phone_digits, raw) == want


@pytest.mark.parametrize("raw, want", [
    (" k1a 0b1 ", "K1A0B1"),
    ("02139-4307", "02139-4307"),
    ("", ""),
    ("a\x0bb", "AB"),
])
def test_postal_code(spark, raw, want):
    assert one(spark, postal_code, raw) == want


@pytest.mark.parametrize("raw, want", [
    ("2024-01-05T10:30:00+02:00", datetime(2024, 1, 5, 8, 30)),
    ("01/05/2024", None),
    ("2024-01", datetime(2024, 1, 1)),
    ("2024", datetime(2024, 1, 1)),
    (" 2024-03-16 23:41:00 ", datetime(2024, 3, 16, 23, 41)),
    ("2024-03-16T03:13:00Z", datetime(2024, 3, 16, 3, 13)),
    ("2024-3-6 1:2", datetime(2024, 3, 6, 1, 2)),
    ("2024-03-14 14:43:25.175", datetime(2024, 3, 14, 14, 43, 25, 175000)),
    ("2024-02-30", None),
    ("2024-01-05 25:00:00", None),
    ("10:30:00", None),
    ("+2024-01-05", None),
    ("2024-01-05T10:30:00 America/New_York", None),
    ("2024-01-05 10:30:00.1234567", None),
    ("", None),
])
def test_parse_timestamp(spark, raw, want):
    assert one(spark, parse_timestamp, raw) == want


@pytest.mark.parametrize("raw, want", [
    ("2024-01-15 10:00:00", datetime(2024, 1, 15, 15)),
    ("2024-07-15 10:00:00", datetime(2024, 7, 15, 14)),
    ("2024-03-10 02:30:00", datetime(2024, 3, 10, 7, 30)),
    ("2024-11-03 01:30:00", datetime(2024, 11, 3, 5, 30)),
    ("2024-01-15T10:00:00Z", datetime(2024, 1, 15, 10)),
    ("2024-01-15T10:00:00-08:00", datetime(2024, 1, 15, 18)),
])
def test_wall_time_to_utc(spark, raw, want):
    got = one(spark, lambda c: wall_time_to_utc(parse_timestamp(c), c, "America/New_York"), raw)
    assert got == want


def test_utc_zone_needs_no_conversion(spark):
    assert one(spark, lambda c: wall_time_to_utc(parse_timestamp(c), c, " utc "), "2024-01-15 10:00:00") == \
        datetime(2024, 1, 15, 10)


@pytest.mark.parametrize("raw, want", [
    ("$1,234.50", 1234.5),
    ("-$5", -5.0),
    ("1.234,56", 1.23456),
    ("$ 12.5", 12.5),
    ("(5.00)", None),
    ("€5", None),
    ("", None),
    ("n/a", None),
    (None, None),
])
def test_parse_currency(spark, raw, want):
    assert one(spark, parse_currency, raw) == want


@pytest.mark.parametrize("raw, want", [
    (" Yes", True), ("T", True), ("1", True), ("y", True),
    ("n", False), ("FALSE", False), ("0", False), ("f", False),
    ("on", None), ("1.0", None), ("", None), ("\tyes", None), (None, None),
])
def test_parse_flag(spark, raw, want):
    assert one(spark, parse_flag, raw) == want


@pytest.mark.parametrize("raw, as_int, as_double", [
    (" 3 ", 3, 3.0),
    ("1.7", None, 1.7),
    ("5d", None, None),
    ("1e3", None, 1000.0),
    ("$1,234.50", None, None),
    ("99999999999", None, 99999999999.0),
    ("-12", -12, -12.0),
])
def test_strict_number_casts(spark, raw, as_int, as_double):
    assert one(spark, text_to_int, raw) == as_int
    assert one(spark, text_to_double, raw) == as_double


@pytest.mark.parametrize("raw, want", [
    ("2024-01-05 10:30:00+02:00", date(2024, 1, 5)),
    ("2024-01", date(2024, 1, 1)),
    ("2024-01-05Tanything", date(2024, 1, 5)),
    ("2024/01/05", None),
    ("2024-02-30", None),
])
def test_text_to_date(spark, raw, want):
    assert one(spark, text_to_date, raw) == want
