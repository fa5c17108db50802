"""Property tests: normalizers against plain Python statements of their
rules, over generated text, and laws of deduplication and validation."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.functions import clean_text, parse_currency, parse_flag, phone_digits, postal_code
from feedworks.operators.dedup import deduplicate
from feedworks.operators.quality import HAS_TRANSACTION_DATE, NON_NEGATIVE_AMOUNT, split_valid

WS = " \t\n\x0b\f\r"
ALPHABET = st.sampled_from(list("aZé$,.-_@#!0123456789 ()\t€ßİ") + ["\x0b", "\r", "\n"])
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_clean(s):
    return re.sub(r"[^a-z0-9_ \t\n\x0b\f\r@.\-]", "", s.strip(" ").lower())


def py_currency(s):
    t = s.replace("$", "").replace(",", "").strip(WS)
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def py_flag(s):
    t = s.strip(" ").lower()
    return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["o"] for r in df.select(fn(F.col("v")).alias("o")).collect()]


@SETTINGS
@given(TEXTS)
def test_clean_text_rule(spark, values):
    assert apply(spark, clean_text, values) == [py_clean(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_phone_and_postal_rules(spark, values):
    assert apply(spark, phone_digits, values) == [re.sub(r"[^0-9]", "", v) for v in values]
    assert apply(spark, postal_code, values) == [re.sub(r"[ \t\n\x0b\f\r]+", "", v.upper()) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.text(st.sampled_from(list("0123456789$,.- ")), max_size=10),
                          st.sampled_from(["(5.00)", "€5", "n/a", "1e5", "+7"])), min_size=1, max_size=60))
def test_currency_rule(spark, values):
    assert apply(spark, parse_currency, values) == [py_currency(v) for v in values]


@SETTINGS
@given(st.lists(st.sampled_from(["Yes", " yes", "\tyes", "T", "f", "0", "1", "on", "No ", "FALSE", "y", ""]),
                min_size=1, max_size=30))
def test_flag_rule(spark, values):
    assert apply(spark, parse_flag, values) == [py_flag(v) for v in values]


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None, "A"]), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.text("xy", max_size=2))), max_size=80)


@SETTINGS
@given(ROWS)
def test_dedup_keeps_one_row_per_key_and_the_first_in_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, n int, s string")
    out = deduplicate(df, ["k"]).collect()
    keys = [r["k"] for r in out]
    assert len(keys) == len(set(keys)) == len({r[0] for r in rows})

    def order(r):
        return (r[1] is None, r[1] if r[1] is not None else 0, r[2] is None, r[2] or "")
    want = {}
    for r in rows:
        if r[0] not in want or order(r) < order(want[r[0]]):
            want[r[0]] = r
    assert {r["k"]: (r["n"], r["s"]) for r in out} == {k: (v[1], v[2]) for k, v in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-5, 5)), st.booleans()), max_size=60))
def test_valid_plus_rejected_is_the_input(spark, rows):
    df = spark.createDataFrame(rows, "sales_amount double, has boolean").select(
        "sales_amount", F.when(F.col("has"), F.current_timestamp()).alias("transaction_date"))
    valid, rejected = split_valid(df, [NON_NEGATIVE_AMOUNT, HAS_TRANSACTION_DATE])
    assert valid.count() + rejected.count() == len(rows)
    assert valid.count() == sum(1 for a, h in rows if a is not None and a >= 0 and h)
