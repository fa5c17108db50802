"""Conforming and standardizing frames: scenarios and spec edge cases."""

import json

import pytest
from pyspark.sql import Row

from feedworks.operators.conform import StrictModeError, conform, project_and_rename
from feedworks.operators.dedup import deduplicate
from feedworks.operators.specs import EntitySpec, SpecError
from feedworks.plans.standardize import standardize

# A customer spec made up for these tests, with type aliases and tags in other case.
CUSTOMERS = json.dumps({
    "entity_name": "customers",
    "column_mappings": {"cust_id": "customer_id", "cust_name": "customer_name", "phone": "phone_number",
                        "postal": "postal_code"},
    "data_types": {"customer_id": "string", "customer_name": "str", "phone_number": "varchar",
                   "postal_code": "string"},
    "default_values": {},
    "primary_keys": ["customer_id"],
    "semantic_types": {"phone_number": "PHONE", "postal_code": "postal"},
})


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_keys_equal_after_cleaning_collapse(spark):
    df = frame(spark, [(" C-1 ", "Ann", "1", "a1"), ("c-1", "Bob", "2", "b2")],
               "cust_id string, cust_name string, phone string, postal string")
    out = standardize(df, EntitySpec.parse(CUSTOMERS)).collect()
    assert len(out) == 1
    assert out[0]["customer_id"] == "c-1" and out[0]["customer_name"] == "ann"


def test_null_keys_are_one_key(spark):
    df = frame(spark, [(None, "b", None, None), (None, "a", None, None), ("x", "c", None, None)],
               "cust_id string, cust_name string, phone string, postal string")
    out = {r["customer_id"]: r["customer_name"] for r in standardize(df, EntitySpec.parse(CUSTOMERS)).collect()}
    assert out == {None: "a", "x": "c"}


def test_no_keys_keeps_every_row(spark):
    spec = json.loads(CUSTOMERS) | {"primary_keys": []}
    df = frame(spark, [("a", "n", "1", "p")] * 3, "cust_id string, cust_name string, phone string, postal string")
    assert standardize(df, EntitySpec.parse(json.dumps(spec))).count() == 3


def test_missing_column_is_typed_null(spark):
    df = frame(spark, [("a", "n", "1")], "cust_id string, cust_name string, phone string")
    out = conform(df, EntitySpec.parse(CUSTOMERS))
    assert dict(out.dtypes)["postal_code"] == "string"
    assert out.first()["postal_code"] is None


def test_no_mapped_column_fails(spark):
    df = frame(spark, [("a",)], "other string")
    with pytest.raises(SpecError):
        conform(df, EntitySpec.parse(CUSTOMERS))


def test_two_sources_on_one_target_fail(spark):
    spec = {"entity_name": "x", "column_mappings": {"a": "k", "b": "k"}}
    df = frame(spark, [("1", "2")], "a string, b string")
    with pytest.raises(SpecError):
        conform(df, EntitySpec.parse(json.dumps(spec)))


def test_header_case_is_ignored(spark):
    df = frame(spark, [("C-1", "Ann", "(1) 2", "a 1")], "CUST_ID string, Cust_Name string, PHONE string, postal string")
    spec = json.loads(CUSTOMERS)
    spec["column_mappings"] = {"Cust_Id": "customer_id", "CUST_NAME": "customer_name", "phone": "phone_number",
                               "POSTAL": "postal_code"}
    row = conform(df, EntitySpec.parse(json.dumps(spec))).first()
    assert row.asDict() == {"customer_id": "c-1", "customer_name": "ann", "phone_number": "12", "postal_code": "A1"}


def test_swapped_names_swap_values(spark):
    df = frame(spark, [("x", "y")], "a string, b string")
    out = project_and_rename(df, (("a", "b"), ("b", "a"))).first()
    assert out["b"] == "x" and out["a"] == "y"


def test_default_fills_missing_but_not_unparsable(spark):
    spec = {"column_mappings": {"amt": "amount"}, "data_types": {"amount": "double"},
            "default_values": {"amount": 0}, "semantic_types": {"amount": "currency"}}
    df = frame(spark, [(None,), ("n/a",), ("",), ("$5",)], "amt string")
    got = sorted((r["amount"] is None, r["amount"]) for r in conform(df, EntitySpec.parse(json.dumps(spec))).collect())
    assert got == [(False, 0.0), (False, 5.0), (True, None), (True, None)]


def test_default_on_unmapped_column_is_cleaned_and_typed(spark):
    spec = {"column_mappings": {"a": "a"}, "data_types": {"currency": "string", "quantity": "int"},
            "default_values": {"currency": "USD", "quantity": 1}}
    row = conform(frame(spark, [("1",)], "a string"), EntitySpec.parse(json.dumps(spec))).first()
    assert row["currency"] == "usd" and row["quantity"] == 1


def test_date_tagged_text_is_not_cleaned_before_parsing(spark):
    spec = {"column_mappings": {"t": "t"}, "data_types": {"t": "string"}, "semantic_types": {"t": "date"}}
    row = conform(frame(spark, [("2024-01-05 10:30:00",)], "t string"), EntitySpec.parse(json.dumps(spec))).first()
    assert row["t"] == "2024-01-05 10:30:00"


def test_strict_mode_fails_on_unreadable_value(spark):
    spec = {"column_mappings": {"amt": "amount"}, "data_types": {"amount": "double"},
            "semantic_types": {"amount": "currency"}}
    df = frame(spark, [("(5.00)",)], "amt string")
    with pytest.raises(StrictModeError, match="amount: 1"):
        conform(df, EntitySpec.parse(json.dumps(spec)), strict=True)
    ok = frame(spark, [("$5",), (None,)], "amt string")
    assert conform(ok, EntitySpec.parse(json.dumps(spec)), strict=True).count() == 2
    assert conform(df, EntitySpec.parse(json.dumps(spec))).first()["amount"] is None


@pytest.mark.parametrize("body", [None, "", "   ", "[1, 2]", '{"entity_name": "x",}', '{"entity_name": "x"}'])
def test_unusable_specs_raise(body):
    with pytest.raises(SpecError):
        EntitySpec.parse(body)


def test_spec_keeps_file_order():
    spec = EntitySpec.parse('{"column_mappings": {"z": "a", "y": "b", "x": "c"}}')
    assert [t for _, t in spec.column_mappings] == ["a", "b", "c"]
    assert spec.missing_sections == ["entity_name", "data_types", "default_values", "primary_keys", "semantic_types"]


def test_survivor_sorts_first_with_nulls_last(spark):
    df = frame(spark, [Row(k="a", x=None, y="2"), Row(k="a", x="b", y="1"), Row(k="a", x="a", y=None),
                       Row(k="b", x=None, y=None)], "k string, x string, y string")
    out = {r["k"]: (r["x"], r["y"]) for r in deduplicate(df, ["k"]).collect()}
    assert out == {"a": ("a", None), "b": (None, None)}


def test_survivor_false_before_true(spark):
    df = frame(spark, [("a", True), ("a", False), ("a", None)], "k string, f boolean")
    assert deduplicate(df, ["k"]).first()["f"] is False


def test_dedup_is_independent_of_partitioning(spark):
    rows = [(f"k{i % 7}", f"v{(i * 37) % 101}", i % 3 == 0) for i in range(500)]
    df = frame(spark, rows, "k string, v string, f boolean")
    one = sorted(deduplicate(df.coalesce(1), ["k"]).collect())
    many = sorted(deduplicate(df.repartition(13), ["k"]).collect())
    assert one == many and len(one) == 7


def test_other_declared_types_cast_without_error(spark):
    spec = {"column_mappings": {"a": "amount", "b": "big"}, "data_types": {"amount": "decimal(6,2)", "big": "long"}}
    df = frame(spark, [(" 12.5 ", "7"), ("x", "1.5"), ("12345678", None)], "a string, b string")
    got = [(r["amount"], r["big"]) for r in conform(df, EntitySpec.parse(json.dumps(spec))).collect()]
    from decimal import Decimal

    assert got == [(Decimal("12.50"), 7), (None, None), (None, None)]


def test_default_that_does_not_fit_its_column_is_null(spark):
    spec = {"column_mappings": {"n": "n"}, "default_values": {"n": "not a number"}}
    df = spark.createDataFrame([(None,), (3,)], "n int")
    assert sorted(r["n"] is None for r in conform(df, EntitySpec.parse(json.dumps(spec))).collect()) == [False, True]
