"""History periods, missed rows, erasure and source loads over small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedworks.operators.history import change_periods
from feedworks.plans import erasure
from feedworks.jobs.warehouse import erase_customers
from feedworks.plans.loads import merge_latest
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted


def day(month, d, hour=0):
    return dt.datetime(2024, month, d, hour)


def test_periods_join_equal_versions_across_months_and_reopen_returning_values(spark):
    versions = spark.createDataFrame(
        [("a", None, 1, "x"), ("a", day(1, 5), 2, "x"), ("a", day(3, 1), 3, "y"), ("a", day(3, 1), 4, None),
         ("a", day(4, 1), 5, None), ("a", day(6, 1), 6, "x"), ("b", day(2, 1), 7, None)],
        "id string, at timestamp, row_id int, v string")
    out = change_periods(versions, "id", "at", "row_id", ["v"]).orderBy("id", F.col("valid_from").asc_nulls_first())
    assert [tuple(r) for r in out.collect()] == [
        ("a", "x", None, day(3, 1), False), ("a", None, day(3, 1), day(6, 1), False), ("a", "x", day(6, 1), None, True),
        ("b", None, day(2, 1), None, True)]


def test_a_stopped_erasure_loses_no_other_row(spark, monkeypatch):
    lake = Lakehouse.isolated(spark)
    table = lake.target(spark, "silver", "people")
    append_counted(spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "k string, n int"), table)

    def stop_after_clearing(df, name):
        spark.sql(f"INSERT OVERWRITE {name} SELECT * FROM VALUES ('a', 1) AS v(k, n) WHERE false")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(erasure, "replace_table", stop_after_clearing)
        erasure.erase_rows(spark, lake, table, F.col("k") == "a")
    assert erasure.erase_rows(spark, lake, table, F.col("k") == "a") == (0, 3)
    assert sorted(r["n"] for r in spark.table(table).collect()) == [2, 2, 3]


def test_customers_are_erased_from_every_table(spark):
    lake = Lakehouse.isolated(spark)
    held = {"bronze.feed": "cust_id", "silver.history": "customer_id", "gold.links": "customer_id", "quarantine.people": "customer_id", "silver.products": "product_id"}
    for name, key in held.items():
        append_counted(spark.createDataFrame([(" C-7" if key == "cust_id" else "c-7",), ("c-8",)], f"{key} string"), lake.resolve_name(spark, name))
    merge_latest(spark, spark.createDataFrame([("c-7", 1)], "customer_id string, at int"), lake.target(spark, "silver", "customers"), "customer_id", ["at"])
    gone = {r.table_name: r.removed_rows for r in erase_customers(spark, ["c-7"], lake).collect()}
    assert gone == {"bronze.feed": 1, "silver.history": 1, "gold.links": 1, "quarantine.people": 1, "silver.customers_versions": 1}
    assert spark.table(lake.table("silver", "customers")).count() == 0
