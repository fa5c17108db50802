"""Extracts, late rows, new landings, linked customers and runs of all sources: laws and reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedworks.jobs import config as cfg
from feedworks.jobs import extracts, standardization, warehouse
from feedworks.jobs.common import Data
from feedworks.jobs.load_sql import STANDARDIZE_NEW_LANDINGS_VALUES_SQL
from feedworks.operators import entities, linking, quality, snapshots
from feedworks.plans.standardize import standardize
from feedworks.sinks import absent, compaction, writes
from feedworks.sinks.lakehouse import Lakehouse
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_landings_add_only_absent_sales(spark, scale):
    lake = Lakehouse.isolated(spark)
    out = standardization.standardize_new_landings(spark, data_dir(scale), lake)
    columns = [c for c in out.columns if c not in ("run_id", "ingestion_timestamp")]
    got, want = rows_of_spark(out, columns), rows_of_sql(duck(data_dir(scale)), STANDARDIZE_NEW_LANDINGS_VALUES_SQL, columns)
    assert got == want, diff(got, want)
    again = standardization.standardize_new_landings(spark, data_dir(scale), lake)
    assert rows_of_spark(again, columns) == got


def test_corrections_count_whatever_the_order_of_merges(spark):
    folder, lake = data_dir("sf0.01"), Lakehouse.isolated(spark)
    days = Data(spark, folder).vendor_feed.select(F.regexp_extract("feed_file", "^/inbox/[^/]+/([0-9]{4}-[0-9]{2})", 1).alias("month"))
    months = sorted(r["month"] for r in days.distinct().collect())
    for month in [months[-1], *months[:-1], months[0]]:  # the last month first, the first one twice
        out = standardization.follow_sale_corrections(spark, folder, lake, landed=month)
    whole = standardization.follow_sale_corrections(spark, folder)
    assert rows_of_spark(out, out.columns) == rows_of_spark(whole, out.columns)
    key = ["source_name", "product_id", "transaction_date"]
    kept = standardization.standardize_new_landings(spark, folder)
    changed = whole.alias("a").join(kept.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key])
    assert changed.count() == whole.count() == kept.count()
    assert changed.where("a.delivered_on >= add_months(b.run_month, 1) and not a.sales_amount <=> b.sales_amount").count() > 0


def test_every_source_is_standardized_as_alone(spark):
    d = Data(spark, data_dir("sf0.01"))
    lake = Lakehouse.isolated(spark)
    out = {(r.source_name, r.config_file): r for r in standardization.standardize_active_sources(spark, data_dir("sf0.01"), lake).collect()}
    failed = {k for k, r in out.items() if r.status == "FAILED"}
    assert failed == {(s, None) for s in ("Fernhill_Files", "brisk_parquet", "marlow_pdf", "ostara_api")} | {
        ("fernhill_files", "/config/fernhill_files/broken.json"), ("larkspur_db", "/config/larkspur_db/dup_target.json")}
    assert all(out[k].error and out[k].record_count is None and out[k].entity_name is None for k in failed)
    for source, path in out.keys() - failed:
        spec = d.spec(path)
        zone = "America/New_York" if source == cfg.ZONED_FILE_SOURCE else "UTC"
        want = standardize(warehouse.bronze_rows(d, source), spec, zone)
        got = spark.table(lake.table("silver", spec.entity_name)).where(F.col("source_name") == source)
        assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns), path
        assert out[(source, path)].record_count == want.count()
    assert spark.table(lake.table("audit", "run_log")).select("run_id").distinct().count() == 1


def test_one_scan_serves_all_entities(spark, monkeypatch):
    from feedworks.operators import entities

    d, plans = Data(spark, data_dir("sf0.001")), []
    monkeypatch.setattr(entities, "staged", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or writes.staged(df))
    entities.entities_together(d.vendor_feed, [(d.spec(p), "UTC") for p in (cfg.CUSTOMERS_SPEC, cfg.POLICIES_SPEC, cfg.SALES_SPEC)])
    (plan,) = plans
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange") == 1


def test_snapshots_give_new_changed_and_deleted_rows(spark):
    rows = lambda *x: spark.createDataFrame(x, "id string, v string")
    changes = snapshots.snapshot_changes(rows(("a", None), ("b", "x"), ("c", "y")), rows(("a", None), ("b", "z"), ("d", None)), "id", ["v"])
    assert {tuple(r) for r in changes.collect()} == {("b", "z", False, "changed"), ("c", "y", True, "deleted"), ("d", None, False, "new")}


def test_repeated_and_unknown_values_fail_by_name(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "b", "y"), (4, "", None), (5, "c", "x")], "i int, k string, ref string")
    known = spark.createDataFrame([("x",), ("x",), ("",), (None,)], "ref string")
    checked = quality.check_between_rows(rows, [quality.Unique("once", ("k",)), quality.References("known", ("ref",), known)])
    assert {r.i: r.failed_rules for r in checked.collect()} == {1: ["once"], 2: ["once"], 3: ["known"], 4: ["once", "known"], 5: []}


def test_given_tables_hold_orphans_of_both_kinds(spark):
    found = {r.customer_known_on is None for r in extracts.orphan_policy_report(spark, data_dir("sf0.01")).collect()}
    assert found == {True, False}


def test_chains_of_shared_values_have_one_root(spark):
    pairs = [(i, f"v{i + j}") for i in range(40) for j in (0, 1)] + [(i, "hub") for i in range(100, 160)] + [(200, "own")]
    roots = linking.lowest_linked(spark.createDataFrame(pairs, "node int, shared string"))
    assert {r.node: r.root for r in roots.collect()} == {i: 0 for i in range(40)} | {i: 100 for i in range(100, 160)} | {200: 200}


def test_the_table_is_not_shuffled_to_find_absent_rows(spark):
    table = Lakehouse.isolated(spark).target(spark, "silver", "sales")
    rows = spark.range(50).selectExpr("IF(id = 0, NULL, string(id)) AS k", "id % 7 AS n", "'s' AS source_name")
    assert absent.append_absent(rows, table, ["k", "n"], "s", 16) == 50
    assert absent.append_absent(rows, table, ["k", "n"], "s", 16) == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = absent.absent_rows(rows.where("k IS NOT NULL"), spark.table(table), ["k", "n"])
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    whole_keys = plan.split("SortMergeJoin")[1]
    assert "Bucketed: true" in whole_keys and whole_keys.count("Exchange") == 1


def test_packed_partitions_hold_the_same_rows(spark):
    table = Lakehouse.isolated(spark).target(spark, "bronze", "many")
    for i in range(12):
        rows = spark.createDataFrame([(i, "a b"), (i, None), (i, "it's/x"), (0, "a b")] + [(1, "one")] * (i == 3), "n int, p string")
        writes.append_counted(rows.coalesce(1), table, ["p"])
    before = rows_of_spark(spark.table(table), ["n", "p"])
    found = {r.p: (r.rows, r.files_before, r.files_after) for r in compaction.compact_partitions(spark, table, ["p"]).collect()}
    assert found == {"a b": (24, 12, 1), None: (12, 12, 1), "it's/x": (12, 12, 1), "one": (1, 1, 1)}
    assert rows_of_spark(spark.table(table), ["n", "p"]) == before
    folders = {f.rsplit("/", 1)[0] for f in spark.table(table).inputFiles()}
    assert all(r.files_before == 1 for r in compaction.compact_partitions(spark, table, ["p"]).collect())
    assert {f.rsplit("/", 1)[0] for f in spark.table(table).inputFiles()} == folders
    writes.append_counted(rows, table)
    assert spark.table(table).count() == sum(before.values()) + 4


def test_every_packed_file_has_a_task_of_its_own(spark):
    table = Lakehouse.isolated(spark).target(spark, "bronze", "dealt")
    for i in range(3):
        rows = spark.range(3000).selectExpr(f"id + {i} * 3000 AS n", "id % 10 AS p")
        writes.append_counted(rows.coalesce(1), table, ["p"])
    found = compaction.compact_partitions(spark, table, ["p"], small=1 << 11, packed=1 << 11).collect()
    assert {r.p: (r.rows, r.files_before) for r in found} == {p: (900, 3) for p in range(10)}
    tasks = [f.rsplit("/part-", 1)[1][:5] for f in spark.table(table).inputFiles()]
    assert len(set(tasks)) == len(tasks) == sum(r.files_after for r in found)
    assert spark.table(table).distinct().count() == spark.table(table).count() == 9000


def test_values_are_read_once_before_rows_are_multiplied_by_entity(spark, monkeypatch):
    data = Data(spark, data_dir("odd"))
    specs = [(data.spec(path), "UTC") for path in (cfg.CUSTOMERS_SPEC, cfg.POLICIES_SPEC)]
    grouped = []
    monkeypatch.setattr(entities, "staged", lambda df: grouped.append(df) or df)
    entities.entities_together(data.vendor_feed, specs)
    above, below = grouped[0]._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")
    assert "regexp_replace" in below and "regexp_replace" not in above
