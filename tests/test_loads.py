"""Load behaviours: incremental marks and restarts, catch-up laws, shared
tables, merges, gates, source runs and end-to-end refresh."""

import duckdb
import pytest
from pyspark.sql import functions as F

from feedworks.jobs import config as cfg
from feedworks.jobs import loads, reports, standardization
from feedworks.jobs.common import Data
from feedworks.operators.quality import NON_NEGATIVE_AMOUNT
from feedworks.plans import loads as load_plans
from feedworks.plans.run import Run
from feedworks.sinks import writes
from feedworks.sinks.lakehouse import Lakehouse
from tests.conftest import data_dir

SF = "sf0.01"


def exact(sql: str, folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("db_extract", "vendor_feed", "events"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def test_reload_replaces_only_its_own_source(spark):
    out = loads.reload_source_replace(spark, data_dir(SF))
    runs = {r["source_name"]: r["n"] for r in
            out.groupBy("source_name").agg(F.count_distinct("run_id").alias("n")).collect()}
    assert runs == {"fernhill_files": 1, "larkspur_db": 1}
    assert out.groupBy("source_name", "customer_id").count().where("count > 1").count() == 0


def test_merge_is_idempotent_and_independent_of_batches(spark):
    d = Data(spark, data_dir(SF))
    versions = loads.db_customer_versions(d).drop("committed_at")
    key, order = "customer_id", ("updated_at", "row_id")
    lake = Lakehouse.isolated(spark)
    whole, split = lake.target(spark, "silver", "whole"), lake.target(spark, "silver", "split")
    load_plans.merge_latest(spark, versions, whole, key, order)
    load_plans.merge_latest(spark, versions, whole, key, order)
    middle = "2024-07-01 00:00:00"
    late_first = (versions.where(F.col("updated_at") >= F.lit(middle).cast("timestamp")),
                  versions.where(~(F.col("updated_at") >= F.lit(middle).cast("timestamp"))
                                 | F.col("updated_at").isNull()))
    for part in late_first:
        load_plans.merge_latest(spark, part, split, key, order)
    a = sorted(spark.table(whole).collect())
    b = sorted(spark.table(split).collect())
    assert a == b and len(a) == versions.select(key).distinct().count()


def test_gate_failing_writes_nothing(spark):
    d = Data(spark, data_dir(SF))
    lake = Lakehouse.isolated(spark)
    rows = loads._sales(d)
    verdict, written = load_plans.gated_write(spark, rows, ["product_id", "transaction_date"], [NON_NEGATIVE_AMOUNT],
                                              0.99, "sales_transactions", cfg.FILE_SOURCE, Run.start(), lake)
    assert verdict["verdict"] == "FAIL" and written == 0
    assert not spark.catalog.tableExists(lake.table("silver", "sales_transactions"))
    assert spark.table(lake.table("audit", "quality_gates")).first()["verdict"] == "FAIL"


def test_validation_partitions_rows(spark):
    out = loads.validate_rows(spark, data_dir(SF))
    valid = out.where("valid").count()
    rejected = out.where("NOT valid").count()
    assert valid + rejected == loads._sales(Data(spark, data_dir(SF))).count()
    assert out.where("valid AND size(failed_rules) > 0").count() == 0


def test_source_run_isolates_the_broken_spec(spark):
    lake = Lakehouse.isolated(spark)
    out = {r["config_file"]: r for r in standardization.standardize_source_run(spark, data_dir(SF), lake).collect()}
    assert out["/config/fernhill_files/broken.json"]["status"] == "FAILED"
    assert out["/config/fernhill_files/broken.json"]["entity_name"] is None
    assert "/config/fernhill_files/notes.txt" not in out
    ok = {r["entity_name"] for r in out.values() if r["status"] == "SUCCESS"}
    assert ok == {"customers", "policies", "sales_transactions"}
    for r in out.values():
        assert r["entity_name"] is None or r["record_count"] == spark.table(lake.table("silver", r["entity_name"])).count() > 0


def test_strict_mode_fails_whole_entities_with_bad_values(spark):
    lake = Lakehouse.isolated(spark)
    out = {r["config_file"].rsplit("/", 1)[1]: r for r in standardization.strict_mode_standardize(spark, data_dir(SF), lake).collect()}
    for name, column in {"customers.json": "is_active", "policies.json": "policy_start_date", "sales_transactions.JSON": "sales_amount"}.items():
        assert out[name].status == "FAILED" and column in out[name].error
        assert not spark.catalog.tableExists(lake.table("silver", name.split(".")[0]))


def test_approx_distinct_keys_within_five_percent(spark):
    got = {(r["source_name"], r["entity_name"]): r["approx_keys"]
           for r in reports.approx_distinct_keys(spark, data_dir(SF)).collect()}
    con = duckdb.connect()
    con.sql(f"CREATE VIEW vendor_feed AS SELECT * FROM read_parquet('{data_dir(SF)}/vendor_feed.parquet')")
    from feedworks.jobs.reference_sql import clean, _parse_ts, _ts_parts
    sql = f"""SELECT regexp_extract(feed_file, '^/inbox/([^/]+)/', 1) AS s,
                 count(DISTINCT {clean('cust_id')}), count(DISTINCT {clean('policy_id')}),
                 count(DISTINCT CASE WHEN {clean('prod_id')} IS NOT NULL AND {_parse_ts(_ts_parts('transaction_date'))}
                       IS NOT NULL THEN ({clean('prod_id')}, {_parse_ts(_ts_parts('transaction_date'))}) END)
              FROM vendor_feed GROUP BY 1"""
    for s, c, p, st in con.sql(sql).fetchall():
        for entity, n in (("customers", c), ("policies", p), ("sales_transactions", st)):
            assert abs(got[(s, entity)] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    out = reports.approx_amount_quantiles(spark, data_dir(SF)).collect()
    rows = spark.read.parquet(f"{data_dir(SF)}/db_extract.parquet").where("sales_amt IS NOT NULL") \
        .select("sub_category", "sales_amt").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["sub_category"], []).append(r["sales_amt"])
    for r in out:
        values = sorted(groups[r["sub_category"]])
        assert r["rows"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < r[name] for v in values)
            hi = sum(v <= r[name] for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_registered_transform_runs_before_the_write(spark):
    from feedworks.plans import transforms

    out = loads.apply_registered_transform(spark, data_dir(SF))
    ids = [c for c in out.columns if c.endswith("_id") and c != "run_id"]
    assert out.count() > 0
    for c in ids:
        assert out.where(F.lower(F.col(c)).contains("test")).count() == 0
    made_up = spark.createDataFrame([("a-1", "x"), ("TEST-2", "y"), (None, "z")], "policy_id string, v string")
    assert sorted(r["v"] for r in transforms.apply(made_up, "drop_test_rows").collect()) == ["x", "z"]
    with pytest.raises(KeyError):
        transforms.lookup("no_such_plugin")


def test_blank_table_names_are_rejected(spark):
    from feedworks.sinks.writes import append_counted

    with pytest.raises(ValueError):
        append_counted(spark.range(1), "  ")


def test_partition_overwrite_leaves_other_partitions_and_the_session_mode(spark):
    from feedworks.sinks.writes import overwrite_partitions

    lake = Lakehouse.isolated(spark)
    table = lake.target(spark, "silver", "parts")
    spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string").write.partitionBy("p").saveAsTable(table)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    overwrite_partitions(spark.createDataFrame([(9, "a")], "v int, p string"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(2, "b"), (9, "a")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_append_refuses_columns_the_table_lacks(spark):
    from feedworks.sinks.writes import append_counted

    lake = Lakehouse.isolated(spark)
    table = lake.target(spark, "bronze", "narrow")
    assert append_counted(spark.createDataFrame([(1,)], "a int"), table) == 1
    with pytest.raises(ValueError, match="not in table"):
        append_counted(spark.createDataFrame([(1, 2)], "a int, b int"), table)
    assert append_counted(spark.createDataFrame([(2,)], "a int"), table) == 1


def test_reload_without_rows_clears_that_source_only(spark):
    table = Lakehouse.isolated(spark).target(spark, "silver", "shared")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, source_name string")
    writes.replace_partitions(rows, table, ["source_name"])
    assert writes.replace_partitions(rows.where("id = 0"), table, ["source_name"], reloaded="a") == 0
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, "b")]


def test_merge_appends_only_the_batch_and_compacts(spark):
    table = Lakehouse.isolated(spark).target(spark, "silver", "merged")
    rows = lambda *r: spark.createDataFrame(r, "id string, name string, version int")
    load_plans.merge_latest(spark, rows(("a", "x", 1), ("b", None, None), (None, "n", 1)), table, "id", ["version"])
    load_plans.merge_latest(spark, rows(("a", "y", 2), ("a", "old", 0)), table, "id", ["version"])
    want = {("a", "y", 2), ("b", None, None), (None, "n", 1)}
    assert spark.table(f"{table}_versions").count() == 4
    assert {tuple(r) for r in spark.table(table).collect()} == want
    assert load_plans.compact(spark, table, "id", ["version"]) == f"{table}_versions"
    load_plans.merge_latest(spark, rows(("b", "z", 1)), table, "id", ["version"])
    assert {tuple(r) for r in spark.table(table).collect()} == want - {("b", None, None)} | {("b", "z", 1)}


def test_a_stopped_first_write_can_be_repeated(spark):
    table = Lakehouse.isolated(spark).target(spark, "bronze", "stopped")
    with pytest.raises(Exception, match="made to fail"):
        writes.append_counted(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id")), table)
    assert writes.append_counted(spark.range(9), table) == 9 == spark.table(table).count()


def test_files_go_to_the_target_of_their_own_control_row(spark):
    from feedworks.plans.ingest import source_paths

    rows = [("s", "/in/a", "bronze.one", True), ("s", "/in/b", None, True), ("s", "/in/a", " ", True)]
    control = spark.createDataFrame(rows, "source_name string, source_path string, target_table string, active_flag boolean")
    assert source_paths(control, "s") == {"bronze.one": ["/in/a"], "bronze.s": ["/in/b"]}


def test_gated_load_reads_the_feed_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        reads.add(1)
        return float(x)

    rows = spark.range(5).select(F.col("id"), counted("id").alias("sales_amount"))
    _, written = load_plans.gated_write(spark, rows, ["id"], [NON_NEGATIVE_AMOUNT], 0.5, "gated", "s", Run.start(), Lakehouse.isolated(spark))
    assert (written, reads.value) == (5, 5)
