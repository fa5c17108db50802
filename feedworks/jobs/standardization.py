"""Entity standardization jobs: one entity of one source per job, or a whole
source run."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.jobs import config as cfg
from feedworks.jobs.common import Data
from feedworks.operators.conform import entity_columns
from feedworks.operators.specs import EntitySpec
from feedworks.plans.loads import merge_latest
from feedworks.plans.run import Run, now
from feedworks.plans.standardize import (
    OUTCOME_SCHEMA,
    outcomes_frame,
    run_entity,
    standardize,
    standardize_all,
    standardize_entity,
    standardize_source,
)
from feedworks.sinks import audit
from feedworks.sinks.absent import append_absent
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sources.tables import feed_of_source

# Buckets of the sales table, by product and time.
SALES_BUCKETS = 8


def entity_job(
    spark: SparkSession,
    data: Data,
    bronze: DataFrame,
    source_name: str,
    spec: EntitySpec,
    zone: str | None,
    lake: Lakehouse | None = None,
    run: Run | None = None,
    strict: bool = False,
) -> DataFrame:
    """Standardize one entity, append it to silver, record the count."""
    lake = lake or Lakehouse.isolated(spark)
    run = run or Run.start()
    started = run.run_ts
    out, count = run_entity(spark, bronze, spec, source_name, run, lake, zone, strict)
    audit.record(spark, lake, [audit.AuditEntry(
        run.run_id, source_name, "standardize", "SUCCESS", spec.entity_name, spec.path,
        None, count, started, None,
    )])
    return out


def _file_entity(spark: SparkSession, data_dir: str, source: str, spec_path: str, lake: Lakehouse | None = None) -> DataFrame:
    data = Data(spark, data_dir)
    bronze = feed_of_source(data.vendor_feed, source)
    spec = data.spec(spec_path)
    return entity_job(spark, data, bronze, source, spec, data.zone(source, spec.entity_name), lake=lake)


def standardize_customers(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Customers of the file source: cleaned names and ids, digits-only phones,
    compact postal codes, flags, lineage; one row per customer id."""
    return _file_entity(spark, data_dir, cfg.FILE_SOURCE, cfg.CUSTOMERS_SPEC, lake=lake)


def standardize_policies(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Policies of the file source: cleaned identifiers and UTC start dates."""
    return _file_entity(spark, data_dir, cfg.FILE_SOURCE, cfg.POLICIES_SPEC, lake=lake)


def standardize_sales_transactions(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales of the file source: parsed money and times, defaulted currency and
    quantity; one row per (product, transaction time)."""
    return _file_entity(spark, data_dir, cfg.FILE_SOURCE, cfg.SALES_SPEC, lake=lake)


def standardize_zoned_sales(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales of a source that sends local wall times: converted from the
    source's zone to UTC before deduplication."""
    return _file_entity(spark, data_dir, cfg.ZONED_FILE_SOURCE, cfg.ZONED_SALES_SPEC, lake=lake)


def standardize_db_customers(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Customers of the database source, from its typed rows."""
    data = Data(spark, data_dir)
    spec = data.spec(cfg.DB_CUSTOMERS_SPEC)
    return entity_job(spark, data, data.db_extract, cfg.DB_SOURCE, spec, data.zone(cfg.DB_SOURCE, spec.entity_name), lake=lake)


def standardize_db_sales(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales of the database source: typed money and times pass through."""
    data = Data(spark, data_dir)
    spec = data.spec(cfg.DB_SALES_SPEC)
    return entity_job(spark, data, data.db_extract, cfg.DB_SOURCE, spec, data.zone(cfg.DB_SOURCE, spec.entity_name), lake=lake)


def standardize_with_mapping_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """A standalone mapping spec (no entity name) applied to the whole feed,
    without lineage or a write."""
    data = Data(spark, data_dir)
    return standardize(data.vendor_feed, data.spec(cfg.MAPPING_SPEC), "UTC")


def standardize_source_run(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every spec file of the file source under one run id; failing specs are
    reported and do not stop the others."""
    data = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    bronze = feed_of_source(data.vendor_feed, cfg.FILE_SOURCE)
    outcomes = standardize_source(
        spark, bronze, data.control_entries, data.entity_specs, cfg.FILE_SOURCE, Run.start(), lake
    )
    return outcomes_frame(spark, outcomes)


def standardize_active_sources(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every entity of every active source in one run, each source read once.

    Failing specs and sources are reported and do not stop the others."""
    data = Data(spark, data_dir)
    bronze = lambda source: data.db_extract if source == cfg.DB_SOURCE else feed_of_source(data.vendor_feed, source)
    found = standardize_all(spark, data.control_entries, data.entity_specs, bronze, Run.start(), lake or Lakehouse.isolated(spark))
    return spark.createDataFrame([(source, *astuple(o)) for source, o in found], f"source_name string, {OUTCOME_SCHEMA}")


def standardize_new_landings(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales of the files landed in each month, added to silver if it lacks them.

    One run per month and source. Returns silver with the month whose run added each sale."""
    data = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    table = lake.target(spark, "silver", "sales_transactions")
    sources = {cfg.FILE_SOURCE: data.spec(cfg.SALES_SPEC), cfg.ZONED_FILE_SOURCE: data.spec(cfg.ZONED_SALES_SPEC)}
    month = F.regexp_extract("feed_file", r"^/inbox/[^/]+/([0-9]{4}-[0-9]{2})-", 1)
    landed = data.vendor_feed.where(month != "").select(month.alias("month")).distinct().orderBy("month")
    for month in (r["month"] for r in landed.collect()):  # a row per month
        run = Run.start()
        for source, spec in sources.items():
            rows = feed_of_source(data.vendor_feed, source, landed=f"{month}-")
            sales = standardize_entity(rows, spec, source, run, data.zone(source, spec.entity_name))
            count = append_absent(sales, table, spec.primary_keys, source, SALES_BUCKETS)
            audit.record(spark, lake, [audit.AuditEntry(run.run_id, source, "standardize", "SUCCESS", spec.entity_name, spec.path,
                                                        record_count=count, started_at=run.run_ts, finished_at=now(), mark_value=f"{month}-01")])
    runs = spark.table(lake.table("audit", audit.AUDIT_TABLE)).where("run_kind = 'standardize'").groupBy("run_id").agg(
        F.max("mark_value").try_cast("date").alias("run_month"))
    silver = spark.table(table).where(F.col("source_name").isin(*sources))
    return silver.join(runs, "run_id", "left").select(*silver.columns, "run_month")


def follow_sale_corrections(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, landed: str = "") -> DataFrame:
    """Sales of both file sources as last delivered, with the day of that delivery.

    A vendor corrects a sale by sending it again; the last line of the last
    file that holds the sale counts. Merges files whose landing day begins with
    ``landed`` (default: all). Files may be merged in any order and repeatedly.
    """
    data = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    table = lake.target(spark, "silver", "corrected_sales")
    for source, path in ((cfg.FILE_SOURCE, cfg.SALES_SPEC), (cfg.ZONED_FILE_SOURCE, cfg.ZONED_SALES_SPEC)):
        spec, rows = data.spec(path), feed_of_source(data.vendor_feed, source, landed=landed)
        values = entity_columns(rows, spec, data.zone(source, spec.entity_name))
        sales = rows.select(*values, F.lit(source).alias("source_name"), "feed_file", "line_no")
        # Paths of a source sort by landing day.
        merge_latest(spark, sales.withColumn("sale_key", F.struct("source_name", *spec.primary_keys)), table, "sale_key", ("feed_file", "line_no"))
    day = F.regexp_extract("feed_file", r"^/inbox/[^/]+/([^/]+)/", 1).try_cast("date")
    return spark.table(table).withColumn("delivered_on", day).drop("sale_key", "feed_file", "line_no")


def strict_mode_standardize(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Each file-source entity standardized in strict mode: an entity with a
    value that does not fit its declared type fails as a whole instead of
    nulling it.  Reports per spec whether it was written and, if not, why."""
    data = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    bronze = feed_of_source(data.vendor_feed, cfg.FILE_SOURCE)
    outcomes = standardize_source(
        spark, bronze, data.control_entries, data.entity_specs, cfg.FILE_SOURCE,
        Run.start(), lake, strict=True,
    )
    return outcomes_frame(spark, outcomes)


def project_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped columns of a spec selected and renamed, header case ignored."""
    from feedworks.operators.conform import project_and_rename as project

    data = Data(spark, data_dir)
    rows = feed_of_source(data.vendor_feed, cfg.ZONED_FILE_SOURCE)
    return project(rows, data.spec(cfg.ZONED_CUSTOMERS_SPEC).column_mappings)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct amount text (NULL included) with the spec's default
    filled before parsing: absent values take it, unparsable ones stay NULL."""
    data = Data(spark, data_dir)
    spec = data.spec(cfg.MAPPING_SPEC)
    target = "sales_amount"
    source = next(s for s, t in spec.column_mappings if t == target)
    one = EntitySpec(
        path=spec.path,
        entity_name=spec.entity_name,
        column_mappings=((source, target),),
        data_types=tuple(p for p in spec.data_types if p[0] == target),
        default_values=tuple(p for p in spec.default_values if p[0] == target),
        semantic_types=tuple(p for p in spec.semantic_types if p[0] == target),
    )
    raw = data.vendor_feed.select(F.col(source)).distinct()
    (amount,) = entity_columns(raw, one)
    return raw.select(F.col(source).alias("raw"), amount)
