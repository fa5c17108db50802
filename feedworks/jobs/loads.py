"""Load jobs: validation, quality gate, period partitions, source reloads,
merges and registered transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.jobs import config as cfg
from feedworks.jobs.common import Data
from feedworks.operators.conform import conform, entity_columns
from feedworks.operators.quality import HAS_TRANSACTION_DATE, NON_NEGATIVE_AMOUNT, gate, with_rule_results
from feedworks.plans import loads
from feedworks.plans.run import Run
from feedworks.plans.standardize import key_columns, run_entity, standardize_entity
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sources.tables import feed_of_source

SALES_RULES = (NON_NEGATIVE_AMOUNT, HAS_TRANSACTION_DATE)
GATE_RULES = (NON_NEGATIVE_AMOUNT,)
SALES_ENTITY = "sales_transactions"
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "phone_number", "postal_code", "is_active")
MERGE_BATCHES = 4


def _sales(d: Data) -> DataFrame:
    """File-source sales conformed to their spec, before deduplication."""
    bronze = feed_of_source(d.vendor_feed, cfg.FILE_SOURCE)
    spec = d.spec(cfg.SALES_SPEC)
    return conform(bronze, spec, d.zone(cfg.FILE_SOURCE, spec.entity_name))


def validate_rows(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Standardized sales checked against the row rules; rejected rows are
    routed with their failed rules to the quarantine table."""
    d = Data(spark, data_dir)
    checked = with_rule_results(_sales(d), SALES_RULES)
    lake = lake or Lakehouse.isolated(spark)
    loads.quarantine_rejected(checked, lake.target(spark, "quarantine", SALES_ENTITY))
    return checked.select("product_id", "transaction_date", "sales_amount", "failed_rules", "valid")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass ratio of the sales rule against the source's quality threshold."""
    d = Data(spark, data_dir)
    threshold = d.control_row(cfg.FILE_SOURCE, SALES_ENTITY)["data_quality_threshold"]
    return gate(_sales(d), GATE_RULES, threshold, SALES_ENTITY)


def gated_sales_load(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales written to silver only when they pass the quality gate; failing
    rows quarantined.  Returns what reached silver."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    run = Run.start()
    spec = d.spec(cfg.SALES_SPEC)
    threshold = d.control_row(cfg.FILE_SOURCE, SALES_ENTITY)["data_quality_threshold"]
    rows = _sales(d)
    loads.gated_write(spark, rows, key_columns(rows, spec), GATE_RULES, threshold, SALES_ENTITY,
                      cfg.FILE_SOURCE, run, lake)
    table = lake.target(spark, "silver", SALES_ENTITY)
    columns = rows.columns + ["source_name", "ingestion_timestamp", "run_id"]
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], rows.select(*rows.columns).schema).select(
            *rows.columns, F.lit(None).cast("string").alias("source_name"),
            F.lit(None).cast("timestamp").alias("ingestion_timestamp"), F.lit(None).cast("string").alias("run_id"))
    return spark.table(table).where(F.col("run_id") == run.run_id).select(*columns)


def write_silver_by_period(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Standardized sales written partitioned by record year and month."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    bronze = feed_of_source(d.vendor_feed, cfg.FILE_SOURCE)
    spec = d.spec(cfg.SALES_SPEC)
    out = standardize_entity(bronze, spec, cfg.FILE_SOURCE, Run.start(), d.zone(cfg.FILE_SOURCE, spec.entity_name))
    table = lake.target(spark, "silver", f"{SALES_ENTITY}_by_period")
    loads.write_by_period(out, "transaction_date", table)
    return spark.table(table).select(*out.columns, "record_year", "record_month")


def reload_source_replace(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """A shared customer table loaded from two sources, then the file source
    reloaded twice in replace mode: only its own rows are replaced."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    files = feed_of_source(d.vendor_feed, cfg.FILE_SOURCE)
    file_spec, db_spec = d.spec(cfg.CUSTOMERS_SPEC), d.spec(cfg.DB_CUSTOMERS_SPEC)
    file_zone = d.zone(cfg.FILE_SOURCE, file_spec.entity_name)
    db_zone = d.zone(cfg.DB_SOURCE, db_spec.entity_name)
    run_entity(spark, files, file_spec, cfg.FILE_SOURCE, Run.start(), lake, file_zone)
    run_entity(spark, d.db_extract, db_spec, cfg.DB_SOURCE, Run.start(), lake, db_zone)
    for _ in range(2):
        run_entity(spark, files, file_spec, cfg.FILE_SOURCE, Run.start(), lake, file_zone, replace=True)
    table = lake.target(spark, "silver", "customers")
    return spark.table(table).select(*CUSTOMER_COLUMNS, "source_name", "ingestion_timestamp", "run_id")


def db_customer_versions(d: Data) -> DataFrame:
    """Database customer rows standardized, with their version and commit columns."""
    rows = d.db_extract
    spec = d.spec(cfg.DB_CUSTOMERS_SPEC)
    values = entity_columns(rows, spec, d.zone(cfg.DB_SOURCE, spec.entity_name))
    return rows.select(*values, "updated_at", "row_id", "committed_at")


def upsert_db_customers(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Database customer versions merged by key in commit-time batches, so
    each customer holds its latest version."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    table = lake.target(spark, "silver", "customer_versions")
    versions = db_customer_versions(d).select(*CUSTOMER_COLUMNS, "updated_at", "row_id", "committed_at")
    committed = F.col("committed_at")
    lo, hi = d.db_extract.agg(F.min(F.unix_micros(committed)), F.max(F.unix_micros(committed))).first()
    if lo is not None:
        # Commit-time windows as literal bounds, so each batch's filter
        # reaches the scan instead of every batch reading all rows.
        edges = [lo + (hi - lo + 1) * b // MERGE_BATCHES for b in range(MERGE_BATCHES + 1)]
        for start, end in zip(edges, edges[1:]):
            window = (committed >= F.timestamp_micros(F.lit(start))) & (committed < F.timestamp_micros(F.lit(end)))
            loads.merge_latest(spark, versions.where(window).drop("committed_at"), table, "customer_id",
                               ("updated_at", "row_id"))
    return spark.table(table).select(*CUSTOMER_COLUMNS, "updated_at", "row_id")


def apply_registered_transform(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Entities of the zoned source whose control row names a transformation
    get it applied before their write; returns the rows written."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    out = None
    from feedworks.operators.control import source_rows
    from feedworks.operators.specs import EntitySpec, load_specs

    for row in source_rows(d.control_entries, cfg.ZONED_FILE_SOURCE):
        plugin = (row.get("transformation_module") or "").strip()
        path = (row.get("mapping_config_path") or "").strip()
        if not plugin or not path:
            continue
        for spec_path, body in load_specs(d.entity_specs, [path]):
            spec = EntitySpec.parse(body, spec_path)
            bronze = feed_of_source(d.vendor_feed, cfg.ZONED_FILE_SOURCE)
            written, _ = run_entity(spark, bronze, spec, cfg.ZONED_FILE_SOURCE, Run.start(), lake,
                                    d.zone(cfg.ZONED_FILE_SOURCE, spec.entity_name), transform=plugin)
            out = written if out is None else out.unionByName(written, allowMissingColumns=True)
    return out
