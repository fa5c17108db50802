"""Report jobs: profiles, reconciliation, collisions, conflicts, run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions import clean_text, parse_timestamp, wall_time_to_utc
from feedworks.jobs import config as cfg
from feedworks.jobs.common import Data
from feedworks.operators import profiling, runlog, sketches
from feedworks.operators.conform import LINEAGE_COLUMNS, conform, entity_expressions
from feedworks.operators.names import resolve
from feedworks.plans.standardize import standardize
from feedworks.sources.tables import feed_of_source, source_of_feed_file

# The raw feed columns, in feed order.
FEED_COLUMNS = (
    "cust_id", "cust_name", "phone", "postal", "policy_id", "product_id",
    "start_date", "prod_id", "sub_category", "sales_amt", "transaction_date", "is_active",
)
ENTITY_SPECS = (cfg.CUSTOMERS_SPEC, cfg.POLICIES_SPEC, cfg.SALES_SPEC)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every raw feed column per source."""
    d = Data(spark, data_dir)
    return profiling.column_profile(d.vendor_feed, source_of_feed_file(), FEED_COLUMNS, "source_name")


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity column: values present in bronze that standardization
    turned into NULL.  All entities are evaluated in one scan of bronze and
    one global aggregation."""
    d = Data(spark, data_dir)
    bronze = feed_of_source(d.vendor_feed, cfg.FILE_SOURCE)
    aggs, names = [], []
    for path in ENTITY_SPECS:
        spec = d.spec(path)
        built = entity_expressions(bronze, spec, d.zone(cfg.FILE_SOURCE, spec.entity_name))
        for src, tgt in spec.column_mappings:
            declared = spec.type_of(tgt)
            if spec.tag_of(tgt) is None and (declared is None or declared in ("string", "str", "varchar")):
                continue
            found = resolve(bronze.columns, src)
            raw = F.col(f"`{found}`") if found else F.lit(None).cast("string")
            ok = profiling.present(raw)
            n = len(names)
            aggs.append(F.count_if(ok).alias(f"p{n}"))
            aggs.append(F.count_if(ok & built[tgt].isNull()).alias(f"f{n}"))
            names.append((spec.entity_name, tgt))
    totals = bronze.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(e).alias("entity_name"), F.lit(c).alias("column_name"),
                 F.col(f"p{i}").alias("present"), F.col(f"f{i}").alias("failed"))
        for i, (e, c) in enumerate(names)
    ])
    return totals.select(F.inline(rows))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys that several raw spellings collapse into after cleaning."""
    d = Data(spark, data_dir)
    return profiling.key_collisions(feed_of_source(d.vendor_feed, cfg.FILE_SOURCE), "cust_id")


def _conformed(d: Data, spec_path: str, source: str = cfg.FILE_SOURCE) -> DataFrame:
    bronze = feed_of_source(d.vendor_feed, source)
    spec = d.spec(spec_path)
    return conform(bronze, spec, d.zone(source, spec.entity_name))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale keys held by more than one standardized row, before deduplication."""
    d = Data(spark, data_dir)
    rows = _conformed(d, cfg.SALES_SPEC)
    payload = [c for c in rows.columns if c not in LINEAGE_COLUMNS]
    return profiling.duplicate_keys(rows, ["product_id", "transaction_date"], payload)


def dedup_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys whose standardized rows disagree, i.e. what
    deduplication discards."""
    d = Data(spark, data_dir)
    rows = _conformed(d, cfg.CUSTOMERS_SPEC)
    return profiling.attribute_conflicts(
        rows, "customer_id", ["customer_name", "phone_number", "postal_code", "is_active"],
        {"names": "customer_name", "phones": "phone_number", "postals": "postal_code"},
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows against standardized rows per entity of the file source."""
    d = Data(spark, data_dir)
    bronze = feed_of_source(d.vendor_feed, cfg.FILE_SOURCE)
    bronze_rows = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    per_entity = None
    for path in ENTITY_SPECS:
        spec = d.spec(path)
        n = standardize(bronze, spec, d.zone(cfg.FILE_SOURCE, spec.entity_name)).agg(F.count(F.lit(1)).alias("silver_rows")).select(
            F.lit(spec.entity_name).alias("entity_name"), "silver_rows")
        per_entity = n if per_entity is None else per_entity.unionByName(n)
    return per_entity.join(F.broadcast(bronze_rows)).select(
        "entity_name", "bronze_rows", "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("removed_rows"),
    )


def redelivered_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose lines reached bronze more than once."""
    return profiling.redelivered_files(Data(spark, data_dir).vendor_feed)


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recorded outcome per source, run kind and spec file."""
    return runlog.latest_status(Data(spark, data_dir).run_log)


def resume_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each incremental source must resume."""
    d = Data(spark, data_dir)
    return runlog.resume_marks(d.run_log, d.control_entries)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database rows each ingestion run missed although they lie below its mark."""
    d = Data(spark, data_dir)
    runs = runlog.successful_ingests(d.run_log, cfg.DB_SOURCE)
    return runlog.late_rows(runs, d.db_extract)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entity keys per source and entity, in one pass."""
    d = Data(spark, data_dir)
    keys = {
        "customers": clean_text(F.col("cust_id")),
        "policies": clean_text(F.col("policy_id")),
        "sales_transactions": sketches.key_or_null(
            clean_text(F.col("prod_id")), parse_timestamp(F.col("transaction_date"))),
    }
    return sketches.approx_distinct(d.vendor_feed, [source_of_feed_file().alias("source_name")], keys)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and high percentiles of database amounts per product category."""
    d = Data(spark, data_dir)
    return sketches.approx_quantiles(d.db_extract, "sub_category", "sales_amt", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file source: rows landed, the newest landing date (from the landed
    file's folder), the newest sale time after standardization (local times
    converted with the sales entity's zone) and the lag in days between the
    two, to spot feeds that keep landing files but stopped carrying new
    sales.  One scan of the feed and one aggregation per source, combined
    map-side.
    """
    d = Data(spark, data_dir)
    feed = d.vendor_feed
    sources = [r["source_name"] for r in feed.select(source_of_feed_file().alias("source_name"))
               .distinct().orderBy("source_name").collect()]
    zones = {}
    for s in sources:
        try:
            zones[s] = d.zone(s, "sales_transactions")
        except LookupError:
            zones[s] = "UTC"
    raw = F.col("transaction_date")
    ts = parse_timestamp(raw)
    local = None
    for s, zone in zones.items():
        converted = wall_time_to_utc(ts, raw, zone)
        local = F.when(source_of_feed_file() == s, converted) if local is None else \
            local.when(source_of_feed_file() == s, converted)
    sale_time = ts if local is None else local.otherwise(ts)
    landed = F.regexp_extract("feed_file", r"^/inbox/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    stats = feed.select(source_of_feed_file().alias("source_name"), landed.alias("landed"),
                        sale_time.alias("sale_time")).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landed").alias("newest_landing"),
        F.max("sale_time").alias("newest_sale"),
    )
    return stats.select(
        "source_name", "rows", "newest_landing", "newest_sale",
        F.datediff("newest_landing", F.to_date("newest_sale")).alias("lag_days"),
    )
