"""Jobs on a source that delivers full extracts of its customers and policies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.jobs import config as cfg
from feedworks.jobs.common import Data
from feedworks.operators import snapshots
from feedworks.operators.conform import add_lineage, conform
from feedworks.operators.quality import References, Unique, check_between_rows
from feedworks.operators.specs import EntitySpec
from feedworks.plans import extracts
from feedworks.plans.run import Run
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, replace_table, staged

# Columns of either extract; a file holds some of them.
EXTRACT_COLUMNS = ("cust_id", "cust_name", "phone", "postal", "remark", "policy_id", "product_id", "start_date")
CUSTOMERS = EntitySpec(
    None, "customers", (("cust_id", "customer_id"), ("cust_name", "customer_name"), ("phone", "phone_number"), ("postal", "postal_code")),
    data_types=tuple((c, "string") for c in ("customer_id", "customer_name", "phone_number", "postal_code")),
    primary_keys=("customer_id",), semantic_types=(("phone_number", "phone"), ("postal_code", "postal")))
POLICIES = EntitySpec(
    None, "policies", (("policy_id", "policy_id"), ("cust_id", "customer_id"), ("product_id", "product_id"), ("start_date", "policy_start_date")),
    data_types=(("policy_id", "string"), ("customer_id", "string"), ("product_id", "string"), ("policy_start_date", "date")),
    primary_keys=("policy_id",), semantic_types=(("policy_start_date", "date"),))
POLICY_COLUMNS = ("policy_id", "customer_id", "product_id", "policy_start_date")


def apply_full_extracts(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The customer history of a source that sends all its customers every time.

    Each extract is compared with the one before it. The differences are logged,
    and the log gives every customer's periods of unchanged values."""
    lines, lake, run = Data(spark, data_dir).extract_lines, lake or Lakehouse.isolated(spark), Run.start()
    bronze, log = lake.target(spark, "bronze", cfg.EXTRACT_SOURCE), lake.target(spark, "silver", f"{cfg.EXTRACT_SOURCE}_customer_changes")
    for day, path in extracts.extract_files(lines, cfg.EXTRACT_SOURCE, "customers"):
        extract = extracts.land_extract(lines, path, day, "customers", EXTRACT_COLUMNS, bronze)
        extracts.apply_extract(spark, extract, day, CUSTOMERS, cfg.EXTRACT_SOURCE, log, run, lake)
    key, *values = (target for _, target in CUSTOMERS.column_mappings)
    history = lake.target(spark, "silver", f"{cfg.EXTRACT_SOURCE}_customer_history")
    replace_table(snapshots.periods(spark.table(log), key, values, extracts.DAY), history)
    return spark.table(history)


PLACE = ((extracts.DAY, extracts.DAY), ("line_no", "line_no"))


def _delivered(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every delivered row standardized, with the day and line it came in."""
    return conform(rows, EntitySpec(None, None, PLACE + spec.column_mappings, spec.data_types, semantic_types=spec.semantic_types))


def validate_extract_policies(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every delivered policy with the rules it fails: once per extract, and of a customer in the same day's extract.

    Good policies go to silver, the others to quarantine."""
    lines, lake, run = Data(spark, data_dir).extract_lines, lake or Lakehouse.isolated(spark), Run.start()
    bronze = lake.target(spark, "bronze", cfg.EXTRACT_SOURCE)
    landed = {name: reduce(DataFrame.unionByName, [
        extracts.land_extract(lines, path, day, name, EXTRACT_COLUMNS, bronze)
        for day, path in extracts.extract_files(lines, cfg.EXTRACT_SOURCE, name)]) for name in ("customers", "policies")}
    checked = staged(check_between_rows(_delivered(landed["policies"], POLICIES), [
        Unique("unique_policy", (extracts.DAY, "policy_id")),
        References("known_customer", (extracts.DAY, "customer_id"), _delivered(landed["customers"], CUSTOMERS))]))
    good = F.size("failed_rules") == 0
    stamp = lambda rows: add_lineage(rows, cfg.EXTRACT_SOURCE, run.run_id, run.run_ts)
    append_counted(stamp(checked.where(good).select(*POLICY_COLUMNS)), lake.target(spark, "silver", "policies"), ["source_name"])
    append_counted(stamp(checked.where(~good)), lake.target(spark, "quarantine", "policies"), ["source_name"])
    return checked.select(extracts.DAY, "line_no", *POLICY_COLUMNS, "failed_rules")


def orphan_policy_report(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Delivered policies whose customer the same day's extract lacks, and the last day that customer was listed.

    No such day means a wrong key; an earlier or later one a customer who left or whose files came apart."""
    lake = lake or Lakehouse.isolated(spark)
    policies = validate_extract_policies(spark, data_dir, lake)
    landed = spark.table(lake.table("bronze", cfg.EXTRACT_SOURCE)).where("extract_name = 'customers'")
    days = _delivered(landed, CUSTOMERS).where("customer_id <> ''").groupBy("customer_id").agg(F.max(extracts.DAY).alias("customer_known_on"))
    return policies.where(F.array_contains("failed_rules", "known_customer")).join(days, "customer_id", "left").select(
        extracts.DAY, "line_no", "policy_id", "customer_id", "customer_known_on")
