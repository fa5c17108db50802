"""Jobs on whole tables of the lakehouse: gold summaries, history and repair."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions import clean_text
from feedworks.functions.numeric import exact_sum
from feedworks.jobs import config as cfg
from feedworks.jobs.common import Data
from feedworks.jobs.ingestion import DB_COLUMNS, bronze_of_database
from feedworks.jobs.loads import CUSTOMER_COLUMNS, db_customer_versions
from feedworks.operators import runlog
from feedworks.operators.conform import with_periods
from feedworks.operators.history import change_periods
from feedworks.operators.linking import link_records
from feedworks.plans.erasure import erase_keys
from feedworks.plans.run import Run
from feedworks.plans.standardize import standardize
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, replace_table, staged
from feedworks.sources.incremental import BATCH_COLUMN
from feedworks.sources.tables import feed_of_source

SALES_SPECS = {
    cfg.FILE_SOURCE: cfg.SALES_SPEC,
    cfg.ZONED_FILE_SOURCE: cfg.ZONED_SALES_SPEC,
    cfg.DB_SOURCE: cfg.DB_SALES_SPEC,
}


CUSTOMER_SPECS = {
    cfg.FILE_SOURCE: cfg.CUSTOMERS_SPEC,
    cfg.ZONED_FILE_SOURCE: cfg.ZONED_CUSTOMERS_SPEC,
    cfg.DB_SOURCE: cfg.DB_CUSTOMERS_SPEC,
}


def bronze_rows(d: Data, source_name: str) -> DataFrame:
    return d.db_extract if source_name == cfg.DB_SOURCE else feed_of_source(d.vendor_feed, source_name)


def standardized_sales(d: Data, source_name: str) -> DataFrame:
    """The standardized sales of one source, one row per sale."""
    spec = d.spec(SALES_SPECS[source_name])
    return standardize(bronze_rows(d, source_name), spec, d.zone(source_name, spec.entity_name))


def build_gold_monthly_sales(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales of all sources by month, product category and currency, replacing the earlier summary."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    columns = ("transaction_date", "product_category", "currency", "sales_amount")
    sales = reduce(DataFrame.unionByName, [standardized_sales(d, s).select(*columns) for s in SALES_SPECS])
    monthly = (
        with_periods(sales, "transaction_date")
        .withColumn("product_category", clean_text(F.col("product_category")))
        .groupBy("record_year", "record_month", "product_category", "currency")
        .agg(F.count(F.lit(1)).alias("sales"), exact_sum(F.col("sales_amount").cast("double")).alias("total_amount"))
    )
    table = lake.target(spark, "gold", "monthly_sales")
    replace_table(monthly, table)
    return spark.table(table)


def link_customers_across_sources(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Customers that several vendors hold under their own keys, with one master key per person.

    They agree on the postal code, and on the phone number or the name."""
    d = Data(spark, data_dir)
    columns = ("customer_id", "customer_name", "phone_number", "postal_code")
    customers = []
    for source, path in CUSTOMER_SPECS.items():
        spec = d.spec(path)
        found = standardize(bronze_rows(d, source), spec, d.zone(source, spec.entity_name)).select(*columns)
        customers.append(found.where("customer_id <> ''").withColumn("source_name", F.lit(source)))
    links = link_records(staged(reduce(DataFrame.unionByName, customers)), ("source_name", "customer_id"),
                         [("postal_code", "phone_number"), ("postal_code", "customer_name")])
    table = (lake or Lakehouse.isolated(spark)).target(spark, "gold", "customer_links")
    replace_table(links.select("source_name", "customer_id", F.col("master_source_name").alias("master_source"),
                               F.col("master_customer_id").alias("master_id"), "members"), table)
    return spark.table(table)


def build_customer_history(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Each database customer's periods of unchanged standardized values."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    key, *values = CUSTOMER_COLUMNS
    table = lake.target(spark, "silver", "customer_history")
    replace_table(change_periods(db_customer_versions(d), key, "updated_at", "row_id", values), table)
    return spark.table(table)


def recover_missed_db_rows(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Database rows that incremental runs skipped, appended to bronze where they are still missing.

    The saved mark stays as it is. Returns every skipped row."""
    d = Data(spark, data_dir)
    lake = lake or Lakehouse.isolated(spark)
    missed = staged(runlog.missed_by_runs(runlog.successful_ingests(d.run_log, cfg.DB_SOURCE), d.db_extract))
    table = bronze_of_database(spark, d, lake)
    absent = missed
    if spark.catalog.tableExists(table):
        absent = missed.join(spark.table(table).select("row_id"), "row_id", "left_anti").select(*missed.columns)
    recovered = absent.withColumn("batch_no", F.lit(None).cast("int")).withColumn(
        BATCH_COLUMN, F.lit(f"recovered by {Run.start().run_id}"))
    append_counted(recovered, table, [BATCH_COLUMN])
    return missed.select(*DB_COLUMNS)


def entity_freshness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed and sales dated per file source and day, to chart feed delays."""
    d = Data(spark, data_dir)
    counts = []
    for source in (cfg.FILE_SOURCE, cfg.ZONED_FILE_SOURCE):
        landing_day = F.regexp_extract("feed_file", r"^/inbox/[^/]+/([^/]+)/", 1).try_cast("date")
        landed = feed_of_source(d.vendor_feed, source).groupBy(landing_day.alias("day")).agg(
            F.count(F.lit(1)).alias("rows_landed"))
        dated = standardized_sales(d, source).where(F.col("transaction_date").isNotNull()).groupBy(
            F.to_date("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("sales_dated"))
        counts.append(landed.unionByName(dated, allowMissingColumns=True).withColumn("source_name", F.lit(source)))
    return reduce(DataFrame.unionByName, counts).groupBy("source_name", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_landed", "sales_dated")])


def erase_customers(spark: SparkSession, keys: Sequence[str], lake: Lakehouse) -> DataFrame:
    """Erase customers, given by their cleaned keys, from every table that holds their data.

    These are all bronze tables with a ``cust_id`` and all silver, gold and
    quarantine tables with a ``customer_id``. Bronze keeps keys as delivered, so
    they are cleaned before they are compared."""
    raw, cleaned = clean_text(F.col("cust_id")), F.col("customer_id")
    tables = {name: raw for name in lake.tables_with(spark, "bronze", "cust_id")}
    for layer in ("silver", "gold", "quarantine"):
        tables |= {name: cleaned for name in lake.tables_with(spark, layer, "customer_id")}
    return erase_keys(spark, lake, tables, keys)
