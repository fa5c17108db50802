"""The control table: which (source, entity) feeds run, from where, and how.

All operators here are DataFrame transformations over the control rows; only
the resolved rows of one source (a handful) are ever brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CONTROL_SCHEMA = (
    "source_name string, entity_name string, source_type string, source_path string, "
    "target_table string, load_type string, watermark_column string, "
    "last_processed_value string, mapping_config_path string, "
    "transformation_module string, schedule_type string, active_flag boolean, "
    "config_version string, data_quality_threshold double, source_timezone string"
)
CONTROL_COLUMNS = tuple(part.strip().split(" ")[0] for part in CONTROL_SCHEMA.split(","))
SUPPORTED_READERS = {"csv": "csv", "parquet": "parquet", "db": "jdbc"}


class ConfigNotFoundError(LookupError):
    """No active configuration exists for a source."""


def create_control_table(spark: SparkSession, table: str) -> None:
    """Create the control table and its database if absent (no constraint:
    key uniqueness is audited by ``duplicate_control_keys`` instead)."""
    db = table.rsplit(".", 1)[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CONTROL_SCHEMA}) USING parquet")


def register_control_rows(rows: DataFrame, table: str) -> DataFrame:
    """Create the control table if absent and replace its rows with ``rows``,
    typed; returns the table read back."""
    spark = rows.sparkSession
    create_control_table(spark, table)
    typed = conform_control(rows)
    typed.write.insertInto(table, overwrite=True)
    return spark.table(table)


def conform_control(rows: DataFrame) -> DataFrame:
    """Control rows with exactly the control columns and types; columns the
    input lacks are NULL."""
    types = dict(part.strip().split(" ") for part in CONTROL_SCHEMA.split(","))
    present = set(rows.columns)
    return rows.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
        for c in CONTROL_COLUMNS
    ])


def override(df: DataFrame, column: str, cases: Sequence[tuple[Column, object]]) -> DataFrame:
    """Replace ``column`` where a condition holds, first match winning; rows
    matching none (and conditions evaluating to NULL) keep their value."""
    expr = None
    for cond, value in cases:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(F.col(column)))


def active_rows(control: DataFrame, source_name: str) -> DataFrame:
    """Active rows of one source, compared exactly; a NULL flag is inactive."""
    return control.where((F.col("source_name") == F.lit(source_name)) & (F.col("active_flag") == F.lit(True)))


def version_number(c: Column) -> Column:
    """Integer after a leading 'v' of a config version (v10 > v2); NULL when absent."""
    return F.regexp_extract(c, r"^v([0-9]+)", 1).try_cast("decimal(38,0)")


def by_entity(control: DataFrame) -> DataFrame:
    """One active row per (source, trimmed entity): the highest config version,
    remaining ties to the row that sorts first by the other columns.

    The control table holds tens of rows, so this window costs nothing; it
    partitions by the control key, never by data.
    """
    rows = control.where(F.col("active_flag") == F.lit(True)).where(F.col("source_name").isNotNull())
    rows = rows.withColumn("entity_name", F.trim(F.col("entity_name")))
    rows = rows.where(F.col("entity_name").isNotNull() & (F.col("entity_name") != ""))
    others = [c for c in CONTROL_COLUMNS if c not in ("source_name", "entity_name")]
    w = Window.partitionBy("source_name", "entity_name").orderBy(
        version_number(F.col("config_version")).desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in others],
    )
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*CONTROL_COLUMNS)
    )


def first_row(control: DataFrame) -> DataFrame:
    """Per source: the kept row with the smallest entity name, and whether it
    names a spec path ('OK', 'NO_MAPPING_PATH', 'NO_ACTIVE_ROW')."""
    sources = control.where(F.col("source_name").isNotNull()).select("source_name").distinct()
    kept = by_entity(control)
    w = Window.partitionBy("source_name").orderBy(F.col("entity_name").asc())
    first = (
        kept.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("source_name", "entity_name", "mapping_config_path")
    )
    path = F.trim(F.col("mapping_config_path"))
    return sources.join(first, "source_name", "left").select(
        "source_name",
        "entity_name",
        "mapping_config_path",
        F.when(F.col("entity_name").isNull(), "NO_ACTIVE_ROW")
        .when(path.isNull() | (path == ""), "NO_MAPPING_PATH")
        .otherwise("OK")
        .alias("outcome"),
    )


def duplicate_control_keys(control: DataFrame) -> DataFrame:
    """Active (source, trimmed entity) keys held by more than one row."""
    return (
        control.where(F.col("active_flag") == F.lit(True))
        .select("source_name", F.coalesce(F.trim(F.col("entity_name")), F.lit("")).alias("entity_name"))
        .groupBy("source_name", "entity_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def read_outcome(kind: Column, path: Column) -> Column:
    """Whether a source of this trimmed, lower-cased type and trimmed path can be read."""
    return (
        F.when(path.isNull() | (path == ""), "BLANK_PATH")
        .when(kind.isNull() | ~kind.isin(*SUPPORTED_READERS), "UNSUPPORTED_TYPE")
        .otherwise("OK")
    )


def resolve_readers(control: DataFrame) -> DataFrame:
    """Which reader and path each control row needs, or why it cannot be read."""
    typ = F.lower(F.trim(F.col("source_type")))
    path = F.trim(F.col("source_path"))
    outcome = read_outcome(typ, path)
    reader = F.lit(None).cast("string")
    for t, r in SUPPORTED_READERS.items():
        reader = F.when(typ == t, F.lit(r)).otherwise(reader)
    return control.select(
        "source_name",
        "entity_name",
        F.when(outcome == "OK", reader).alias("reader"),
        F.when(outcome == "OK", path).alias("path"),
        outcome.alias("outcome"),
    )


def source_rows(control: DataFrame, source_name: str) -> list[dict]:
    """The resolved (one per entity) rows of a source, as dictionaries.

    Raises ``ValueError`` for a blank name and ``ConfigNotFoundError`` when the
    source has no active entity row.
    """
    name = (source_name or "").strip()
    if not name:
        raise ValueError("source_name must be a non-empty string")
    rows = by_entity(control).where(F.col("source_name") == name).orderBy("entity_name").collect()
    if not rows:
        raise ConfigNotFoundError(f"no active configuration for source {name!r}")
    return [r.asDict() for r in rows]


def first_config(control: DataFrame, source_name: str) -> dict:
    """The single configuration row of a source: its first entity by name.

    Raises ``ValueError`` when the source has no active row or that row
    names no spec path, so a run never starts without specs.
    """
    name = (source_name or "").strip()
    if not name:
        raise ValueError("source_name must be a non-empty string")
    row = first_row(control).where(F.col("source_name") == name).first()
    if row is None or row["outcome"] == "NO_ACTIVE_ROW":
        raise ValueError(f"no active configuration for source {name!r}")
    if row["outcome"] == "NO_MAPPING_PATH":
        raise ValueError(f"the configuration of source {name!r} names no mapping_config_path")
    return source_rows(control, name)[0]
