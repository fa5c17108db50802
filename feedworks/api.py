"""Object-style entry points for teams used to configuration loaders,
ingestion and standardizer objects.

    loader = ConfigLoader(spark, "config.control_table")
    configs = loader.load_config("fernhill_files")        # {entity: control row}
    ingestion = Ingestion(spark)
    df = ingestion.read(configs["customers"])
    ingestion.write(df, configs["customers"])
    clean = Standardizer(spark).transform(df, {"mapping_config_path": "/specs/customers.json",
                                               "source_timezone": "UTC",
                                               "add_derived_columns": True})

Each is a thin layer over the DataFrame operators of this package.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import control
from feedworks.operators.conform import with_periods
from feedworks.operators.specs import EntitySpec
from feedworks.plans.standardize import standardize
from feedworks.session import use_utc
from feedworks.sinks.writes import append_counted
from feedworks.sources.readers import read_source

ConfigNotFoundError = control.ConfigNotFoundError


class ConfigLoader:
    """Active configuration rows of a source from a control table."""

    def __init__(self, spark: SparkSession, table_name: str = "config.control_table") -> None:
        self.spark = spark
        self.table_name = table_name

    def load_config(self, source_name: str) -> dict[str, dict[str, Any]]:
        """``{entity_name: row}`` of the source's active rows, one per entity
        (highest config version).  Raises ``ValueError`` for a blank name and
        ``ConfigNotFoundError`` when nothing is active."""
        rows = control.source_rows(self.spark.table(self.table_name), source_name)
        return {r["entity_name"]: r for r in rows}


class Ingestion:
    """Read a configured source and append it to its target table."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def read(self, config: dict[str, Any], table: str | None = None, properties: dict | None = None) -> DataFrame:
        """Open the source a control row describes (csv with a header row,
        parquet, or a database table for ``db``)."""
        return read_source(self.spark, config.get("source_type"), config.get("source_path"), table, properties)

    def write(self, df: DataFrame, config: dict[str, Any]) -> int:
        """Append to the row's ``target_table`` (``bronze.<source>`` when
        blank); returns the rows written."""
        target = (config.get("target_table") or "").strip()
        if not target:
            source = (config.get("source_name") or "").strip()
            if not source:
                raise ValueError("config needs a target_table or a source_name")
            target = f"bronze.{source}"
        if "." in target:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.rsplit('.', 1)[0]}")
        return append_counted(df, target)


class Standardizer:
    """Apply an entity spec file to a frame: conform, keep one row per key,
    and optionally add record year and month."""

    def __init__(self, spark: SparkSession | None = None) -> None:
        self.spark = spark or SparkSession.getActiveSession()

    def load_spec(self, path: str) -> EntitySpec:
        """Read a spec file (a small configuration file) and parse it."""
        body = self.spark.read.text(path, wholetext=True).first()
        return EntitySpec.parse(None if body is None else body[0], path)

    def transform(self, df: DataFrame, config: dict[str, Any]) -> DataFrame:
        use_utc(self.spark)
        spec = self.load_spec(config["mapping_config_path"])
        out = standardize(df, spec, config.get("source_timezone") or "UTC", bool(config.get("strict", False)))
        if config.get("add_derived_columns"):
            column = config.get("period_column") or _first_time_column(out)
            if column is not None:
                out = with_periods(out, column)
        return out


def _first_time_column(df: DataFrame) -> str | None:
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz", "date"):
            return f.name
    return None


__all__ = ["ConfigLoader", "ConfigNotFoundError", "Ingestion", "Standardizer"]
