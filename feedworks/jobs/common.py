"""Shared plumbing of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators.control import source_rows
from feedworks.operators.specs import EntitySpec
from feedworks.plans.standardize import entity_zone
from feedworks.session import use_utc
from feedworks.sources.tables import table


class Data:
    """The tables of one data folder, read lazily by name.

    Configuration lookups (control rows of a source, spec files) are small
    and asked for repeatedly while a job is planned, so each is fetched once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self._specs: dict[str, EntitySpec] = {}
        self._bodies: dict[str, str | None] = {}
        self._rows: dict[str, list[dict]] = {}
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = table(self.spark, self.folder, name)
        return self._tables[name]

    def spec(self, path: str) -> EntitySpec:
        """A spec file by path; the spec files (a small configuration table)
        are fetched together on first use."""
        if not self._bodies:
            self._bodies.update(
                (r["spec_path"], r["body"]) for r in self.entity_specs.select("spec_path", "body").collect())
        if path not in self._specs:
            if path not in self._bodies:
                raise FileNotFoundError(f"no spec file {path}")
            self._specs[path] = EntitySpec.parse(self._bodies[path], path)
        return self._specs[path]

    def rows(self, source_name: str) -> list[dict]:
        if source_name not in self._rows:
            self._rows[source_name] = source_rows(self.control_entries, source_name)
        return self._rows[source_name]

    def zone(self, source_name: str, entity_name: str | None) -> str:
        """Zone of an entity's local times, from its control row."""
        return entity_zone(self.rows(source_name), entity_name)

    def control_row(self, source_name: str, entity_name: str) -> dict:
        for r in self.rows(source_name):
            if r["entity_name"] == entity_name:
                return r
        raise LookupError(f"no active control row for {source_name}/{entity_name}")
