"""The run audit: one row per ingestion run or per spec file of a run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted

AUDIT_SCHEMA = (
    "run_id string, source_name string, run_kind string, entity_name string, "
    "config_file string, status string, error string, record_count bigint, "
    "started_at timestamp, finished_at timestamp, mark_value string"
)
AUDIT_TABLE = "run_log"


@dataclass
class AuditEntry:
    run_id: str
    source_name: str
    run_kind: str
    status: str
    entity_name: str | None = None
    config_file: str | None = None
    error: str | None = None
    record_count: int | None = None
    started_at: datetime | None = None
    finished_at: datetime | None = None
    mark_value: str | None = None

    def row(self) -> tuple:
        return (
            self.run_id, self.source_name, self.run_kind, self.entity_name,
            self.config_file, self.status, self.error, self.record_count,
            self.started_at, self.finished_at, self.mark_value,
        )


def record(spark: SparkSession, lake: Lakehouse, entries: list[AuditEntry]) -> DataFrame:
    """Append audit entries (a handful of metadata rows) to the audit table."""
    df = spark.createDataFrame([e.row() for e in entries], AUDIT_SCHEMA)
    append_counted(df, lake.target(spark, "audit", AUDIT_TABLE))
    return df
