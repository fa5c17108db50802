"""Sources that deliver full extracts: every file lists all rows of its day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import snapshots
from feedworks.operators.conform import conform
from feedworks.operators.dedup import deduplicate
from feedworks.operators.specs import EntitySpec
from feedworks.plans.run import Run, now
from feedworks.sinks import audit
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, ensure_table, overwrite_partitions
from feedworks.sources import csv_lines

DAY = "extract_day"
DELIVERY = [DAY, "extract_name"]
CHANGES_TABLE = "extract_changes"
CHANGES_SCHEMA = "run_id string, source_name string, extract_day date, new_rows bigint, changed_rows bigint, deleted_rows bigint"


def extract_files(lines: DataFrame, source_name: str, name: str) -> list[tuple[date, str]]:
    """``(day, file_path)`` of a source's extracts of one name, ``/inbox/<source>/<day>/<name>.csv``, in order of day."""
    day = F.regexp_extract("file_path", rf"^/inbox/{source_name}/([^/]+)/{name}\.csv$", 1).try_cast("date")
    files = lines.where((F.col("line_no") == 1) & day.isNotNull()).select(day.alias("day"), "file_path")
    return [tuple(r) for r in files.distinct().orderBy("day").collect()]  # a row per file


def land_extract(lines: DataFrame, file_path: str, day: date, name: str, columns: Sequence[str], table: str) -> DataFrame:
    """Add one extract's rows to its source's bronze table and return them, read back.

    Each file has a partition of its own, which a repeated load replaces."""
    spark = lines.sparkSession
    rows = csv_lines.to_rows(lines.where(F.col("file_path") == file_path), columns)
    rows = rows.withColumns({DAY: F.lit(day), "extract_name": F.lit(name)})
    ensure_table(spark, table, rows.schema, DELIVERY)
    overwrite_partitions(rows, table)
    return spark.table(table).where((F.col(DAY) == F.lit(day)) & (F.col("extract_name") == name))


def apply_extract(
    spark: SparkSession, extract: DataFrame, day: date, spec: EntitySpec, source_name: str, log: str, run: Run, lake: Lakehouse,
) -> dict[str, int]:
    """Compare an extract with what the extracts before it left, and add the changes to the table ``log``.

    The extract is standardized by ``spec`` and kept to one row per key; rows
    without a key are left out. Applying a day again replaces its changes. The
    numbers of new, changed and deleted rows go to the audit and are returned.
    """
    (key,), started = spec.primary_keys, now()
    snapshot = deduplicate(conform(extract, spec), [key]).where(F.col(key) != "")
    values = [c for c in snapshot.columns if c != key]
    empty = snapshot.select("*", F.lit(False).alias("gone"), F.lit("").alias("change"), F.lit(day).alias(DAY))
    ensure_table(spark, log, empty.schema, [DAY])
    before = snapshots.known_rows(spark.table(log).where(F.col(DAY) < F.lit(day)), key, values, DAY)
    changes = snapshots.snapshot_changes(before, snapshot, key, values).withColumn(DAY, F.lit(day))
    kinds = (snapshots.NEW, snapshots.CHANGED, snapshots.DELETED)
    seen = Observation("changes")
    overwrite_partitions(changes.observe(seen, *(F.count_if(F.col("change") == k).alias(k) for k in kinds)), log)
    counts = {k: int(seen.get.get(k, 0)) for k in kinds}
    if not any(counts.values()):
        spark.sql(f"ALTER TABLE {log} DROP IF EXISTS PARTITION ({DAY} = DATE'{day}')")
    append_counted(spark.createDataFrame([(run.run_id, source_name, day, *counts.values())], CHANGES_SCHEMA), lake.target(spark, "audit", CHANGES_TABLE))
    audit.record(spark, lake, [audit.AuditEntry(run.run_id, source_name, "standardize", "SUCCESS", spec.entity_name,
                                                record_count=sum(counts.values()), started_at=started, finished_at=now())])
    return counts
