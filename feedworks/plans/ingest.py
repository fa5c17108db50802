"""Ingestion runs: landed files and database sources into bronze."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.control import active_rows
from feedworks.plans.run import Run, now
from feedworks.sinks import audit
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, replace_table
from feedworks.sources import csv_lines

RUN_COLUMN = "ingest_run_id"


def source_paths(control: DataFrame, source_name: str) -> dict[str, list[str]]:
    """Trimmed source paths of a source's active rows by bronze target
    (``bronze.<source>`` where the rows name none). A path that several
    entities share is read once, into the first target that they name."""
    name = (source_name or "").strip()
    if not name:
        raise ValueError("source_name must be a non-empty string")
    named: dict[str, set[str]] = {}
    for row in active_rows(control, source_name).select("source_path", "target_table").collect():
        if path := (row["source_path"] or "").strip():
            named.setdefault(path, set()).add((row["target_table"] or "").strip())
    targets: dict[str, list[str]] = {}
    for path in sorted(named):
        targets.setdefault(min(named[path] - {""}, default=f"bronze.{source_name}"), []).append(path)
    return targets


def lines_under(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Lines of every file under any of the folders, each file once."""
    cond = F.lit(False)
    for f in folders:
        cond = cond | F.col("file_path").startswith(f if f.endswith("/") else f + "/")
    return lines.where(cond)


def ingest_files(
    spark: SparkSession,
    lines: DataFrame,
    control: DataFrame,
    source_name: str,
    columns: Sequence[str],
    run: Run,
    lake: Lakehouse,
    replace: bool = False,
) -> tuple[DataFrame, int]:
    """Load one file source's landed CSV files into its bronze table.

    Values stay text, unchanged; columns are matched by each file's header.
    The rows are appended to their control row's target (``bronze.<source>``
    when blank), which is partitioned by the run id, counted on the write, and
    the run is recorded in the audit.  A full load appends by default; with
    ``replace`` it replaces the source's bronze table instead.  Returns the
    rows this run wrote, read back.
    """
    targets = source_paths(control, source_name)
    if not targets:
        raise ValueError(f"source {source_name!r} has no active row with a source_path")
    written, total = [], 0
    for target, paths in targets.items():
        started = now()
        table = lake.resolve_name(spark, target)
        landed = lines_under(lines, paths)
        # The header rows are read once: persisted for the size check and the
        # broadcast, released after the write.
        heads = csv_lines.headers(landed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = csv_lines.to_rows(landed, columns, heads=heads).withColumn(RUN_COLUMN, F.lit(run.run_id))
            write = replace_table if replace else append_counted
            count = write(rows, table, [RUN_COLUMN])
        finally:
            heads.unpersist()
        audit.record(spark, lake, [audit.AuditEntry(
            run.run_id, source_name, "ingest", "SUCCESS", None, None, None, count, started, now(),
        )])
        total += count
        written.append(spark.table(table).where(F.col(RUN_COLUMN) == run.run_id).select("feed_file", "line_no", *columns))
    return reduce(DataFrame.unionByName, written), total


def read_bronze(spark: SparkSession, lake: Lakehouse, source_name: str, run_id: str | None = None) -> DataFrame:
    """A source's bronze table, optionally only the rows one run wrote."""
    df = spark.table(lake.resolve_name(spark, f"bronze.{source_name}"))
    return df if run_id is None else df.where(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)
