"""Erasing rows from tables on request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.plans.run import now
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, replace_table, stage

STATE_TABLE = "erasures"
STATE_SCHEMA = "table_name string, kept_rows_folder string, finished boolean, saved_at timestamp"
REPORT_SCHEMA = "table_name string, removed_rows bigint, kept_rows bigint"


def _save(spark: SparkSession, lake: Lakehouse, table: str, folder: str, finished: bool) -> None:
    row = spark.createDataFrame([(table, folder, finished, now())], STATE_SCHEMA)
    append_counted(row, lake.target(spark, "state", STATE_TABLE))


def _unfinished(spark: SparkSession, lake: Lakehouse, table: str) -> str | None:
    """Folder with the rows to keep of an erasure that was stopped."""
    state = lake.target(spark, "state", STATE_TABLE)
    if not spark.catalog.tableExists(state):
        return None
    last = F.max_by(F.struct("kept_rows_folder", "finished"), F.struct("saved_at", "finished"))
    row = spark.table(state).where(F.col("table_name") == table).agg(last.alias("last")).first()["last"]
    return None if row is None or row["finished"] else row["kept_rows_folder"]


def _keep_only(spark: SparkSession, lake: Lakehouse, table: str, folder: str) -> None:
    target = spark.table(table)
    replace_table(spark.read.schema(target.schema).parquet(folder), table)
    _save(spark, lake, table, folder, True)


def erase_rows(spark: SparkSession, lake: Lakehouse, table: str, unwanted: Column) -> tuple[int, int]:
    """Remove the rows of ``table`` for which ``unwanted`` is true; returns how
    many were removed and kept.

    The rows to keep are written aside before the table is overwritten with
    them. If that is stopped, the next erasure of the table first completes it
    from there, so no other row is lost; nothing else may write to the table
    in between. A table without such rows is not rewritten.
    """
    folder = _unfinished(spark, lake, table)
    if folder is not None:
        _keep_only(spark, lake, table, folder)
    rows, gone = spark.table(table), F.coalesce(unwanted, F.lit(False))
    removed, kept = rows.agg(F.count_if(gone), F.count_if(~gone)).first()
    if removed:
        folder = stage(rows.where(~gone))
        _save(spark, lake, table, folder, False)
        _keep_only(spark, lake, table, folder)
    return removed, kept


def erase_keys(spark: SparkSession, lake: Lakehouse, tables: Mapping[str, Column], keys: Sequence[str]) -> DataFrame:
    """Erase the rows of given keys from several tables.

    ``tables`` maps each ``layer.table`` to the expression of its key in the
    form in which ``keys`` are written. Rows with a NULL key stay. Returns
    ``(table_name, removed_rows, kept_rows)`` per table.
    """
    counts = [(name, *erase_rows(spark, lake, lake.resolve_name(spark, name), key.isin(list(keys))))
              for name, key in tables.items()]
    return spark.createDataFrame(counts, REPORT_SCHEMA)
