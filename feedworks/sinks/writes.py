"""Writes that count what they write in the same pass."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.session import ensure_checkpoint_dir


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def ensure_table(spark: SparkSession, table: str, schema: StructType, partition_by: Sequence[str] = (), fmt: str = "parquet",
                 buckets: tuple[Sequence[str], int] | None = None) -> None:
    """Create the table without rows if it is absent. ``buckets`` names columns
    by which its rows are dealt into a number of buckets, for joins by them.

    Writes only ever insert, so a first write that is stopped leaves a table
    that the next run can fill, not files that block its creation.
    """
    if spark.catalog.tableExists(table):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    dealt = f" CLUSTERED BY ({', '.join(f'`{c}`' for c in buckets[0])}) INTO {buckets[1]} BUCKETS" if buckets else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {fmt}{parts}{dealt}")


def shared_columns(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns of a table that several sources share: those that
    ``df`` lacks are NULL, and those that the table lacks are added to it."""
    spark = df.sparkSession
    ensure_table(spark, table, df.schema, partition_by)
    known = spark.table(table).schema
    new = [f for f in df.schema if f.name not in known.names]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in known if f.name not in df.columns})


def stage(df: DataFrame) -> str:
    """Write ``df`` to a new folder below the session's checkpoint folder; returns its path."""
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    folder = f"{root.rstrip('/')}/staged-{uuid.uuid4()}"
    df.write.parquet(folder)
    return folder


def staged(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the session's checkpoint folder and read
    back, so that several writes from them compute them once."""
    return df.sparkSession.read.schema(df.schema).parquet(stage(df))


def _matching_columns(df: DataFrame, table_columns: list[str], table: str) -> list[str]:
    """The table's columns, after checking the frame brings no column the
    table lacks (which an insert by position would silently drop)."""
    extra = [c for c in df.columns if c not in table_columns]
    if extra:
        raise ValueError(f"columns {extra} are not in table {table}")
    return table_columns


def _checked(table: str | None) -> str:
    name = (table or "").strip()
    if not name:
        raise ValueError("a target table name must be a non-empty string")
    return name


def append_counted(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> int:
    """Append to a catalog table, creating it on the first write, and return
    the number of rows written, counted by an observation on the write
    itself rather than a second pass."""
    table = _checked(table)
    spark = df.sparkSession
    counted, obs = _observed(df, "append")
    ensure_table(spark, table, df.schema, partition_by, fmt)
    cols = _matching_columns(df, spark.table(table).columns, table)
    counted.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(table)
    return int(obs.get.get("rows", 0))


def replace_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str], fmt: str = "parquet",
    reloaded: str | None = None,
) -> int:
    """Overwrite only the partitions ``df`` holds rows for, and ``reloaded``,
    the value of the one partition column whose rows are replaced even by none.

    Used for sources sharing a table partitioned by ``source_name``: a full
    reload of one source swaps its own partition and leaves other sources'
    rows untouched (dynamic partition overwrite).
    """
    table = _checked(table)
    spark = df.sparkSession
    ensure_table(spark, table, df.schema, partition_by, fmt)
    counted, obs = _observed(df, "replace")
    overwrite_partitions(counted, table)
    rows = int(obs.get.get("rows", 0))
    if not rows and reloaded is not None:
        value = reloaded.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_by[0]} = '{value}')")
    return rows


_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_overwrite_lock = threading.Lock()


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert into an existing partitioned table, replacing only the
    partitions ``df`` holds rows for (columns matched by name).

    Inserts into catalog tables take the overwrite mode from the session, not
    from writer options, so the mode is switched to dynamic for this write
    alone, under a lock, and restored afterwards.
    """
    spark = df.sparkSession
    cols = _matching_columns(df, spark.table(table).columns, table)
    with _overwrite_lock:
        prior = spark.conf.get(_OVERWRITE_MODE, None)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            df.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(table, overwrite=True)
        finally:
            if prior is None:
                spark.conf.unset(_OVERWRITE_MODE)
            else:
                spark.conf.set(_OVERWRITE_MODE, prior)


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> int:
    """Replace a table's rows (a full reload of a table one source owns),
    creating it if absent; returns the rows written."""
    table = _checked(table)
    spark = df.sparkSession
    ensure_table(spark, table, df.schema, partition_by, fmt)
    counted, obs = _observed(df, "reload")
    cols = _matching_columns(df, spark.table(table).columns, table)
    counted.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(table, overwrite=True)
    return int(obs.get.get("rows", 0))
