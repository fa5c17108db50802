"""Packing the small files that frequent appends leave in a partitioned table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedworks.sources.tables import path_of_file

#: Bytes below which a file is small, and how much goes into a packed one at least. Rows
#: take several times that room on their way to the task that writes them.
SMALL, PACKED = 64 << 20, 80 << 20
#: Rows can take less room once they are packed. Files that turn out small are packed again, in so many passes at most.
PASSES = 3
#: How the catalog names the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_files(spark: SparkSession, table: str, partitions: Sequence[str], small: int = SMALL) -> DataFrame:
    """Per partition of a table: its ``rows``, ``files``, small files and ``bytes``.

    Files tell their size along with their rows, so no column is read."""
    name, size = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    files = spark.table(table).select(*partitions, name, size).groupBy(*partitions, "file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return files.groupBy(*partitions).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                          F.count_if(F.col("size") < small).alias("small"), F.sum("size").alias("bytes"))


def compact_partitions(spark: SparkSession, table: str, partitions: Sequence[str], small: int = SMALL, packed: int = PACKED) -> DataFrame:
    """Rewrite the partitions that hold several files under ``small`` bytes into files of about ``packed``.

    Other partitions stay as they are. The packed files are written to a new
    folder in one job. Only once that is complete does the catalog point the
    partitions to it, one by one, so a job that is stopped at any time leaves
    every partition whole. The earlier files are no longer read and left for the
    owner of the table to remove. Nothing else may write to these partitions
    meanwhile. Returns ``rows``, ``files_before`` and ``files_after`` per partition.
    """
    def files() -> DataFrame:
        found = partition_files(spark, table, partitions, small)
        return spark.createDataFrame(found.collect(), found.schema)  # a row per partition

    before = now = files()
    parts = F.least("files", F.greatest(F.floor(F.col("bytes") / packed), F.lit(1))).alias("parts")
    for _ in range(PASSES):
        scattered = now.where("small > 1").select(*partitions, parts).collect()
        if not scattered:
            break
        folder = f"{_location(spark, table)}_packed_{uuid.uuid4().hex[:10]}"
        _pack(spark.table(table), scattered, partitions, folder)
        _point(spark, table, partitions, folder)
        now = files()
    report = before.select(*partitions, "rows", F.col("files").alias("files_before"))
    after = now.select(*partitions, F.col("files").alias("files_after"))
    return report.join(after, [report[c].eqNullSafe(after[c]) for c in partitions]).select(report["*"], "files_after")


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def _pack(rows: DataFrame, scattered: list[Row], partitions: Sequence[str], folder: str) -> None:
    """Write the rows of the scattered partitions, each dealt evenly into its number of parts.

    Every part has a task of its own, so no task reads more than one file's rows."""
    firsts = [0, *accumulate(r["parts"] for r in scattered)]
    schema = StructType([*(rows.schema[c] for c in partitions), *(StructField(c, LongType()) for c in ("_parts", "_first"))])
    todo = rows.sparkSession.createDataFrame([(*(r[c] for c in partitions), r["parts"], first) for r, first in zip(scattered, firsts)], schema)
    alike = [rows[c].eqNullSafe(todo[c]) for c in partitions]
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = rows.withColumn("_place", place).join(F.broadcast(todo), alike).drop(*(todo[c] for c in partitions))
    part = (F.col("_first") + F.pmod("_place", "_parts")).cast("int")
    dealt.repartitionById(firsts[-1], part).select(*rows.columns).write.partitionBy(*partitions).parquet(folder)


def _point(spark: SparkSession, table: str, partitions: Sequence[str], folder: str) -> None:
    """Let the catalog read every partition written to ``folder`` from there."""
    packed = spark.read.schema(spark.table(table).schema).parquet(folder)
    files = packed.groupBy(*partitions).agg(F.min("_metadata.file_path").alias("file"))
    place = F.regexp_replace(path_of_file("file"), "/[^/]*$", "")
    for *values, place in files.select(*(F.col(c).cast("string") for c in partitions), place).collect():
        spec = ", ".join(f"`{c}` = {_quoted(NO_VALUE if v is None else v)}" for c, v in zip(partitions, values))
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_quoted(place)}")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
