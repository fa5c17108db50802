"""Appending only rows whose key a table does not hold yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.sinks.writes import append_counted, ensure_table


def absent_rows(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` no row of ``table`` has, NULL equal to NULL.

    Keys without a NULL are compared by plain equality. A table that is bucketed
    by the keys is then read as it lies, and only the new rows are shuffled. The
    few keys with a NULL are compared apart.
    """
    known = table.select(*keys)
    for i in range(len(keys)):
        known = known.withColumnRenamed(keys[i], f"known{i}")
    pairs = [(F.col(k), F.col(f"known{i}")) for i, k in enumerate(keys)]
    whole, held = F.lit(True), F.lit(True)
    equal, alike = F.lit(True), F.lit(True)
    for new, old in pairs:
        whole, held = whole & new.isNotNull(), held & old.isNotNull()
        equal, alike = equal & (new == old), alike & new.eqNullSafe(old)
    return rows.where(whole).join(known.where(held), equal, "left_anti").unionByName(
        rows.where(~whole).join(known.where(~held), alike, "left_anti"))


def append_absent(rows: DataFrame, table: str, keys: Sequence[str], source_name: str, buckets: int) -> int:
    """Append the rows of a source whose ``keys`` its part of ``table`` lacks; returns how many.

    ``rows`` hold each key once. A table that does not exist yet is created with
    ``buckets`` of the keys, beside the partition of each source. One write
    appends everything, so a run that is stopped and repeated adds no row twice.
    """
    spark = rows.sparkSession
    ensure_table(spark, table, rows.schema, ["source_name"], buckets=(keys, buckets))
    new = absent_rows(rows, spark.table(table).where(F.col("source_name") == source_name), keys)
    return append_counted(new.repartition(buckets, *keys), table)
