"""Data-quality reports over raw and standardized feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import clean_text, strip_ws
from feedworks.operators.names import col


def column_profile(df: DataFrame, group: Column, columns: Sequence[str], group_name: str) -> DataFrame:
    """Per group and column: rows, NULLs, blanks (empty after trimming white
    space) and distinct non-NULL values.

    The columns are unpivoted into (group, column, value) and counted per
    value first (a hash aggregation, combined map-side, so a value held by a
    third of the rows costs one row per task); the second aggregation then
    sums one row per distinct value.  No task ever holds all values of a
    column, and no row is expanded per aggregate.
    """
    long = df.select(group.alias(group_name), *[col(c).cast("string").alias(c) for c in columns]).unpivot(
        [group_name], list(columns), "column_name", "value"
    )
    per_value = long.groupBy(group_name, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    return per_value.groupBy(group_name, "column_name").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (strip_ws(v) == ""), n)), F.lit(0)).cast("bigint").alias("blank_count"),
        F.count(v).alias("distinct_count"),
    )


def key_collisions(df: DataFrame, key: str) -> DataFrame:
    """Cleaned key values reached from more than one distinct raw spelling."""
    cleaned = clean_text(col(key))
    return (
        df.select(col(key).alias("raw"), cleaned.alias("cleaned_key"))
        .where(F.col("cleaned_key").isNotNull())
        .groupBy("cleaned_key")
        .agg(F.count_distinct("raw").alias("raw_variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("raw_variants") > 1)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row count and the number of
    distinct rows (over ``payload``, NULLs equal) among them."""
    row = F.struct(*[col(c) for c in payload])
    return (
        df.groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def attribute_conflicts(df: DataFrame, key: str, attributes: Sequence[str], counted: dict[str, str]) -> DataFrame:
    """Keys whose rows disagree on attributes: rows, versions (distinct
    attribute combinations, NULLs equal) and per-attribute distinct counts."""
    version = F.struct(*[col(c) for c in attributes])
    return (
        df.groupBy(col(key))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("versions"),
            *[F.count_distinct(col(c)).alias(alias) for alias, c in counted.items()],
        )
        .where(F.col("versions") > 1)
    )


def redelivered_files(df: DataFrame, file_col: str = "feed_file", line_col: str = "line_no") -> DataFrame:
    """Files in which some line number reached bronze more than once."""
    per_line = df.groupBy(col(file_col), col(line_col)).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy(file_col)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("copies").alias("row_count"),
            F.max("copies").alias("max_copies"),
        )
        .where(F.col("max_copies") > 1)
    )


def present(raw: Column) -> Column:
    """A raw value counts as present when non-NULL and not blank."""
    return raw.isNotNull() & (strip_ws(raw.cast("string")) != "")


def header_drift(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Compare each file's header (line 1) with the expected columns, names
    compared ignoring case: missing names (expected order), extra names
    (lower-cased, header order), whether shared names are reordered, whether
    some name is not lower case, and whether the file starts with a
    byte-order mark."""
    bom = "﻿"
    exp = F.array(*[F.lit(e) for e in expected])
    head = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(F.col("line"), "^" + bom, "")
    names = F.transform(F.split(text, ","), lambda n: strip_ws(n))
    low = F.transform(F.col("names"), lambda n: F.lower(n))
    shared_header = F.filter(F.col("low"), lambda n: F.array_contains(exp, n))
    shared_expected = F.filter(exp, lambda e: F.array_contains(F.col("low"), e))
    return head.select("file_path", names.alias("names"), F.col("line").startswith(bom).alias("has_bom")).select(
        "file_path", "names", "has_bom", low.alias("low"),
    ).select(
        "file_path",
        F.filter(exp, lambda e: ~F.array_contains(F.col("low"), e)).alias("missing"),
        F.filter(F.col("low"), lambda n: ~F.array_contains(exp, n)).alias("extra"),
        (shared_header != shared_expected).alias("reordered"),
        F.exists(F.col("names"), lambda n: n != F.lower(n)).alias("case_differs"),
        "has_bom",
    )
