"""The history of changing records as periods of equal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.names import col

BEFORE_ALL_MONTHS = -1


def _month(at: Column) -> Column:
    return F.coalesce(F.year(at) * 12 + F.month(at), F.lit(BEFORE_ALL_MONTHS))


def _beside(rows: DataFrame, key: str, found: Column, seen: Column) -> DataFrame:
    """Per key and month, ``seen`` from the nearest other month that ``found`` looks at."""
    months = rows.groupBy(key, "month").agg(found.alias("found"))
    beside = months.select(F.col(key).alias("other_key"), F.col("month").alias("other_month"), seen.alias("beside"))
    same = F.col(key).eqNullSafe(F.col("other_key")) & (F.col("month") == F.col("other_month"))
    return rows.join(beside, same).drop("other_key", "other_month")


def change_periods(versions: DataFrame, key: str, at: str, tie: str, values: Sequence[str]) -> DataFrame:
    """One row per period in which a key's ``values`` stayed the same: the key,
    the values, ``valid_from``, ``valid_to`` (NULL for the last) and ``is_current``.

    Versions are ordered by ``at``, NULL before every time; of versions at the
    same time the one with the greatest ``tie`` counts. NULL values are equal
    to each other, and values that return after a change open a new period.

    Versions are compared within a month of a key; what one month passes to
    the next is a row per key and month. A key that holds much of the table is
    so spread over tasks by time.
    """
    rows = versions.groupBy(col(key), col(at).alias("at")).agg(
        F.max_by(F.struct(*[col(v) for v in values]), col(tie)).alias("state"))
    rows = rows.withColumn("month", _month(F.col("at")))
    in_month = Window.partitionBy(key, "month").orderBy(F.col("at").asc_nulls_first())
    by_month = Window.partitionBy(key).orderBy("month")

    last_state = F.max_by("state", F.struct("at"))
    rows = _beside(rows, key, last_state, F.lag("found").over(by_month))
    before = F.coalesce(F.lag("state").over(in_month), F.col("beside"))
    starts = rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("state"))).drop("before", "beside")

    starts = _beside(starts, key, F.min("at"), F.lead("found").over(by_month))
    until = F.coalesce(F.lead("at").over(in_month), F.col("beside"))
    return starts.select(
        key, *[F.col(f"state.`{v}`").alias(v) for v in values], F.col("at").alias("valid_from"), until.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
