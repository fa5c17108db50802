"""Changes between full snapshots of a source, and the history they add up to.

A source that always delivers everything tells no changes: they follow from
comparing each snapshot with what was known before. Only changes are kept, as a
log ``(key, values, on, gone)``, so a snapshot in which little changed adds little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.names import col

NEW, CHANGED, DELETED = "new", "changed", "deleted"


def _state(values: Sequence[str]) -> Column:
    return F.struct(*[col(v) for v in values])


def known_rows(log: DataFrame, key: str, values: Sequence[str], on: str) -> DataFrame:
    """The rows that a log of changes leaves: the last change per key, unless that deleted it."""
    last = log.groupBy(key).agg(F.max_by(F.struct(_state(values).alias("state"), "gone"), on).alias("last"))
    return last.where(~F.col("last.gone")).select(key, "last.state.*")


def snapshot_changes(before: DataFrame, now: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``(key, values, gone, change)`` for every key whose values differ between two snapshots.

    Both hold a row per key. NULL values are equal to each other. A deleted key
    keeps its last values. Rows of both are brought together by key in one
    shuffle; equal ones end there.
    """
    sides = [df.select(key, _state(values).alias(name)) for df, name in ((before, "before"), (now, "now"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    pair = both.groupBy(key).agg(F.max("before").alias("before"), F.max("now").alias("now"))
    change = F.when(F.col("before").isNull(), NEW).when(F.col("now").isNull(), DELETED).otherwise(CHANGED)
    return pair.where(~F.col("before").eqNullSafe(F.col("now"))).select(
        key, F.coalesce("now", "before").alias("state"), F.col("now").isNull().alias("gone"), change.alias("change"),
    ).select(key, "state.*", "gone", "change")


def periods(log: DataFrame, key: str, values: Sequence[str], on: str) -> DataFrame:
    """``(key, values, valid_from, valid_to, deleted)``: the periods in which a key's values stayed the same.

    A period ends with the next change, which ``deleted`` the key or not."""
    by_time = Window.partitionBy(key).orderBy(on)
    after = F.lead(F.struct(F.col(on).alias("at"), "gone")).over(by_time)
    return log.withColumn("after", after).where(~F.col("gone")).select(
        key, *values, F.col(on).alias("valid_from"), F.col("after.at").alias("valid_to"), F.coalesce("after.gone", F.lit(False)).alias("deleted"))
