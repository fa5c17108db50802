"""Approximate sizing statistics: distinct keys and amount quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; two deviations
# stay within 5%, so 95% of estimates do.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: Sequence[Column], keys: dict[str, Column]) -> DataFrame:
    """Estimated distinct non-NULL keys per group for several key definitions
    at once, one row per (group, name).  A key is counted only when no part
    of it is NULL.  HyperLogLog sketches merge map-side, so one pass and a
    tiny shuffle serve every key."""
    aggs = [F.approx_count_distinct(expr, DISTINCT_RSD).cast("double").alias(name) for name, expr in keys.items()]
    wide = df.groupBy(*group).agg(*aggs)
    ids = [c for c in wide.columns if c not in keys]
    return wide.unpivot(ids, list(keys), "entity_name", "approx_keys")


def key_or_null(*parts: Column) -> Column:
    """A composite key, NULL when any part is NULL."""
    if len(parts) == 1:
        return parts[0]
    ok = F.lit(True)
    for p in parts:
        ok = ok & p.isNotNull()
    return F.when(ok, F.struct(*parts))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact row count and approximate quantiles per group; each reported
    value is one of the group's values, within rank error rows/accuracy."""
    q = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY).alias("q")
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q)
    return out.select(group, "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
