"""Deduplication by key with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.operators.names import col, resolve

_UNORDERABLE = (T.MapType, T.VariantType) if hasattr(T, "VariantType") else (T.MapType,)


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, _UNORDERABLE):
        return False
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    return True


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """One row per distinct key, NULL equal to NULL.

    The survivor is the row that sorts first by ``order`` (default: every
    non-key column in frame order), then by the remaining columns, ascending,
    text by code point, false before true, NULLs last.  Keys are matched to
    columns ignoring case; absent keys are ignored and with no usable key the
    frame is returned unchanged.

    Plan: the survivor is a ``min`` over a struct of (is-null, value) pairs, so
    each map task already reduces its rows to one per key before the shuffle.
    A key holding a third of all rows therefore sends one row per map task,
    never the whole group, to its reducer.
    """
    usable = []
    for k in keys:
        r = resolve(df.columns, k)
        if r is not None and r not in usable:
            usable.append(r)
    if not usable:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in usable]
    first = [resolve(rest, c) for c in (order or [])]
    ranked = [c for c in first if c is not None]
    ranked += [c for c in rest if c not in ranked]
    sortable = [c for c in ranked if _orderable(types[c])]
    carried = [c for c in ranked if c not in sortable]
    fields = []
    for i, c in enumerate(sortable):
        fields.append(col(c).isNull().alias(f"n{i}"))
        fields.append(col(c).alias(f"v{i}"))
    survivor = F.min(F.struct(*fields)).alias("_survivor")
    aggs = [survivor] + [F.min_by(col(c), F.struct(*fields)).alias(c) for c in carried]
    grouped = df.groupBy(*[col(k) for k in usable]).agg(*aggs)
    slot = {c: i for i, c in enumerate(sortable)}
    out = []
    for c in df.columns:
        if c in usable or c in carried:
            out.append(col(c))
        else:
            out.append(F.col(f"_survivor.v{slot[c]}").alias(c))
    return grouped.select(*out)
