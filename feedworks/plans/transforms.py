"""Registered transformation plugins, applied to an entity before its write.

A control row's ``transformation_module`` names a plugin.  Plugins are
``DataFrame -> DataFrame`` functions registered in code by name; a name taken
from table data is only ever looked up here, never imported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]
_REGISTRY: dict[str, Transform] = {}


def register(name: str) -> Callable[[Transform], Transform]:
    def deco(fn: Transform) -> Transform:
        _REGISTRY[name] = fn
        return fn
    return deco


def lookup(name: str | None) -> Transform | None:
    """The plugin registered under ``name``; blank means none.  An unknown
    name raises ``KeyError`` so a misconfigured feed fails loudly."""
    if name is None or not name.strip():
        return None
    try:
        return _REGISTRY[name.strip()]
    except KeyError:
        raise KeyError(f"no transformation registered as {name.strip()!r}") from None


def apply(df: DataFrame, name: str | None) -> DataFrame:
    fn = lookup(name)
    return df if fn is None else df.transform(fn)


@register("drop_test_rows")
def drop_test_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose identifier columns mark them as test records: any
    ``*_id`` text column whose value contains 'test' (any case)."""
    ids = [f.name for f in df.schema.fields
           if f.name.endswith("_id") and f.dataType.simpleString() == "string"]
    if not ids:
        return df
    is_test = F.lit(False)
    for c in ids:
        is_test = is_test | F.coalesce(F.lower(F.col(f"`{c}`")).contains("test"), F.lit(False))
    return df.where(~is_test)


@register("identity")
def identity(df: DataFrame) -> DataFrame:
    return df
