"""Column-name helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Column by exact name, quoted so dots and spaces are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve(columns: Iterable[str], name: str) -> str | None:
    """The frame column matching ``name`` ignoring case, exact match first."""
    columns = list(columns)
    if name in columns:
        return name
    low = name.lower()
    for c in columns:
        if c.lower() == low:
            return c
    return None
