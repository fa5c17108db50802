"""Semantic tags: a second label on a column that selects its normalizer."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions.flags import parse_flag
from feedworks.functions.numeric import parse_currency
from feedworks.functions.temporal import parse_timestamp, wall_time_to_utc
from feedworks.functions.text import phone_digits, postal_code

# A rule gets (column, its current Spark type, the source zone) and returns
# the normalized column with its new type.
Rule = Callable[[Column, T.DataType, "str | None"], "tuple[Column, T.DataType]"]


def _phone(c: Column, dtype: T.DataType, zone: str | None) -> tuple[Column, T.DataType]:
    return phone_digits(c.cast("string")), T.StringType()


def _postal(c: Column, dtype: T.DataType, zone: str | None) -> tuple[Column, T.DataType]:
    return postal_code(c.cast("string")), T.StringType()


def _date(c: Column, dtype: T.DataType, zone: str | None) -> tuple[Column, T.DataType]:
    # Typed dates and timestamps are already instants; only text is parsed,
    # and only zone-less text is shifted from the source zone.
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return c, dtype
    return wall_time_to_utc(parse_timestamp(c), c, zone), T.TimestampType()


def _currency(c: Column, dtype: T.DataType, zone: str | None) -> tuple[Column, T.DataType]:
    if isinstance(dtype, T.NumericType):
        return c.cast("double"), T.DoubleType()
    return parse_currency(c), T.DoubleType()


def _boolean(c: Column, dtype: T.DataType, zone: str | None) -> tuple[Column, T.DataType]:
    return parse_flag(c), T.BooleanType()


SEMANTIC_RULES: dict[str, Rule] = {
    "phone": _phone,
    "postal": _postal,
    "date": _date,
    "currency": _currency,
    "boolean": _boolean,
}


def semantic_rule(tag: str | None) -> Rule | None:
    """Rule for a tag, matched ignoring case; unknown tags have none."""
    if tag is None:
        return None
    return SEMANTIC_RULES.get(str(tag).strip().lower())


def apply_semantic_tags(
    df: DataFrame, tags: Mapping[str, str], zone: str | None = "UTC"
) -> DataFrame:
    """Normalize many columns at once from a map of column to tag.

    Column names match ignoring case; unknown tags and absent columns are
    ignored; untagged columns pass through.  One ``select``, one projection.
    """
    by_lower = {k.lower(): v for k, v in tags.items()}
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        rule = semantic_rule(by_lower.get(name.lower()))
        col = F.col(f"`{name}`")
        out.append(rule(col, types[name], zone)[0].alias(name) if rule else col)
    return df.select(*out)
