"""Conforming a raw frame to an entity: projection, renames, defaults,
cleaning, semantic rules, declared types, lineage and record periods.

A spec becomes one list of column expressions for a single ``select``, so the
whole conformance is one projection that Catalyst prunes down to the source
columns it reads.  Each target column is built in this order:

1. the mapped source column (matched ignoring case), or a NULL text column;
2. its default, if it is NULL (or NaN);
3. for declared text types, text cleaning, unless the column is tagged date;
4. its semantic rule, if any;
5. one cast to the declared type, NULL on failure.

In strict mode a present value that any step turns into NULL fails the whole
entity instead (checked in one pass before the write).
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions.flags import parse_flag
from feedworks.functions.numeric import text_to_double, text_to_int
from feedworks.functions.semantic import semantic_rule
from feedworks.functions.temporal import parse_timestamp, text_to_date
from feedworks.functions.text import clean_text, strip_ws
from feedworks.operators.names import col, resolve
from feedworks.operators.specs import STRING_TYPES, EntitySpec, SpecError

LINEAGE_COLUMNS = ("source_name", "ingestion_timestamp", "run_id")
_INT_TYPES = {"int": "int", "integer": "int", "bigint": "bigint", "long": "bigint",
              "smallint": "smallint", "short": "smallint", "tinyint": "tinyint", "byte": "tinyint"}
_FLOAT_TYPES = {"double": "double", "float": "float", "real": "float"}
_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(), "tinyint": T.ByteType(),
          "double": T.DoubleType(), "float": T.FloatType()}


def declared_spark_type(type_name: str | None) -> str | None:
    """Spark type for a declared type text; text aliases mean ``string``."""
    if type_name is None:
        return None
    t = type_name.strip().lower()
    if t in STRING_TYPES:
        return "string"
    return _INT_TYPES.get(t) or _FLOAT_TYPES.get(t) or t


def project_and_rename(df: DataFrame, mappings) -> DataFrame:
    """Select mapped source columns and rename them to their targets at once.

    Source names match frame columns ignoring case; a mapped column the frame
    lacks becomes a NULL text column; unmapped columns are dropped.  Because
    all renames apply in one projection, swapped names swap values.
    """
    out = []
    for src, tgt in mappings:
        found = resolve(df.columns, src)
        out.append((col(found) if found else F.lit(None).cast("string")).alias(tgt))
    return df.select(*out)


def _default_literal(value: object, dtype: T.DataType) -> Column:
    """A spec default as a literal of the column's type (NULL if it does not fit)."""
    text = value if isinstance(value, str) else json.dumps(value)
    return F.lit(text).try_cast(dtype)


class StrictModeError(ValueError):
    """Strict standardization met present values it cannot read."""


def cast_to_declared(c: Column, dtype: T.DataType, declared: str) -> tuple[Column, T.DataType]:
    """Cast a value to its declared type without raising.

    Text goes through the same readers as the semantic rules, so a value
    either fits exactly or becomes NULL.
    """
    target = declared_spark_type(declared)
    is_text = isinstance(dtype, (T.StringType, T.NullType))
    if target == "string":
        out, out_type = (c if is_text else c.cast("string")), T.StringType()
    elif target in _INT_TYPES.values():
        out = text_to_int(c, target) if is_text else c.try_cast(target)
        out_type = _TYPES[target]
    elif target in _FLOAT_TYPES.values():
        out = (text_to_double(c).cast(target) if is_text else c.try_cast(target))
        out_type = _TYPES[target]
    elif target == "date":
        out = text_to_date(c) if is_text else c.try_cast("date")
        out_type = T.DateType()
    elif target == "timestamp":
        out = parse_timestamp(c) if is_text else c.try_cast("timestamp")
        out_type = T.TimestampType()
    elif target == "boolean":
        out = parse_flag(c) if is_text or not isinstance(dtype, T.BooleanType) else c
        out_type = T.BooleanType()
    else:
        # Any other Spark type text (decimal(12,2), binary, ...): a plain
        # cast that gives NULL when the value does not fit.
        out = (strip_ws(c) if is_text else c).try_cast(target)
        out_type = T.NullType()
    return out, out_type


def entity_columns(
    df: DataFrame,
    spec: EntitySpec,
    zone: str | None = "UTC",
) -> list[Column]:
    """Column expressions that turn ``df`` into the spec's entity."""
    return [c.alias(name) for name, c in entity_expressions(df, spec, zone).items()]


def entity_expressions(
    df: DataFrame,
    spec: EntitySpec,
    zone: str | None = "UTC",
    with_raw: bool = False,
) -> dict[str, Column]:
    """Target name -> unaliased expression, in entity column order.

    Raises ``SpecError`` when no mapped source column exists or two sources
    map to one target.  With ``with_raw`` each value is a pair of the
    expression and the raw input it was read from (after defaults), for
    targets that a rule or a declared type reads.
    """
    targets = [t for _, t in spec.column_mappings]
    dupes = sorted({t for t in targets if targets.count(t) > 1})
    if dupes:
        raise SpecError(f"spec {spec.path}: several sources map to {dupes}")
    sources = {t: resolve(df.columns, s) for s, t in spec.column_mappings}
    if not any(sources.values()):
        raise SpecError(f"spec {spec.path}: no mapped source column exists in the frame")
    order = list(targets)
    for name, _ in spec.data_types:
        if name not in order:
            order.append(name)
    for name, _ in spec.default_values:
        if name not in order:
            order.append(name)
    types = {f.name: f.dataType for f in df.schema.fields}
    defaults = dict(spec.default_values)
    out: dict[str, Column] = {}
    for name in order:
        src = sources.get(name)
        if src:
            c, dtype = col(src), types[src]
        else:
            c, dtype = F.lit(None).cast("string"), T.StringType()
        if name in defaults and defaults[name] is not None:
            lit = _default_literal(defaults[name], dtype)
            if isinstance(dtype, (T.DoubleType, T.FloatType)):
                c = F.coalesce(F.nanvl(c, F.lit(None).cast(dtype)), lit)
            else:
                c = F.coalesce(c, lit)
        raw = c
        declared = spec.type_of(name)
        tag = spec.tag_of(name)
        if declared in STRING_TYPES and tag != "date":
            c, dtype = clean_text(c.cast("string")), T.StringType()
        rule = semantic_rule(tag)
        if rule is not None:
            c, dtype = rule(c, dtype, zone)
        if declared is not None:
            c, dtype = cast_to_declared(c, dtype, declared)
        if with_raw:
            out[name] = (c, raw if (declared is not None or rule is not None) else None)
        else:
            out[name] = c
    return out


def unreadable_values(df: DataFrame, spec: EntitySpec, zone: str | None = "UTC") -> dict[str, int]:
    """Per target column, how many present values standardization would turn
    into NULL: one aggregation pass, evaluated before anything is written."""
    pairs = entity_expressions(df, spec, zone, with_raw=True)
    checks = [(name, out, raw) for name, (out, raw) in pairs.items() if raw is not None]
    if not checks:
        return {}
    row = df.agg(*[F.count_if(raw.isNotNull() & out.isNull()).alias(f"c{i}")
                   for i, (_, out, raw) in enumerate(checks)]).first()
    return {name: int(row[f"c{i}"]) for i, (name, _, _) in enumerate(checks) if row[f"c{i}"]}


def conform(df: DataFrame, spec: EntitySpec, zone: str | None = "UTC", strict: bool = False) -> DataFrame:
    """Project, rename, default, clean, normalize and type ``df`` per ``spec``.

    In strict mode the frame is first checked in one aggregation pass and a
    ``StrictModeError`` names every column with present values that cannot
    be read, so the whole entity fails before any write; no task fails.
    """
    if strict:
        bad = unreadable_values(df, spec, zone)
        if bad:
            detail = ", ".join(f"{k}: {v}" for k, v in bad.items())
            raise StrictModeError(f"strict mode: unreadable values in spec {spec.path} ({detail})")
    return df.select(*entity_columns(df, spec, zone))


def add_lineage(df: DataFrame, source_name: str, run_id: str, run_ts: datetime) -> DataFrame:
    """Stamp source, run time and run id; same-named columns are replaced."""
    keep = [col(c) for c in df.columns if c not in LINEAGE_COLUMNS]
    return df.select(
        *keep,
        F.lit(source_name).cast("string").alias("source_name"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp"),
        F.lit(run_id).cast("string").alias("run_id"),
    )


def with_periods(df: DataFrame, column: str) -> DataFrame:
    """Add ``record_year`` and ``record_month`` of a timestamp's UTC calendar date."""
    d = F.to_date(col(column))
    return df.withColumns({
        "record_year": F.year(d).cast("int"),
        "record_month": F.month(d).cast("int"),
    })


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL (and NaN) by each column's default, cast to its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in defaults and defaults[c] is not None:
            lit = _default_literal(defaults[c], types[c])
            v = col(c)
            if isinstance(types[c], (T.DoubleType, T.FloatType)):
                v = F.nanvl(v, F.lit(None).cast(types[c]))
            out.append(F.coalesce(v, lit).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)
