"""Several entities cut from one table in a single pass over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.conform import entity_expressions
from feedworks.operators.names import col, resolve
from feedworks.operators.specs import EntitySpec
from feedworks.sinks.writes import staged


def entities_together(df: DataFrame, specs: Sequence[tuple[EntitySpec, str | None]]) -> list[DataFrame]:
    """The standardized rows of each spec (with its time zone), as ``standardize`` gives them.

    Every row of ``df`` becomes one row per entity, and one shuffle by entity and
    key serves them all. As for a single entity, each map task first reduces its
    rows to one per key. What is left, usually far less than ``df``, is staged, so
    that each entity can be written from it. A spec without keys keeps all its
    rows: equal ones are counted and returned as often.
    """
    tag, keys, aggregates, made = F.col("entity"), [], [F.count(F.lit(1)).alias("copies")], []
    fields, read = [], []
    for i, (spec, zone) in enumerate(specs):
        expressions = entity_expressions(df, spec, zone)
        values = {c: F.col(f"value{i}_{n}") for n, c in enumerate(expressions)}
        read += [x.alias(f"value{i}_{n}") for n, x in enumerate(expressions.values())]
        named = [k for k in (resolve(values, k) for k in spec.primary_keys) if k] or list(values)
        rest = [c for c in values if c not in named]
        # As in deduplicate: the first row by its other columns, NULLs last.
        ranked = [x for c in rest for x in (values[c].isNull().alias(f"null {c}"), values[c].alias(c))]
        fields += [F.when(tag == i, F.struct(*(values[k].alias(k) for k in named))).alias(f"key{i}"),
                   F.when(tag == i, F.struct(F.lit(0).alias("null "), *ranked)).alias(f"rest{i}")]
        keys.append(f"key{i}")
        aggregates.append(F.min(f"rest{i}").alias(f"rest{i}"))
        made.append((list(values), named, spec))
    # Values are read before the rows are multiplied, each once. Rows are grouped by
    # sorting, and a number in front of the keys spares most comparisons of whole keys.
    rows = df.select(*read).withColumn("entity", F.explode(F.array(*[F.lit(i) for i in range(len(specs))])))
    placed = rows.select("entity", *fields).withColumn("place", F.xxhash64("entity", *keys))
    found = staged(placed.groupBy("place", "entity", *keys).agg(*aggregates))
    out = []
    for i, (columns, named, spec) in enumerate(made):
        mine = found.where(tag == i)
        if not any(resolve(columns, k) for k in spec.primary_keys):
            mine = mine.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        out.append(mine.select(*[F.col(f"{'key' if c in named else 'rest'}{i}")[c].alias(c) for c in columns]))
    return out
