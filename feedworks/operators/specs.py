"""Entity specs: the JSON files that declare how a feed becomes an entity.

A spec is a JSON object with ``entity_name``, ``column_mappings`` (source
column -> target column, in file order), ``data_types``, ``default_values``
and ``semantic_types`` (each keyed by target name) and ``primary_keys``.

Spec files are held as a table of ``(spec_path, body)`` rows.  The scans here
run over that table in Spark; ``EntitySpec.parse`` turns one body into the
driver-side description the planner builds column expressions from.
"""

from __future__ import annotations

import json
from collections import OrderedDict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sections a complete spec declares, in the order they are reported.
REQUIRED_SECTIONS = (
    "entity_name",
    "column_mappings",
    "data_types",
    "default_values",
    "primary_keys",
    "semantic_types",
)
# Declared types that mean text; the last two are common aliases.
STRING_TYPES = frozenset({"string", "str", "varchar"})


class SpecError(ValueError):
    """A spec that cannot be used to standardize an entity."""


def _pairs(obj: object) -> tuple[tuple[str, object], ...]:
    if not isinstance(obj, dict):
        return ()
    return tuple((str(k), v) for k, v in obj.items())


@dataclass(frozen=True)
class EntitySpec:
    """Driver-side view of one spec file, key order kept."""

    path: str | None
    entity_name: str | None
    column_mappings: tuple[tuple[str, str], ...]
    data_types: tuple[tuple[str, str], ...] = ()
    default_values: tuple[tuple[str, object], ...] = ()
    primary_keys: tuple[str, ...] = ()
    semantic_types: tuple[tuple[str, str], ...] = ()
    sections: tuple[str, ...] = field(default=())

    @staticmethod
    def parse(body: str | None, path: str | None = None) -> EntitySpec:
        """Parse a spec body; raises ``SpecError`` unless it is a JSON object
        with ``column_mappings``."""
        if body is None or not body.strip():
            raise SpecError(f"spec {path} is empty")
        try:
            obj = json.loads(body, object_pairs_hook=OrderedDict)
        except ValueError as exc:
            raise SpecError(f"spec {path} is not valid JSON: {exc}") from None
        if not isinstance(obj, dict):
            raise SpecError(f"spec {path} is not a JSON object")
        if not isinstance(obj.get("column_mappings"), dict):
            raise SpecError(f"spec {path} has no column_mappings")
        name = obj.get("entity_name")
        keys = obj.get("primary_keys") or []
        return EntitySpec(
            path=path,
            entity_name=None if name is None else str(name),
            column_mappings=tuple((str(k), str(v)) for k, v in obj["column_mappings"].items()),
            data_types=tuple((k, str(v)) for k, v in _pairs(obj.get("data_types"))),
            default_values=_pairs(obj.get("default_values")),
            primary_keys=tuple(str(k) for k in keys) if isinstance(keys, list) else (),
            semantic_types=tuple((k, str(v)) for k, v in _pairs(obj.get("semantic_types"))),
            sections=tuple(obj.keys()),
        )

    @property
    def missing_sections(self) -> list[str]:
        return [s for s in REQUIRED_SECTIONS if s not in self.sections]

    def type_of(self, target: str) -> str | None:
        t = dict(self.data_types).get(target)
        return None if t is None else t.strip().lower()

    def tag_of(self, target: str) -> str | None:
        t = dict(self.semantic_types).get(target)
        return None if t is None else t.strip().lower()


def is_json_path(path_col=None):
    """Spec files are those whose path ends in ``.json`` in any case."""
    c = F.col("spec_path") if path_col is None else path_col
    return F.lower(c).endswith(".json")


def _object_keys(body):
    # NULL unless the body is one JSON object. The parser stops at the end of
    # the object, so a body must also be the only element of an array.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(alone & F.rtrim(F.regexp_replace(body, r"\s+$", "")).endswith("}"), F.json_object_keys(body))


_SPEC_SCHEMA = (
    "entity_name string, column_mappings map<string,string>, "
    "data_types map<string,string>, semantic_types map<string,string>, "
    "primary_keys array<string>"
)


def scan_entity_specs(specs: DataFrame) -> DataFrame:
    """One row per ``.json`` spec file: whether it parsed, its entity name,
    mapping sources and targets in file order, and its primary keys."""
    keys = _object_keys(F.col("body"))
    parsed = F.from_json(F.col("body"), _SPEC_SCHEMA)
    ok = keys.isNotNull()
    return (
        specs.where(is_json_path())
        .select(F.col("spec_path"), ok.alias("parsed"), F.when(ok, parsed).alias("s"))
        .select(
            "spec_path",
            "parsed",
            F.col("s.entity_name").alias("entity_name"),
            F.map_keys("s.column_mappings").alias("mapping_sources"),
            F.map_values("s.column_mappings").alias("mapping_targets"),
            F.col("s.primary_keys").alias("primary_keys"),
        )
    )


def validate_entity_specs(specs: DataFrame) -> DataFrame:
    """Report every missing required section of each ``.json`` spec at once."""
    keys = _object_keys(F.col("body"))
    required = F.array(*[F.lit(s) for s in REQUIRED_SECTIONS])
    missing = F.filter(required, lambda s: ~F.array_contains(F.col("keys"), s))
    return (
        specs.where(is_json_path())
        .select("spec_path", keys.alias("keys"))
        .select(
            "spec_path",
            F.when(F.col("keys").isNotNull(), missing).alias("missing"),
            F.when(F.col("keys").isNull(), "MALFORMED")
            .when(F.size(missing) == 0, "COMPLETE")
            .otherwise("INCOMPLETE")
            .alias("status"),
            F.coalesce(
                F.array_contains("keys", "column_mappings")
                & F.array_contains("keys", "entity_name"),
                F.lit(False),
            ).alias("usable"),
        )
    )


def spec_column_map(specs: DataFrame) -> DataFrame:
    """Flatten specs into one row per mapped column with its declared type,
    semantic tag, default (as compact JSON text) and key role."""
    keys = _object_keys(F.col("body"))
    parsed = F.from_json(F.col("body"), _SPEC_SCHEMA)
    variant = F.try_parse_json(F.col("body"))
    defaults = F.try_variant_get(variant, "$.default_values", "map<string,variant>")
    rows = (
        specs.where(is_json_path())
        .where(keys.isNotNull() & F.array_contains(keys, "column_mappings"))
        .select("spec_path", parsed.alias("s"), defaults.alias("defaults"))
        .where(F.col("s.column_mappings").isNotNull())
        .select(
            "spec_path",
            "s",
            "defaults",
            F.posexplode(F.map_entries("s.column_mappings")).alias("pos", "m"),
        )
    )
    target = F.col("m.value")
    default = F.element_at("defaults", target)
    return rows.select(
        "spec_path",
        F.col("s.entity_name").alias("entity_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.key").alias("source_column"),
        target.alias("target_column"),
        F.lower(F.element_at("s.data_types", target)).alias("data_type"),
        F.lower(F.element_at("s.semantic_types", target)).alias("semantic_tag"),
        F.when(default.isNotNull(), F.to_json(default)).alias("default_value"),
        F.coalesce(F.array_contains("s.primary_keys", target), F.lit(False)).alias("is_key"),
    )


def load_specs(specs: DataFrame, paths: list[str]) -> list[tuple[str, str | None]]:
    """Fetch the bodies of the named spec files (a folder path ending in '/'
    means every ``.json`` file in it, any case), in path order.

    Spec files are configuration of bounded size, so their text is brought
    to the driver to plan the entity jobs; the feed data never is.
    """
    cond = F.lit(False)
    for p in paths:
        if p.endswith("/"):
            rest = F.expr("substring(spec_path, {})".format(len(p) + 1))
            cond = cond | (
                F.col("spec_path").startswith(p) & ~rest.contains("/") & is_json_path()
            )
        else:
            cond = cond | (F.col("spec_path") == p)
    rows = specs.where(cond).select("spec_path", "body").orderBy("spec_path").collect()
    return [(r["spec_path"], r["body"]) for r in rows]
