"""Bronze -> silver standardization of entities.

``standardize`` is the pure frame API: conform a frame to a spec and keep one
row per key.  ``standardize_entity`` adds validation, lineage and a plugin;
``write_entity`` appends to ``silver.<entity>``; ``standardize_source`` runs
every spec of a source under one run id, isolating failing specs.

Plan per entity: one pruned scan of bronze, one projection, one keyed
shuffle (with map-side reduction) and one write whose row count is observed
in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.conform import LINEAGE_COLUMNS, add_lineage, conform, entity_columns
from feedworks.operators.control import by_entity, source_rows
from feedworks.operators.dedup import deduplicate
from feedworks.operators.entities import entities_together
from feedworks.operators.names import resolve
from feedworks.operators.quality import Rule, gate, split_valid
from feedworks.operators.specs import EntitySpec, SpecError, load_specs
from feedworks.plans import transforms
from feedworks.plans.run import Run, now, short_error
from feedworks.sinks import audit
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, replace_partitions, shared_columns


def standardize(
    df: DataFrame, spec: EntitySpec, zone: str | None = "UTC", strict: bool = False
) -> DataFrame:
    """Conform ``df`` to ``spec`` and keep one row per primary key.  Needs no
    entity name, control table or sink."""
    conformed = conform(df, spec, zone, strict)
    return deduplicate(conformed, key_columns(conformed, spec))


def key_columns(df: DataFrame, spec: EntitySpec) -> list[str]:
    return [k for k in spec.primary_keys if resolve(df.columns, k)]


def standardize_entity(
    df: DataFrame,
    spec: EntitySpec,
    source_name: str,
    run: Run,
    zone: str | None = "UTC",
    strict: bool = False,
    transform: str | None = None,
) -> DataFrame:
    """Conform, deduplicate, stamp lineage and apply the registered plugin."""
    out = standardize(df, spec, zone, strict)
    out = add_lineage(out, source_name, run.run_id, run.run_ts)
    return transforms.apply(out, transform)


def entity_table(spark: SparkSession, lake: Lakehouse, entity_name: str) -> str:
    return lake.target(spark, "silver", entity_name)


def write_entity(
    df: DataFrame, spark: SparkSession, lake: Lakehouse, entity_name: str, replaced: str | None = None
) -> int:
    """Write entity rows to ``silver.<entity>``, partitioned by source so
    sources can share the table.  ``replaced`` names a source whose rows the
    new ones replace, also when there are none; otherwise they are appended."""
    table = entity_table(spark, lake, entity_name)
    if replaced is not None:
        return replace_partitions(df, table, ["source_name"], reloaded=replaced)
    return append_counted(df, table, ["source_name"])


def read_written(
    spark: SparkSession, lake: Lakehouse, entity_name: str, columns: Sequence[str], source_name: str, run_id: str
) -> DataFrame:
    """The rows one run wrote for one source, in the entity's column order."""
    t = spark.table(entity_table(spark, lake, entity_name))
    return t.where((F.col("source_name") == source_name) & (F.col("run_id") == run_id)).select(*columns)


@dataclass
class EntityOutcome:
    config_file: str | None
    entity_name: str | None
    record_count: int | None
    status: str
    error: str | None = None


def run_entity(
    spark: SparkSession,
    bronze: DataFrame,
    spec: EntitySpec,
    source_name: str,
    run: Run,
    lake: Lakehouse,
    zone: str | None = "UTC",
    strict: bool = False,
    transform: str | None = None,
    replace: bool = False,
) -> tuple[DataFrame, int]:
    """Standardize one entity and write it; returns the written rows and count."""
    if not spec.entity_name:
        raise SpecError(f"spec {spec.path} has no entity_name")
    out = standardize_entity(bronze, spec, source_name, run, zone, strict, transform)
    count = write_entity(out, spark, lake, spec.entity_name, source_name if replace else None)
    return read_written(spark, lake, spec.entity_name, out.columns, source_name, run.run_id), count


def spec_files_of(control: DataFrame, specs: DataFrame, source_name: str) -> list[tuple[str, str | None]]:
    """Spec files of a source: each kept control row's mapping path, a path
    ending in '/' meaning every ``.json`` file in that folder; each file once."""
    rows = source_rows(control, source_name)
    paths = sorted({(r["mapping_config_path"] or "").strip() for r in rows} - {""})
    return load_specs(specs, paths)


def zone_of(row: dict) -> str:
    """Time zone of a control row's local times; blank or missing means UTC."""
    return (row.get("source_timezone") or "").strip() or "UTC"


def entity_zone(rows: list[dict], entity_name: str | None, config_file: str | None = None) -> str:
    """Zone of an entity: its own control row's zone, else that of the row
    whose spec path named the file, else UTC."""
    for r in rows:
        if entity_name is not None and r["entity_name"] == entity_name:
            return zone_of(r)
    for r in rows:
        path = (r.get("mapping_config_path") or "").strip()
        if config_file and path and (path == config_file or (path.endswith("/") and config_file.startswith(path))):
            return zone_of(r)
    return "UTC"


def standardize_source(
    spark: SparkSession,
    bronze: DataFrame,
    control: DataFrame,
    specs: DataFrame,
    source_name: str,
    run: Run,
    lake: Lakehouse,
    strict: bool = False,
    persist: bool = False,
    parallelism: int = 4,
) -> list[EntityOutcome]:
    """Standardize every spec file of a source from one bronze frame under one
    run id.  A failing spec is recorded and the rest continue; nothing is
    rolled back.  Outcomes are appended to the run audit.

    Each entity reads only its mapped columns, so by default every entity
    runs its own pruned scan of bronze; ``persist`` keeps bronze in memory
    and on disk across the entities instead (worth it when bronze is
    expensive to read, e.g. a database source) and releases it afterwards.

    Entities are independent jobs writing their own tables, so up to
    ``parallelism`` of them are submitted at once and share the cluster;
    spec files naming the same entity run one after another.
    """
    rows = source_rows(control, source_name)
    plugin = {r["entity_name"]: r.get("transformation_module") for r in rows}
    files = spec_files_of(control, specs, source_name)
    if not files:
        raise ValueError(f"no entity spec files found for source {source_name!r}")
    outcomes: list[EntityOutcome] = []
    entries: list[audit.AuditEntry] = []
    if persist:
        bronze = bronze.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _run_specs(spark, bronze, files, rows, plugin, source_name, run, lake, strict, outcomes, entries,
                   parallelism)
    finally:
        if persist:
            bronze.unpersist()
    audit.record(spark, lake, entries)
    return outcomes


def _run_specs(
    spark: SparkSession,
    bronze: DataFrame,
    files: list[tuple[str, str | None]],
    rows: list[dict],
    plugin: dict,
    source_name: str,
    run: Run,
    lake: Lakehouse,
    strict: bool,
    outcomes: list[EntityOutcome],
    entries: list[audit.AuditEntry],
    parallelism: int = 1,
) -> None:
    """Run every spec file, recording an outcome and an audit entry each, in
    file order.  Files that do not parse fail at once; the rest are grouped
    by entity and the groups run concurrently."""
    results: dict[str, tuple[EntityOutcome, object, object]] = {}
    groups: dict[str, list[tuple[str, EntitySpec]]] = {}
    for path, body in files:
        started = now()
        try:
            spec = EntitySpec.parse(body, path)
            if not spec.entity_name:
                raise SpecError(f"spec {path} has no entity_name")
            groups.setdefault(spec.entity_name, []).append((path, spec))
        except Exception as exc:  # a broken spec is recorded and skipped
            results[path] = (EntityOutcome(path, None, None, "FAILED", short_error(exc)), started, now())
    lake.ensure(spark, "silver")

    def run_group(specs: list[tuple[str, EntitySpec]]) -> None:
        for path, spec in specs:
            started = now()
            try:
                zone = entity_zone(rows, spec.entity_name, path)
                _, count = run_entity(spark, bronze, spec, source_name, run, lake, zone, strict,
                                      plugin.get(spec.entity_name))
                outcome = EntityOutcome(path, spec.entity_name, count, "SUCCESS")
            except Exception as exc:  # each spec is isolated from the others
                outcome = EntityOutcome(path, None, None, "FAILED", short_error(exc))
            results[path] = (outcome, started, now())

    workers = max(1, min(parallelism, len(groups)))
    if workers == 1:
        for specs in groups.values():
            run_group(specs)
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(run_group, groups.values()))
    for path, _ in files:
        outcome, started, finished = results[path]
        outcomes.append(outcome)
        entries.append(audit.AuditEntry(
            run.run_id, source_name, "standardize", outcome.status, outcome.entity_name,
            path, outcome.error, outcome.record_count, started, finished,
        ))


def named_specs(rows: list[dict], specs: DataFrame) -> dict[str, tuple[str | None, dict]]:
    """``{file: (body, control row)}`` of a source's spec files, with the first row by
    entity that names each. A file that is named but absent has no body."""
    found: dict[str, tuple[str | None, dict]] = {}
    for row in sorted(rows, key=lambda r: r["entity_name"]):
        path = (row["mapping_config_path"] or "").strip()
        if path:
            files = load_specs(specs, [path]) or ([] if path.endswith("/") else [(path, None)])
            for file, body in files:
                found.setdefault(file, (body, row))
    return found


def standardize_all(
    spark: SparkSession, control: DataFrame, specs: DataFrame, bronze: Callable[[str], DataFrame], run: Run, lake: Lakehouse,
) -> list[tuple[str, EntityOutcome]]:
    """Standardize every entity of every active source into the shared silver tables under one run id.

    ``bronze`` gives a source's rows by its name; they are read once for all its
    entities. A spec or source that fails is recorded and the rest continue. A
    source without rows or spec files has one failed outcome without a file.
    Outcomes are appended to the run audit, source by source.
    """
    outcomes = []
    names = by_entity(control).select("source_name").distinct().orderBy("source_name").collect()  # configuration
    for name in (r["source_name"] for r in names):
        started = now()
        try:
            found = _standardize_together(spark, bronze(name), source_rows(control, name), specs, name, run, lake)
        except Exception as exc:  # each source is isolated from the others
            found = [EntityOutcome(None, None, None, "FAILED", short_error(exc))]
        audit.record(spark, lake, [audit.AuditEntry(run.run_id, name, "standardize", o.status, o.entity_name, o.config_file,
                                                    o.error, o.record_count, started, now()) for o in found])
        outcomes += [(name, o) for o in found]
    return outcomes


def _standardize_together(
    spark: SparkSession, bronze: DataFrame, rows: list[dict], specs: DataFrame, source_name: str, run: Run, lake: Lakehouse,
) -> list[EntityOutcome]:
    files = named_specs(rows, specs)
    if not files:
        raise ValueError(f"no entity spec files found for source {source_name!r}")
    if bronze.isEmpty():
        raise ValueError(f"source {source_name!r} has no bronze rows")
    plugin = {r["entity_name"]: r.get("transformation_module") for r in rows}
    outcomes, usable = {}, []
    for path, (body, row) in files.items():
        try:
            spec = EntitySpec.parse(body, path)
            if not spec.entity_name:
                raise SpecError(f"spec {path} has no entity_name")
            entity_columns(bronze, spec, zone_of(row))  # raises for a spec that does not fit the source
            usable.append((spec, zone_of(row)))
        except Exception as exc:  # each spec is isolated from the others
            outcomes[path] = EntityOutcome(path, None, None, "FAILED", short_error(exc))
    for (spec, _), rows_of_spec in zip(usable, entities_together(bronze, usable) if usable else []):
        try:
            out = transforms.apply(add_lineage(rows_of_spec, source_name, run.run_id, run.run_ts), plugin.get(spec.entity_name))
            out = shared_columns(out, entity_table(spark, lake, spec.entity_name), ["source_name"])
            outcomes[spec.path] = EntityOutcome(spec.path, spec.entity_name, write_entity(out, spark, lake, spec.entity_name), "SUCCESS")
        except Exception as exc:
            outcomes[spec.path] = EntityOutcome(spec.path, None, None, "FAILED", short_error(exc))
    return [outcomes[path] for path in sorted(outcomes)]


OUTCOME_SCHEMA = "config_file string, entity_name string, record_count bigint, status string, error string"


def outcomes_frame(spark: SparkSession, outcomes: list[EntityOutcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.config_file, o.entity_name, o.record_count, o.status, o.error) for o in outcomes],
        OUTCOME_SCHEMA,
    )


__all__ = [
    "EntityOutcome", "LINEAGE_COLUMNS", "Rule", "gate", "split_valid", "standardize",
    "standardize_entity", "standardize_source", "run_entity", "write_entity",
]
