"""Loads beyond a plain append: quality-gated writes, period partitions,
source replacement and key-wise merges."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.conform import add_lineage, with_periods
from feedworks.operators.dedup import deduplicate
from feedworks.operators.names import col
from feedworks.operators.quality import Rule, gate, split_valid
from feedworks.plans.run import Run
from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, ensure_table, staged

GATE_TABLE = "quality_gates"
GATE_SCHEMA = ("run_id string, source_name string, entity_name string, total bigint, passed bigint, "
               "ratio double, threshold double, verdict string")


def gated_write(
    spark: SparkSession,
    conformed: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    threshold: float | None,
    entity_name: str,
    source_name: str,
    run: Run,
    lake: Lakehouse,
) -> tuple[dict, int]:
    """Evaluate the gate first; write only when it passes: valid rows deduplicated to ``silver.<entity>``, rejected rows
    with their failed rules to ``quarantine.<entity>``.  The gate's figures
    go to the audit either way.  The conformed rows are staged, so the feed is
    read and conformed once.  Returns the gate row and rows written."""
    conformed = staged(conformed)
    verdict = gate(conformed, rules, threshold, entity_name).first().asDict()
    figures = spark.createDataFrame(
        [(run.run_id, source_name, entity_name, verdict["total"], verdict["passed"],
          verdict["ratio"], verdict["threshold"], verdict["verdict"])], GATE_SCHEMA)
    append_counted(figures, lake.target(spark, "audit", GATE_TABLE))
    if verdict["verdict"] != "PASS":
        return verdict, 0
    valid, rejected = split_valid(conformed, rules)
    out = add_lineage(deduplicate(valid, keys), source_name, run.run_id, run.run_ts)
    written = append_counted(out, lake.target(spark, "silver", entity_name), ["source_name"])
    append_counted(add_lineage(rejected, source_name, run.run_id, run.run_ts),
                   lake.target(spark, "quarantine", entity_name), ["source_name"])
    return verdict, written


def quarantine_rejected(checked: DataFrame, table: str) -> int:
    """Route rows that failed a rule, with their failed rule names, to a
    quarantine table."""
    return append_counted(checked.where(~F.col("valid")).drop("valid"), table)


def write_by_period(df: DataFrame, column: str, table: str) -> int:
    """Write rows partitioned by the record year and month of ``column``.
    Rows of a month are brought together first, large months in several
    parts, so the files follow the data and not tasks times months."""
    periods = ["record_year", "record_month"]
    rows = with_periods(df, column).hint("rebalance", *(F.col(c) for c in periods))
    return append_counted(rows, table, periods)


LOG_PROPERTY = "feedworks.versions"


def latest_per_key(df: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``version`` (NULLs lowest), a max over a
    struct so each map task reduces its rows before the shuffle."""
    rest = [c for c in df.columns if c != key and c not in version]
    packed = F.struct(*[x for v in version for x in (col(v).isNotNull().alias(f"h_{v}"), col(v).alias(v))],
                      *[col(c).alias(c) for c in rest])
    best = df.groupBy(col(key)).agg(F.max(packed).alias("w"))
    return best.select(col(key), *[F.col(f"w.`{c}`").alias(c) for c in df.columns if c != key]).select(*df.columns)


def _versions(spark: SparkSession, view: str) -> str:
    """The table of versions behind a merged view."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {view}").collect() if spark.catalog.tableExists(view) else []
    return {r["key"]: r["value"] for r in rows}.get(LOG_PROPERTY, f"{view}_versions")


def _show_latest(spark: SparkSession, view: str, versions: str, columns: Sequence[str], key: str, version: Sequence[str]) -> None:
    """Let ``view`` show the latest version per key (as ``latest_per_key``) of a table."""
    rest = [c for c in columns if c != key and c not in version]
    order = ", ".join([f"`{v}` IS NOT NULL, `{v}`" for v in version] + [f"`{c}`" for c in rest])
    row = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"""CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{LOG_PROPERTY}' = '{versions}') AS
        SELECT latest.* FROM (SELECT max_by(struct({row}), struct({order})) AS latest FROM {versions} GROUP BY `{key}`)""")


def merge_latest(spark: SparkSession, batch: DataFrame, table: str, key: str, version: Sequence[str]) -> None:
    """Merge a batch by key, so that ``table`` shows the latest version of every key.

    ``table`` is a view over a table of versions. A merge appends the batch,
    reduced to one row per key (map-side, so a hot key costs one row per
    task), and rewrites nothing. Merging a batch twice changes nothing shown,
    the result does not depend on batch boundaries, and a merge stopped at any
    point can be run again. See ``compact`` for versions that pile up.
    """
    incoming = latest_per_key(batch, key, version)
    versions = _versions(spark, table)
    ensure_table(spark, versions, incoming.schema)
    if not spark.catalog.tableExists(table):
        _show_latest(spark, table, versions, incoming.columns, key, version)
    append_counted(incoming, versions)


def compact(spark: SparkSession, table: str, key: str, version: Sequence[str]) -> str:
    """Write the latest versions of a merged ``table`` to a new table and let
    it show that one. Run it between merges. Returns the earlier table of
    versions, which is no longer read and left for its owner to drop."""
    before, latest = _versions(spark, table), spark.table(table)
    versions = f"{table}_versions_{uuid.uuid4().hex[:10]}"
    append_counted(latest, versions)
    _show_latest(spark, table, versions, latest.columns, key, version)
    return before
