"""Where each layer's tables live.

Tables are catalog tables named ``[catalog.]<layer>.<table>``: ``config`` for
the control table, ``bronze`` for raw feeds, ``silver`` for entities,
``quarantine`` for rejected rows, ``audit`` for run records and ``state`` for
incremental marks.  An environment (dev, uat, prod) selects the catalog.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("config", "bronze", "silver", "gold", "quarantine", "audit", "state")
# Catalog of each deployment environment.
ENVIRONMENT_CATALOGS = {"dev": "dev_catalog", "uat": "uat_catalog", "prod": "prod_catalog"}
# Schemas of the medallion layers inside an environment's catalog.
ENVIRONMENT_LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """Names the database of every layer.

    ``catalog`` prefixes every name when set, ``prefix`` every database.  ``suffix`` and ``location``
    give a self-contained namespace (databases ``<layer><suffix>`` stored
    under ``location``), which keeps separate runs of a check from sharing
    tables.
    """

    catalog: str | None = None
    suffix: str = ""
    location: str | None = None
    prefix: str = ""
    _made: set = field(default_factory=set, compare=False, hash=False, repr=False)

    @staticmethod
    def isolated(spark: SparkSession, root: str | None = None) -> Lakehouse:
        """A fresh namespace under the warehouse (or ``root``) for one run."""
        tag = uuid.uuid4().hex[:10]
        base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        return Lakehouse(suffix=f"_{tag}", location=f"{base}/feedworks_runs/{tag}")

    @staticmethod
    def of_environment(spark: SparkSession, environment: str) -> Lakehouse:
        """The tables of a deployment environment: in its catalog, or where the session
        has none of that name, in databases ``<catalog>_<layer>`` of its own catalog."""
        if environment not in ENVIRONMENT_CATALOGS:
            raise ValueError(f"unknown environment {environment!r}")
        catalog = ENVIRONMENT_CATALOGS[environment]
        return Lakehouse(catalog) if spark.conf.get(f"spark.sql.catalog.{catalog}", None) else Lakehouse(prefix=f"{catalog}_")

    def database(self, layer: str) -> str:
        name = f"{self.prefix}{layer}{self.suffix}"
        return f"{self.catalog}.{name}" if self.catalog else name

    def table(self, layer: str, name: str) -> str:
        """Qualified table name, ensuring nothing: see ``ensure``."""
        return f"{self.database(layer)}.{name}"

    def ensure(self, spark: SparkSession, layer: str) -> str:
        """Create the layer's database if absent; returns its name."""
        db = self.database(layer)
        if db not in self._made:
            where = f" LOCATION '{self.location}/{layer}.db'" if self.location else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
            self._made.add(db)
        return db

    def target(self, spark: SparkSession, layer: str, name: str) -> str:
        """Qualified name of a table whose database is guaranteed to exist."""
        self.ensure(spark, layer)
        return self.table(layer, name)

    def tables_with(self, spark: SparkSession, layer: str, column: str) -> list[str]:
        """``layer.table`` of every table of a layer that has a column; views hold no rows of their own."""
        db = self.ensure(spark, layer)
        views = {r["viewName"] for r in spark.sql(f"SHOW VIEWS IN {db}").collect()}
        names = sorted({r["tableName"] for r in spark.sql(f"SHOW TABLES IN {db}").collect() if not r["isTemporary"]} - views)
        return [f"{layer}.{name}" for name in names if column in spark.table(f"{db}.{name}").columns]

    def resolve_name(self, spark: SparkSession, qualified: str) -> str:
        """Map a ``layer.table`` name from control data into this namespace."""
        parts = qualified.strip().split(".")
        if len(parts) == 2 and parts[0] in LAYERS:
            return self.target(spark, parts[0], parts[1])
        return qualified.strip()


def environment_table(environment: str, layer: str, table: str) -> str:
    """``<catalog>.<layer>.<table>`` for a deployment environment."""
    if environment not in ENVIRONMENT_CATALOGS:
        raise ValueError(f"unknown environment {environment!r}")
    if layer not in ENVIRONMENT_LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{ENVIRONMENT_CATALOGS[environment]}.{layer}.{table}"


def environment_tables(sources: DataFrame, layer: str = "bronze") -> DataFrame:
    """``(environment, source_name, <layer>_table)`` for every source and
    environment; the environments are a fixed list expanded per row."""
    envs = F.explode(F.array(*[F.lit(e) for e in ENVIRONMENT_CATALOGS])).alias("environment")
    catalogs = F.create_map(*[x for e, c in ENVIRONMENT_CATALOGS.items() for x in (F.lit(e), F.lit(c))])
    return sources.select(envs, "source_name").select(
        "environment",
        "source_name",
        F.concat(catalogs[F.col("environment")], F.lit(f".{layer}."), F.col("source_name")).alias(f"{layer}_table"),
    )


def environment_target(spark: SparkSession, name: str, lake: Lakehouse | None = None) -> str:
    """The table to write for ``<catalog>.<layer>.<table>``, its schema created.

    When the environment's catalog is not configured in the session (plain
    local Spark has only its session catalog), the catalog and layer become
    one database, ``<catalog>_<layer>``, of the session catalog.
    """
    catalog, layer, table = name.split(".", 2)
    if spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalog}.{layer}")
        return name
    return f"{(lake or Lakehouse()).ensure(spark, f'{catalog}_{layer}')}.{table}"


def write_layered(
    spark: SparkSession, df: DataFrame, environment: str, layer: str, source_name: str,
    lake: Lakehouse | None = None,
) -> str:
    """Append a source's rows to its table of an environment's layer,
    creating the schema before the first write; returns the table name."""
    from feedworks.sinks.writes import append_counted

    table = environment_target(spark, environment_table(environment, layer, source_name), lake)
    append_counted(df, table)
    return table
