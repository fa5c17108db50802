"""feedworks: configuration-driven vendor-feed ingestion and standardization on Spark.

A control table lists the feeds a team loads.  Ingestion lands each feed
unchanged in a raw *bronze* table; standardization cuts typed, cleaned and
deduplicated *silver* tables out of it, one per declarative entity spec, with
lineage columns, quality gates and a per-run audit.  Everything is expressed
with DataFrame and Spark SQL operations so Catalyst plans the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
