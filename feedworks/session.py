"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Zone-less feed times are read as UTC wall times and calendar dates are
    taken in UTC, so every job fixes the session zone before it plans.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC_ZONE:
        spark.conf.set("spark.sql.session.timeZone", UTC_ZONE)


def new_run_id() -> str:
    """Identifier stamped on every row and audit entry of one run."""
    return str(uuid.uuid4())


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when the
    session names none (as in local runs and tests)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()
