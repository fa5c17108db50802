"""Database changes read as a stream in commit order and merged by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedworks.plans.loads import merge_latest


def start(
    spark: SparkSession,
    changes: DataFrame,
    standardize: Callable[[DataFrame], DataFrame],
    table: str,
    key: str,
    version: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of changes into ``table`` so each key holds
    its latest version.  The merge is idempotent and order-independent, so
    a replayed batch after a restart changes nothing and a late row wins
    only if its version is the greatest for its key."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, standardize(batch), table, key, version)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
