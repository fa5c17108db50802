"""Bronze rows standardized as they are appended, silver kept free of
duplicate keys across the whole stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedworks.operators.conform import add_lineage, conform
from feedworks.operators.names import resolve
from feedworks.operators.specs import EntitySpec
from feedworks.plans.run import Run


def standardized_stream(stream: DataFrame, spec: EntitySpec, source_name: str, run: Run,
                        zone: str | None = "UTC") -> DataFrame:
    """Conform each arriving row and drop it when its key was already seen
    anywhere earlier in the stream (NULL keys equal).  Seen keys are kept in
    the checkpointed state store; with a large key space use the RocksDB
    state store provider."""
    conformed = conform(stream, spec, zone)
    keys = [k for k in spec.primary_keys if resolve(conformed.columns, k)]
    deduped = conformed.dropDuplicates(keys) if keys else conformed
    return add_lineage(deduped, source_name, run.run_id, run.run_ts)


def start(stream: DataFrame, spec: EntitySpec, source_name: str, run: Run, target_path: str,
          checkpoint: str, zone: str | None = "UTC", available_now: bool = True) -> StreamingQuery:
    """Write the standardized stream to a Parquet folder (exactly once via
    the file sink's commit log and the checkpoint)."""
    out = standardized_stream(stream, spec, source_name, run, zone)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", target_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
