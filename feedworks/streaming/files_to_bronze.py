"""Newly landed CSV files of a source appended to bronze, each file once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.sinks.writes import ensure_table, overwrite_partitions
from feedworks.sources import csv_lines, file_lines

BATCH_COLUMN = "stream_batch"
#: Bytes of files that one micro-batch takes, unless it is limited by their number.
BATCH_BYTES = 1 << 30


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of lines ``(file_path, split, line)``.

    The text source has a fixed schema, so nothing is inferred. A file arrives
    whole in one micro-batch, large ones read by many tasks. A micro-batch is
    limited by bytes, so many small files share one and its fixed costs.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.options(**file_lines.TEXT_OPTIONS).option(*map(str, limit))
    return file_lines.split_lines(reader.text(landing))


def relative_path(path: F.Column, root: str) -> F.Column:
    """A landed file's path below the landing root, starting with '/'."""
    plain = F.regexp_replace(path, r"^file:(//)?", "")
    base = root.rstrip("/")
    return F.when(plain.startswith(base), F.substring(plain, len(base) + 1, 1 << 30)).otherwise(plain)


def write_micro_batch(batch: DataFrame, batch_id: int, table: str, columns: Sequence[str], root: str) -> None:
    """Parse one micro-batch of files by their own headers and write it to its
    own bronze partition; a replayed batch overwrites that partition, so every
    line lands exactly once."""
    spark = batch.sparkSession
    lines = file_lines.number_lines(batch.withColumn("file_path", relative_path(F.col("file_path"), root)))
    rows = csv_lines.to_rows(lines, columns).withColumns({"line_no": F.col("line_no").cast("int"), BATCH_COLUMN: F.lit(batch_id)})
    ensure_table(spark, table, rows.schema, [BATCH_COLUMN])
    overwrite_partitions(rows, table)


def start(
    spark: SparkSession,
    landing: str,
    table: str,
    columns: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the landing-folder stream into ``table``.  With
    ``available_now`` it processes what has landed and stops; the checkpoint
    records which files were taken, so a restart resumes after them."""
    stream = landed_lines(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda b, i: write_micro_batch(b, i, table, columns, landing)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
