"""Helpers shared by the text operators: reliable intermediate tables and
Arrow batches with columns added."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedworks.session import ensure_checkpoint_dir

#: Characters of text that one step of a Python operator holds as words.
GROUP_CHARS = 500_000
#: Bytes of rows that are computed and handed back at once.
STEP_BYTES = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the cluster's checkpoint folder, which the driver
    and all executors can reach. Sessions that name none get one in the warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = named or ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return f"{root.rstrip('/')}/{uuid.uuid4()}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``shared_folder`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame, path: str | None = None) -> DataFrame:
    """The rows of ``df``, written to a new shared folder (or ``path``) and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and gives the
    planner the true size of the rows.
    """
    path = path or shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    fields: Sequence[StructField],
    compute: Callable[..., Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with ``fields`` added, computed from the ``inputs`` columns for a few rows at a time.

    Each step hands its rows back before the next one begins, so a worker never
    holds the results of a whole Arrow batch of long texts.

    ``keep`` names the columns of ``df`` to return (default: all). A column of
    ``df`` named like an added one is replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    needed = list(dict.fromkeys([*kept, *inputs]))
    schema = StructType([*(df.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(steps, batches)):
            added = compute(*(batch.column(needed.index(c)) for c in inputs))
            columns = [batch.column(needed.index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *added], names=schema.names)

    return df.select(*(df[f"`{c}`"] for c in needed)).mapInArrow(run, schema)


def steps(batch: pa.RecordBatch, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of at most ``most`` bytes or one row."""
    if batch.nbytes <= most or batch.num_rows < 2:
        yield batch
        return
    half = batch.num_rows // 2
    yield from steps(batch.slice(0, half), most)
    yield from steps(batch.slice(half), most)


def text_groups(texts: pa.Array, most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about ``most`` characters."""
    group, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a public tokenizer's file in ``folder``, by default the one
    that the environment variable TOKENIZER_DIR names. It travels to the
    executors with the job, so they need no copy."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
