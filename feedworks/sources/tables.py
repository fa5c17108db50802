"""Reading the tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_of_file(column: str = "_metadata.file_path") -> Column:
    """Path of the file that a row was read from, as it is written on disk; the
    column that Spark offers is encoded like a URL."""
    return F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B")))


def source_of_feed_file(path_col=None):
    """Source name of a landed file: the folder after ``/inbox/``."""
    c = F.col("feed_file") if path_col is None else path_col
    return F.regexp_extract(c, r"^/inbox/([^/]+)/", 1)


def feed_of_source(feed: DataFrame, source_name: str, path_column: str = "feed_file", landed: str = "") -> DataFrame:
    """Bronze rows of one file source (its files sit under ``/inbox/<source>/<day>/``),
    from files whose landing day begins with ``landed``. The prefix test is pushed
    down to the Parquet scan."""
    return feed.where(F.col(path_column).startswith(f"/inbox/{source_name}/{landed}"))
