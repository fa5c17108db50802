"""Near-duplicate texts by SimHash.

Fingerprints of 64 bits that differ in at most d bits agree in at least 8 - d of
their 8 bytes. An index over byte positions brings together fingerprints that
share several bytes in place; in each of its buckets the shared bytes of every
pair are counted, pairs below the guaranteed number fall away, and the rest are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedworks.llm.components import components
from feedworks.llm.shared import add_columns, saved

#: Fingerprints of a bucket that are compared at once; larger buckets are
#: divided into blocks and all pairs of blocks are compared apart.
BLOCK = 1024


def fingerprint(text: bytes, width: int) -> int:
    """Majority of the bits of the hashes of all ``width``-word shingles, ASCII case folded."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    cuts = zip(starts.tolist(), ends[width - 1:].tolist()) if len(words) > width else [(0, len(joined))]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in cuts], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, width: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the 64-bit ``fingerprint`` of each text (texts without words, and nulls: zero)."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint((t.as_py() or "").encode(), width) for t in texts], pa.int64())]

    return add_columns(docs, [text], [StructField("fingerprint", LongType())], compute, keep)


def index_positions(matches: int) -> list[tuple[int, ...]]:
    """Sets of up to three byte positions, so that any ``matches`` positions contain one of the sets."""
    size = min(3, matches)
    missing = {frozenset(x) for x in combinations(range(8), matches)}
    sets, left = [], list(combinations(range(8), size))
    while missing:
        best = max(left, key=lambda s: sum(m.issuperset(s) for m in missing))
        sets.append(best)
        missing = {m for m in missing if not m.issuperset(best)}
    return sets


def _links(values: np.ndarray, matches: int, distance: int) -> np.ndarray:
    """Smallest index linked to each fingerprint through the others of its row; values is (rows, n)."""
    n = values.shape[1]
    linked = np.empty((len(values), n, n), bool)
    for i in range(0, n, 128):
        differing = values[:, i:i + 128, None] ^ values[:, None, :]
        shared = np.zeros(differing.shape, np.uint8)
        for k in range(8):
            shared += (differing >> np.uint64(8 * k)) & np.uint64(255) == 0
        linked[:, i:i + 128] = (shared >= matches) & (np.bitwise_count(differing) <= distance)
    root = np.broadcast_to(np.arange(n, dtype=np.int32), values.shape).copy()
    while True:
        low = np.stack([np.where(linked[:, i], root, n).min(1) for i in range(n)], 1)
        low = np.take_along_axis(low, low, 1)
        if (low == root).all():
            return root
        root = low


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints in ``prints`` that differ in at most ``distance`` bits.

    Each bucket gives one link for each fingerprint at most, which keeps the
    connected groups and avoids a row for every pair.
    """
    matches = 8 - distance
    if matches < 1:
        raise ValueError("byte positions say nothing of fingerprints that may differ in every byte")
    byte = lambda k: F.shiftrightunsigned("fingerprint", 8 * k).bitwiseAND(F.lit(255))
    bucket = [
        sum((F.shiftleft(byte(k), 8 * j) for j, k in enumerate(places)), F.lit(number).cast("long") * (1 << 24))
        for number, places in enumerate(index_positions(matches))
    ]
    index = prints.select("fingerprint", F.explode(F.array(*bucket)).alias("bucket"))
    sizes = index.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    placed = index.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("own", own)
    spread = placed.select("bucket", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    units = (spread.groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("fingerprint").alias("prints")).where("size(prints) > 1").select("prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy())
            lengths = np.diff(ends, prepend=0)
            for n in np.unique(lengths):
                rows = (ends[lengths == n] - n)[:, None] + np.arange(n)
                step = max(1, 2_000_000 // int(n * n))
                for k in range(0, len(rows), step):
                    values = np.sort(flat[rows[k:k + step]], 1)
                    root = _links(values.view(np.uint64), matches, distance)
                    moved = root != np.arange(n)
                    a, b = values[moved], np.take_along_axis(values, root.astype(np.int64), 1)[moved]
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return units.mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, width: int, distance: int, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Fingerprinted rows, and per fingerprint the ``lowest`` row of its connected group
    (by key with nulls last, then by hash of the text)."""
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    printed = saved(with_fingerprint(docs.select(row.alias("row"), text), width, text, ["row"]))
    groups = saved(printed.groupBy("fingerprint").agg(F.min("row").alias("first")))
    roots = components(fingerprint_links(groups.select("fingerprint"), distance))
    lowest = groups.join(roots, F.col("fingerprint") == F.col("node")).groupBy("root").agg(F.min("first").alias("lowest"))
    moved = roots.join(lowest, "root").select(F.col("node").alias("fingerprint"), "lowest")
    return printed, groups.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("lowest"))


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with its ``fingerprint`` and ``component_id``, the smallest key reachable by links.

    Texts link when the fingerprints of their ``width``-word shingles differ in
    at most ``distance`` bits. Every row is returned, repeated ones too. Texts
    without words, and nulls, have fingerprint zero and link like any other. A
    component is named by a null key only if all its keys are null.
    """
    printed, groups = _grouped(docs, width, distance, key, text)
    return printed.join(groups, "fingerprint").select(F.col("row.key").alias(key), "fingerprint", F.col("lowest.key").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest key.

    Of rows with equal key and text, one stays. Columns are unchanged.
    """
    _, groups = _grouped(docs, width, distance, key, text)
    first = groups.select(F.col("lowest.key").alias("first_key"), F.col("lowest.hash").alias("first_hash")).distinct()
    hashed = "_" * (1 + max(map(len, docs.columns))) + "hash"  # no column of docs has this name
    rows = docs.withColumn(hashed, F.xxhash64(text))
    kept = rows.join(first, rows[key].eqNullSafe(first["first_key"]) & (rows[hashed] == first["first_hash"]), "left_semi")
    return kept.dropDuplicates([key, hashed]).drop(hashed)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash as 16 hex digits and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
