"""Near-duplicate embeddings: exact pairs above a cosine, by dual traversal of cover trees.

Equal directions are merged first. The top levels of a label's tree span the
cluster: a cell of too many vectors is divided among centres spread by halving
radii, and a vector visits other cells only where their covering radius and
border let it have links. Every cell of bounded size is then searched apart
with its visitors: both become trees of nested levels with halving radii, and
two nodes are followed only if their centres are closer than their covering
radii and the search distance allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from feedworks.llm.components import components
from feedworks.llm.shared import add_columns, saved

#: Distinct vectors that a cell holds before it is divided.
BLOCK = 1024
#: Vectors of a cell that the centres to divide it are chosen from, and centres at most where these show no clusters.
SAMPLE, FAN = 2048, 16
#: Times that cells are divided by distance. What is still too large then is dealt into blocks.
LEVELS = 12
#: Room for rounding in distance bounds; found pairs are verified by their cosine.
SLACK = 1e-6
#: Pairs of points that are compared directly rather than by further nodes.
SMALL = 4096
#: Points that a node's parts must hold on average.
CROWD = 8


def _unit(vector) -> bytes | None:
    if vector is None or None in vector:
        return None
    values = np.asarray(vector, float)
    largest = np.abs(values).max(initial=0)
    if not np.isfinite(largest) or not largest:
        return None
    values = values / largest
    return (values / np.sqrt(values @ values) + 0.0).astype("<f8").tobytes()


class Node:
    """A centre, the points within ``radius`` of it, and the nodes that divide them, made when they are first followed."""

    def __init__(self, units: np.ndarray, points: np.ndarray, level: float, radius: float):
        self.units, self.points, self.centre, self.level, self.radius = units, points, points[0], level, radius

    @cached_property
    def parts(self) -> list[Node]:
        """Nodes around centres that are further apart than the next smaller level's radius.

        The node itself if it would fall into more than a CROWDth as many nodes as
        it has points: following these costs more than comparing the points.
        """
        if self.radius <= SLACK:
            return [self]
        level = self.level
        while level / 2 >= self.radius:
            level /= 2
        parts, left = [], self.points
        while len(left):
            if len(parts) * CROWD >= len(self.points):
                return [self]
            away = _distance(self.units[left] @ self.units[left[0]])
            away[0] = 0.0
            near = away <= level / 2
            parts.append(Node(self.units, left[near], level / 2, float(away[near].max())))
            left = left[~near]
        return parts

    @cached_property
    def centres(self) -> np.ndarray:
        return self.units[[n.centre for n in self.parts]]

    @cached_property
    def radii(self) -> np.ndarray:
        return np.array([n.radius for n in self.parts])


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def tree_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of unit vectors of ``left`` and ``right`` with a cosine of at least ``least``."""
    reach = np.sqrt(2 - 2 * least) + SLACK
    roots = [Node(x, np.arange(len(x)), 4.0, 2.0) for x in ((left,) if right is left else (left, right))]
    found, stack = [], [(roots[0], roots[-1])]
    while stack:
        a, b = stack.pop()
        if len(a.points) * len(b.points) <= SMALL or (a.parts == [a] and b.parts == [b]):
            i, j = np.nonzero(left[a.points] @ right[b.points].T >= least)
            found.append((a.points[i], b.points[j]))
            continue
        cosine = a.centres @ b.centres.T
        open_ = _distance(cosine) <= a.radii[:, None] + b.radii + reach
        for i, j in zip(*np.nonzero(open_)):
            stack.append((a.parts[i], b.parts[j]))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of n points reaches over the links i-j."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = np.minimum(low, low[low])
        if (low == root).all():
            return root
        root = low


def _matrix(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), "<f8").reshape(len(units), -1)


def spread_centres(units: np.ndarray, most: int, reach: float) -> list[int]:
    """Indices of unit vectors that are further apart than a radius and cover the others within it.

    The radius is halved down to ``reach`` as long as a centre covers four
    vectors on average, which finds clusters. Vectors without clusters get
    ``most`` centres, which do not cover them.
    """
    away, chosen, whole, radius = np.full(len(units), np.inf), [], 0, 2.0
    while radius > reach and len(chosen) <= max(most, len(units) // 4):
        far = np.flatnonzero(away > radius)
        if len(far):
            chosen.append(int(far[0]))
            away = np.minimum(away, _distance(units @ units[far[0]]))
        else:
            whole, radius = len(chosen), radius / 2
    return chosen[:max(most, whole)]


def visits(units: np.ndarray, own: np.ndarray, centres: np.ndarray, radii: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' new cells, as four arrays: index of the vector, of the centre, whether the vector lives there, and its distance.

    A vector lives with its nearest centre. It visits another if a vector
    within ``reach`` can live there, which must then lie within the covering
    radius and beyond the border half way between the two centres. Of two
    cells, only the later is visited.
    """
    cosine = units @ centres.T
    home = cosine.argmax(1)
    apart = _distance(centres @ centres.T)[home]
    goes = cosine.max(1)[:, None] - cosine <= reach * apart + SLACK
    goes &= _distance(cosine) <= radii + reach
    goes &= ~own[:, None] | (np.arange(len(centres)) >= home[:, None])
    i, j = np.nonzero(goes)
    return i, j, own[i] & (home[i] == j), _distance(cosine[i, j])


def cells(distinct: DataFrame, reach: float) -> DataFrame:
    """``node``, ``copies`` and ``unit`` of distinct vectors by ``cell``: those that live there (``own``) and visitors.

    Any two vectors of a label within ``reach`` meet in just one cell in which at
    least one of them lives. ``lives`` and ``rows`` bound the cell's size.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for most, sample in zip(batch.column("most").to_pylist(), batch.column("sample")):
                units = _matrix(sample.values)
                chosen.append(units[spread_centres(units, most, reach)].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("cell"), batch.column("parts"), pa.array(chosen, pa.binary())], names=["cell", "parts", "centres"])

    def measure(vectors: pa.Table, centres: pa.Table) -> pa.Table:
        if not len(vectors):
            return pa.table({"cell": pa.array([], pa.int64()), "centre": pa.array([], pa.int32()), "radius": pa.array([], pa.float64())})
        units = _matrix(vectors["unit"])
        cosine = units @ np.frombuffer(centres["centres"][0].as_py(), "<f8").reshape(-1, units.shape[1]).T
        radii = np.zeros(cosine.shape[1])
        np.maximum.at(radii, cosine.argmax(1), _distance(cosine.max(1)))
        return pa.table({"cell": pa.array([vectors["cell"][0].as_py()] * len(radii), pa.int64()), "centre": np.arange(len(radii), dtype=np.int32), "radius": radii})

    def divide(vectors: pa.Table, centres: pa.Table) -> pa.Table:
        # A part that no vector was dealt to has centres only.
        if not len(vectors):
            return divided_schema.empty_table()
        units = _matrix(vectors["unit"])
        middle = np.frombuffer(centres["centres"][0].as_py(), "<f8").reshape(-1, units.shape[1])
        i, j, own, away = visits(units, vectors["own"].to_numpy(), middle, np.array(centres["radii"][0].as_py()), reach)
        moved = vectors.select(["cell", "node", "copies", "unit"]).take(pa.array(i))
        return moved.append_column("centre", pa.array(j, pa.int32())).append_column("own", pa.array(own)).append_column("away", pa.array(away))

    divided_schema = pa.schema([("cell", pa.int64()), ("node", pa.int64()), ("copies", pa.int64()), ("unit", pa.binary()),
                                ("centre", pa.int32()), ("own", pa.bool_()), ("away", pa.float64())])
    columns = ["cell", "own", "away", "node", "copies", "unit"]
    rows = distinct.select(F.xxhash64("label", "bytes").alias("cell"), F.lit(True).alias("own"), F.lit(0.0).alias("away"), "node", "copies", "unit")
    small = []
    for level in range(LEVELS + 1):
        # The root's radius is not measured; that of other cells is, from the vectors that live there.
        radius = F.max(F.when(F.col("own"), F.col("away"))) if level else F.lit(2.0)
        sizes = saved(rows.groupBy("cell").agg(F.count_if("own").alias("lives"), F.count("*").alias("rows"), radius.alias("radius")))
        large = (F.col("lives") > BLOCK) & (F.col("radius") > reach) & F.lit(level < LEVELS)
        near = rows.join(sizes, "cell").where(F.col("own") | (F.col("away") <= F.col("radius") + reach))
        small.append(near.where(~large).select("cell", "own", "node", "copies", "unit", "lives", "rows"))
        if sizes.where(large).isEmpty():
            break
        near = near.where(large)
        parts = F.ceil(F.col("rows") / (4 * BLOCK)).cast("int")
        sample = near.where("own").groupBy("cell", "lives", "rows", F.pmod(F.xxhash64("node"), F.lit(SAMPLE)).alias("slot")).agg(F.min_by("unit", "node").alias("unit"))
        most = F.least(F.lit(FAN), F.ceil(2 * F.col("lives") / BLOCK)).cast("int")
        sample = sample.groupBy("cell", parts.alias("parts"), most.alias("most")).agg(F.collect_list("unit").alias("sample"))
        centres = saved(sample.mapInArrow(choose, "cell long, parts int, centres binary"))
        by_part = lambda df: df.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).groupBy("cell", "part")
        dealt = near.select(*columns, F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
        radii = dealt.where("own").groupBy("cell", "part").cogroup(by_part(centres)).applyInArrow(measure, "cell long, centre int, radius double")
        radii = radii.groupBy("cell", "centre").agg(F.max("radius").alias("radius")).groupBy("cell").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("centre", "radius"))), lambda x: x.radius).alias("radii"))
        divided = dealt.groupBy("cell", "part").cogroup(by_part(saved(centres.join(radii, "cell")))).applyInArrow(
            divide, "cell long, node long, copies long, unit binary, centre int, own boolean, away double")
        rows = saved(divided.withColumn("cell", F.xxhash64("cell", "centre")).select(columns))
    return reduce(DataFrame.unionByName, small)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between all vectors of equal label whose cosine is at least ``least``.

    Returns a row per input row: the key, ``n_links`` (other rows linked
    directly) and ``component_id`` (smallest key reachable by links, itself
    included). Vectors that are null, empty, zero or hold null or non-finite
    values, and those without a label, link with nothing; nor do vectors of
    different lengths. Equal rows link with each other.
    """
    unit = lambda column: [pa.array([_unit(v) for v in column.to_pylist()], pa.binary())]
    units = add_columns(vectors.select(key, label, vector), [vector], [StructField("unit", BinaryType())], unit, [key, label])
    node = F.when(F.col(label).isNotNull() & F.col("unit").isNotNull(), F.xxhash64(F.lit("vector"), label, "unit"))
    units = saved(units.withColumn("node", node))
    kind = [F.col(label).alias("label"), F.length("unit").alias("bytes")]
    distinct = saved(units.where("node is not null").groupBy("node", *kind, "unit").agg(F.count("*").alias("copies"), F.min(key).alias("first")))

    # Cells that could not be divided by distance are dealt into blocks; vectors visit the blocks after their own.
    placed = cells(distinct, float(np.sqrt(2 - 2 * least)) + SLACK)
    deal = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    blocks, home = F.ceil(F.col("lives") / BLOCK).cast("int"), F.when(F.col("own"), F.col("home")).otherwise(-1)
    visitors = F.col("rows") - F.when(F.col("blocks") > 1, 0).otherwise(F.col("lives"))
    placed = placed.withColumn("blocks", blocks).withColumn("home", deal(F.col("blocks"))).withColumn("parts", F.greatest(F.lit(1), F.ceil(visitors / (2 * BLOCK))).cast("int"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), home), F.col("blocks") - 1))).withColumn("lives", F.col("block") == home)
    part = F.when(F.col("lives"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.shiftright("node", 32), "parts").cast("int")))
    blocks = (placed.withColumn("part", F.explode(part)).groupBy("cell", "block", "part")
              .agg(F.collect_list(F.struct("lives", "node", "copies", "unit")).alias("rows")).select("part", "rows"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                lives, node, copies, unit = rows.values.flatten()
                lives, node, copies = (x.to_numpy(zero_copy_only=False) for x in (lives, node, copies))
                matrix = _matrix(unit)
                # Those that live here meet each other in the first part only.
                a, b = np.flatnonzero(lives), np.flatnonzero(~lives) if part else np.arange(len(node))
                if not len(a) or not len(b):
                    continue
                i, j = tree_pairs(matrix, matrix, least) if len(a) == len(b) == len(node) else tree_pairs(matrix[a], matrix[b], least)
                i, j = a[i], b[j]
                once = ~lives[j] | (i < j)
                i, j = i[once], j[once]
                links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(node[_roots(len(node), i, j)[some]]), pa.array(links[some].astype(np.int64))], names=["a", "b", "links"])

    links = saved(blocks.mapInArrow(search, "a long, b long, links long"))
    roots = components(links.select("a", "b"))
    rooted = distinct.select("node", "first").join(roots, "node")
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    moved = roots.join(lowest, "root").select("node", "lowest")
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = distinct.select("node", "copies", "first").join(linked, "node", "left").join(moved, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("lowest", "first").alias("component_id"))
    return units.select(key, "node").join(named, "node", "left").select(
        key, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its number of near duplicates, their group, and whether it is the one to keep."""
    found = near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
