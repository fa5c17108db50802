"""Exact search for the largest inner products, by best-first descent of M-trees.

All vectors are dealt to cells by their nearest centre, and each page of a cell
becomes a small tree: nodes with a centre, a covering radius and the distance to
the centre above them. By the triangle inequality these stored distances bound
the distance to a query, and so its inner product, before anything is computed.
A query first searches the cell it lies in. What it finds there rules out most
other cells, and within the rest most nodes and points.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.shared import saved

#: Most cells; their centres, radii and norms are all that reaches the driver.
CELLS = 256
#: Vectors in a page, in a node of its tree, and queries that meet a page at once.
PAGE, NODE, QUERIES = 4096, 256, 1024
#: Room for rounding in bounds, as a part of the squared norms. Scores are exact.
SLACK = 1e-6
#: Squared norm from which the inner product of two vectors may not fit a long.
TOO_LONG = 2.0**62
PAGE_SCHEMA = ("cell int, page int, keys array<long>, points array<array<long>>, away array<double>, "
               "nodes array<struct<stop:int,centre:array<double>,radius:double,above:double,norm:double>>")


def quantised(vector: Column, steps: int = 256) -> Column:
    """Each component as a whole number of ``steps``, rounded down; null if one is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, unusable), whole)


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _padded(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows, dtype=float)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum(_norms(a)[:, None] + _norms(b) - 2 * a @ b.T, 0))


def _most(norm: np.ndarray, other: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The largest inner product of vectors of at most these squared norms that are at least ``apart``."""
    return (norm + other - np.maximum(apart, 0) ** 2) / 2 + SLACK * (norm + other)


def page_tree(points: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    """An order of the points by node, their distances to its centre, and the nodes."""
    chosen = points[:: NODE].astype(float)
    away = _distances(points, chosen)
    node = away.argmin(axis=1)
    order = np.argsort(node, kind="stable")
    away, norms, nodes, start = away[order, node[order]], _norms(points[order]), [], 0
    for i, stop in enumerate(np.cumsum(np.bincount(node, minlength=len(chosen))).tolist()):
        if stop > start:
            nodes.append({"stop": stop, "centre": chosen[i].tolist(), "radius": away[start:stop].max(),
                          "above": _distances(chosen[i:i + 1], centre[None])[0, 0], "norm": norms[start:stop].max()})
        start = stop
    return order, away, nodes


class Page:
    """A page of a cell, ready to be searched."""

    def __init__(self, keys: np.ndarray, points: np.ndarray, away: np.ndarray, nodes: list[dict], centre: np.ndarray):
        self.keys, self.points, self.away, self.centre = keys, points, away, centre
        self.stops = [0, *(n["stop"] for n in nodes)]
        self.radius, self.above, self.norm = (np.array([n[f] for n in nodes]) for f in ("radius", "above", "norm"))
        self.centres = _padded(np.array([n["centre"] for n in nodes]), points.shape[1])
        self.norms = _norms(points)
        # Sums of floating-point products are exact below 2**53, and faster.
        self.exact = self.points.astype(float)

    def best(self, key: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, -key) of the page for a query, its own row left out, with scores of ``least`` or more."""
        norm, as_float = float(_norms(query[None])[0]), query.astype(float)
        small = norm * self.norms.max() < 2.0**104
        near = _distances(as_float[None], self.centre[None])[0, 0]
        bounds = _most(norm, self.norm, np.abs(near - self.above) - self.radius)
        queue = [(-bound, node, False) for node, bound in enumerate(bounds.tolist()) if bound >= least]
        heapq.heapify(queue)
        found: list[tuple[int, int]] = []
        while queue and -queue[0][0] >= least:
            _, node, measured = heapq.heappop(queue)
            away = _distances(as_float[None], self.centres[node:node + 1])[0, 0]
            if not measured:
                heapq.heappush(queue, (-float(_most(norm, self.norm[node], away - self.radius[node])), node, True))
                continue
            part = slice(self.stops[node], self.stops[node + 1])
            open_ = np.flatnonzero(_most(norm, self.norms[part], np.abs(away - self.away[part])) >= least) + part.start
            open_ = open_[self.keys[open_] != key]
            scores = (self.exact[open_] @ as_float).astype(np.int64) if small else self.points[open_] @ query
            if len(open_) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                open_, scores = open_[enough], scores[enough]
            found = heapq.nlargest(k, found + [x for x in zip(scores.tolist(), (-self.keys[open_]).tolist()) if x[0] >= least])
            if len(found) == k:
                least = max(least, found[-1][0])
        return found


def _with_cells(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """``rows`` with the nearest centre of each point, the distance to it, and the squared norm."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), centres.shape[1])
            away = _distances(points, _padded(centres, points.shape[1]))
            cell = away.argmin(axis=1)
            added = [pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell]), pa.array(_norms(points))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cell", "away", "norm"])

    return rows.mapInArrow(assign, f"key long, point array<long>, {'asked boolean, ' if 'asked' in rows.columns else ''}cell int, away double, norm double")


def _trees(placed: DataFrame, centres: np.ndarray) -> DataFrame:
    """Pages of (cell, key, point) rows as trees."""
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / PAGE).alias("pages"))
    dealt = placed.join(F.broadcast(sizes), "cell").withColumn("page", F.pmod(F.xxhash64("key"), "pages").cast("int"))
    pages = dealt.groupBy("cell", "page").agg(F.collect_list("key").alias("keys"), F.collect_list("point").alias("points"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, page, keys, points in zip(*batch.columns):
                points = _matrix(points.values)
                width = max(points.shape[1], centres.shape[1])
                order, away, nodes = page_tree(_padded(points, width), _padded(centres, width)[cell.as_py()])
                row = {"cell": cell.as_py(), "page": page.as_py(), "keys": keys.values.to_numpy()[order],
                       "points": list(points[order]), "away": away, "nodes": nodes}
                yield pa.RecordBatch.from_pylist([row], schema=_PAGE)

    return saved(pages.mapInArrow(build, PAGE_SCHEMA))


_NODE = pa.struct([("stop", pa.int32()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()), ("above", pa.float64()), ("norm", pa.float64())])
_PAGE = pa.schema([("cell", pa.int32()), ("page", pa.int32()), ("keys", pa.list_(pa.int64())), ("points", pa.list_(pa.list_(pa.int64()))),
                   ("away", pa.list_(pa.float64())), ("nodes", pa.list_(_NODE))])


def _searched(asked: DataFrame, pages: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """The best rows of their cells for all of ``asked`` (cell, key, point, least).

    Queries of a cell are dealt into blocks, and every block meets every page of
    the cell in a task of its own, so neither a cell of many queries nor one of
    many pages is held up in one."""
    blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks"))
    count = pages.groupBy("cell").agg(F.max("page").alias("last"))
    plan = F.broadcast(saved(blocks.join(count, "cell")))  # a row per cell
    dealt = asked.join(plan, "cell").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    dealt = dealt.groupBy("cell", "block", "last").agg(F.collect_list(F.struct("key", "point", "least")).alias("queries"))
    dealt = dealt.select("cell", "block", "queries", F.explode(F.sequence(F.lit(0), "last")).alias("page"))
    spread = pages.join(plan, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks", "last")
    met = spread.join(dealt, ["cell", "page", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, keys, points, away, nodes, queries in zip(*batch.columns):
                key, query, least = queries.values.flatten()
                points, query = _matrix(points.values), _matrix(query)
                width = max(points.shape[1], query.shape[1], centres.shape[1])
                page = Page(keys.values.to_numpy(), _padded(points, width), away.values.to_numpy(), nodes.as_py(), _padded(centres, width)[cell.as_py()])
                found = [(own, -other, score) for own, q, lowest in zip(key.to_pylist(), _padded(query, width), least.to_pylist())
                         for score, other in page.best(own, q, k, lowest)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), (), ()))], names=["query", "key", "score"])

    return met.select("cell", "keys", "points", "away", "nodes", "queries").mapInArrow(search, "query long, key long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, k: int, asked: Callable[[Column], Column]) -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row whose key is ``asked`` for.

    ``vectors`` has a ``key`` (long) and a ``point`` of whole numbers. Returns
    ``query``, ``rank`` (from 1), ``key`` and ``score``; equal scores rank by
    key, and fewer than ``k`` other rows all return. Rows with a null key, point
    or component take no part, nor do points so long that a score might not fit
    a long. Of several rows with one key the least point counts. Shorter points
    count as ending in zeros.
    """
    norm = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = vectors.where(F.col("key").isNotNull() & (norm < TOO_LONG)).groupBy("key").agg(F.min("point").alias("point"))
    usable = saved(usable.withColumn("asked", asked(F.col("key"))))
    # Of equal points only the k + 1 least keys can be among the best of any query.
    copies = Window.partitionBy("point").orderBy("key")
    rows = saved(usable.select("key", "point", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= k + 1).drop("copy"))
    cells = min(CELLS, -(-rows.count() // PAGE) * 4)
    first = rows.select("point", F.xxhash64("point").alias("drawn")).distinct().orderBy("drawn", "point").limit(cells)
    chosen = [r["point"] for r in first.collect()]
    if not chosen:
        return vectors.sparkSession.createDataFrame([], "query long, rank int, key long, score long")
    centres = _matrix(pa.array(chosen, pa.list_(pa.int64()))).astype(float)

    placed = saved(_with_cells(rows, centres))
    pages = _trees(placed.select("cell", "key", "point"), centres)
    limits = {r["cell"]: (r["radius"], r["norm"]) for r in placed.groupBy("cell").agg(F.max("away").alias("radius"), F.max("norm").alias("norm")).collect()}
    queries = saved(_with_cells(usable.where("asked").select("key", "point"), centres).select("cell", "key", "point"))
    nothing = F.lit(-float("inf"))
    home = saved(_ranked(_searched(queries.withColumn("least", nothing), pages, centres, k), k))
    reached = home.where(F.col("rank") == k).select(F.col("query").alias("key"), F.col("score").cast("double").alias("least"))
    known = queries.join(reached, "key", "left").select("cell", "key", "point", F.coalesce("least", nothing).alias("least"))

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once per other cell that may hold a better row."""
        cell = np.array(sorted(limits))
        radius, norm = np.array([limits[c] for c in cell.tolist()]).T
        for batch in batches:
            points = _matrix(batch.column("point"), centres.shape[1])
            apart = _distances(points, _padded(centres[cell], points.shape[1])) - radius
            open_ = _most(_norms(points)[:, None], norm, apart) >= batch.column("least").to_numpy()[:, None]
            row, at = np.nonzero(open_ & (batch.column("cell").to_numpy()[:, None] != cell))
            yield pa.RecordBatch.from_arrays([pa.array(cell[at], pa.int32()), *(batch.column(c).take(pa.array(row)) for c in ("key", "point", "least"))],
                                             names=["cell", "key", "point", "least"])

    others = saved(known.mapInArrow(elsewhere, "cell int, key long, point array<long>, least double"))
    found = home.select("query", "key", "score").unionByName(_searched(others, pages, centres, k))
    return _ranked(found, k).select("query", "rank", "key", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding, from all of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    points = vectors.select(F.col("vec_id").alias("key"), quantised(F.col("embedding")).alias("point"))
    found = largest_products(points, 5, lambda key: key % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
