"""Merkle manifests of datasets: a digest per row, folded eight by eight into one root.

Whoever holds the root can check any single row with the digests of its
siblings alone. Rows are placed by a distributed sort. A conditional aggregate
then spreads the children of each parent into one column per slot: all of them
joined give the parent's digest, and all but a child's own give its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.shared import saved

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's values in order: ``-`` for null, else the number of UTF-8
    bytes of the value as text, a colon and the value, so no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and the siblings in its ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings in a ``path``, from the row to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` (tree, node and others) with their ``place`` in the tree by ``order`` and its ``width``.

    Each range of the sorted rows counts for itself. Only a row per range and
    tree is added up, so one tree may hold nearly all rows.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    counts = saved(counts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("width")))
    return ranged.join(counts, ["tree", "part"]).withColumn("place", F.col("at") - F.col("shift")).drop("part", "at", "shift")


def _parents(nodes: DataFrame, child: Column, digest: str = "") -> DataFrame:
    """Every eight consecutive ``nodes`` of a tree as one parent, with a column per slot."""
    slots = [F.max(F.when(F.col("place") % FANOUT == i, child)).alias(s) for i, s in enumerate(SLOTS)]
    parents = nodes.where("width > 1").groupBy(
        "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("width") / FANOUT).alias("width")).agg(*slots)
    return saved(parents.withColumn("node", F.sha2(F.concat(*(F.coalesce(s + digest, F.lit("")) for s in SLOTS)), 256)))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The parents of ``leaves``, their parents, and so on until each tree has one node left."""
    width = leaves.agg(F.max("width")).first()[0] or 0
    levels, nodes, child, digest = [], leaves, F.struct("node", "row"), ".node"
    while width > 1:
        levels.append(_parents(nodes, child, digest))
        width, nodes, child, digest = -(-width // FANOUT), levels[-1], F.col("node"), ""
    return levels


def _children(parents: DataFrame, above: DataFrame, digest: str = "") -> DataFrame:
    """The children of ``parents``, each with the path from it to the root.

    ``above`` holds the path of each parent, with other columns that its children keep."""
    digests = [F.coalesce(s + digest, F.lit("")) for s in SLOTS]
    step = [F.struct(F.concat(F.lit(""), *digests[:i]).alias("before"), F.concat(F.lit(""), *digests[i + 1:]).alias("after")) for i in range(FANOUT)]
    slots = F.array(*(F.struct(F.lit(i).alias("slot"), F.col(s).alias("child"), step[i].alias("beside")) for i, s in enumerate(SLOTS)))
    known = parents.drop("node", "width").join(above, ["tree", "place"])
    kept = [c for c in above.columns if c not in ("tree", "place", "path")]
    return known.select("tree", "place", "path", *kept, F.explode(F.filter(slots, lambda s: s["child"].isNotNull())).alias("x")).select(
        "tree", (F.col("place") * FANOUT + F.col("x.slot")).alias("place"), F.concat(F.array("x.beside"), "path").alias("path"), *kept, "x.child")


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> list[DataFrame]:
    """Per level, the leaves' own included, the trees that end there with their one node."""
    return [nodes.where("width = 1").select("tree", "node") for nodes in (leaves, *levels)]


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all, and the ``path`` that proves them.

    ``leaf`` names the column with each row's digest (see ``row_digest``). Each
    value of ``group`` has a tree of its own over its rows by ascending
    ``order``, null first; equal ones follow by digest. While a tree has several
    nodes, every eight consecutive ones become one; a single row is its group's
    subroot itself. The subroots, by group with null first, likewise give the
    root. ``path`` lists, from the row upwards, the joined digests ``before``
    and ``after`` it among its siblings. Other columns pass through, but those
    named like an added one are replaced. An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts first and differs from ""
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    leaves = saved(_placed(leaves, ["by", "node"]).drop("by"))
    levels = _levels(leaves)
    tops = _tops(leaves, levels)

    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node", F.struct(F.col("tree").alias("group"), F.col("node").alias("subroot")).alias("row"))
    subroots = saved(_placed(subroots, ["group"]).drop("group"))
    upper = _levels(subroots)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    above = (upper[-1] if upper else subroots).select("tree", "place", nothing.alias("path"), F.col("node").alias("root"))
    for i, parents in reversed(list(enumerate(upper))):
        above = _children(parents, above, "" if i else ".node").drop(*(["child"] if i else []))
    named = F.col("child.row") if upper else F.col("row")
    groups = above if upper else above.join(subroots.select("tree", "place", "row"), ["tree", "place"])
    groups = saved(groups.select(named["group"].alias("tree"), F.lit(0).cast("long").alias("place"), "path", named["subroot"].alias("subroot"), "root"))

    below = None
    for i in range(len(levels), 0, -1):
        ending = groups.join(tops[i].select("tree"), "tree")
        below = _children(levels[i - 1], ending if below is None else below.unionByName(ending), "" if i > 1 else ".node")
        below = below.drop("child") if i > 1 else below.select("child.row", "subroot", "root", "path")
    single = leaves.where("width = 1").select("tree", "row").join(groups, "tree").select("row", "subroot", "root", "path")
    return (single if below is None else below.unionByName(single)).select("row.*", "subroot", "root", "path")
