"""Records of several sources that stand for the same thing, linked by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.sinks.writes import staged


def lowest_linked(members: DataFrame) -> DataFrame:
    """``(node, root)``: the least node that each node of ``members`` (node, shared) reaches.

    Nodes that share a value are linked through it, never pair by pair, so a value
    shared by very many costs a row each. In every round a value takes the least
    root among its nodes, the nodes and their former roots take the least of their
    values, and all then skip to the root of their root. Rounds grow about with the
    logarithm of the longest chain; each is written down, so none is repeated if an
    executor is lost.
    """
    members = staged(members.distinct())
    roots = staged(members.select("node").distinct().withColumn("root", F.col("node")))
    while True:
        lowest = members.join(roots, "node").groupBy("shared").agg(F.min("root").alias("low"))
        reached = members.join(lowest, "shared").groupBy("node").agg(F.min("low").alias("low"))
        known = roots.join(reached, "node")
        hung = known.select("node", "low").unionByName(known.select(F.col("root").alias("node"), "low"))
        hung = hung.groupBy("node").agg(F.min("low").alias("low"))
        above = hung.select(F.col("node").alias("low"), F.col("low").alias("root"))
        after = staged(roots.withColumnRenamed("root", "before").join(hung, "node").join(above, "low").select("node", "root", "before"))
        if after.where("root <> before").isEmpty():
            return after.select("node", "root")
        roots = after.drop("before")


def link_records(records: DataFrame, identity: Sequence[str], agreements: Sequence[Sequence[str]]) -> DataFrame:
    """Each record's ``identity`` with that of its master and the number of linked records.

    Two records are linked if they agree on all columns of one of ``agreements``;
    NULL and empty values agree with nothing. Records linked directly or through
    others share a master, the one whose identity sorts first. Returns the identity,
    the same columns with the prefix ``master_``, and ``members``.
    """
    node = F.struct(*identity)
    shared = []
    for i, columns in enumerate(agreements):
        present = F.lit(True)
        for c in columns:
            present = present & F.coalesce(F.col(c) != "", F.lit(False))
        shared.append(records.where(present).select(node.alias("node"), F.struct(F.lit(i).alias("rule"), F.array(*columns).alias("values")).alias("shared")))
    alone = records.select(node.alias("node"), F.struct(F.lit(-1).alias("rule"), F.array(*identity).alias("values")).alias("shared"))
    members = alone
    for part in shared:
        members = members.unionByName(part)
    roots = lowest_linked(members)
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    return roots.join(sizes, "root").select("node.*", *(F.col(f"root.{c}").alias(f"master_{c}") for c in identity), "members")
