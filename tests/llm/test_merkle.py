"""Manifests against a direct construction over small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedworks.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, ways):
    """Root of a list of nodes; ``ways`` gathers for each the siblings up to the root."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    ways[leaf].append(("".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0]


def digest(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def direct(rows, leaf=digest):
    """(leaf, subroot, root, path) of rows that begin with id and language."""
    langs = {}
    for row in rows:
        langs.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    found, subroots = [], []
    for name in names:
        leaves = [leaf for _, leaf in sorted(langs[name], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]
        ways = [[] for _ in leaves]
        subroots.append(tree(leaves, ways))
        found.append((leaves, ways))
    above = [[] for _ in names]
    root = tree(subroots, above)
    return sorted((leaf, subroot, root, way + up) for (leaves, ways), subroot, up in zip(found, subroots, above) for leaf, way in zip(leaves, ways))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 150, "é": 1, "": 2, None: 65}, {f"x{i}": 1 + i % 3 for i in range(20)}])
def test_manifest_equals_a_direct_construction(spark, sizes):
    rng = random.Random(5)
    rows = [(i if rng.random() < 0.95 else None, lang, rng.choice([None, "", "Ünï x", "a" * 70_000, f"text {i}"]))
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += rows[:2]  # repeated rows
    docs = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5).withColumn("path", F.lit("x"))
    leaves = docs.select("id", "lang", "path", merkle.row_digest(F.col("id"), F.col("lang"), F.col("text")).alias("leaf"))
    out = merkle.manifest(leaves, "leaf", "lang", "id")
    assert out.columns == ["id", "lang", "leaf", "subroot", "root", "path"]
    got = out.withColumns({"folded": merkle.folded(F.col("leaf"), F.col("path")), "siblings": merkle.path_digest(F.col("path"))}).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got) == direct(rows)
    assert all(r.folded == r.root and r.siblings == sha(*(a + b for a, b in r.path)) for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(20).select("id", F.lit("en").alias("lang"), merkle.row_digest(F.col("id")).alias("leaf"))
    out = merkle.manifest(docs, "leaf", "lang", "id")
    assert out.where(merkle.folded(merkle.row_digest(F.col("id") + 1), F.col("path")) == F.col("root")).count() == 0
    assert merkle.manifest(docs.limit(0), "leaf", "lang", "id").count() == 0
