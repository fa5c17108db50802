"""Best inner products against a direct comparison of all rows, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm import top_k
from tests.conftest import data_dir


def direct(rows, k, asked):
    """rows: {key: point}"""
    out = set()
    for q in (key for key in rows if asked(key)):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), key) for key, v in rows.items() if key != q)
        out |= {(q, i + 1, key, -score) for i, (score, key) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("spread", [3, 400])
def test_search_equals_a_direct_comparison(spark, monkeypatch, spread):
    for name, size in {"PAGE": 100, "NODE": 12, "QUERIES": 9}.items():
        monkeypatch.setattr(top_k, name, size)
    rng = random.Random(spread)
    middles = [[rng.randrange(-300, 300) for _ in range(6)] for _ in range(12)]
    rows = {i: [x + rng.randrange(-spread, spread + 1) for x in rng.choice(middles)] for i in range(900)}
    rows |= {i: rows[7] for i in range(900, 1100)}  # a large group of copies
    rows |= {1100: [0] * 6, 1101: [2**28] * 6, 1102: [-2**29, 1], 1103: []}
    extra = [(None, [1] * 6), (5000, None), (5001, [2**60] * 6), (5002, [1, None]), (7, rows[7])]
    frame = spark.createDataFrame([*rows.items(), *extra], "key long, point array<long>").repartition(7)
    got = top_k.largest_products(frame, 5, lambda key: key % 9 == 0)
    assert {tuple(r) for r in got.collect()} == direct(rows, 5, lambda key: key % 9 == 0)
    few = top_k.largest_products(frame.where("key < 3"), 5, lambda key: key == 0)
    assert {tuple(r) for r in few.collect()} == direct({i: rows[i] for i in range(3)}, 5, lambda key: key == 0)
    assert top_k.largest_products(frame.limit(0), 5, lambda key: key == 0).count() == 0


def test_components_that_are_no_numbers_leave_a_vector_out(spark):
    values = [[0.5, -0.001], [math.nan], [math.inf], [None], None, []]
    frame = spark.createDataFrame([(v,) for v in values], "v array<float>")
    assert [r[0] for r in frame.select(top_k.quantised(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_vectors_of_the_given_tables(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()
    points = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int).tolist() for r in rows
              if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k.similar_vectors(spark, data_dir(scale)).collect()}
    assert got == direct(points, 5, lambda key: key % 50 == 0)
