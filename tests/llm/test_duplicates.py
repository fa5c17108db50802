"""Near-duplicate texts and vectors against all pairs."""

import random

import numpy as np

from feedworks.llm import components, embeddings, simhash


def groups(n, linked):
    """Smallest index reachable from each of n."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (7, 6)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_any_four_bytes_hold_an_indexed_set():
    from itertools import combinations

    for matches in range(1, 9):
        sets = simhash.index_positions(matches)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), matches))


def test_fingerprint_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # buckets larger than a block
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(40)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 4).collect()
    place = {s: i for i, s in enumerate(signed)}
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    got = [(place[r.a], place[r.b]) for r in links]
    assert groups(len(prints), got) == groups(len(prints), near)


def test_near_duplicates_of_odd_rows(spark):
    # Made-up texts: copies, repeated rows, null and empty texts, null keys.
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (9, "other words here"), (1, None), (2, ""), (None, "lone text of null key"), (None, text)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 3), (3, 3), (9, 9), (1, 1), (2, 1), (None, None), (None, 3)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "lone text of null key"), (1, ""), (3, text + " end"), (9, "other words here")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    monkeypatch.setattr(embeddings, "SMALL", 9)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 6))
    vectors = [(centres[i % 20] + rng.normal(size=6) * (0.02, 0.2)[i % 2]).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, vectors[0], vectors[0], [x * 3 for x in vectors[1]]]
    vectors += odd
    labels = [i % 3 for i in range(len(vectors) - 1)] + [None]
    labels[300 + 6] = labels[300 + 7] = 0
    frame = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<double>, label int")
    usable = [v is not None and len(v) == 6 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for v, ok in zip(vectors, usable)]
    linked = [(i, j) for i in range(len(vectors)) for j in range(i)
              if usable[i] and usable[j] and labels[i] is not None and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98]
    count = np.bincount(np.array(linked).ravel(), minlength=len(vectors))
    root = groups(len(vectors), linked)
    got = sorted(embeddings.near_duplicate_vectors(frame).collect())
    assert [tuple(r) for r in got] == [(i, count[i], root[i]) for i in range(len(vectors))]
    assert embeddings.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_clustered_vectors_meet_few_others(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    rng = np.random.default_rng(3)

    def visited(clusters):
        """Rows in all cells for each vector of one label."""
        points = np.repeat(rng.normal(size=(clusters, 32)), 20, 0) + rng.normal(size=(clusters * 20, 32)) * 0.02
        units = [(1, 256, i, 1, embeddings._unit(p)) for i, p in enumerate(points.tolist())]
        placed = embeddings.cells(spark.createDataFrame(units, "label int, bytes int, node long, copies long, unit binary"), 0.2)
        assert placed.where("own").count() == placed.where("own").select("node").distinct().count() == len(points)
        return placed.count() / len(points)

    few, many = visited(20), visited(160)
    assert many < 3 * few  # all pairs of blocks would take eight times as many


def test_dense_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    rng = np.random.default_rng(5)
    # One ball that no centres can divide, too large for a block, and a few vectors far from it.
    vectors = np.concatenate([np.ones((150, 8)) + rng.normal(size=(150, 8)) * 0.06, rng.normal(size=(30, 8))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1))
    count, root = np.bincount(linked.ravel(), minlength=180), groups(180, linked.tolist())
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = sorted(embeddings.near_duplicate_vectors(frame).collect())
    assert [tuple(r) for r in got] == [(i, count[i], root[i]) for i in range(180)]
