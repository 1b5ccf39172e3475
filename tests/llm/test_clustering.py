"""Clustering against plain k-means with Python's whole numbers, on small made-up vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from storeledger.llm import clustering

SCHEMA = "vec_id long, vector array<long>, cluster string, block int"


def plain_k_means(rows, k, rounds):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(vector) for _, vector in order[:k]]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(xs) // len(m) for xs in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted((i, j, d if d < 2**63 else None) for i, (d, j) in ((i, nearest(v)) for i, v in rows)), centroids


def made_up_rows(scale, n=300, width=5):
    rnd = random.Random(scale)
    middles = [[rnd.randint(-scale, scale) for _ in range(width)] for _ in range(4)]
    rows = [(i, [x + rnd.randint(-scale, scale) // 3 for x in rnd.choice(middles)]) for i in range(n)]
    return rows + [(n, [0] * width), (n + 1, [0] * width)] + rows[:5]


@pytest.mark.parametrize("scale", [2, 1000, 2**31, 2**61])
def test_clusters_equal_plain_k_means(spark, scale):
    rows = made_up_rows(scale)
    odd = [(900, None), (901, [1, 2]), (902, [])]
    vectors = spark.createDataFrame([(i, v, "c", 1) for i, v in rows + odd], SCHEMA).repartition(4)
    for k, rounds in ((6, 7), (1, 1)):
        clustered, centroids = clustering.cluster_vectors(vectors, k, rounds, width=5)
        expected, expected_centroids = plain_k_means(rows, k, rounds)
        assert centroids == expected_centroids
        assert sorted(map(tuple, clustered.collect())) == expected


def test_loosened_bounds_spare_measurements():
    rows = made_up_rows(1000)
    vectors = np.array([v for _, v in rows])
    history = [[rows[i][1] for i in range(6)]]
    state, measured = None, []
    for now in range(8):
        state = clustering.nearest(vectors, state, history)
        measured.append(int((state[2] == now).sum()))
        squares = clustering.squared_distances(vectors, history[-1])
        assert state[0].tolist() == squares.argmin(1).tolist()
        history.append([vectors[state[0] == j].mean(0).astype(int).tolist() for j in range(6)])
    assert measured[0] == len(rows) and sum(measured[1:]) < 5 * len(rows)


def test_inertia_and_odd_tables(spark):
    vectors = spark.createDataFrame([(1, [0, 0], "c", 1), (2, [3, 4], "c", 1), (None, [3, 5], "c", 1)], SCHEMA)
    rows = clustering.with_inertia(*clustering.cluster_vectors(vectors, k=2, width=2)).collect()
    assert {(r["vec_id"], r["distance"], r["cluster_inertia"], r["inertia"]) for r in rows} == {(1, 0, 0, 1), (2, 0, 1, 1), (None, 1, 1, 1)}
    assert {r["centroid_sha256"] for r in rows} == {hashlib.sha256(c).hexdigest() for c in (b"0,0", b"3,4")}
    far = spark.createDataFrame([(1, [2**62, 0], "c", 1), (2, [-(2**62), 0], "c", 1)], SCHEMA)
    rows = clustering.with_inertia(*clustering.cluster_vectors(far, k=1, width=2)).collect()
    assert {(r["distance"], r["inertia"]) for r in rows} == {(None, None)}
    assert clustering.with_inertia(*clustering.cluster_vectors(vectors.limit(0), width=2)).count() == 0
