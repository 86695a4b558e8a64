"""Clusters of whole-number vectors against a plain version."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from ridesnap.llm.centroid_clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_version(rows, clusters, rounds, size, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
                for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found, strict=True) if cluster == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, assign(), strict=True)), centroids


@pytest.fixture(scope="module")
def rows():
    # Values with few binary digits are the same as float and as double.
    pick = random.Random(4)
    vectors = [[pick.randint(-40, 40) / 64 + 3 * (i % 3) for _ in range(4)] for i in range(90)]
    odd = [None, [], [1.0] * 3, [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [0.0, -math.inf, 0.0, 0.0]]
    # Equal vectors give equal centroids, of which one stays empty.
    made = [(i, v, "own") for i, v in enumerate([*vectors, *[[0.5] * 4] * 40, *odd])]
    return [*made, made[0], made[0]]


@pytest.mark.parametrize("clusters", [1, 5, 60])
def test_equals_the_plain_version(spark, rows, clusters):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found, centroids = cluster_vectors(vectors, clusters=clusters, rounds=4, dimensions=4)
    assert found.columns == ["vec_id", "cluster", "distance"]
    assert (sorted(map(tuple, found.collect())), centroids) == plain_version(rows, clusters, 4, 4)


def test_few_or_no_vectors(spark, rows):
    few = spark.createDataFrame(rows[:3], SCHEMA)
    found, centroids = cluster_vectors(few, clusters=8, rounds=2, dimensions=4)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0] and len(centroids) == 3
    found, centroids = cluster_vectors(few.limit(0))
    assert found.count() == 0 and centroids == []
