"""Clusters of vectors against plain Python, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from pitchlens.llm.centroids import cluster_vectors


@pytest.mark.parametrize("size", [1.0, 1e12])
def test_clusters_equal_a_full_search(spark, size):
    draw = random.Random(2)
    rows = [(i, [draw.choice([0.0, 1.0, draw.random()]) * size for _ in range(6)], "x") for i in range(200)]
    odd = [(900, None, "x"), (901, [1.0] * 5, "x"), (902, [1.0] * 5 + [math.nan], "x"), (903, [1.0] * 5 + [None], "x"),
           (904, [math.inf] * 6, "x")]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = sorted(tuple(r)[:2] + (r.centroid_sha256, r.distance, r.inertia) for r in cluster_vectors(table, 7, 4, 6, 3).collect())

    vectors = [(i, [math.floor(x * 1024) for x in v]) for i, v, _ in rows + rows[:3]]
    centres = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"7:{r[0]}".encode()).hexdigest())[:4]]

    def assign() -> list[tuple]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in vectors]

    for _ in range(3):
        clusters = [k for _, k in assign()]
        for k in range(4):
            mine = [v for (_, v), c in zip(vectors, clusters) if c == k]
            if mine:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine)]
    nearest = assign()
    total = sum(d for d, _ in nearest)

    def fits(n: int) -> int | None:
        return n if n < 2**63 else None

    want = [(i, k, hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest(), fits(d), fits(total))
            for (i, _), (d, k) in zip(vectors, nearest)]
    assert got == sorted(want)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in cluster_vectors(table, 3, dims=2).collect()] == [(1, 0, 0, 0, 0)]
    assert cluster_vectors(table.limit(0), 3, dims=2).count() == 0
