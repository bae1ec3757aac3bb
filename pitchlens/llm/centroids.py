"""Cluster vectors around centroids, in exact whole numbers, so that every run agrees.

The nearest centroid is found by the threshold algorithm. Every dimension has
the list of centroids sorted by their value there. For a vector the lists are
walked outward from its own value, all one step at a time; a centroid that
turns up gets its exact distance. One that has not turned up is in every
dimension at least as far as the last step went, so the search ends when these
distances together exceed the best exact one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.tables import working_table

#: Whole numbers up to this size have squared distances that fit 64 bits in up to 2,048 dimensions; larger ones take Python's integers.
SMALL = 1 << 25


def whole_vectors(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """One row per vector: floor(scale * x) of its components."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > SMALL:
        values = np.array([int(v) for v in values], object)
    else:
        values = values.astype(np.int64)
    return values.reshape(-1, dims)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector the number of the nearest centroid, the smaller on ties, and the squared distance."""
    rows, (k, dims) = len(vectors), centroids.shape
    kind = np.result_type(vectors, centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    every_dim = np.arange(dims)
    right = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in every_dim], axis=1)
    left = right - 1
    best, cluster = np.zeros(rows, kind), np.full(rows, -1)
    met = np.zeros((rows, k), bool)
    active = np.arange(rows)
    for _ in range(k):
        at, lo, hi = vectors[active], left[active], right[active]
        below = at - lists[np.maximum(lo, 0), every_dim]
        above = lists[np.minimum(hi, k - 1), every_dim] - at
        go_left = (hi >= k) | ((lo >= 0) & (below <= above))
        found = order[np.where(go_left, lo, hi), every_dim]
        frontier = np.where(go_left, below, above)
        left[active], right[active] = lo - go_left, hi + ~go_left
        before = met[active]
        now = before.copy()
        now[np.arange(len(active))[:, None], found] = True
        met[active] = now
        for c in range(k):
            new = active[now[:, c] & ~before[:, c]]
            distance = ((vectors[new] - centroids[c]) ** 2).sum(axis=1)
            better = (cluster[new] < 0) | (distance < best[new]) | ((distance == best[new]) & (c < cluster[new]))
            best[new[better]], cluster[new[better]] = distance[better], c
        active = active[(frontier ** 2).sum(axis=1) <= best[active]]
        if not len(active):
            break
    return cluster, best


def usable(vector: Column, dims: int) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == dims) & good, F.lit(False))


def move(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors; those without vectors stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = [0] * len(centroids), np.zeros(centroids.shape, object)
        for batch in batches:
            rows = whole_vectors(batch.column("vector"), centroids.shape[1], scale)
            cluster, _ = nearest(rows, centroids)
            for c in np.unique(cluster):
                mine = rows[cluster == c]
                counts[c] += len(mine)
                sums[c] += mine.sum(axis=0).astype(object)
        used = [c for c, n in enumerate(counts) if n]
        yield partial(used, [counts[c] for c in used], [sums[c] for c in used])

    def merge(parts: pa.Table) -> pa.Table:
        total = np.sum([[int(x) for x in part] for part in parts.column("sums").to_pylist()], axis=0, dtype=object)
        count = sum(parts.column("count").to_pylist())
        return pa.Table.from_batches([partial([parts.column("cluster")[0].as_py()], [count], [total])])

    def partial(clusters: list, counts: list, sums: list) -> pa.RecordBatch:
        texts = [[str(x) for x in row] for row in sums]
        return pa.RecordBatch.from_arrays([pa.array(clusters, pa.int32()), pa.array(counts, pa.int64()),
                                           pa.array(texts, pa.list_(pa.string()))], ["cluster", "count", "sums"])

    shape = "cluster int, count long, sums array<string>"
    moved = centroids.astype(object)
    for cluster, count, sums in vectors.mapInArrow(add_up, shape).groupBy("cluster").applyInArrow(merge, shape).collect():
        moved[cluster] = [int(x) // count for x in sums]
    return as_small(moved)


def as_small(rows: np.ndarray) -> np.ndarray:
    return rows.astype(np.int64) if not rows.size or abs(rows).max() <= SMALL else rows


def cluster_vectors(vectors: DataFrame, seed: int, k: int = 8, dims: int = 64, rounds: int = 10, scale: int = 1024) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` of moving ``k`` centroids.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors with
    another number of components than ``dims``, a null one or one that is not
    finite are left out. A component x counts as floor(``scale`` * x). The
    first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256, fewer if there are fewer vectors. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all
    vectors. All three are null where they exceed 64 bits. ``centroid_sha256``
    is the digest of the cluster's centroid. Repeated rows count each time; an empty
    table gives no rows. The input is read once per round and should be a stored table.
    """
    rows = vectors.where(usable(F.col("embedding"), dims)).select("vec_id", F.col("embedding").alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = [r.vector for r in rows.orderBy(draw, "vector").limit(k).collect()]
    centroids = whole_vectors(pa.array(first, pa.list_(pa.float64())), dims, scale)
    for _ in range(rounds if first else 0):
        centroids = move(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(whole_vectors(batch.column("vector"), centroids.shape[1], scale), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array([str(d) for d in distance.tolist()], pa.string())],
                ["vec_id", "cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    kind = rows.schema["vec_id"].dataType.simpleString()
    assigned = working_table(rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance string"), "vector-clusters")
    exact = F.col("distance").try_cast("decimal(38,0)")
    clusters = (assigned.groupBy("cluster").agg(F.sum(exact).alias("_sum"))
                .withColumn("_total", F.sum("_sum").over(Window.partitionBy())))
    digest = F.element_at(F.array(*map(F.lit, digests or [""])), F.col("cluster") + 1)
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", F.col("distance").try_cast("long").alias("distance"),
                    F.col("_sum").try_cast("long").alias("cluster_inertia"), F.col("_total").try_cast("long").alias("inertia"),
                    digest.alias("centroid_sha256")))
