"""Exact k-means on integer vectors, with most distances ruled out by pivots.

The distances of every vector to a few fixed pivots are computed once and
stored beside it. In each round the centroids are measured against the same
pivots; by the triangle inequality the largest difference of two pivot
distances is a lower bound of the distance between vector and centroid. Only
centroids whose bound does not exceed the best distance found so far are
measured exactly, in integers. Rounds exchange sums per cluster and component,
whose number does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage

#: Vectors from which the pivots are chosen, and the number of pivots.
PIVOT_POOL, PIVOTS = 256, 8

#: Components beyond this size (as integers) are refused: their squared distances would not fit 64 bits.
LARGEST = 1 << 26

#: Relative rounding error allowed for in stored distances, far above that of 64-bit floats.
ROUNDING = 1e-9


def integer_vectors(table: DataFrame, column: str, size: int, scale: int, key: str = "vec_id") -> DataFrame:
    """Key and ``vector``: floor(scale * x) of every component x, computed in doubles.

    Rows whose vector is null, has another length, or holds a null, NaN or
    infinite component are left out. Repeated rows and keys stay.
    """
    whole = (F.size(column) == size) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    number = lambda x: F.floor(x.cast("double") * scale)
    return table.where(F.col(column).isNotNull() & whole).select(F.col(key), F.transform(column, number).alias("vector"))


def cluster(vectors: DataFrame, count: int, rounds: int, seed: str, key: str = "vec_id") -> tuple[DataFrame, list[list[int]]]:
    """Assign integer vectors to ``count`` centroids; returns (key, cluster, distance) and the final centroids.

    Centroids start as the vectors with the smallest sha256 of ``seed:key``
    (equal keys: smaller vector first). A round assigns every vector to the
    nearest centroid, ties to the smaller number, and moves each non-empty
    centroid to the floor of its vectors' mean. After the last round all
    vectors are assigned once more. ``distance`` is the squared Euclidean one.
    With fewer vectors than ``count`` there are fewer centroids; without
    vectors the result has no rows.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(max(PIVOT_POOL, count)).select("vector").collect()
    pool = np.array([r["vector"] for r in first], np.int64)
    if not len(pool):
        return vectors.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    pivots = _spread_out(pool, PIVOTS)
    stored = stage(_with_pivot_distances(vectors, key, pivots), "cluster-vectors")
    centroids = pool[:count]
    for _ in range(rounds):
        centroids = _means(stored, centroids, pivots)
    return stage(_assign(stored, key, centroids, pivots), "cluster-assignment"), centroids.tolist()


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` to one vector, or to the rows of ``b`` pairwise."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def _spread_out(pool: np.ndarray, count: int) -> np.ndarray:
    """Vectors of ``pool`` far from one another: each next one is farthest from those chosen before."""
    chosen, nearest = [0], squared(pool, pool[0])
    while len(chosen) < min(count, len(pool)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(pool, pool[chosen[-1]]))
    return pool[chosen]


def _matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype)


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def _with_pivot_distances(vectors: DataFrame, key: str, pivots: np.ndarray) -> DataFrame:
    def measure(batches):
        for batch in batches:
            matrix = _matrix(batch.column("vector"))
            if len(matrix) and max(matrix.max(), -(matrix.min() + 1)) >= LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST}; scale the vectors down")
            table = _to_pivots(matrix, pivots) if len(matrix) else np.zeros((0, len(pivots)))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            small = batch.column("vector").cast(pa.list_(pa.int32()))
            yield pa.record_batch({key: batch.column(key), "vector": small, "to_pivots": lists})

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.mapInArrow(measure, f"`{key}` {kind}, vector array<int>, to_pivots array<double>")


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of every vector, its squared distance, and how many distances were computed."""
    bounds = np.abs(to_pivots[:, None, :] - _to_pivots(centroids, pivots)[None]).max(axis=2)
    bounds = (bounds - ROUNDING * (1 + to_pivots.max(axis=1))[:, None]).clip(0) ** 2
    best = bounds.argmin(axis=1)  # the most promising centroid first, so that it rules out most others
    distance = squared(vectors, centroids[best])
    measured = len(vectors)
    start = best.copy()
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bounds[:, number] <= distance) & (start != number))
        exact = squared(vectors[open_rows], centroid)
        closer = (exact < distance[open_rows]) | ((exact == distance[open_rows]) & (number < best[open_rows]))
        distance[open_rows[closer]], best[open_rows[closer]] = exact[closer], number
        measured += len(open_rows)
    return best, distance, measured


def _means(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: exact sums per task, added up by Spark, divided and rounded down."""

    def add_up(batches):
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            best, _, _ = nearest(vectors, _matrix(batch.column("to_pivots"), np.float64), centroids, pivots)
            np.add.at(sums, best, vectors)
            sizes += np.bincount(best, minlength=len(sizes))
        numbers, parts = np.indices(sums.shape)
        used = np.flatnonzero(np.repeat(sizes > 0, sums.shape[1]))
        columns = {"cluster": numbers.ravel(), "part": parts.ravel(), "total": sums.ravel(), "size": np.repeat(sizes, sums.shape[1])}
        yield pa.record_batch({name: pa.array(values[used]) for name, values in columns.items()})

    sums = stored.select("vector", "to_pivots").mapInArrow(add_up, "cluster long, part long, total long, size long")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        moved[r["cluster"], r["part"]] = r["total"] // r["size"]
    return moved


def _assign(stored: DataFrame, key: str, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def label(batches):
        for batch in batches:
            if len(batch):
                table = _matrix(batch.column("to_pivots"), np.float64)
                best, distance, _ = nearest(_matrix(batch.column("vector")), table, centroids, pivots)
                yield pa.record_batch({key: batch.column(key), "cluster": pa.array(best.astype(np.int32)), "distance": pa.array(distance)})

    return stored.mapInArrow(label, f"`{key}` {stored.schema[key].dataType.simpleString()}, cluster int, distance long")


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``assigned`` with its cluster's and the whole inertia and the sha256 of the final centroid's components."""
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    figures = [(n, own, sum(inertia.values()), digest(centroids[n])) for n, own in inertia.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    figures = assigned.sparkSession.createDataFrame(figures, schema)
    return assigned.join(F.broadcast(figures), "cluster").select(*assigned.columns, *figures.columns[1:])
