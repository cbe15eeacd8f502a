"""Pivot-table clustering against plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm import clusters


def plain(rows, count, rounds, seed):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [r[1] for r in order[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, vector in rows:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for n, vectors in members.items():
            centroids[n] = [sum(part) // len(vectors) for part in zip(*vectors, strict=True)]
    return sorted((str(key), nearest(v)[1], nearest(v)[0]) for key, v in rows), centroids


@pytest.mark.parametrize("count", [1, 3, 16])
def test_assignments_match_plain_integers(spark, count):
    rng = random.Random(count)
    rows = [(rng.randrange(40), [rng.choice([-1.0, 0.0, 0.3, 2.5]) + 3 * (i % 3) for _ in range(4)], "x") for i in range(120)]
    rows += [(None, [0.0] * 4, "x"), (1, None, "x"), (2, [1.0] * 3, "x"), (3, [1.0, None, 1.0, 1.0], "x"), (4, [math.nan] * 4, "x"), (5, [math.inf] * 4, "x")]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>, cluster string")
    vectors = clusters.integer_vectors(table, "v", size=4, scale=64)
    whole = [(k, [math.floor(64 * float(np.float32(x))) for x in v]) for k, v, _ in rows[:121]]
    assigned, centroids = clusters.cluster(vectors, count, rounds=3, seed="1")
    expected, plain_centroids = plain(whole, count, 3, "1")
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in assigned.collect()) == expected
    assert centroids == plain_centroids
    figures = clusters.with_inertia(assigned, centroids).collect()
    assert len(figures) == 121 and {r["inertia"] for r in figures} == {sum(r[2] for r in expected)}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    vectors = clusters.integer_vectors(table, "v", size=2, scale=1)
    assert sorted(map(tuple, clusters.cluster(vectors, 16, 3, "1")[0].collect())) == [(1, 0, 0), (2, 0, 0)]
    assert clusters.with_inertia(*clusters.cluster(vectors.limit(0), 16, 3, "1")).count() == 0


def test_pivots_rule_out_far_centroids():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (16, 8))
    vectors = (centres[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 8))).astype(np.int64)
    pivots = clusters._spread_out(vectors[:256], 8)
    best, distance, measured = clusters.nearest(vectors, clusters._to_pivots(vectors, pivots), centres, pivots)
    exact = np.stack([clusters.squared(vectors, c) for c in centres], axis=1)
    assert (best == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert measured < 2 * len(vectors)


def test_components_too_large_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30])], "vec_id long, v array<double>")
    with pytest.raises(Exception, match="component beyond"):
        clusters.cluster(clusters.integer_vectors(table, "v", 1, 64), 1, 1, "1")[0].collect()
