from hashlib import sha256
from math import floor, isfinite

import numpy as np

from hearth.llm.centroids import VantageTree, clusters

SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))


def plain(rows, size, k, rounds, seed):
    """The same rounds with every distance computed, in whole Python numbers."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and isfinite(x) for x in v)]
    first = sorted(kept, key=lambda row: sha256(f"{seed}:{row[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    for _ in range(rounds):
        found = [nearest(v, centroids)[1] for _, v in kept]
        for c in set(found):
            own = [v for (_, v), at in zip(kept, found) if at == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, at, away) for i, v in kept for away, at in [nearest(v, centroids)]], centroids


def test_tree_finds_what_a_full_search_finds():
    r = np.random.default_rng(5)
    for spread in (1, 3, 400, 10 ** 7):  # the narrow ones have many ties and equal centroids
        centroids = r.integers(-spread, spread + 1, (60, 4))
        vectors = np.concatenate([r.integers(-spread, spread + 1, (300, 4)), centroids])
        which, distance = VantageTree(centroids).nearest(vectors)
        assert [(d, c) for d, c in zip(distance.tolist(), which.tolist())] == [
            nearest(v, centroids.tolist()) for v in vectors.tolist()]


def test_clusters_match_a_plain_version(spark):
    r = np.random.default_rng(6)
    vectors = (r.normal(size=(12, 8))[r.integers(0, 12, 300)] + r.normal(size=(300, 8)) * 0.2).astype(np.float32).tolist()
    vectors[50:120] = [vectors[0]] * 70  # copies, several of them first centroids
    odd = [None, [], [1.0] * 7, [float("nan")] + [1.0] * 7, [float("-inf")] + [1.0] * 7, [None] + [1.0] * 7, [0.0] * 8]
    rows = [(k, v, k % 3) for k, v in enumerate(vectors + odd)]
    found, centroids = clusters(spark.createDataFrame(rows, SCHEMA).repartition(5), size=8, k=30, rounds=3, seed=4)
    want, final = plain(rows, 8, 30, 3, 4)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert centroids.tolist() == final


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (None, [5.0, 5.0], None)]
    found, centroids = clusters(spark.createDataFrame(rows, SCHEMA), size=2)
    assert len(centroids) == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
    empty, centroids = clusters(spark.createDataFrame(rows, SCHEMA), size=3)
    assert len(centroids) == 0 and empty.count() == 0 and empty.columns == found.columns
