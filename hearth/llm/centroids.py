"""Centroid clustering of integer vectors with a vantage-point tree.

Every round builds a tree over the centroids and broadcasts it. Each vector then
looks for its nearest centroid from the most promising node on and passes over
nodes that can't hold one as near as the best so far. All distances that decide are
exact integers, and of centroids equally near the one with the smaller number wins,
so the result doesn't depend on how Spark deals out the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import written

LEAF_CENTROIDS = 3
_SEARCH_ROWS = 8192
_FURTHEST = np.iinfo(np.int64).max
#: Bounds give way by this share, far above the rounding errors of their square roots.
_SLACK = 1e-12


class VantageTree:
    """A vantage-point tree over the rows of an int64 matrix.

    Node n compares a vector with ``members[n]``: a leaf's centroids, or the one
    vantage point of an inner node, whose ``children[n]`` are (node, least, greatest)
    with the range of their distances from it.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.members, self.children = centroids, [], []
        self._grow(np.arange(len(centroids)))

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.members)
        self.children.append([])
        if len(rows) <= LEAF_CENTROIDS:
            self.members.append(np.sort(rows))
            return node
        self.members.append(rows[:1])
        away = np.sqrt(_squares(self.centroids[rows[1:]], self.centroids[rows[0]]))
        order = np.argsort(away, kind="stable")
        # Split in the middle of the order, so that equal distances end the growth too.
        for half in (order[:len(order) // 2], order[len(order) // 2:]):
            self.children[node].append((self._grow(rows[1:][half]), away[half].min(), away[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of an int64 matrix, its nearest centroid and the squared
        distance. Every vector goes its own way through the tree; those that are at
        the same node are compared together."""
        which = np.zeros(len(vectors), np.int64)
        best = np.full(len(vectors), _FURTHEST)
        bounds = np.full((len(vectors), len(self.members)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = bounds[searching].argmin(axis=1)
            # A node whose bound equals the best distance may hold an equal centroid.
            inside = bounds[searching, node] <= np.sqrt(best[searching]) * (1 + _SLACK)
            searching, node = searching[inside], node[inside]
            for n in np.unique(node):
                rows = searching[node == n]
                for c in self.members[n]:
                    square = _squares(vectors[rows], self.centroids[c])
                    nearer = (square < best[rows]) | ((square == best[rows]) & (c < which[rows]))
                    best[rows[nearer]], which[rows[nearer]] = square[nearer], c
                for child, least, greatest in self.children[n]:
                    away = np.sqrt(square)
                    gap = np.maximum(least - away, away - greatest) - _SLACK * (away + greatest)
                    bounds[rows, child] = np.maximum(bounds[rows, n], gap)
                bounds[rows, n] = np.inf
        return which, best


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _searched(batches: Iterator[pa.RecordBatch], tree: VantageTree):
    """(ids, vectors, nearest centroids, squared distances) of batches (id, vector)."""
    for batch in batches:
        for first in range(0, batch.num_rows, _SEARCH_ROWS):
            part = batch.slice(first, _SEARCH_ROWS)
            vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            yield part.column(0), vectors, *tree.nearest(vectors)


def integer_vectors(vectors: DataFrame, size: int, scale: float = 64, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(id, vector) with components floor(scale * x), of all vectors that have ``size``
    components, none of them null or non-finite.

    Vectors with components so large that a squared distance might not fit into 64
    bits are left out like non-finite ones; with 64 components that is 2**27 after scaling.
    """
    most = int((2 ** 62 / size) ** 0.5 / 2)
    v = F.col(vector_col)
    fits = F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < most))
    return (vectors.where((F.size(v) == size) & fits)
            .select(F.col(id_col).alias("id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hashes of seed and id, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(k).collect()
    return np.array([row.vector for row in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each becomes the floor of the mean of the
    vectors nearest to it, or stays if there are none."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, found, which, _ in _searched(batches, tree.value):
            for c in np.unique(which):
                total[c] += found[which == c].sum(axis=0)
            count += np.bincount(which, minlength=len(count))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(some), "count": pa.array(count[some]),
                                          "total": pa.array(list(total[some]), pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(sums, "cluster long, count long, total array<long>")
    # One row for each component of each centroid reaches the driver.
    rows = (parts.select("cluster", "count", F.posexplode("total").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("count").alias("count"),
                                          F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect())
    tree.destroy()
    out = centroids.copy()
    for row in rows:
        out[row.cluster, row.at] = int(row.total) // row["count"]
    return out


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every vector; distance is squared."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, which, distance in _searched(batches, tree.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(which.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(find, f"id {kind}, cluster int, distance long")


def clusters(vectors: DataFrame, size: int = 64, k: int = 16, rounds: int = 3, seed: int = 1, scale: float = 64,
             id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(id, ``cluster``, ``distance``) of every vector that ``integer_vectors`` keeps,
    and the final centroids.

    With fewer than ``k`` vectors each starts a cluster of its own; with none the
    result is empty. Repeated rows are vectors of their own, and centroids that are
    equal leave all their vectors to the one with the smallest number.
    """
    points = written(integer_vectors(vectors, size, scale, id_col, vector_col), "integer-vectors")
    centroids = first_centroids(points, k, seed).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(points, centroids)
        found = written(assigned(points, centroids), "clusters")
    else:
        found = points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    return found.withColumnRenamed("id", id_col), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings below ``root``, with the spread of each cluster and
    a checksum of its centroid."""
    found, centroids = clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
    spread = {row.cluster: int(row.total) for row in
              found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    rows = [(c, total, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, total in spread.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia",
        F.lit(sum(spread.values())).cast("long").alias("inertia"), "centroid_sha256")
