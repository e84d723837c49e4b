"""Near-duplicate vectors by int8 tile products with exact error bounds.

Vectors of one label are cut into blocks, and every pair of blocks is one unit
of work for a task. Inside it, tiles of int8 vectors are multiplied. The error
that rounding made is known for each vector, so a pair whose product plus both
errors stays below the threshold can't link; only the rest is computed again
from the original components in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import connected_components, written

BLOCK_ROWS = 4096
TILE_ROWS = 1024
_SLACK = 1e-9  # far above the rounding errors of the double-precision bounds themselves


class _Quantised:
    """Unit vectors as int8 codes with a scale and an error norm each."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit /= np.linalg.norm(self.unit, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        codes = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - codes * self.scale[:, None], axis=1)
        # Products of int8 codes are whole numbers, exact in single precision up to 2**24.
        self.codes = codes.astype(np.float32 if vectors.shape[1] * 127 ** 2 < 2 ** 24 else np.float64)


def tile_pairs(left: np.ndarray, right: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with cosine >= ``threshold`` between the rows of two float64
    matrices, a tile at a time; with ``right`` None, of ``left`` with itself,
    each pair once."""
    a = _Quantised(left)
    b = a if right is None else _Quantised(right)
    for i in range(0, len(a.unit), TILE_ROWS):
        for j in range(i if right is None else 0, len(b.unit), TILE_ROWS):
            s, t = slice(i, i + TILE_ROWS), slice(j, j + TILE_ROWS)
            most = (a.codes[s] @ b.codes[t].T) * a.scale[s, None] * b.scale[None, t]
            most += a.error[s, None] + b.error[None, t] + a.error[s, None] * b.error[None, t]
            x, y = np.nonzero(most >= threshold - _SLACK)
            x, y = x + i, y + j
            if right is None:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), 1 << 16):
                p, q = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
                near = np.einsum("ij,ij->i", a.unit[p], b.unit[q]) >= threshold
                yield p[near], q[near]


def _join(roots: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Union the sets of p[k] and q[k]; roots[x] is the smallest index in x's set."""
    while len(p):
        a, b = roots[p], roots[q]
        apart = a != b
        p, q, a, b = p[apart], q[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _block_links(table: pa.Table, threshold: float) -> pa.Table:
    """Of one pair of blocks: per linked vector, how many vectors it links with
    and the first vector of its set here."""
    ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors, second = flat.reshape(len(ids), -1), table["second"].to_numpy(zero_copy_only=False)
    own = table["i"][0].as_py() == table["j"][0].as_py()
    a = np.arange(len(ids)) if own else np.flatnonzero(~second)
    b = a if own else np.flatnonzero(second)
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(a) and len(b):
        for p, q in tile_pairs(vectors[a], None if own else vectors[b], threshold):
            p, q = a[p], b[q]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            roots = _join(roots, p, q)
    linked = links > 0
    return pa.table({"a": ids[linked], "b": ids[roots[linked]], "links": links[linked]})


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows at cosine
    ``threshold`` or more under the same label), ``component_id`` (the smallest
    id that links reach) and ``kept`` (whether it is that one).

    Rows link with nothing if their label, id or vector is null, if the vector
    is empty, all zero or has a null or non-finite component, or with vectors
    of another length. Equal vectors are compared as one and counted as many.
    """
    v = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & v.isNotNull()
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), v.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = (rows.where("usable").groupBy("label", "vector")
               .agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    classes = written(classes.withColumn("size", F.size("vector")), "vectors")
    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = classes.join(blocks, ["label", "size"]).withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    dealt = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "label", "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).alias("second"), "node", "copies", "vector")
    found = written(dealt.groupBy("label", "size", "i", "j").applyInArrow(
        lambda table: _block_links(table, threshold), "a long, b long, links long"), "vector-links")
    reached = connected_components(found.select("a", "b"))
    counted = found.groupBy("a").agg(F.sum("links").alias("links"))
    labelled = (classes.join(counted, F.col("node") == F.col("a"), "left").drop("a")
                .join(reached.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left")
                .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id"), F.lit(True).alias("usable")))
    return rows.join(labelled, ["label", "vector", "usable"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings below ``root``."""
    return vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
