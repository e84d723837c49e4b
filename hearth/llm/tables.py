"""Small steps that several operators share: written intermediate tables and
connected components."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import fresh_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder: later steps read it
    instead of repeating what made it, also after executors are lost."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Steps:
    """Written tables of one run whose later steps replace the earlier ones.

    ``write`` is ``written``, but also frees the disk behind it: shuffle files go when
    the table is there, and so does the table that this run last wrote under the label.

    With ``by``, rows are written in ``buckets`` of that column's hashes: later steps that
    group the table by it read it as it lies, without a shuffle.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, {}

    def write(self, df: DataFrame, label: str, by: str | None = None, buckets: int = 1) -> DataFrame:
        path, before = fresh_folder(self.spark, label), self.spark.conf.get(_CLEANUP, None)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            if by:
                table = _bucketed(df, path, by, buckets)
            else:
                df.write.parquet(path)
                table = self.spark.read.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_CLEANUP)
            else:
                self.spark.conf.set(_CLEANUP, before)
        self.drop(label)
        self.folders[label] = path
        return table

    def drop(self, label: str) -> None:
        """Remove the table last written under ``label``, which nothing may read any more."""
        if label in self.folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(label))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _bucketed(df: DataFrame, path: str, by: str, buckets: int) -> DataFrame:
    """``df`` as a bucketed table at ``path``. Only a catalog tells how files are
    bucketed, so the table has an entry there until it has been looked up."""
    spark = df.sparkSession
    name = f"spark_catalog.default.{os.path.basename(path).replace('-', '_')}"
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    df.write.format("parquet").option("path", path).bucketBy(min(max(buckets, 1), most), by).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # of a table with a path of its own, the files stay
    return table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b, both long);
    component is the smallest node that links reach.

    Each round hangs the larger neighbours of a node below its smallest
    neighbour, then does the same for the smaller ones, until only stars are
    left. A round moves at most one row a link, so hubs cost no more than other
    nodes, and the number of rounds grows with the logarithm of the longest
    chain.
    """
    edges = written(_larger_first(links.select("a", "b")), "links")
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = _larger_first(both.where("b > a").join(least, "a")
                             .select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        edges = written(_larger_first(
            hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())
