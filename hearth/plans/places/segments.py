"""k-means segmentation of places by venue profile.

Dense places are clustered on their unscaled category-share vectors with MLlib's
k-means, which runs until every place is nearest to the mean of its own cluster. Only
the k cluster means (k x groups numbers) travel to the driver; assignment is a plain
column expression over the stored profile rows. Clusters are numbered by their
smallest member place, which makes labels stable across runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.plans.places.geocodes import store_clean_places
from hearth.plans.places.venues import (DENSE_THRESHOLD, flatten_venues, group_shares,
                                        group_vocabulary, profiles, rank_columns)
from hearth.session import fresh_folder
from hearth.sources.sinks import replace_table
from hearth.sources.tables import Tables

K = 3
SEED = 0
ELBOW_KS = range(1, 10)
MAX_ITERATIONS = 1000
FITS_AT_ONCE = 8
#: Squared distances of shares that differ by less are equal but for rounding.
TOLERANCE = 1e-9


def _squared_distance(vector: Column | str, center: Column) -> Column:
    """Squared Euclidean distance between two equally long arrays, as one
    compact higher-order expression (its size does not grow with the
    dimension, so plans with many centers stay small)."""
    vec = F.col(vector) if isinstance(vector, str) else vector
    return F.aggregate(F.zip_with(vec, center, lambda x, c: (x - c) * (x - c)),
                       F.lit(0.0), lambda acc, t: acc + t)


def _center_array(centers: dict[int, list[float]], labels: list[int]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in centers[j]]) for j in labels])


def _with_nearest(df: DataFrame, vector: str, centers: dict[int, list[float]],
                  out: str) -> DataFrame:
    """Add ``out``: label of the nearest center (lowest label on ties)."""
    labels = sorted(centers)
    if len(labels) == 1:
        return df.withColumn(out, F.lit(labels[0]))
    dists = F.transform(_center_array(centers, labels),
                        lambda c: _squared_distance(vector, c))
    first_best = F.array_position(dists, F.array_min(dists)).cast("int")
    return df.withColumn(out, F.element_at(F.array(*[F.lit(j) for j in labels]), first_best))


def _means(labeled: DataFrame, vector: str, label: str, dims: int) -> dict[int, list[float]]:
    rows = (labeled.groupBy(label)
                   .agg(*[F.avg(F.col(vector)[i]).alias(f"m{i}") for i in range(dims)])
                   .collect())
    return {int(r[label]): [float(r[f"m{i}"]) for i in range(dims)] for r in rows}


class Clustering:
    """Result of ``kmeans_assign``: labels as a lazy DataFrame over the input
    points, and the final cluster means."""

    def __init__(self, labeled: DataFrame, centers: dict[int, list[float]]):
        self.labeled = labeled
        self.centers = centers

    def with_distance(self, vector: str = "vector", label: str = "k_label") -> DataFrame:
        """Squared distance of each point to the mean of its own cluster."""
        if not self.centers:
            return self.labeled.withColumn("distance", F.lit(None).cast("double"))
        labels = sorted(self.centers)
        at = F.array_position(F.array(*[F.lit(j) for j in labels]), F.col(label)).cast("int")
        own = F.element_at(_center_array(self.centers, labels), at)
        return self.labeled.withColumn("distance", _squared_distance(vector, own))

    def cost(self) -> float:
        total = self.with_distance().agg(F.sum("distance")).first()[0]
        return float(total or 0.0)


def _side_by_side(spark: SparkSession, step, items: Iterable) -> list:
    """Results of a step for each item. The steps start Spark jobs of many short
    stages, which leave cores idle unless several run at once."""
    items = list(items)
    with ThreadPool(max(1, min(len(items), FITS_AT_ONCE))) as pool:
        return pool.map(inheritable_thread_target(spark)(step), items)


def kmeans_assign(points: DataFrame, k: int = K, seed: int = SEED, vector: str = "vector",
                  key: str = "place", label: str = "k_label") -> Clustering:
    """Cluster ``points`` (key, vector array) into at most ``k`` groups."""
    return clusterings(points, [k], seed, vector, key, label)[0]


def clusterings(points: DataFrame, ks: Iterable[int], seed: int = SEED, vector: str = "vector",
                key: str = "place", label: str = "k_label") -> list[Clustering]:
    """A clustering of ``points`` for each k, fitted side by side.

    The points (one short row per place) are written once, in as many partitions
    as the cluster has cores; every k-means pass and the results read them there.
    An assignment that has not settled is an error.
    """
    spark = points.sparkSession
    path = fresh_folder(spark, "points")
    points.select(key, vector).coalesce(max(1, spark.sparkContext.defaultParallelism)).write.parquet(path)
    points = spark.read.parquet(path).persist()
    try:
        first = points.select(F.size(vector).alias("d")).first()
        if first is None:
            return [Clustering(points.withColumn(label, F.lit(None).cast("int")), {}) for _ in ks]
        return _side_by_side(
            spark, lambda k: _clustering(points, int(k), int(first["d"]), seed, vector, key, label), ks)
    finally:
        points.unpersist()


def _clustering(points: DataFrame, k: int, dims: int, seed: int, vector: str, key: str, label: str) -> Clustering:
    if k > 1:
        # The solver of rows also copes with fewer distinct points than clusters.
        model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol=label, solver="row",
                       maxIter=MAX_ITERATIONS, tol=1e-12).fit(points.withColumn("_features", array_to_vector(vector)))
        labeled = _with_nearest(points, vector, {i: list(c) for i, c in enumerate(model.clusterCenters())}, label)
    else:  # MLlib takes two clusters or more
        labeled = points.withColumn(label, F.lit(0))
    centers = _means(labeled, vector, label, dims)
    # Places as far from one mean as from another may go to either.
    own = Clustering(labeled, centers).with_distance(vector, label)
    nearest = F.array_min(F.transform(_center_array(centers, sorted(centers)), lambda c: _squared_distance(vector, c)))
    if not own.where(F.col("distance") > nearest * (1 + TOLERANCE) + TOLERANCE).isEmpty():
        raise RuntimeError(f"k-means with k = {k} did not settle in {MAX_ITERATIONS} iterations")
    order = labeled.groupBy(label).agg(F.min(key).alias("_first")).orderBy("_first").collect()
    final = {i: centers[int(r[label])] for i, r in enumerate(order)}
    return Clustering(_with_nearest(points, vector, final, label).select(key, vector, label), final)


def place_profiles(responses: DataFrame, categories: DataFrame,
                   threshold: int = DENSE_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Per place with venues: cohort, share vector, ranked groups and the
    coordinates of its latest response."""
    vocabulary = group_vocabulary(categories)
    cohort = F.when(F.col("categorized") > threshold, "dense").otherwise("sparse")
    profiled = profiles(flatten_venues(responses), categories, vocabulary).withColumn("cohort", cohort)
    # Written once: clustering and the result read the profiles, not the responses.
    path = fresh_folder(responses.sparkSession, "profiles")
    profiled.write.parquet(path)
    return responses.sparkSession.read.parquet(path), vocabulary


def labeled_profiles(prof: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """Profiles with ``k_label``: the cluster of a dense place, ``k`` for a sparse one."""
    clusters = kmeans_assign(prof.where(F.col("cohort") == "dense").select("place", "vector"), k, seed)
    return (prof.join(clusters.labeled.select("place", "k_label"), "place", "left")
                .withColumn("k_label", F.coalesce("k_label", F.lit(k)).cast("int")))


def segment_places(responses: DataFrame, categories: DataFrame,
                   threshold: int = DENSE_THRESHOLD, k: int = K, seed: int = SEED) -> DataFrame:
    """Cluster labels for dense places, label ``k`` for sparse ones, ranked
    groups and coordinates for every place with venues."""
    prof, vocabulary = place_profiles(responses, categories, threshold)
    return labeled_profiles(prof, k, seed).select("place", *rank_columns("ranked", len(vocabulary)), "k_label",
                                                  "latitude", "longitude")


def segment_places_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the segmented places as the next version of the table at
    ``out_root`` and return it."""
    t = Tables(spark, root)
    rows = segment_places(t.venue_responses, t.venue_categories)
    return spark.read.parquet(replace_table(rows, out_root or fresh_folder(spark, "segmented-places")))


def segment_profiles(responses: DataFrame, categories: DataFrame,
                     threshold: int = DENSE_THRESHOLD, k: int = K, seed: int = SEED) -> DataFrame:
    """Size of each segment and its mean share per category group, ranked.
    Means that agree to nine decimal places rank by group name."""
    prof, vocabulary = place_profiles(responses, categories, threshold)
    means = (group_shares(labeled_profiles(prof, k, seed), vocabulary)
             .groupBy("k_label", "cat_group")
             .agg(F.count(F.lit(1)).alias("places"), F.avg("share").alias("mean_share")))
    order = Window.partitionBy("k_label").orderBy(F.round("mean_share", 9).desc(), "cat_group")
    return means.withColumn("position", F.row_number().over(order))


def segment_profiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return segment_profiles(t.venue_responses, t.venue_categories)


def place_segments(responses: DataFrame, categories: DataFrame,
                   threshold: int = DENSE_THRESHOLD, k: int = K, seed: int = SEED) -> DataFrame:
    """Dense places with their cluster and squared distance to its mean."""
    prof, _ = place_profiles(responses, categories, threshold)
    dense = prof.where(F.col("cohort") == "dense").select("place", "vector")
    clusters = kmeans_assign(dense, k, seed)
    return clusters.with_distance().select("place", F.col("k_label").cast("int").alias("k_label"),
                                           "distance")


def place_segments_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return place_segments(t.venue_responses, t.venue_categories)


def kmeans_elbow(responses: DataFrame, categories: DataFrame, ks=ELBOW_KS,
                 threshold: int = DENSE_THRESHOLD, seed: int = SEED) -> DataFrame:
    """Within-cluster sum of squared distances of the dense profiles for each
    k, for choosing k."""
    prof, _ = place_profiles(responses, categories, threshold)
    found = clusterings(prof.where(F.col("cohort") == "dense").select("place", "vector"), ks, seed)
    spark = responses.sparkSession
    costs = zip(map(int, ks), _side_by_side(spark, Clustering.cost, found))
    return spark.createDataFrame(list(costs), "k INT, cost DOUBLE")


def kmeans_elbow_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return kmeans_elbow(t.venue_responses, t.venue_categories)


def place_segmentation_run(geocodes: DataFrame, responses: DataFrame, categories: DataFrame,
                           out_root: str, threshold: int = DENSE_THRESHOLD, k: int = K,
                           seed: int = SEED) -> DataFrame:
    """The whole study: write the cleaned places, segment the venue places,
    replace their coordinates by the cleaned ones, write the result and
    return it as written. Dense places without a cleaned row are dropped;
    sparse ones keep NULL coordinates."""
    spark = responses.sparkSession
    cleaned = store_clean_places(geocodes, out_root).select(
        "place", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"))
    segmented = segment_places(responses, categories, threshold, k, seed)
    joined = (segmented.join(cleaned, "place", "left")
                       .where(F.col("_lat").isNotNull() | (F.col("k_label") == k))
                       .withColumn("latitude", F.col("_lat"))
                       .withColumn("longitude", F.col("_lng"))
                       .drop("_lat", "_lng"))
    out_path = replace_table(joined, os.path.join(out_root, "segmented_places"))
    return spark.read.parquet(out_path)


def place_segmentation_run_from_tables(spark: SparkSession, root: str,
                                       out_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return place_segmentation_run(t.place_geocodes, t.venue_responses, t.venue_categories,
                                  out_root or fresh_folder(spark, "place-study"))
