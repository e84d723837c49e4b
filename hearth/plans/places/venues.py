"""Venues per place and category profiles.

Responses are parsed by ``from_json`` with a schema that names only the
fields used, so Spark skips the rest of each document. Everything after the
flattening is grouped by place; per-place work is bounded by the venue cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.tables import Tables

VENUE_CAP = 100
DENSE_THRESHOLD = 86
WHISKER = 1.5
# Relative standard deviation of the distinct-category sketches (1%).
DISTINCT_RSD = 0.01

RESPONSE_SCHEMA = ("struct<response: struct<groups: array<struct<items: array<struct<venue: "
                   "struct<name: string, location: struct<lat: double, lng: double>, "
                   "categories: array<struct<name: string>>>>>>>>>")

BOX_SCHEMA = ("q1 DOUBLE, median DOUBLE, q3 DOUBLE, low_whisker BIGINT, high_whisker BIGINT, "
              "outliers BIGINT")

VENUE_COLUMNS = ["place", "place_lat", "place_lng", "pos", "venue", "venue_lat", "venue_lng",
                 "venue_category"]


def flatten_venues(responses: DataFrame, cap: int | None = VENUE_CAP) -> DataFrame:
    """One row per item of the first group of each distinct response, at most
    ``cap`` per response if given, with the venue's first category. Keeps fetched_at
    so that callers can tell a place's responses apart."""
    doc = F.from_json(F.col("payload"), RESPONSE_SCHEMA)
    items = F.get(doc["response"]["groups"], 0)["items"]
    if cap is not None:
        items = F.slice(items, 1, cap)
    # Repeated responses are told by a digest, so whole texts are not shuffled.
    parsed = responses.select("place", F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lng"),
                              "fetched_at", F.sha2("payload", 256).alias("digest"), items.alias("items"))
    exploded = (parsed.dropDuplicates(["place", "place_lat", "place_lng", "fetched_at", "digest"])
                      .select("place", "place_lat", "place_lng", "fetched_at", F.posexplode("items").alias("pos", "item")))
    venue = F.col("item")["venue"]
    return exploded.select(
        "place", "place_lat", "place_lng", "fetched_at", F.col("pos").cast("int").alias("pos"),
        venue["name"].alias("venue"),
        venue["location"]["lat"].alias("venue_lat"),
        venue["location"]["lng"].alias("venue_lng"),
        F.get(venue["categories"], 0)["name"].alias("venue_category"))


def place_venues(responses: DataFrame, cap: int = VENUE_CAP) -> DataFrame:
    return flatten_venues(responses, cap).select(*VENUE_COLUMNS)


def place_venues_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return place_venues(Tables(spark, root).venue_responses)


def venues_per_place(venues: DataFrame) -> DataFrame:
    return venues.groupBy("place").agg(F.count(F.lit(1)).alias("size"))


def venue_count_summary(responses: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of
    venues per place. The exact percentile keeps one counter per distinct
    size, and sizes are bounded by the cap, so its state stays small."""
    sizes = venues_per_place(place_venues(responses))
    return sizes.agg(
        F.count(F.lit(1)).alias("places"),
        F.avg("size").alias("mean"),
        F.stddev_samp("size").alias("std"),
        F.min("size").alias("min"),
        F.percentile("size", [0.25, 0.5, 0.75]).alias("q"),
        F.max("size").alias("max"),
    ).select("places", "mean", "std", "min", F.col("q")[0].alias("q1"),
             F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def venue_count_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return venue_count_summary(Tables(spark, root).venue_responses)


def venue_count_box_stats(responses: DataFrame, whisker: float = WHISKER) -> DataFrame:
    """Quartiles, whisker ends and outlier count of venues per place. The
    quartiles are one aggregate row; they come back as literal fences for a
    second pass over the per-place sizes."""
    sizes = venues_per_place(place_venues(responses))
    q1, median, q3 = sizes.agg(F.percentile("size", [0.25, 0.5, 0.75]).alias("q")).first()["q"] \
        or (None, None, None)
    if q1 is None:
        return sizes.sparkSession.createDataFrame([], BOX_SCHEMA)
    lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
    inside = (F.col("size") >= F.lit(lo)) & (F.col("size") <= F.lit(hi))
    return sizes.agg(F.lit(q1).alias("q1"), F.lit(median).alias("median"), F.lit(q3).alias("q3"),
                     F.min(F.when(inside, F.col("size"))).alias("low_whisker"),
                     F.max(F.when(inside, F.col("size"))).alias("high_whisker"),
                     F.count_if(~inside).alias("outliers"))


def venue_count_box_stats_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return venue_count_box_stats(Tables(spark, root).venue_responses)


def venue_category_vocabulary(responses: DataFrame) -> DataFrame:
    """Every category seen (missing as its own value) with venue and place
    counts."""
    venues = place_venues(responses)
    return (venues.groupBy("venue_category")
                  .agg(F.count(F.lit(1)).alias("venues"),
                       F.count_distinct("place").alias("places")))


def venue_category_vocabulary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return venue_category_vocabulary(Tables(spark, root).venue_responses)


def unmapped_category_audit(responses: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories seen in venues that the category map does not list
    (exact text match), with the venues and places they affect."""
    seen = venue_category_vocabulary(responses).where(F.col("venue_category").isNotNull())
    mapped = categories.select("venue_category").distinct()
    return seen.join(mapped, "venue_category", "left_anti")


def unmapped_category_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmapped_category_audit(t.venue_responses, t.venue_categories)


def approx_venue_category_count(responses: DataFrame) -> DataFrame:
    """Venue rows and approximate distinct categories per county of the place
    (second part of its name) and over all places."""
    venues = place_venues(responses).withColumn(
        "county", F.trim(F.try_element_at(F.split("place", ","), F.lit(2))))
    rolled = (venues.rollup("county")
                    .agg(F.count(F.lit(1)).alias("venues"),
                         F.approx_count_distinct("venue_category", DISTINCT_RSD).alias("categories"),
                         F.grouping_id().alias("_g")))
    return rolled.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("county")).alias("scope"),
                         F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col("county")).alias("county"),
                         "venues", "categories")


def approx_venue_category_count_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_venue_category_count(Tables(spark, root).venue_responses)


# ---------------------------------------------------------------- profiles

def density_split(venues: DataFrame, threshold: int = DENSE_THRESHOLD) -> DataFrame:
    """Per place: venue rows, categorized venue rows, and the cohort."""
    return (venues.groupBy("place")
                  .agg(F.count(F.lit(1)).alias("venues"),
                       F.count("venue_category").alias("categorized"))
                  .withColumn("cohort", F.when(F.col("categorized") > threshold, F.lit("dense"))
                                         .otherwise(F.lit("sparse"))))


def place_density_split(responses: DataFrame, threshold: int = DENSE_THRESHOLD) -> DataFrame:
    return density_split(place_venues(responses), threshold)


def place_density_split_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return place_density_split(Tables(spark, root).venue_responses)


def group_vocabulary(categories: DataFrame) -> list[str]:
    """Sorted distinct non-NULL category groups. They are the columns of a
    profile, so the plan has to know them."""
    rows = categories.where(F.col("cat_group").isNotNull()).select("cat_group").distinct().collect()
    return sorted(r["cat_group"] for r in rows)


def profiles(venues: DataFrame, categories: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row per place: ``categorized`` venue rows, ``latitude`` and
    ``longitude`` of its latest response, ``vector`` (share of its venue rows per
    group, in vocabulary order) and ``ranked`` (groups by share descending, ties
    by name). Unmapped and uncategorized venues stay in the denominator.

    Venues are counted per place and category first; a category brings the list
    of its groups, so no venue is repeated.
    """
    groups = categories.groupBy("venue_category").agg(F.collect_set("cat_group").alias("groups"))
    latest = F.struct("fetched_at", "place_lat", "place_lng")
    counted = (venues.groupBy("place", "venue_category").agg(F.count(F.lit(1)).alias("n"), F.max(latest).alias("latest"))
                     .join(groups, "venue_category", "left"))
    per_place = counted.groupBy("place").agg(
        F.sum("n").alias("total"), F.max("latest").alias("latest"),
        F.coalesce(F.sum(F.when(F.col("venue_category").isNotNull(), F.col("n"))), F.lit(0)).alias("categorized"),
        F.collect_list(F.struct("groups", "n")).alias("counts"))
    names = F.array(*[F.lit(g) for g in vocabulary]).cast("array<string>")
    share = F.transform(names, lambda g: F.aggregate(
        "counts", F.lit(0).cast("bigint"),
        lambda n, c: n + F.when(F.array_contains(c["groups"], g), c["n"]).otherwise(0)) / F.col("total"))
    by_share = F.array_sort(F.zip_with("vector", names, lambda s, g: F.struct((-s).alias("s"), g.alias("g"))))
    return (per_place.withColumn("vector", share)
                     .select("place", "categorized", F.col("latest.place_lat").alias("latitude"),
                             F.col("latest.place_lng").alias("longitude"), "vector",
                             F.transform(by_share, lambda x: x["g"]).alias("ranked")))


def group_shares(profiled: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Profiles as one row per place and group: the other columns, cat_group, share."""
    names = F.array(*[F.lit(g) for g in vocabulary]).cast("array<string>")
    pairs = F.zip_with(names, "vector", lambda g, s: F.struct(g.alias("cat_group"), s.alias("share")))
    return profiled.select("*", F.inline(pairs))


def place_category_shares(responses: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of each place's venue rows per category group, zero filled."""
    vocabulary = group_vocabulary(categories)
    return group_shares(profiles(flatten_venues(responses), categories, vocabulary), vocabulary).select(
        "place", "cat_group", "share")


def place_category_shares_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return place_category_shares(t.venue_responses, t.venue_categories)


def rank_columns(ranked: str, n: int) -> list:
    return [F.get(F.col(ranked), i).alias(f"rank_{i + 1}") for i in range(n)]


def place_top_categories(responses: DataFrame, categories: DataFrame) -> DataFrame:
    vocabulary = group_vocabulary(categories)
    return profiles(flatten_venues(responses), categories, vocabulary).select(
        "place", *rank_columns("ranked", len(vocabulary)))


def place_top_categories_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return place_top_categories(t.venue_responses, t.venue_categories)
