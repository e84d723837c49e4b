"""Where each kind of property buyer should look first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.joins import literal_table
from hearth.plans.places.venues import flatten_venues
from hearth.sources.tables import Tables

#: Groups of venues that each kind of buyer looks for.
BUYERS = {"job seeker": ["Professional & Other Places"], "retiree": ["Shops & Service", "Outdoors & Recreation"],
          "investor": ["Arts & Entertainment"]}


def buyer_place_ranking(responses: DataFrame, categories: DataFrame,
                        buyers: Mapping[str, Sequence[str]] = BUYERS) -> DataFrame:
    """Every place with venues for every buyer: ``suitable_venues`` counts its venues in
    one of the buyer's groups, ``position`` ranks the places by that, equal ones alike."""
    spark = responses.sparkSession
    wanted = literal_table(spark, [(b, g) for b, groups in buyers.items() for g in groups], "buyer STRING, cat_group STRING")
    suitable = categories.join(wanted, "cat_group").groupBy("venue_category").agg(F.collect_set("buyer").alias("buyers"))
    # Venues are counted per place and category before they meet the buyers.
    counted = (flatten_venues(responses, cap=None).groupBy("place", "venue_category").agg(F.count(F.lit(1)).alias("n"))
               .join(suitable, "venue_category", "left"))
    names = F.array(*[F.lit(b) for b in buyers]).cast("array<string>")
    fits = F.transform(names, lambda b: F.struct(
        b.alias("buyer"), F.when(F.array_contains("buyers", b), F.col("n")).otherwise(0).alias("n")))
    ranked = (counted.select("place", F.inline(fits)).groupBy("buyer", "place").agg(F.sum("n").alias("suitable_venues")))
    # Places are ranked by how many others have each count, so no task sorts them all.
    counts = ranked.groupBy("buyer", "suitable_venues").agg(F.count(F.lit(1)).alias("places"))
    ahead = F.sum("places").over(Window.partitionBy("buyer").orderBy(F.desc("suitable_venues"))) - F.col("places")
    positions = counts.select("buyer", "suitable_venues", (ahead + 1).alias("position"))
    return ranked.join(positions, ["buyer", "suitable_venues"]).select("buyer", "place", "suitable_venues", "position")


def buyer_place_ranking_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyer_place_ranking(t.venue_responses, t.venue_categories)
