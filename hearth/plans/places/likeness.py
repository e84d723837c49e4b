"""Places with the most similar venues.

A place's profile says which share of its venues each category has, over every
category that any venue has. It is kept as a map of the categories that the place
does have; the others have share 0. So neither the table nor a comparison loops over
the whole vocabulary, however many categories there are.

Places are compared in cells of about equal size. Each round draws pivot profiles,
puts every place beside its most similar pivot and cuts the places, in order of
pivots, into cells. A place meets other neighbours in each round, and its best ones
are kept. A table that fits into one cell is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.joins import bounded_broadcast
from hearth.plans.places.venues import flatten_venues
from hearth.session import fresh_folder
from hearth.sources.sinks import replace_table
from hearth.sources.tables import Tables

NEIGHBOURS = 5
CELL_PLACES = 2048
ROUNDS = 8
#: At most so many pivots are drawn for each round, to keep what is broadcast small.
MAX_PIVOTS = 1024
#: Profiles are multiplied for so many categories and compared with pivots for so
#: many places at a time.
_CATEGORIES_AT_ONCE = 1024
_PLACES_AT_ONCE = 1024


def category_profiles(responses: DataFrame) -> DataFrame:
    """(place, ``shares``) for every place that has a venue with a category: its
    categories with the share of the place's venues that have them."""
    venues = flatten_venues(responses, cap=None)
    counted = venues.groupBy("place", "venue_category").agg(F.count(F.lit(1)).alias("n"))
    share = F.struct("venue_category", "n")
    gathered = counted.groupBy("place").agg(
        F.sum("n").alias("venues"), F.collect_list(F.when(F.col("venue_category").isNotNull(), share)).alias("counts"))
    shares = F.map_from_entries(F.transform("counts", lambda c: F.struct(c["venue_category"], c["n"] / F.col("venues"))))
    return gathered.where(F.size("counts") > 0).select("place", shares.alias("shares"))


class Profiles:
    """Share maps of an Arrow array as rows of numbers, each row of length 1."""

    def __init__(self, maps: pa.MapArray):
        starts = maps.offsets.to_numpy()
        self.rows, inside = len(maps), slice(starts[0], starts[-1])
        self.category, share = maps.keys[inside], maps.items[inside].to_numpy()
        self.row = np.repeat(np.arange(self.rows), np.diff(starts))
        self.share = share / np.sqrt(np.bincount(self.row, share ** 2, self.rows))[self.row]

    def cosines(self, other: Profiles) -> np.ndarray:
        """The likeness of each row to each row of ``other``."""
        known = pa.chunked_array([self.category, other.category]).unique()
        out = np.zeros((self.rows, other.rows))
        for first in range(0, len(known), _CATEGORIES_AT_ONCE):
            part = known[first:first + _CATEGORIES_AT_ONCE]
            out += self._dense(part) @ other._dense(part).T
        return np.minimum(out, 1)

    def _dense(self, categories: pa.Array) -> np.ndarray:
        column = pc.fill_null(pc.index_in(self.category, categories), -1).to_numpy()
        found = column >= 0
        out = np.zeros((self.rows, len(categories)))
        out[self.row[found], column[found]] = self.share[found]
        return out


def _beside_pivots(profiles: DataFrame, rounds: int, pivots: int) -> DataFrame:
    """``profiles`` with the number of the most similar pivot in each round. Pivots are
    profiles drawn by a hash of their place."""
    drawn = profiles.orderBy(F.xxhash64("place"), "place").select("shares").limit(rounds * pivots).toArrow()
    shared = profiles.sparkSession.sparkContext.broadcast(drawn["shares"].combine_chunks())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [Profiles(shared.value.take(np.arange(r, len(shared.value), rounds))) for r in range(rounds)]
        for batch in batches:
            for first in range(0, batch.num_rows, _PLACES_AT_ONCE):
                part = batch.slice(first, _PLACES_AT_ONCE)
                own = Profiles(part["shares"])
                near = np.stack([own.cosines(side).argmax(axis=1) for side in sides], axis=1)
                yield part.append_column("pivots", pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())))

    return profiles.mapInArrow(find, "place string, shares map<string,double>, pivots array<int>")


def _cells(profiles: DataFrame, cell_places: int, rounds: int) -> DataFrame:
    """(place, shares, round, cell): every place once in each round."""
    spark, places = profiles.sparkSession, profiles.count()
    cells = max(1, -(-places // cell_places))
    # With one cell, every place has met every other after one round.
    rounds = min(rounds, cells)
    path = fresh_folder(spark, "pivots")
    _beside_pivots(profiles, rounds, min(cells, MAX_PIVOTS)).write.parquet(path)
    near = spark.read.parquet(path)

    sizes = near.select(F.posexplode("pivots").alias("round", "pivot")).groupBy("round", "pivot").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("round").orderBy("pivot")) - F.col("n")
    sizes = bounded_broadcast(sizes.withColumn("before", before), rounds * MAX_PIVOTS)
    # A pivot's places follow each other in an order drawn anew in each round, so that
    # many alike are dealt out evenly.
    drawn = F.pmod(F.xxhash64("place", "round"), F.lit(1 << 30)) / (1 << 30)
    place_in_order = F.col("before") + drawn * F.col("n")
    return (near.select("place", "shares", F.posexplode("pivots").alias("round", "pivot"))
                .join(sizes, ["round", "pivot"])
                .select("place", "shares", "round", F.floor(place_in_order * cells / places).alias("cell")))


def similar_places(profiles: DataFrame, n: int = NEIGHBOURS, cell_places: int = CELL_PLACES,
                   rounds: int = ROUNDS) -> DataFrame:
    """The ``n`` places most like each place, by the cosine of their profiles: place,
    ``position`` from 1, ``similar_place``, ``likeness``. Fewer if there are fewer
    other places. Of places equally alike any may be left out.

    Likenesses are exact; with more than ``cell_places`` places, a few of the most
    similar ones may be missed.
    """
    def best(cell: pa.Table) -> pa.Table:
        own = Profiles(cell["shares"].combine_chunks())
        likeness = own.cosines(own)
        np.fill_diagonal(likeness, -1)
        most = min(n, own.rows - 1)
        other = np.argpartition(-likeness, max(most - 1, 0), axis=1)[:, :most].ravel()
        row = np.repeat(np.arange(own.rows), most)
        return pa.table({"place": cell["place"].take(row), "similar_place": cell["place"].take(other),
                         "likeness": likeness[row, other]})

    found = (_cells(profiles, cell_places, rounds).groupBy("round", "cell")
             .applyInArrow(best, "place string, similar_place string, likeness double")
             .groupBy("place", "similar_place").agg(F.max("likeness").alias("likeness")))
    ranked = F.slice(F.sort_array(F.collect_list(F.struct("likeness", "similar_place")), asc=False), 1, n)
    return (found.groupBy("place").agg(ranked.alias("ranked"))
                 .select("place", F.posexplode("ranked").alias("position", "found"))
                 .select("place", (F.col("position") + 1).alias("position"), "found.similar_place", "found.likeness"))


def similar_places_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the profiles of all places as the next version of the table at
    ``out_root`` and return the places most like each."""
    profiles = category_profiles(Tables(spark, root).venue_responses)
    return similar_places(spark.read.parquet(replace_table(profiles, out_root or fresh_folder(spark, "category-profiles"))))
