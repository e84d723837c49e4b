"""Best geocoder candidate per place name, address parts, cleaning and audits.

Candidates are few per name, so the best one is a ``row_number`` window over
(name) — one shuffle, with names spread over all tasks.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.text import address_part, compose_key, trim_space
from hearth.operators.filters import not_equal_keep_null, outside_allow_list
from hearth.operators.joins import patch_column, replace_rows
from hearth.session import fresh_folder
from hearth.sources.sinks import replace_table
from hearth.sources.tables import Tables

# Counties of the study area, counties dropped from it, and the home country.
STUDY_COUNTIES = ["Marlow County", "Ashgrove County", "Tallow County", "Brinemoor County",
                  "Corran County"]
DENIED_COUNTIES = ["Fenwick County", "Halden County", "Ostry County"]
HOME_COUNTRY = "United States of America"
STATE_SUFFIX = "FL"

CLEAN_COLUMNS = ["place", "latitude", "longitude", "address", "country", "county"]


def address_county(address: Column) -> Column:
    """Second comma-separated part, trimmed; NULL with fewer than two parts."""
    return address_part(address, 2)


def address_country(address: Column) -> Column:
    """Last comma-separated part, trimmed (the whole text when it has one)."""
    return address_part(address, -1)


def address_parts(geocodes: DataFrame) -> DataFrame:
    parts = F.split(F.col("address"), ",")
    return geocodes.select(
        "query", "match_rank",
        F.get(parts, 0).alias("short_name"),
        address_county(F.col("address")).alias("county"),
        address_country(F.col("address")).alias("country"),
        F.size(parts).alias("parts"))


def address_parts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return address_parts(Tables(spark, root).place_geocodes)


def best_candidates(geocodes: DataFrame) -> DataFrame:
    """One row per trimmed name: the candidate with the smallest rank, ties by
    smaller latitude then longitude, with the name's candidate count."""
    named = geocodes.withColumn("query", trim_space("query"))
    order = Window.partitionBy("query").orderBy("match_rank", "latitude", "longitude")
    return (named.withColumn("_n", F.row_number().over(order))
                 .withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("query")))
                 .where(F.col("_n") == 1)
                 .select("query", "match_rank", "latitude", "longitude", "address", "candidates"))


def place_geocode_best(geocodes: DataFrame) -> DataFrame:
    return best_candidates(geocodes)


def place_geocode_best_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return place_geocode_best(Tables(spark, root).place_geocodes)


def located_places(geocodes: DataFrame) -> DataFrame:
    """Best candidate per name with its country and county split out:
    name, latitude, longitude, address, country, county."""
    best = best_candidates(geocodes)
    return best.select(F.col("query").alias("name"), "latitude", "longitude", "address",
                       address_country(F.col("address")).alias("country"),
                       address_county(F.col("address")).alias("county"))


def county_audit(geocodes: DataFrame, allowed: Sequence[str] = tuple(STUDY_COUNTIES)) -> DataFrame:
    """Best-located names whose county is missing or outside the study area."""
    located = located_places(geocodes)
    return (located.where(outside_allow_list("county", allowed))
                   .select(F.col("name").alias("query"), "county", "address"))


def county_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return county_audit(Tables(spark, root).place_geocodes)


def foreign_place_audit(geocodes: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Best-located names whose address country is not the home country."""
    located = located_places(geocodes)
    return (located.where(F.col("country") != F.lit(home))
                   .select(F.col("name").alias("query"), "country", "address"))


def foreign_place_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return foreign_place_audit(Tables(spark, root).place_geocodes)


def clean_places(geocodes: DataFrame, denied: Sequence[str] = tuple(DENIED_COUNTIES),
                 row_fixes: DataFrame | None = None, county_fixes: DataFrame | None = None,
                 excluded: Sequence[str] = ()) -> DataFrame:
    """Locate each name, apply whole-row fixes, drop denied counties (a
    missing county is kept), apply county fixes, build the display name
    ``<name>, <county>, FL`` and drop excluded names.

    ``row_fixes`` has the columns name, latitude, longitude, address, country,
    county; ``county_fixes`` has name, county. Both are keyed by name.
    """
    located = located_places(geocodes)
    if row_fixes is not None:
        located = replace_rows(located, row_fixes.select(*located.columns), "name")
    located = located.where(not_equal_keep_null("county", denied))
    if county_fixes is not None:
        located = patch_column(located, county_fixes.select("name", "county"), "name", "county")
    place = compose_key("name", F.lit(", "), "county", F.lit(f", {STATE_SUFFIX}"))
    out = located.withColumn("place", place)
    if excluded:
        out = out.where(not_equal_keep_null("place", excluded))
    return out.select(*CLEAN_COLUMNS)


def store_clean_places(geocodes: DataFrame, out_root: str) -> DataFrame:
    """Write the cleaned places below ``out_root``, with the places outside the study
    counties and abroad beside them for a look by hand, and return them as stored."""
    tables = {"outside_counties": county_audit(geocodes), "abroad": foreign_place_audit(geocodes),
              "clean_places": clean_places(geocodes)}
    paths = [replace_table(rows, os.path.join(out_root, name)) for name, rows in tables.items()]
    return geocodes.sparkSession.read.parquet(paths[-1])


def clean_places_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return store_clean_places(Tables(spark, root).place_geocodes, out_root or fresh_folder(spark, "places"))
