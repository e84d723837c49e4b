"""Operators on small made-up tables."""

from hearth.operators.joins import patch_column, replace_rows
from hearth.operators.reshape import pivot_mean
from hearth.plans.places.geocodes import clean_places, store_clean_places
from hearth.sources.sinks import read_versioned
from hearth.sources.tables import SCHEMAS, Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_rows_swaps_whole_records_of_known_keys(spark):
    table = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 3, "z"), (None, 4, "n")], "k string, n int, t string")
    fixes = spark.createDataFrame([("a", 9, None), ("new", 8, "q")], "k string, n int, t string")
    assert rows(replace_rows(table, fixes, "k")) == rows(spark.createDataFrame(
        [("a", 9, None), ("b", 3, "z"), (None, 4, "n")], table.schema))


def test_patch_column_also_sets_missing_values(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), (None, 4)], "k string, n int")
    fixes = spark.createDataFrame([("a", None), ("c", 7), ("new", 8)], "k string, n int")
    assert rows(patch_column(table, fixes, "k", "n")) == rows(spark.createDataFrame(
        [("a", None), ("b", 2), ("c", 7), (None, 4)], table.schema))


def test_pivot_averages_repeated_cells(spark):
    long = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0), ("a", "y", 5.0), ("b", "y", None)],
                                 "k string, field string, value double")
    assert rows(pivot_mean(long, ["k"], "field", "value", ["x", "y"])) == [("a", 1.5, 5.0), ("b", None, None)]


def test_places_are_fixed_before_and_after_counties_are_dropped(spark):
    def place(name, county):
        return name, 1, 1.0, 2.0, f"{name}, {county}, Florida, Home"

    found = spark.createDataFrame([place("A", "Bad"), place("B", "Bad"), place("C", "Good"), place("D", "Good")],
                                  SCHEMAS["place_geocodes"])
    whole = spark.createDataFrame([("A", 5.0, 6.0, "by hand", "Home", "Good")],
                                  "name string, latitude double, longitude double, address string, country string, county string")
    counties = spark.createDataFrame([("B", "Good"), ("C", "Better")], "name string, county string")
    clean = clean_places(found, ["Bad"], whole, counties, ["D, Good, FL"])
    assert [(r.place, r.latitude) for r in clean.orderBy("place").collect()] == [("A, Good, FL", 5.0), ("C, Better, FL", 1.0)]


def test_audits_are_stored_beside_the_cleaned_places(spark, small_root, tmp_path):
    geocodes = Tables(spark, small_root).place_geocodes
    assert rows(store_clean_places(geocodes, str(tmp_path))) == rows(clean_places(geocodes))
    outside = read_versioned(spark, str(tmp_path / "outside_counties"))
    assert outside.columns == ["query", "county", "address"] and outside.count() > 0
    assert read_versioned(spark, str(tmp_path / "abroad")).columns == ["query", "country", "address"]
