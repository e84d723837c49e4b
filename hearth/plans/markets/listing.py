"""The hand-kept instrument list and whole-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.tables import Tables, table_path


def ticker_string(tickers: DataFrame) -> DataFrame:
    """All tickers in sheet order, joined by single spaces, as one request
    string. The list is hand-kept and small; the result is one row by nature."""
    return tickers.agg(
        F.expr("listagg(ticker, ' ') WITHIN GROUP (ORDER BY position)").alias("tickers"),
        F.count(F.lit(1)).alias("listed"))


def ticker_string_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ticker_string(Tables(spark, root).ticker_list)


def table_preview(df: DataFrame, n: int = 9) -> DataFrame:
    """The first ``n`` rows when sorted ascending by all columns, NULLs first.
    A top-k: each task keeps only its best ``n``."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def table_preview_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_preview(Tables(spark, root).price_history, 9)


# The landed tables that the shape report covers, in report order.
SHAPE_TABLES = ["sensor_states", "states_meta", "runtime_history", "temperature_history",
                "price_bars", "price_history", "ticker_list", "ticker_payloads",
                "place_geocodes", "venue_responses", "venue_categories", "db_dictionary"]


def table_shape(spark: SparkSession, root: str, names=tuple(SHAPE_TABLES)) -> DataFrame:
    """Row and column counts of each table; counts come from Parquet footers."""
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(root, name))
        parts.append(df.select().agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), "rows",
                               F.lit(len(df.columns)).alias("columns"),
                               (F.col("rows") == 0).alias("empty")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_shape(spark, root)

