"""Typed scans of the landed tables.

Each table is one Parquet dataset named ``<table>.parquet`` below a root folder.
Schemas are declared here rather than inferred: a column whose type has changed fails
at the scan, and one that is missing or renamed reads as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # home-sensor state log and its backups
    "sensor_states": "state_id BIGINT, metadata_id BIGINT, state STRING, last_updated_ts DOUBLE, "
                     "last_changed_ts DOUBLE, attributes STRING",
    "states_meta": "metadata_id BIGINT, entity_id STRING",
    "runtime_history": "ac_date DATE, ac_location STRING, ac_action STRING, ac_hours DECIMAL(28,18), "
                       "ac_created TIMESTAMP, ac_id STRING",
    "temperature_history": "temp_date DATE, temp_hour INT, temp_max DECIMAL(28,18), "
                           "temp_min DECIMAL(28,18), temp_mean DECIMAL(12,2), entity_id STRING, "
                           "temp_created TIMESTAMP, temp_id STRING",
    # market data
    "price_bars": "ticker STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                  "adj_close DOUBLE, volume DOUBLE, landed_at TIMESTAMP",
    "price_history": "name STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                     "adj_close DOUBLE, volume DOUBLE",
    "ticker_list": "ticker STRING, name STRING, position INT, stocks_yn STRING, ticker_group STRING",
    "ticker_payloads": "ticker STRING, kind STRING, fetched_on DATE, fetched_at TIMESTAMP, payload STRING",
    # places
    "place_geocodes": "query STRING, match_rank INT, latitude DOUBLE, longitude DOUBLE, address STRING",
    "venue_responses": "place STRING, latitude DOUBLE, longitude DOUBLE, fetched_at TIMESTAMP, "
                       "payload STRING",
    "venue_categories": "venue_category STRING, cat_group STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    # database catalogs
    "db_dictionary": "engine STRING, owner STRING, object_name STRING, object_type STRING, status STRING, "
                     "view_text STRING, column_name STRING, data_type STRING, data_length INT, "
                     "ordinal_position INT, is_nullable STRING",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the landed tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
