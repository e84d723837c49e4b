"""Approximate daily summaries of the state log.

Distinct sensors use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged map-side, so a day's sketch never needs its rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.filters import is_sentinel
from hearth.plans.sensors.readings import temperature_readings, with_local_day
from hearth.sources.tables import Tables

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_sensors(states: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows, distinct reporting sensors and distinct sensors with a usable
    state, per local day."""
    keyed = with_local_day(states.select("metadata_id", "state", "last_updated_ts"), tz)
    usable = F.when(~is_sentinel(F.col("state")), F.col("metadata_id"))
    return (keyed.groupBy("day")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.approx_count_distinct("metadata_id", DISTINCT_RSD).alias("sensors"),
                      F.approx_count_distinct(usable, DISTINCT_RSD).alias("reporting")))


def approx_daily_active_sensors_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_sensors(Tables(spark, root).sensor_states)


def approx_daily_temperature_quantiles(states: DataFrame, meta: DataFrame,
                                       tz: str = "UTC") -> DataFrame:
    """Approximate median and 90th percentile of valid readings per named
    sensor and day; replays count once."""
    readings = with_local_day(temperature_readings(states), tz)
    once = readings.dropDuplicates(["state_id"])
    named = once.join(meta.select("metadata_id", "entity_id"), "metadata_id", "inner")
    return (named.groupBy("entity_id", "day")
                 .agg(F.count(F.lit(1)).alias("readings"),
                      F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9],
                                          QUANTILE_ACCURACY).alias("q"))
                 .select("entity_id", "day", "readings",
                         F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_daily_temperature_quantiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_daily_temperature_quantiles(t.sensor_states, t.states_meta)
