"""Forecasts of sensor readings from their course so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.time import as_date
from hearth.plans.sensors.rollups import sensor_hourly_stats
from hearth.sources.tables import Tables

FORECAST_FROM = dt.date(2024, 3, 25)
FORECAST_TO = dt.date(2024, 3, 31)
#: Readings of so many days before count.
RECENT_DAYS = 60
#: A sensor's mean counts as this many readings of each hour, so that hours with few
#: readings of their own don't follow their noise.
MEAN_COUNTS = 1


def sensor_hourly_forecast(states: DataFrame, meta: DataFrame, from_day=FORECAST_FROM, to_day=FORECAST_TO,
                           tz: str = "UTC") -> DataFrame:
    """The ``forecast`` for each hour of the days ``from_day`` to ``to_day``, made at the
    end of the day before, beside its ``actual`` mean reading.

    A sensor is expected to read what it read at that hour on the days before, drawn
    towards its mean. Sensors that were silent on these days are taken by all days before.
    """
    hours = sensor_hourly_stats(states, meta, tz).where(F.col("day") <= F.lit(as_date(to_day)))
    # Windows hold at most one row an hour of a sensor.
    hours = hours.select("entity_id", "day", "hour", F.col("mean_value").alias("actual"),
                         F.col("mean_value").cast("double").alias("value"), F.unix_date("day").alias("date"))
    sensor = Window.partitionBy("entity_id").orderBy("date")
    same_hour = Window.partitionBy("entity_id", "hour").orderBy("date")
    recent, ever = (-RECENT_DAYS, -1), (Window.unboundedPreceding, -1)
    mean = F.coalesce(F.avg("value").over(sensor.rangeBetween(*recent)), F.avg("value").over(sensor.rangeBetween(*ever)))
    at_hour = same_hour.rangeBetween(*recent)
    expected = ((F.coalesce(F.sum("value").over(at_hour), F.lit(0.0)) + MEAN_COUNTS * mean)
                / (F.count("value").over(at_hour) + MEAN_COUNTS))
    return (hours.withColumn("forecast", expected)
                 .where((F.col("day") >= F.lit(as_date(from_day))) & F.col("forecast").isNotNull())
                 .select("entity_id", "day", "hour", "actual", "forecast"))


def sensor_hourly_forecast_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sensor_hourly_forecast(t.sensor_states, t.states_meta)
