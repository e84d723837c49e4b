"""Daily runtime and hourly temperature rollups of the state log.

Plan shape at scale: the log is scanned once with its columns pruned and the
sensor and epoch bounds pushed into the scan; readings are first reduced per
(sensor id, day[, hour]) -- the replay de-duplication hashes on the state id
inside that key, so one hot sensor spreads over many tasks -- and only the
reduced rows meet ``states_meta``. Names are attached after the heavy work,
so the join never sees raw log rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import compose_key, location_code, nth_token, title_case
from hearth.functions.time import as_date, format_day, run_stamp
from hearth.operators.joins import bounded_broadcast
from hearth.plans.sensors.readings import (DEFAULT_AS_OF, DEFAULT_RUN_TS, RUNTIME_IDS,
                                           TEMPERATURE_IDS, in_days, newest,
                                           runtime_readings, temperature_readings,
                                           with_local_day)
from hearth.session import fresh_folder
from hearth.sources.months import replace_days
from hearth.sources.sinks import add_batch, with_batches
from hearth.sources.tables import Tables

RUNTIME_COLUMNS = ["ac_date", "ac_location", "ac_action", "ac_hours", "ac_created", "ac_id"]
TEMPERATURE_COLUMNS = ["temp_date", "temp_hour", "temp_max", "temp_min", "temp_mean",
                       "entity_id", "temp_created", "temp_id"]


def _names(meta: DataFrame, ids) -> DataFrame:
    """``states_meta`` restricted to ``ids``; metadata_id is unique, so the
    result has at most len(ids) rows and is safe to broadcast."""
    named = meta.select("metadata_id", "entity_id")
    if ids is None:
        return named
    return bounded_broadcast(named.where(F.col("metadata_id").isin(list(ids))), len(ids))


# ---------------------------------------------------------------- hourly stats

def hourly_stats(readings: DataFrame, meta: DataFrame, ids=None, tz: str = "UTC",
                 day_from: dt.date | None = None, day_to: dt.date | None = None) -> DataFrame:
    """Max, min, exact 2-place mean and count of readings per named sensor,
    local day and hour. A replayed state (same state_id) counts once; hours
    without readings give no row.

    Columns: entity_id, day, hour, max_value, min_value, mean_value, readings.
    """
    keyed = in_days(with_local_day(readings, tz, with_hour=True), day_from, day_to)
    once = (keyed.groupBy("metadata_id", "day", "hour", "state_id")
                 .agg(F.max("value").alias("value")))
    per_id = (once.groupBy("metadata_id", "day", "hour")
                  .agg(F.max("value").alias("mx"), F.min("value").alias("mn"),
                       F.sum("value").alias("total"), F.count("value").alias("n")))
    named = per_id.join(_names(meta, ids), "metadata_id", "inner")
    merged = (named.groupBy("entity_id", "day", "hour")
                   .agg(F.max("mx").alias("max_value"), F.min("mn").alias("min_value"),
                        F.sum("total").alias("total"), F.sum("n").alias("readings")))
    mean = F.round(F.col("total").cast("decimal(38,18)") / F.col("readings"), 2)
    return merged.select("entity_id", "day", "hour", "max_value", "min_value",
                         mean.cast("decimal(12,2)").alias("mean_value"), "readings")


def hourly_temperature(states: DataFrame, meta: DataFrame, ids=TEMPERATURE_IDS, tz: str = "UTC",
                       day_from: dt.date | None = None, day_to: dt.date | None = None,
                       run_ts: dt.datetime | None = DEFAULT_RUN_TS) -> DataFrame:
    """Temperature backup rows for local days ``day_from <= day < day_to``."""
    stats = hourly_stats(temperature_readings(states, ids), meta, ids, tz, day_from, day_to)
    return stats.select(
        F.col("day").alias("temp_date"),
        F.col("hour").alias("temp_hour"),
        F.col("max_value").alias("temp_max"),
        F.col("min_value").alias("temp_min"),
        F.col("mean_value").alias("temp_mean"),
        "entity_id",
        run_stamp(run_ts).alias("temp_created"),
        compose_key(format_day("day"), F.lit("_"), "hour", F.lit("_"), "entity_id").alias("temp_id"),
    )


def hourly_temperature_rollup(states: DataFrame, meta: DataFrame, history: DataFrame,
                              ids=TEMPERATURE_IDS, as_of=DEFAULT_AS_OF,
                              run_ts: dt.datetime | None = DEFAULT_RUN_TS, tz: str = "UTC",
                              bootstrap: bool = True) -> DataFrame:
    """Hourly statistics of valid readings for finished days after the backup's
    stored mark (its newest ``temp_date``) and before ``as_of``.

    An empty backup has no mark: every finished day loads, unless
    ``bootstrap=False``, which then loads nothing.
    """
    mark = newest(history, "temp_date")
    if mark is None and not bootstrap:
        return hourly_temperature(states, meta, ids, tz, as_date(as_of), as_date(as_of), run_ts)
    day_from = None if mark is None else mark + dt.timedelta(days=1)
    return hourly_temperature(states, meta, ids, tz, day_from, as_date(as_of), run_ts)


def hourly_temperature_rollup_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Add the finished days to the backup and return their rows. The landed
    backup stays as it is; additions are kept at ``out_root`` and count as stored."""
    t = Tables(spark, root)
    out_root = out_root or fresh_folder(spark, "temperature-history")
    backup = with_batches(t.temperature_history, out_root)
    return add_batch(hourly_temperature_rollup(t.sensor_states, t.states_meta, backup), out_root)


def temperature_history_rebuild(states: DataFrame, meta: DataFrame, from_day, to_day,
                                ids=TEMPERATURE_IDS, run_ts=DEFAULT_RUN_TS, tz: str = "UTC") -> DataFrame:
    """The rows a rollup would give for ``from_day <= day < to_day`` with no
    mark and no as_of: late rows that the nightly run missed come back."""
    return hourly_temperature(states, meta, ids, tz, as_date(from_day), as_date(to_day), run_ts)


REBUILD_FROM = dt.date(2024, 2, 1)
REBUILD_TO = dt.date(2024, 3, 31)


def temperature_history_rebuild_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replace the days in the backup and return them. The landed backup stays as it
    is; months with replaced days are kept at ``out_root``."""
    t = Tables(spark, root)
    rows = temperature_history_rebuild(t.sensor_states, t.states_meta, REBUILD_FROM, REBUILD_TO)
    return replace_days(t.temperature_history, rows, out_root or fresh_folder(spark, "temperature-history"), "temp_date", REBUILD_FROM, REBUILD_TO)


def sensor_hourly_stats(states: DataFrame, meta: DataFrame, tz: str = "UTC") -> DataFrame:
    """Hourly statistics of valid readings for every named sensor, all days."""
    return hourly_stats(temperature_readings(states), meta, None, tz)


def sensor_hourly_stats_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sensor_hourly_stats(t.sensor_states, t.states_meta)


# ---------------------------------------------------------------- daily runtime

def daily_peaks(readings: DataFrame, tz: str = "UTC", day_from=None, day_to=None) -> DataFrame:
    """Largest reading per sensor id and local day: metadata_id, day, peak."""
    keyed = in_days(with_local_day(readings, tz), day_from, day_to)
    return keyed.groupBy("metadata_id", "day").agg(F.max("value").alias("peak"))


def daily_runtime(states: DataFrame, meta: DataFrame, ids=RUNTIME_IDS, tz: str = "UTC",
                  day_from: dt.date | None = None, day_to: dt.date | None = None,
                  run_ts: dt.datetime | None = DEFAULT_RUN_TS) -> DataFrame:
    """Runtime backup rows: the peak (not the sum) of each sensor's running
    total per day, kept when positive. Sensors without a name survive the
    lookup and share one NULL entity per day."""
    peaks = daily_peaks(runtime_readings(states, ids), tz, day_from, day_to)
    named = peaks.join(_names(meta, ids), "metadata_id", "left")
    per_entity = (named.groupBy("entity_id", "day").agg(F.max("peak").alias("ac_hours"))
                       .where(F.col("ac_hours") > 0))
    loc = location_code("entity_id")
    action = title_case(nth_token("entity_id", "_", 2))
    return per_entity.select(
        F.col("day").alias("ac_date"),
        loc.alias("ac_location"),
        action.alias("ac_action"),
        F.col("ac_hours").cast("decimal(28,18)").alias("ac_hours"),
        run_stamp(run_ts).alias("ac_created"),
        compose_key(format_day("day"), F.lit("_"), loc, F.lit("_"), action).alias("ac_id"),
    )


def daily_runtime_rollup(states: DataFrame, meta: DataFrame, history: DataFrame,
                         ids=RUNTIME_IDS, as_of=DEFAULT_AS_OF,
                         run_ts: dt.datetime | None = DEFAULT_RUN_TS, tz: str = "UTC",
                         bootstrap: bool = True) -> DataFrame:
    """Peak runtime per sensor for finished days after the backup's newest
    ``ac_date`` and before ``as_of``; see ``hourly_temperature_rollup`` for the
    empty-backup rule."""
    mark = newest(history, "ac_date")
    if mark is None and not bootstrap:
        return daily_runtime(states, meta, ids, tz, as_date(as_of), as_date(as_of), run_ts)
    day_from = None if mark is None else mark + dt.timedelta(days=1)
    return daily_runtime(states, meta, ids, tz, day_from, as_date(as_of), run_ts)


def daily_runtime_rollup_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Add the finished days to the backup and return their rows. The landed
    backup stays as it is; additions are kept at ``out_root`` and count as stored."""
    t = Tables(spark, root)
    out_root = out_root or fresh_folder(spark, "runtime-history")
    backup = with_batches(t.runtime_history, out_root)
    return add_batch(daily_runtime_rollup(t.sensor_states, t.states_meta, backup), out_root)


def runtime_history_rebuild(states: DataFrame, meta: DataFrame, from_day, to_day,
                            ids=RUNTIME_IDS, run_ts=DEFAULT_RUN_TS, tz: str = "UTC") -> DataFrame:
    return daily_runtime(states, meta, ids, tz, as_date(from_day), as_date(to_day), run_ts)


def runtime_history_rebuild_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replace the days in the backup and return them. The landed backup stays as it
    is; months with replaced days are kept at ``out_root``."""
    t = Tables(spark, root)
    rows = runtime_history_rebuild(t.sensor_states, t.states_meta, REBUILD_FROM, REBUILD_TO)
    return replace_days(t.runtime_history, rows, out_root or fresh_folder(spark, "runtime-history"), "ac_date", REBUILD_FROM, REBUILD_TO)


def sensor_daily_peak(states: DataFrame, tz: str = "UTC") -> DataFrame:
    """Positive daily peaks of numeric states for every sensor over the whole
    log, with the number of distinct numeric states behind each."""
    keyed = with_local_day(runtime_readings(states), tz)
    return (keyed.groupBy("metadata_id", "day")
                 .agg(F.max("value").alias("peak"),
                      F.count_distinct("state_id").alias("readings"))
                 .where(F.col("peak") > 0)
                 .select("metadata_id", "day", F.col("peak").cast("decimal(28,18)").alias("peak"),
                         "readings"))


def sensor_daily_peak_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sensor_daily_peak(Tables(spark, root).sensor_states)
