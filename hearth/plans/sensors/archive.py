"""Keeping the state log: an archive by day, and a check of the temperature
backup against the log it came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.time import day_of, local_time
from hearth.plans.sensors.readings import TEMPERATURE_IDS, newest, with_local_day
from hearth.plans.sensors.rollups import hourly_temperature
from hearth.session import fresh_folder
from hearth.sources.sinks import add_batch, read_batches
from hearth.sources.tables import SCHEMAS, Tables

# States with ids in one range of this length share a file of their day. Ids
# rise with arrival, so a day's files grow in number with its states.
IDS_PER_FILE = 5_000_000
ARCHIVE_SCHEMA = SCHEMAS["sensor_states"] + ", day DATE"


def _archived(log: DataFrame, archive_root: str) -> DataFrame:
    """(state_id, day) of the archived states of the days that the log holds."""
    first, last = log.agg(F.min("day"), F.max("day")).first()
    stored = read_batches(log.sparkSession, archive_root, "state_id BIGINT, day DATE")
    return stored.where(F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last)))


def _same_state(log: DataFrame, stored: DataFrame) -> Column:
    """Equal ids and days; states without a time are in a folder of their own."""
    return (log.state_id == stored.state_id) & log.day.eqNullSafe(stored.day)


def archive_states(states: DataFrame, archive_root: str, tz: str = "UTC") -> None:
    """Add the states that the archive lacks, each once, to their days' folders.
    One shuffle both brings copies together and groups a day's states into files."""
    dated = with_local_day(states, tz).withColumn("_range", F.floor(F.col("state_id") / IDS_PER_FILE))
    stored = _archived(dated, archive_root)
    fresh = dated.join(stored, _same_state(dated, stored), "left_anti")
    once = fresh.repartition("day", "_range").dropDuplicates(["day", "_range", "state_id"])
    add_batch(once.select(*states.columns, "day"), archive_root, ["day"])


def state_log_archive(states: DataFrame, archive_root: str, tz: str = "UTC") -> DataFrame:
    """Archive the log, make sure that every state of it is there exactly once,
    and report what each day of the log holds. Only then may the log be purged."""
    archive_states(states, archive_root, tz)
    log = with_local_day(states.select("state_id", "metadata_id", "last_updated_ts"), tz)
    archived = _archived(log, archive_root).groupBy("day", "state_id").agg(F.count(F.lit(1)).alias("copies"))
    once = archived.where("copies = 1")
    if not log.join(once, _same_state(log, once), "left_anti").isEmpty():
        raise RuntimeError(f"the archive at {archive_root} does not hold every state of the log once")
    return log.groupBy("day").agg(
        F.count_distinct("state_id").alias("states"), F.count_distinct("metadata_id").alias("sensors"),
        (F.count(F.lit(1)) - F.count_distinct("state_id")).alias("replays"))


def state_log_archive_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return state_log_archive(Tables(spark, root).sensor_states, out_root or fresh_folder(spark, "state-archive"))


def temperature_backup_check(states: DataFrame, meta: DataFrame, history: DataFrame, ids=TEMPERATURE_IDS,
                             tz: str = "UTC") -> DataFrame:
    """Hours that the backup lacks, repeats, or holds without or against the
    log's readings, from the log's first day to the backup's newest one."""
    first = states.agg(day_of(local_time(F.min("last_updated_ts"), tz))).first()[0]
    last = newest(history, "temp_date")
    # Without a log or a backup there is no day to compare.
    day_from, day_to = (first, last + dt.timedelta(days=1)) if first and last else (dt.date.min, dt.date.min)
    key = ["entity_id", "temp_date", "temp_hour"]
    values = ["temp_max", "temp_min", "temp_mean"]
    log = hourly_temperature(states, meta, ids, tz, day_from, day_to).select(*key, F.struct(*values).alias("log"))
    stored = (history.where((F.col("temp_date") >= F.lit(day_from)) & (F.col("temp_date") < F.lit(day_to)))
                     .groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*values)).alias("stored")))
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"stored.{v}").eqNullSafe(F.col(f"log.{v}"))
    problem = (F.when(F.col("copies") > 1, "repeated").when(F.col("stored").isNull(), "missing")
                .when(F.col("log").isNull(), "unsupported").when(differs, "different"))
    return (stored.join(log, key, "full").withColumn("problem", problem).where(F.col("problem").isNotNull())
                  .select(*key, "problem", F.when(F.col("copies") == 1, F.col("stored.temp_mean")).alias("stored_mean"),
                          F.col("log.temp_mean").alias("log_mean")))


def temperature_backup_check_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return temperature_backup_check(t.sensor_states, t.states_meta, t.temperature_history)
