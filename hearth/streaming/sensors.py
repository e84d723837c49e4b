"""Streaming sensor rollups and reading validation.

Event time is ``last_updated_ts`` read as wall-clock time in the rollup zone.
The watermark trails the largest event time seen by ``delay``; a day (or an
hour) is emitted once the watermark passes its end, and rows behind the
watermark may be dropped. Names come from a
broadcast of ``states_meta`` restricted to the sensor ids, which is bounded
by the id list.

The rollups remove replays by (state id, event time): copies of a state are
identical, so this keeps one, and the key's state is dropped once the
watermark passes its event time. Validation drops nothing that comes late.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.functions.text import compose_key, location_code, nth_token, title_case
from hearth.functions.time import format_day
from hearth.plans.sensors.archive import IDS_PER_FILE
from hearth.plans.sensors.audits import classify_states
from hearth.plans.sensors.readings import (RUNTIME_IDS, TEMPERATURE_IDS, runtime_readings,
                                           temperature_readings)
from hearth.plans.sensors.rollups import _names
from hearth.session import fresh_folder
from hearth.sources.sinks import commit_batch, read_batches
from hearth.sources.tables import Tables, table_path
from hearth.streaming.sources import run_to_end, stream_table

DEFAULT_DELAY = "4 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
COUNTED_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
RUNTIME_SCHEMA = ("ac_date DATE, ac_location STRING, ac_action STRING, ac_hours DECIMAL(28,18), "
                  "ac_created TIMESTAMP, ac_id STRING")
TEMPERATURE_SCHEMA = ("temp_date DATE, temp_hour INT, temp_max DECIMAL(28,18), "
                      "temp_min DECIMAL(28,18), temp_mean DECIMAL(12,2), entity_id STRING, "
                      "temp_created TIMESTAMP, temp_id STRING")
VALIDATION_SCHEMA = ("state_id BIGINT, metadata_id BIGINT, state STRING, valid BOOLEAN, "
                     "reason STRING, value DECIMAL(28,18)")


def _event_time(df: DataFrame, tz: str, delay: str) -> DataFrame:
    """``df`` with its watermark. Every state moves it, also those that the rollup
    leaves out. Where a sensor id or state is missing, the event's time stands in for
    it, which is no sensor's id and no reading: so Spark can't filter by either
    before the watermark has seen the event."""
    event = F.from_utc_timestamp(F.timestamp_seconds("last_updated_ts"), tz)
    marked = df.withColumn("event", event).withWatermark("event", delay)
    return (marked.withColumn("metadata_id", F.coalesce("metadata_id", F.unix_seconds("event")))
                  .withColumn("state", F.coalesce("state", F.col("event").cast("string"))))


def _window_day_and_hour() -> tuple[Column, Column]:
    """Day and hour of a window's start, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col("window.start"))
    return (F.date_from_unix_date(F.floor(seconds / 86400).cast("int")),
            F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int"))


def daily_runtime_stream(states: DataFrame, meta: DataFrame, ids=RUNTIME_IDS, tz: str = "UTC",
                         delay: str = DEFAULT_DELAY) -> DataFrame:
    """Runtime backup rows of finished days, from a stream of states."""
    readings = runtime_readings(_event_time(states, tz, delay), ids, ("event",))
    named = readings.join(_names(meta, ids), "metadata_id", "left")
    per_day = (named.groupBy(F.window("event", "1 day"), "entity_id")
                    .agg(F.max("value").alias("ac_hours"))
                    .where(F.col("ac_hours") > 0))
    day, _ = _window_day_and_hour()
    loc = location_code("entity_id")
    action = title_case(nth_token("entity_id", "_", 2))
    return per_day.select(
        day.alias("ac_date"), loc.alias("ac_location"), action.alias("ac_action"),
        F.col("ac_hours").cast("decimal(28,18)").alias("ac_hours"),
        F.current_timestamp().alias("ac_created"),
        compose_key(format_day(day), F.lit("_"), loc, F.lit("_"), action).alias("ac_id"))


def hourly_temperature_stream(states: DataFrame, meta: DataFrame, ids=TEMPERATURE_IDS,
                              tz: str = "UTC", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Temperature backup rows of finished hours, from a stream of states."""
    readings = temperature_readings(_event_time(states, tz, delay), ids, ("event",))
    once = readings.dropDuplicates(["state_id", "event"])
    named = once.join(_names(meta, ids), "metadata_id", "inner")
    per_hour = (named.groupBy(F.window("event", "1 hour"), "entity_id")
                     .agg(F.max("value").alias("temp_max"), F.min("value").alias("temp_min"),
                          F.sum("value").alias("total"), F.count("value").alias("n")))
    day, hour = _window_day_and_hour()
    mean = F.round(F.col("total").cast("decimal(38,18)") / F.col("n"), 2).cast("decimal(12,2)")
    return per_hour.select(
        day.alias("temp_date"), hour.alias("temp_hour"), "temp_max", "temp_min",
        mean.alias("temp_mean"), "entity_id", F.current_timestamp().alias("temp_created"),
        compose_key(format_day(day), F.lit("_"), hour, F.lit("_"), "entity_id").alias("temp_id"))


def _not_validated_yet(batch: DataFrame, roots: list[str], batch_id: int) -> DataFrame:
    """The batch's states, each once, that no earlier batch has stored. Stored
    states lie in a folder for each event day, and only the batch's days are read."""
    dated = batch.select("state_id", "metadata_id", "state", _event_day().alias("event_day"))
    once = dated.dropDuplicates(["state_id"])
    if batch_id == 0:
        return once
    # Asked of the batch as it came, so this reads one column and shuffles only days.
    days = [r[0] for r in dated.select("event_day").distinct().collect()]
    for root in roots:
        stored = read_batches(batch.sparkSession, root, "state_id BIGINT, event_day INT", before=batch_id)
        once = once.join(stored.where(F.col("event_day").isin(days)), ["event_day", "state_id"], "left_anti")
    return once


def _event_day() -> Column:
    return F.floor(F.col("last_updated_ts") / 86400).cast("int")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let the session's streams keep their state in RocksDB, unless it names another
    store. The state ids of ``delay`` would fill the executors' heap. A stream that
    has begun with another store goes on with that one.

    RocksDB looks up every key once more before it is stored or removed, only to report
    how many there are. That is left out, unless the session asks for it."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if spark.conf.get(COUNTED_STATE, None) is None:
        spark.conf.set(COUNTED_STATE, "false")


def _start(rows: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None, name: str | None) -> StreamingQuery:
    writer = (rows.writeStream.outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_rollup(rows: DataFrame, out_root: str, checkpoint: str, available_now: bool = False,
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append each emitted micro-batch of rollup rows below ``out_root``."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out_root, batch_id)
    keep_state_on_disk(rows.sparkSession)
    return _start(rows, handler, checkpoint, available_now, processing_time, name)


def start_validation(states: DataFrame, clean_root: str, quarantine_root: str, checkpoint: str,
                     available_now: bool = False, processing_time: str | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Split arriving states into a clean readings table and a quarantine
    table of rejected rows with their reasons. However late a state comes, it
    reaches one of them, and a replayed one is stored once."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        fresh = _not_validated_yet(batch, [clean_root, quarantine_root], batch_id)
        # Kept with their verdicts, so that both tables are written from one pass over the batch.
        judged = classify_states(fresh, ("event_day",)).persist()
        try:
            # A day's states share files, one for each range of ids.
            rows = judged.repartition("event_day", F.floor(F.col("state_id") / IDS_PER_FILE))
            commit_batch(rows.where(F.col("valid")), clean_root, batch_id, ["event_day"])
            commit_batch(rows.where(~F.col("valid")), quarantine_root, batch_id, ["event_day"])
        finally:
            judged.unpersist()
    return _start(states, handler, checkpoint, available_now, processing_time, name)


# ---------------------------------------------------------------- whole-table runs

def _drain(rows: DataFrame, out_root: str) -> None:
    run_to_end(start_rollup(rows, out_root, os.path.join(out_root, "_checkpoint"),
                            available_now=True))


def stream_daily_runtime_from_tables(spark: SparkSession, root: str,
                                     out_root: str | None = None) -> DataFrame:
    """Stream the whole state log through the daily runtime rollup and return
    every day it emitted."""
    t = Tables(spark, root)
    out_root = out_root or fresh_folder(spark, "runtime-stream")
    states = stream_table(spark, table_path(root, "sensor_states"), "sensor_states")
    _drain(daily_runtime_stream(states, t.states_meta), out_root)
    return read_batches(spark, out_root, RUNTIME_SCHEMA)


def stream_hourly_temperature_from_tables(spark: SparkSession, root: str,
                                          out_root: str | None = None) -> DataFrame:
    """Stream the whole state log through the hourly temperature rollup and
    return every hour it emitted."""
    t = Tables(spark, root)
    out_root = out_root or fresh_folder(spark, "temperature-stream")
    states = stream_table(spark, table_path(root, "sensor_states"), "sensor_states")
    _drain(hourly_temperature_stream(states, t.states_meta), out_root)
    return read_batches(spark, out_root, TEMPERATURE_SCHEMA)


def stream_state_validation_from_tables(spark: SparkSession, root: str,
                                        out_root: str | None = None) -> DataFrame:
    """Stream the whole state log through validation and return both the
    clean and the quarantined rows."""
    out_root = out_root or fresh_folder(spark, "validation-stream")
    clean, quarantine = os.path.join(out_root, "clean"), os.path.join(out_root, "quarantine")
    states = stream_table(spark, table_path(root, "sensor_states"), "sensor_states")
    run_to_end(start_validation(states, clean, quarantine, os.path.join(out_root, "_checkpoint"),
                                available_now=True))
    return (read_batches(spark, clean, VALIDATION_SCHEMA)
            .unionByName(read_batches(spark, quarantine, VALIDATION_SCHEMA)))
