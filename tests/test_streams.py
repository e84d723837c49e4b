"""The streaming jobs must end with exactly the rows of their batch
counterparts, and a query stopped and restarted from its checkpoint must
neither repeat nor lose output."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from hearth.plans.sensors import audits, rollups
from hearth.sources.tables import SCHEMAS, Tables
from hearth.streaming import sensors

DELAY_SECONDS = 4 * 86400
RUNTIME_COLS = ["ac_date", "ac_location", "ac_action", "ac_hours", "ac_id"]
TEMPERATURE_COLS = ["temp_date", "temp_hour", "temp_max", "temp_min", "temp_mean", "entity_id",
                    "temp_id"]


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def closed_before(states):
    """The instant the watermark reaches once the whole log has been seen."""
    newest = states.agg(F.max("last_updated_ts")).first()[0]
    return dt.datetime.fromtimestamp(newest - DELAY_SECONDS, dt.timezone.utc).replace(tzinfo=None)


def expected_runtime(t):
    limit = closed_before(t.sensor_states)
    every = rollups.daily_runtime(t.sensor_states, t.states_meta)
    return every.where(F.to_timestamp(F.date_add("ac_date", 1)) <= F.lit(limit))


def expected_temperature(t):
    limit = closed_before(t.sensor_states)
    every = rollups.hourly_temperature(t.sensor_states, t.states_meta)
    hour_end = F.to_timestamp("temp_date") + F.make_interval(hours=F.col("temp_hour") + 1)
    return every.where(hour_end <= F.lit(limit))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_validation_stream_matches_batch(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = sensors.stream_state_validation_from_tables(spark, root, str(tmp_path / "out"))
    want = audits.state_reading_validation(Tables(spark, root).sensor_states)
    assert rows(got, want.columns) == rows(want, want.columns)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_runtime_stream_matches_batch(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = sensors.stream_daily_runtime_from_tables(spark, root, str(tmp_path / "out"))
    assert rows(got, RUNTIME_COLS) == rows(expected_runtime(Tables(spark, root)), RUNTIME_COLS)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_temperature_stream_matches_batch(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = sensors.stream_hourly_temperature_from_tables(spark, root, str(tmp_path / "out"))
    want = expected_temperature(Tables(spark, root))
    assert rows(got, TEMPERATURE_COLS) == rows(want, TEMPERATURE_COLS)


def _land_in_parts(df, order_col, parts, folder):
    """Write ``df`` into ``folder`` as ``parts`` files in ``order_col`` order,
    one append per part so file times follow the order; returns a function
    that lands the next part."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    pending = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) <= F.lit(hi))
        pending.append(df.where(cond))

    def land_next():
        part = pending.pop(0)
        part.coalesce(1).sortWithinPartitions(order_col).write.mode("append").parquet(folder)
    return land_next


# ---------------------------------------------------------------- price ingest


def _spark_rows(df):
    return Counter(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
                   for r in df.select("date", "open", "high", "low", "close", "adj_close",
                                      "volume", "name").collect())


# ---------------------------------------------------------------- nightly backup

def test_sensor_backup_run_reports_and_is_idempotent(spark, small_root, tmp_path):
    from hearth.plans.sensors import backup

    out = str(tmp_path / "backup")
    first = {r.target: r for r in backup.sensor_backup_run_from_tables(spark, small_root, out).collect()}
    t = Tables(spark, small_root)
    assert first["runtime_history"].rows_appended == rollups.daily_runtime_rollup(
        t.sensor_states, t.states_meta, t.runtime_history).count()
    assert first["temperature_history"].rows_appended == rollups.hourly_temperature_rollup(
        t.sensor_states, t.states_meta, t.temperature_history).count()
    again = backup.sensor_backup_run(spark, t.sensor_states, t.states_meta,
                                     os.path.join(out, "runtime_history"),
                                     os.path.join(out, "temperature_history"))
    for r in again.collect():
        assert r.rows_appended == 0
        assert r.previous_mark == r.new_mark == first[r.target].new_mark


def _log(spark, rows):
    """A made-up state log: (state_id, metadata_id, state, last_updated_ts)."""
    return spark.createDataFrame([(*r, None, None) for r in rows], SCHEMAS["sensor_states"])


DAY = 86400
FIRST = 19800 * DAY  # 2024-03-18
