"""The nightly sensor backup: both rollups, each appended to its own backup
table and committed on its own, with a report of what was written."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from hearth.plans.sensors.readings import DEFAULT_AS_OF, DEFAULT_RUN_TS, newest
from hearth.plans.sensors.rollups import daily_runtime_rollup, hourly_temperature_rollup
from hearth.session import fresh_folder
from hearth.sources.sinks import append_rows, read_versioned, replace_table
from hearth.sources.tables import Tables, schema_of

REPORT_SCHEMA = "target STRING, rows_appended BIGINT, previous_mark DATE, new_mark DATE"


def sensor_backup_run(spark: SparkSession, states: DataFrame, meta: DataFrame,
                      runtime_root: str, temperature_root: str, as_of=DEFAULT_AS_OF,
                      run_ts: dt.datetime | None = DEFAULT_RUN_TS, tz: str = "UTC") -> DataFrame:
    """Run the runtime rollup, then the temperature rollup, against the backup
    tables at the two roots. A failure in the second leaves the first
    committed. Running again at once appends nothing."""
    steps = [
        ("runtime_history", runtime_root, "ac_date", daily_runtime_rollup),
        ("temperature_history", temperature_root, "temp_date", hourly_temperature_rollup),
    ]
    report = []
    for target, root, mark_col, rollup in steps:
        history = read_versioned(spark, root, schema_of(target))
        if history is None:
            history = spark.createDataFrame([], schema_of(target))
        previous = newest(history, mark_col)
        rows = rollup(states, meta, history, as_of=as_of, run_ts=run_ts, tz=tz)
        appended = append_rows(rows, root)
        current = read_versioned(spark, root, schema_of(target))
        report.append((target, appended, previous, newest(current, mark_col)))
    return spark.createDataFrame(report, REPORT_SCHEMA)



def sensor_backup_run_from_tables(spark: SparkSession, root: str,
                                  out_root: str | None = None) -> DataFrame:
    """Copy the two landed backups into fresh versioned tables below the work
    folder (or ``out_root``) and run the nightly job against them."""
    t = Tables(spark, root)
    out_root = out_root or fresh_folder(spark, "sensor-backup")
    runtime_root = os.path.join(out_root, "runtime_history")
    temperature_root = os.path.join(out_root, "temperature_history")
    replace_table(t.runtime_history, runtime_root)
    replace_table(t.temperature_history, temperature_root)
    return sensor_backup_run(spark, t.sensor_states, t.states_meta, runtime_root, temperature_root)
