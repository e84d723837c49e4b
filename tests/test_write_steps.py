"""Jobs that store their rows: a second run on the same tables changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearth.plans.markets import studies
from hearth.plans.sensors import archive, audits, rollups
from hearth.sources.months import months_between, replace_days, with_months
from hearth.sources.sinks import append_new_rows, read_batches
from hearth.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize("job", [
    
    rollups.daily_runtime_rollup_from_tables,
    rollups.hourly_temperature_rollup_from_tables
    ])
def test_appending_twice_adds_nothing(spark, small_root, tmp_path, job):
    out = str(tmp_path / "table")
    assert job(spark, small_root, out).count() > 0
    assert job(spark, small_root, out).count() == 0


@pytest.mark.parametrize("job", [
    rollups.runtime_history_rebuild_from_tables, rollups.temperature_history_rebuild_from_tables,
    studies.adjusted_close_refresh_from_tables])
def test_replacing_twice_changes_nothing(spark, small_root, tmp_path, job):
    out = str(tmp_path / "table")
    first = Counter(map(str, job(spark, small_root, out).collect()))
    assert first and Counter(map(str, job(spark, small_root, out).collect())) == first


def test_rebuilt_backup_keeps_the_days_outside(spark, small_root, tmp_path):
    out = str(tmp_path / "table")
    rollups.runtime_history_rebuild_from_tables(spark, small_root, out)
    outside = f"ac_date < '{rollups.REBUILD_FROM}' OR ac_date >= '{rollups.REBUILD_TO}'"
    landed = Tables(spark, small_root).runtime_history
    stored = with_months(landed, out, "ac_date").where(outside)
    assert Counter(map(str, stored.collect())) == Counter(map(str, landed.where(outside).collect()))


def test_replaced_days_without_new_rows_end_up_empty(spark, tmp_path):
    table = spark.sql("SELECT * FROM VALUES (DATE'2024-01-01', 1), (DATE'2024-01-02', 2), (NULL, 3) AS t(day, n)")
    out = str(tmp_path / "table")
    assert replace_days(table, table.limit(0), out, "day", "2024-01-02", "2024-01-09").count() == 0
    assert sorted(r.n for r in with_months(table, out, "day").collect()) == [1, 3]


def test_a_replacement_writes_only_its_months(spark, tmp_path):
    landed = spark.sql("SELECT DATE'2024-01-15' + CAST(id * 15 AS INT) AS day, id AS n FROM range(8)").union(
        spark.sql("SELECT DATE(NULL), 100L"))
    out = tmp_path / "table"

    def replace(day_from, day_to, *days):
        rows = spark.createDataFrame([(dt.date.fromisoformat(d), -1) for d in days], "day DATE, n BIGINT")
        found = replace_days(landed, rows, str(out), "day", day_from, day_to).collect()
        assert sorted(str(r.day) for r in found) == sorted(days)
        return {str(p.relative_to(out)): p.stat().st_mtime_ns for p in out.rglob("*.parquet")}

    first = replace("2024-02-01", "2024-03-10", "2024-02-05", "2024-03-01")
    assert {p.split("/")[1] for p in first} == {"month=2024-02", "month=2024-03"}
    second = replace("2024-03-01", "2024-04-01")
    third = replace("2024-02-20", "2024-02-21", "2024-02-20")
    assert first.items() <= second.items() <= third.items()
    assert {p.split("/")[1] for p in third.keys() - second.keys()} == {"month=2024-02"}
    now = with_months(landed, str(out), "day").collect()
    # January, April and the row without a day are as landed; March is empty.
    assert sorted((str(r.day), r.n) for r in now) == [
        ("2024-01-15", 0), ("2024-01-30", 1), ("2024-02-05", -1), ("2024-02-20", -1), ("2024-04-14", 6),
        ("2024-04-29", 7), ("None", 100)]


def test_months_of_days():
    day = dt.date.fromisoformat
    assert months_between(day("2023-12-31"), day("2024-02-01")) == ["2023-12", "2024-01"]
    assert months_between(day("2024-02-01"), day("2024-02-02")) == ["2024-02"]


def test_appends_read_only_stored_rows_of_their_day(spark, tmp_path):
    out = str(tmp_path / "table")
    days = {d: spark.sql(f"SELECT DATE'{d}' AS date, id FROM range(3)") for d in ("2024-01-15", "2024-02-15")}
    for d, rows in days.items():
        assert append_new_rows(rows, out, ["date", "id"], within=F.col("date") == dt.date.fromisoformat(d)) == 3
    # A stored day that the condition leaves out isn't looked at: its rows are added again.
    assert append_new_rows(days["2024-01-15"], out, ["date", "id"], within=F.col("date") == dt.date(2024, 1, 15)) == 0
    assert append_new_rows(days["2024-01-15"], out, ["date", "id"], within=F.col("date") == dt.date(2024, 2, 15)) == 3


def test_clean_and_rejected_states_are_kept_apart(spark, small_root, tmp_path):
    out = str(tmp_path / "states")
    rows = audits.state_reading_validation_from_tables(spark, small_root, out)
    for verdict in ("true", "false"):
        assert (spark.read.parquet(f"{out}/batch=0/valid={verdict}").count()
                == rows.where(f"valid = {verdict}").count() > 0)


def test_archive_takes_late_states_once(spark, tmp_path):
    # A made-up log; the second delivery repeats state 1 and brings a late one.
    out, schema = str(tmp_path / "archive"), SCHEMAS["sensor_states"]
    first = [(1, 30, "70", 86400.0, None, "{}"), (2, 31, None, 2 * 86400.0, None, None), (4, 31, "1", None, None, None)]
    late = [(1, 30, "70", 86400.0, None, "{}"), (3, 30, "x", 86401.0, None, None)]
    archive.state_log_archive(spark.createDataFrame(first + first[:1], schema), out)
    report = archive.state_log_archive(spark.createDataFrame(late, schema), out)
    assert [(str(r.day), r.states, r.sensors, r.replays) for r in report.collect()] == [("1970-01-02", 2, 1, 0)]
    archive.state_log_archive(spark.createDataFrame(late, schema), out)
    stored = read_batches(spark, out, archive.ARCHIVE_SCHEMA).drop("day").orderBy("state_id")
    assert [tuple(r) for r in stored.collect()] == sorted([*first, late[1]])
    archive.state_log_archive(spark.createDataFrame(first, schema), out)
    assert read_batches(spark, out, archive.ARCHIVE_SCHEMA).count() == 4
