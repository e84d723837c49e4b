"""The ticker timeline on responses made up for the test, with rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators.unions import union_widening
from hearth.plans.snapshots.timeline import ticker_timeline
from hearth.sources.tables import SCHEMAS

JUNE, JULY = dt.date(2024, 6, 15), dt.date(2024, 7, 15)
RESPONSES = [
    ("AB", "actions", JUNE, '[{"date":"2024-05-01","dividends":0.5,"stock_splits":0},{"date":"2024-05-02"}]'),
    ("AB", "actions", JULY, '[{"date":"2024-05-01","dividends":0.5,"stock_splits":0.0},'
                            '{"date":"2024-02-30","dividends":1},{"date":"2024-5-3","dividends":1}, 7]'),
    ("AB", "actions", JULY, '[{"date":"2024-05-09","dividends":"0.5","stock_splits":2}]'),
    ("AB", "calendar", JULY, '{"Earnings Date":["2024-08-01","soon"],"Other":"2024-08-02"}'),
    ("AB", "calendar", JUNE, '{"Earnings Date":"2024-08-01"}'),
    ("AB", "info", JUNE, '{"sector":"Energy","beta":null}'),
    ("ab", "info", JUNE, '{"sector":"Energy"}'),
    ("AB", "info", JULY, '{"sector":"Energy"'),
    ("AB", "info", JULY, "[]"),
    ("AB", "calendar", JULY, None),
]


def day(text):
    return dt.date.fromisoformat(text)


TIMELINE = [
    ("AB", day("2024-05-01"), "action", 0.5, 0.0, None, None, JUNE),
    ("AB", day("2024-05-02"), "action", None, None, None, None, JUNE),
    ("AB", day("2024-05-09"), "action", None, 2.0, None, None, JULY),
    ("AB", day("2024-08-01"), "earnings", None, None, None, None, JUNE),
    ("AB", JUNE, "attribute", None, None, "beta", None, JUNE),
    ("AB", JUNE, "attribute", None, None, "sector", "Energy", JUNE),
    ("ab", JUNE, "attribute", None, None, "sector", "Energy", JUNE),
]


@pytest.mark.parametrize("copies", [1, 2])
def test_timeline_of_all_runs(spark, copies):
    rows = [(t, kind, on, dt.datetime(2024, 7, 15), text) for t, kind, on, text in RESPONSES] * copies
    found = ticker_timeline(spark.createDataFrame(rows, SCHEMAS["ticker_payloads"]))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(TIMELINE, key=str)


def test_union_fills_absent_columns_and_widens_numbers(spark):
    tables = [spark.sql("SELECT 1 AS a, 'x' AS b"), spark.sql("SELECT 2.5D AS c, 3L AS a"), spark.sql("SELECT 'y' AS b")]
    both = union_widening(tables)
    assert both.columns == ["a", "b", "c"] and dict(both.dtypes)["a"] == "bigint"
    assert sorted(map(tuple, both.collect()), key=str) == [(1, "x", None), (3, None, 2.5), (None, "y", None)]
    assert union_widening(tables[:1]).where(F.col("a") == 1).count() == 1
