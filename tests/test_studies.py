"""Laws and hand-worked rows of the price, place and sensor studies, on made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.plans.markets.studies import price_driver_sensitivity
from hearth.plans.places.buyers import buyer_place_ranking
from hearth.plans.sensors.forecast import FORECAST_FROM, sensor_hourly_forecast
from hearth.plans.sensors.rollups import sensor_hourly_stats
from hearth.sources.tables import SCHEMAS, Tables


def test_returns_run_between_common_days(spark):
    day = dt.date(2024, 1, 1)
    series = {"oil": [10, 11, None, 11, 22], "coal": [5, 6, 9, 6, 18], "flat": [7, 7, 7, 7, 7], "new": [None] * 4 + [3]}
    rows = [(name, day + dt.timedelta(days=k), *[None] * 4, float(p or "nan"), None)
            for name, prices in series.items() for k, p in enumerate(prices)]
    tickers = spark.createDataFrame([("CL", "oil", 1, "N", "Commodities"), ("C", "coal", 2, "N", "Energy")],
                                    SCHEMAS["ticker_list"])
    found = {r.name: r for r in price_driver_sensitivity(
        spark.createDataFrame(rows, SCHEMAS["price_history"]), tickers).collect()}
    assert set(found) == {"coal", "flat"}
    # Oil moves by 10 %, 0 % and 100 %, coal by 20 %, 0 % and 200 %: twice as much.
    assert (found["coal"].returns, found["coal"].driver) == (3, "oil")
    assert (found["coal"].correlation, found["coal"].beta) == (pytest.approx(1), pytest.approx(2))
    assert (found["flat"].returns, found["flat"].correlation, found["flat"].beta) == (3, None, None)


def test_a_buyers_places_do_not_depend_on_other_buyers(spark, small_root):
    t = Tables(spark, small_root)
    twice = t.venue_responses.union(t.venue_responses), t.venue_categories.union(t.venue_categories)
    whole = buyer_place_ranking(t.venue_responses, t.venue_categories).where("buyer = 'investor'").collect()
    alone = buyer_place_ranking(*twice, {"investor": ["Arts & Entertainment"]}).collect()
    assert whole and sorted(whole) == sorted(alone)


@pytest.mark.parametrize("which", ["small_root", "mid_root"])
def test_forecasts_beat_the_mean_so_far_and_use_no_later_reading(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    rows = sensor_hourly_forecast(t.sensor_states, t.states_meta).collect()
    hours = sensor_hourly_stats(t.sensor_states, t.states_meta).collect()
    so_far = {}
    for r in hours:
        so_far.setdefault(r.entity_id, []).append((r.day, float(r.mean_value)))
    errors, plain = [], []
    for r in rows:
        before = [v for day, v in so_far[r.entity_id] if day < r.day]
        errors.append(abs(r.forecast - float(r.actual)))
        plain.append(abs(sum(before) / len(before) - float(r.actual)))
    expected = [h for h in hours if FORECAST_FROM <= h.day <= dt.date(2024, 3, 31)
                and min(so_far[h.entity_id])[0] < h.day]
    assert len(rows) == len(expected) and sum(errors) < 0.9 * sum(plain)
    print(which, sum(errors) / sum(plain))
    if which == "small_root":
        cut = dt.datetime(2024, 3, 28, tzinfo=dt.timezone.utc).timestamp()
        changed = t.sensor_states.withColumn("state", F.when(F.col("last_updated_ts") < cut, F.col("state")).when(
            F.col("state").rlike("^[0-9.]+$"), "1"))
        same = {(r.entity_id, r.day, r.hour): r.forecast for r in rows}
        again = [r for r in sensor_hourly_forecast(changed, t.states_meta).collect() if r.day <= dt.date(2024, 3, 28)]
        for r in again:
            assert r.forecast == pytest.approx(same.get((r.entity_id, r.day, r.hour), r.forecast))
