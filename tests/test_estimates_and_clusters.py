"""Jobs without one exact answer: sketches are checked against exact counts
and ranks, k-means against the properties its result must have, and link
extraction against pages written for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.plans.places import segments, venues
from hearth.plans.sensors import summaries
from hearth.plans.sensors.readings import temperature_readings, with_local_day
from hearth.operators.filters import is_sentinel
from hearth.sources.tables import Tables


def within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_daily_active_sensors_within_five_percent(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    got = {r.day: r for r in summaries.approx_daily_active_sensors(t.sensor_states).collect()}
    keyed = with_local_day(t.sensor_states, "UTC")
    exact = (keyed.groupBy("day")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("metadata_id").alias("sensors"),
                       F.count_distinct(F.when(~is_sentinel(F.col("state")), F.col("metadata_id")))
                        .alias("reporting"))
                  .collect())
    assert set(got) == {r.day for r in exact}
    for r in exact:
        g = got[r.day]
        assert g.rows == r.rows
        assert within(g.sensors, r.sensors) and within(g.reporting, r.reporting)


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_daily_temperature_quantiles_rank_tolerance(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    got = summaries.approx_daily_temperature_quantiles(t.sensor_states, t.states_meta).collect()
    once = with_local_day(temperature_readings(t.sensor_states), "UTC").dropDuplicates(["state_id"])
    named = once.join(t.states_meta.select("metadata_id", "entity_id"), "metadata_id")
    values = defaultdict(list)
    for r in named.select("entity_id", "day", F.col("value").cast("double").alias("v")).collect():
        values[(r.entity_id, r.day)].append(r.v)
    assert {(r.entity_id, r.day) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.entity_id, r.day)])
        n = len(vals)
        assert r.readings == n
        slack = max(1, 0.01 * n)
        for q, est in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (r.entity_id, r.day, est)
            assert min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_venue_category_count_within_five_percent(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    got = {(r.scope, r.county): r for r in venues.approx_venue_category_count(t.venue_responses).collect()}
    flat = venues.place_venues(t.venue_responses).withColumn(
        "county", F.trim(F.get(F.split("place", ","), 1)))
    exact = {("county", r.county): r for r in
             flat.groupBy("county").agg(F.count(F.lit(1)).alias("venues"),
                                        F.count_distinct("venue_category").alias("categories"))
                 .collect()}
    overall = flat.agg(F.count(F.lit(1)).alias("venues"),
                       F.count_distinct("venue_category").alias("categories")).first()
    exact[("all", None)] = overall
    assert set(got) == set(exact)
    for key, r in exact.items():
        assert got[key].venues == r.venues
        assert within(got[key].categories, r.categories)


def _dense_vectors(t):
    prof, _ = segments.place_profiles(t.venue_responses, t.venue_categories)
    rows = prof.where(F.col("cohort") == "dense").select("place", "vector").collect()
    return {r.place: np.array(r.vector, dtype=float) for r in rows}


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_place_segments_is_a_lloyd_fixed_point(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    vectors = _dense_vectors(t)
    got = {r.place: r for r in segments.place_segments(t.venue_responses, t.venue_categories).collect()}
    assert set(got) == set(vectors)
    labels = {r.k_label for r in got.values()}
    assert len(labels) <= segments.K and labels <= set(range(segments.K))
    means = {k: np.mean([vectors[p] for p, r in got.items() if r.k_label == k], axis=0)
             for k in labels}
    for p, r in got.items():
        d = {k: float(np.sum((vectors[p] - m) ** 2)) for k, m in means.items()}
        assert r.distance == pytest.approx(d[r.k_label], rel=1e-9, abs=1e-12)
        assert d[r.k_label] <= min(d.values()) + 1e-12


def test_elbow_cost_of_one_cluster_is_total_scatter(spark, mid_root):
    t = Tables(spark, mid_root)
    vectors = np.array(list(_dense_vectors(t).values()))
    costs = {r.k: r.cost for r in segments.kmeans_elbow(t.venue_responses, t.venue_categories,
                                                        ks=[1, 2, 3]).collect()}
    total = float(np.sum((vectors - vectors.mean(axis=0)) ** 2))
    assert costs[1] == pytest.approx(total, rel=1e-9)
    assert all(c >= 0 for c in costs.values())
    assert costs[3] <= costs[1] + 1e-9


def test_places_between_two_means_and_few_points(spark):
    # Made-up profiles: "m" is as far from one mean as from the other.
    apart = [("a", [0.1, 0.0]), ("b", [0.1, 0.2]), ("m", [0.5, 0.1]), ("x", [0.9, 0.0]), ("y", [0.9, 0.2])]
    for points, k in ((apart, 2), (apart, 5), (apart, 9), ([(p, [0.3, 0.7]) for p in "abc"], 3), (apart[:1], 2)):
        found = segments.kmeans_assign(spark.createDataFrame(points, "place string, vector array<double>"), k)
        rows = found.with_distance().collect()
        assert len(rows) == len(points) and len(found.centers) == min(k, len({tuple(v) for _, v in points}))
        if k >= len(points):
            assert max(r.distance for r in rows) < 1e-18
    empty = segments.clusterings(spark.createDataFrame([], "place string, vector array<double>"), [1, 2])
    assert [c.cost() for c in empty] == [0, 0]


# Pages made up for the test: nesting, repairs, entities and near misses.
PAGES = [
    (1, '<nav><a href="/a">A</a><a class="x" href="/b">B</a><a>none</a></nav>'
        '<a href="/outside">out</a>', ["/a"]),
    (2, '<nav><nav><a href="/x">x</a></nav><a href="/y">y</a></nav>', ["/x", "/y", "/x"]),
    (3, '<nav><a href="/1">one<a href="/2">two</nav>', ["/1", "/2"]),
    (4, '<nav><a href="/q?a=1&amp;b=2&#38;c=3">q</a></nav>', ["/q?a=1&b=2&c=3"]),
    (5, '<nav></div><a href="/s">s</a></nav><nav><a href="/t"></a>', ["/s", "/t"]),
    (6, '<nav><script>var s = "<a href=\'/fake\'>";</script><a href="/real">r</a></nav>',
     ["/real"]),
    (7, '<div><a href="/none">no container</a></div>', []),
    (8, '<nav><a href="/dup">1</a><a href="/dup">2</a></nav>', ["/dup", "/dup"]),
    (9, None, []),
]
