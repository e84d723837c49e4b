"""Similar places against a comparison of all pairs, on profiles made up for the test."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearth.plans.places.likeness import category_profiles, similar_places, similar_places_from_tables
from hearth.sources.sinks import read_versioned
from hearth.sources.tables import SCHEMAS


def check(profiles, found, n, least_good=1.0):
    """Whether enough rows are at least 0.95 times as alike as the true neighbours."""
    names, categories = sorted(profiles), sorted({c for p in profiles.values() for c in p})
    m = np.array([[profiles[x].get(c, 0) for c in categories] for x in names], float).reshape(len(names), len(categories))
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    true, at = m @ m.T, {x: k for k, x in enumerate(names)}
    rows = defaultdict(list)
    for r in found.orderBy("place", "position").collect():
        assert r.likeness == pytest.approx(true[at[r.place], at[r.similar_place]], abs=1e-9)
        rows[r.place].append((r.position, r.similar_place, r.likeness))
    good = []
    for x in names if len(names) > 1 else []:
        others = np.delete(true[at[x]], at[x])
        want = np.sort(others)[::-1][:n]
        positions, similar, likeness = zip(*rows.pop(x))
        assert positions == tuple(range(1, len(want) + 1)) and x not in similar and len(set(similar)) == len(similar)
        assert list(likeness) == sorted(likeness, reverse=True)
        good += list(np.array(likeness) >= 0.95 * want - 1e-12)
    assert not rows and (not good or np.mean(good) >= least_good)


def test_similar_places_over_many_cells(spark):
    r = np.random.default_rng(2)
    kinds = r.dirichlet(np.full(60, 0.2), 12)
    profiles = {}
    for k in range(1500):
        drawn = Counter(r.choice(60, 40, p=kinds[r.integers(12)]).tolist())
        # A third of the places are copies of one profile.
        profiles[f"p{k}"] = {"c1": 1.0} if k % 3 == 0 else {f"c{c}": n / 40 for c, n in drawn.items()}
    df = spark.createDataFrame(list(profiles.items()), "place string, shares map<string,double>")
    check(profiles, similar_places(df, 5, cell_places=150), 5, 0.95)
    check(profiles, similar_places(df, 5), 5)


@pytest.mark.parametrize("places", [0, 1, 3])
def test_few_places(spark, places):
    profiles = {f"p{k}": {"a": 1.0, f"b{k}": 0.5} for k in range(places)}
    df = spark.createDataFrame(list(profiles.items()), "place string, shares map<string,double>")
    check(profiles, similar_places(df), 5)


def test_profiles_count_every_venue_once(spark):
    def response(*categories):
        venues = [{"venue": {"name": "v", "categories": [{"name": c}] if c else []}} for c in categories]
        return json.dumps({"response": {"groups": [{"items": venues}]}})

    when = dt.datetime(2024, 1, 1)
    rows = [("A", 1.0, 1.0, when, response("Bar", "Bar", "Park", None)), ("B", 1.0, 1.0, when, response(None)),
            ("C", 1.0, 1.0, when, response(*["Bar"] * 150, *["Zoo"] * 50)), ("D", 1.0, 1.0, when, "{}")]
    found = category_profiles(spark.createDataFrame(rows + rows[:1], SCHEMAS["venue_responses"])).collect()
    assert {r.place: r.shares for r in found} == {"A": {"Bar": 0.5, "Park": 0.25}, "C": {"Bar": 0.75, "Zoo": 0.25}}


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_similar_places_of_the_tables(spark, request, which, tmp_path):
    found = similar_places_from_tables(spark, request.getfixturevalue(which), str(tmp_path / "profiles"))
    profiles = {r.place: r.shares for r in read_versioned(spark, str(tmp_path / "profiles")).collect()}
    assert len(profiles) > 5
    check(profiles, found, 5)
