"""Entry-point runs: what they report matches what they wrote, and the
place study is segment_places with cleaned coordinates attached."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from hearth.plans.places import geocodes, segments, venues
from hearth.sources.tables import Tables


def _partition(rows):
    groups = {}
    for place, label in rows:
        groups.setdefault(label, set()).add(place)
    return {frozenset(g) for g in groups.values()}


def test_segment_places_combines_its_parts(spark, mid_root):
    t = Tables(spark, mid_root)
    got = segments.segment_places(t.venue_responses, t.venue_categories).collect()
    cohorts = {r.place: r.cohort for r in venues.place_density_split(t.venue_responses)
               .select("place", "cohort").distinct().collect()}
    assert {r.place for r in got} == set(cohorts)
    ranks = {r.place: tuple(r) for r in venues.place_top_categories(t.venue_responses,
                                                                      t.venue_categories).collect()}
    rank_cols = [c for c in got[0].asDict() if c.startswith("rank_")]
    for r in got:
        assert (r.place, *[r[c] for c in rank_cols]) == ranks[r.place]
        if cohorts[r.place] == "sparse":
            assert r.k_label == segments.K
        else:
            assert 0 <= r.k_label < segments.K
    dense = [(r.place, r.k_label) for r in got if cohorts[r.place] == "dense"]
    alone = segments.place_segments(t.venue_responses, t.venue_categories).collect()
    assert _partition(dense) == _partition([(r.place, r.k_label) for r in alone])


def test_segment_profiles_describe_every_place(spark, mid_root):
    t = Tables(spark, mid_root)
    got = segments.segment_profiles(t.venue_responses, t.venue_categories).collect()
    shares = venues.place_category_shares(t.venue_responses, t.venue_categories)
    for want in shares.groupBy("cat_group").agg(F.count("*").alias("n"), F.sum("share").alias("total")).collect():
        rows = [r for r in got if r.cat_group == want.cat_group]
        assert sum(r.places for r in rows) == want.n
        assert abs(sum(r.places * r.mean_share for r in rows) - want.total) < 1e-6
    for label in {r.k_label for r in got}:
        ranked = sorted((r for r in got if r.k_label == label), key=lambda r: r.position)
        assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda r: (-round(r.mean_share, 9), r.cat_group))


def test_place_study_attaches_cleaned_coordinates(spark, mid_root, tmp_path):
    t = Tables(spark, mid_root)
    got = {r.place: r for r in segments.place_segmentation_run(
        t.place_geocodes, t.venue_responses, t.venue_categories, str(tmp_path / "study")).collect()}
    segmented = {r.place: r for r in segments.segment_places(t.venue_responses,
                                                            t.venue_categories).collect()}
    cleaned = {r.place: r for r in geocodes.clean_places(t.place_geocodes).collect()}
    want = {p for p, r in segmented.items() if p in cleaned or r.k_label == segments.K}
    assert set(got) == want
    for p, r in got.items():
        c = cleaned.get(p)
        assert (r.latitude, r.longitude) == ((c.latitude, c.longitude) if c else (None, None))
        assert (r.k_label == segments.K) == (segmented[p].k_label == segments.K)
