"""Cross counts, merges, rates and scoring against a plain-Python expansion."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adweave.operators import crosses
from adweave.operators.crosses import (
    count_rate_lookup, counts_to_json_rows, cross_counts, cross_rates, json_rows_to_counts,
    merge_counts, score_rows,
)
from adweave.sources.tables import AD_COLUMNS, FEATURE_COLUMNS, USER_COLUMNS
from rows import impression, impressions

ROWS = [
    impression("c1", adx=None, pub_cat2="news|news|", ad_cat1="game|", ad_bundle="com.a"),
    impression("c1", adx=None, pub_cat2="news|news|", ad_cat1="game|", ad_bundle="com.a"),
    impression("c2", adx="x", gender="M", ad_cat2="puzzle|card", ad_bundle="com.b"),
    impression("c3", adx="x", gender="m", ad_bundle="com.a", os="iOS"),
]
WEIGHTS = [("c1", 10), ("c3", 2), ("zz", 4)]


def _words(v):
    return ("" if v is None else v).split("|")


def _fields(row):
    return dict(zip(FEATURE_COLUMNS, row[1:1 + len(FEATURE_COLUMNS)]))


def _brute_counts(rows, weights):
    w = dict(weights)
    clicks, shows = Counter(), Counter()
    for row in rows:
        fields = _fields(row)
        c = w.get(row[0], 0)
        s = w.get(row[0], 1)
        for af in AD_COLUMNS:
            for av in _words(fields[af]):
                for cf in USER_COLUMNS:
                    for cv in _words(fields[cf]):
                        clicks[(cf, af, cv, av)] += c
                        shows[(cf, af, cv, av)] += s
    return {k: (clicks[k], shows[k]) for k in shows}


@pytest.fixture()
def inputs(spark):
    return impressions(spark, ROWS), spark.createDataFrame(WEIGHTS, "cid string, weight int")


def test_cross_counts_equal_brute_force(inputs):
    imps, weights = inputs
    got = {(r.cf, r.af, r.cv, r.av): (r.clicks, r.shows) for r in cross_counts(imps, weights).collect()}
    want = _brute_counts(ROWS, WEIGHTS)
    assert got == want
    # The repeated word of a multi-valued field counts once per occurrence.
    assert got[("pub_cat2", "ad_bundle", "news", "com.a")] == (40, 40)


def test_hashed_counts_are_those_of_the_named_crosses(spark, inputs, monkeypatch):
    imps, weights = inputs
    monkeypatch.setattr("adweave.operators.slice_scores.CROSSES_PER_STEP", 150)  # a row or two at a time
    names = cross_counts(imps, weights).select(F.xxhash64("cf", "cv"), F.xxhash64("af", "av"), "clicks", "shows")
    counts = cross_counts(imps, weights, hashed=True)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, names.collect()))
    assert cross_counts(imps.limit(0), weights, hashed=True).count() == 0
    unclicked = cross_counts(imps, weights.limit(0), hashed=True).agg(F.sum("clicks"), F.sum("shows")).first()
    assert tuple(unclicked) == (0, sum(shows for _, shows in _brute_counts(ROWS, []).values()))


def test_scoring_shuffles_the_impressions_once(inputs):
    imps, weights = inputs
    scores = score_rows(imps, cross_rates(cross_counts(imps, weights, hashed=True)))
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ReusedExchange") >= 2


def test_merge_adds_and_keeps_missing_crosses(spark, inputs):
    imps, weights = inputs
    counts = cross_counts(imps, weights)
    merged = {(r.cf, r.af, r.cv, r.av): (r.clicks, r.shows)
              for r in merge_counts(counts, counts.limit(0), counts).collect()}
    want = {k: (2 * c, 2 * s) for k, (c, s) in _brute_counts(ROWS, WEIGHTS).items()}
    assert merged == want


def test_rates_keep_clicked_crosses(inputs):
    imps, weights = inputs
    rates = cross_rates(cross_counts(imps, weights)).collect()
    assert rates and all(r.clicks > 0 and r.ctr == r.clicks / r.shows for r in rates)


def test_json_rows_round_trip(inputs):
    imps, weights = inputs
    counts = cross_counts(imps, weights)
    back = json_rows_to_counts(counts_to_json_rows(counts))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_scoring_is_the_mean_rate_of_found_crosses(inputs):
    imps, weights = inputs
    counts = cross_counts(imps, weights)
    lookup = count_rate_lookup(counts)
    table = {(r.cf, r.af, r.cv, r.av): r.ctr for r in lookup.collect()}
    got = {r.cid: (r.matched, r.score) for r in score_rows(imps, lookup).collect()}
    for row in ROWS:
        fields = _fields(row)
        vals = [table[(cf, af, cv, av)] for af in AD_COLUMNS for av in _words(fields[af])
                for cf in USER_COLUMNS for cv in _words(fields[cf]) if (cf, af, cv, av) in table]
        assert got[row[0]][0] == len(vals)
        assert got[row[0]][1] == pytest.approx(sum(vals) / len(vals))


def test_each_slice_asks_once_for_a_cross_and_scores_do_not_depend_on_slices(spark, monkeypatch):
    rows = [impression(f"i{i}", adx="x", pub_cat2="news|play" if i % 2 else "play|news", ad_bundle=f"b{i % 3}") for i in range(300)]
    imps = impressions(spark, rows)
    lookup = count_rate_lookup(cross_counts(imps, spark.createDataFrame([("i3", 1), ("i4", 3), ("i7", 7)], "cid string, weight int")))
    whole = sorted(map(tuple, score_rows(imps, lookup).collect()))
    monkeypatch.setattr(crosses, "ROWS_PER_SLICE", 20)
    assert sorted(map(tuple, score_rows(imps, lookup).collect())) == whole
    asked = crosses.slice_crosses(crosses.sliced_words(imps))
    assert asked.count() == 15 * 16 * 6  # slices, user words, ad words; the rows have 300 * 16 * 4 crosses
    assert len({(r[3], int(r[0][1:]) % 3) for r in whole}) == 3


@pytest.mark.parametrize("unclicked", [False, True])
def test_rates_sent_back_to_the_slices_score_like_a_lookup(spark, inputs, monkeypatch, unclicked):
    imps, weights = inputs
    monkeypatch.setattr(crosses, "ROWS_PER_SLICE", 2)
    early = F.col("cid") < "c3"
    rates = count_rate_lookup if unclicked else cross_rates
    clicks = {r.cid: r.weight for r in weights.collect()}
    for counted, scored in ((None, None), (early, ~early)):
        part = lambda rows: imps if rows is None else imps.filter(rows)
        want = score_rows(part(scored), rates(cross_counts(part(counted), weights, hashed=True))).collect()
        got = crosses.score_by_clicks(imps, weights, counted, scored, unclicked)
        assert want and sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*r, clicks.get(r.cid))) for r in want)


def test_scoring_shuffles_crosses_to_their_counts_and_back_only(inputs):
    imps, weights = inputs
    scores = crosses.score_by_clicks(imps, weights)
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Join" not in plan and plan.count("FlatMapCoGroupsInArrow") == 2 and "ReusedExchange" in plan
