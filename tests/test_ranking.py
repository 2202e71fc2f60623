"""Ranks of clicked impressions within their user profile."""

from adweave.operators import ranking
from rows import impression, impressions


def test_only_clicked_profiles_are_ranked_and_found_by_a_hash(spark, monkeypatch):
    imps = impressions(spark, [impression("a", os="x"), impression("b", os="x"), impression("b", os="x"), impression("c", os="y"), impression("d", os=None)])
    scores = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.9), ("d", None)], "cid string, score double")
    weights = spark.createDataFrame([("b", 10), ("d", 1)], "cid string, weight int")
    ranked, position = [], ranking.position_in_group
    monkeypatch.setattr(ranking, "position_in_group", lambda df, *a, **k: ranked.append(df) or position(df, *a, **k))
    got = ranking.profile_click_ranks(imps, scores, weights).select("cid", "score", "weight", "rank", "size").collect()
    assert sorted(map(tuple, got)) == [("b", 0.2, 10, 1, 3), ("b", 0.2, 10, 2, 3)]
    assert sorted(r.cid for r in ranked[0].collect()) == ["a", "b", "b"]
    # The long profile texts of all impressions aren't sent to a join that finds the clicked ones.
    assert "LeftSemi, (profile" not in ranked[0]._jdf.queryExecution().optimizedPlan().toString()
