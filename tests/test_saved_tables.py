"""Jobs that save tables and go on from them in later runs, on small made-up rows."""

import random

import pytest
from rows import CONVERSION_SCHEMA, conversions, impression, impressions

from adweave.operators.crosses import cross_counts
from adweave.operators.clicks import click_weights
from adweave.plans import crosses, evaluation, keyword_index
from adweave.plans.count_state import CountState
from adweave.sinks.tables import TableSet


def shown(spark, number, first=0):
    return impressions(spark, [impression(f"id{first + i}", f"2026-03-{1 + i % 4:02d}", ad_cat1=f"c{i % 7}", os=f"o{(first + i) % 5}", sid=f"s{i}")
                               for i in range(number)])


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_additions_in_any_order_give_the_counts_of_all_rows(spark, scratch):
    clicked = spark.createDataFrame([(f"id{i}", 2) for i in range(0, 60, 3)], "cid string, weight int")
    parts = [shown(spark, n, 10 * n) for n in (1, 3, 20, 2)]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    wanted = rows(cross_counts(every, clicked).select("cf", "af", "cv", "av", "clicks", "shows"))
    for run in range(2):
        state = CountState(spark, f"{scratch}/{run}")
        for part in random.Random(run).sample(parts, len(parts)):
            state.add(cross_counts(part, clicked))
            sizes = [n for _, n in state.tables()]
            assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
        assert rows(state.read().select("cf", "af", "cv", "av", "clicks", "shows")) == wanted


def test_rate_tables_add_up_and_survive_a_stopped_run(spark, scratch, monkeypatch):
    clicks = conversions(spark, ["id3", "id4 100"])
    train = lambda number: crosses.train_rate_tables(spark, shown(spark, number), clicks, f"{scratch}/tables")
    train(6)
    saved = rows(CountState(spark, f"{scratch}/tables").read())
    with monkeypatch.context() as broken:
        broken.setattr(TableSet, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            train(3)
    assert rows(CountState(spark, f"{scratch}/tables").read()) == saved
    found = {tuple(r)[:4]: (r.clicks, r.shows, r.ctr) for r in train(5).collect()}
    assert found["os", "ad_cat1", "o3", "c3"] == (2, 2, 1.0)  # clicked in both runs
    assert found["os", "ad_cat1", "o1", "c1"] == (0, 2, None)
    rates = TableSet(spark, f"{scratch}/tables").read("rates")
    assert {tuple(r)[:4] for r in rates.collect()} == {key for key, (clicked, _, _) in found.items() if clicked}


@pytest.fixture()
def folder(spark, scratch):
    shown(spark, 40).write.parquet(f"{scratch}/data/impressions.parquet")
    spark.createDataFrame(conversions(spark, [f"id{i} 100" for i in range(0, 40, 3)]).collect(), CONVERSION_SCHEMA).write.parquet(f"{scratch}/data/conversions.parquet")
    return f"{scratch}/data"


def test_a_stopped_rollup_goes_on_after_its_last_day(spark, folder, scratch, monkeypatch):
    whole = rows(crosses.daily_cross_count_rollup(spark, folder, f"{scratch}/whole"))
    assert len(whole) == 4
    commit, saved = TableSet.commit, []

    def stop_at_the_third(store, *args):
        if len(saved) == 2:
            raise RuntimeError("stopped")
        saved.append(args[2])
        commit(store, *args)

    with monkeypatch.context() as broken:
        broken.setattr(TableSet, "commit", stop_at_the_third)
        with pytest.raises(RuntimeError):
            crosses.daily_cross_count_rollup(spark, folder, f"{scratch}/state")
    assert [r.tag for r in TableSet(spark, f"{scratch}/state").commits().orderBy("version").collect()] == saved
    assert rows(crosses.daily_cross_count_rollup(spark, folder, f"{scratch}/state")) == whole
    assert TableSet(spark, f"{scratch}/state").commits().count() == 4


def test_rank_evaluation_writes_ranks_and_histogram(spark, folder, scratch):
    found = evaluation.profile_rank_evaluation(spark, folder, "2026-03-03", f"{scratch}/out").collect()
    ranks = spark.read.parquet(f"{scratch}/out/ranks")
    clicked = click_weights(spark.read.parquet(f"{folder}/conversions.parquet"))
    late = spark.read.parquet(f"{folder}/impressions.parquet").filter("day >= '2026-03-03'")
    assert ranks.count() == late.join(clicked, "cid").count() > 0
    assert rows(spark.read.parquet(f"{scratch}/out/histogram")) == sorted(map(repr, map(tuple, found)))


def test_index_build_replaces_all_tables_or_none(spark, scratch, monkeypatch):
    searches = spark.createDataFrame([("1", "{a,b}", None), ("2", "{b}", None), ("3", "{}", None)], "kwid string, applist string, crawled_at timestamp")
    names = spark.createDataFrame([("1", "one"), ("2", "two")], "kwid string, kw string")
    heat = spark.createDataFrame([("1", 5000), ("1", 5001), ("2", None)], "kwid string, hint long")
    keyword_index.build_index(spark, searches, names, heat, f"{scratch}/index")
    preview = {(r.index_table, r.position): (r.key, r.value) for r in keyword_index.index_preview(keyword_index.load_index(spark, f"{scratch}/index")).collect()}
    assert preview["kw_app", 1] == ("1,a", "1") and preview["app_kw", 2] == ("b", "1|2,2") and preview["kw_heat", 1] == ("1", "2,5000")
    assert {t for t, _ in preview} == set(keyword_index.INDEX_TABLES) and len(preview) == 3 + 2 + 2 + 1 + 2 + 2
    write = TableSet.write
    with monkeypatch.context() as broken:
        broken.setattr(TableSet, "write", lambda store, version, name, df, *rest: write(store, version, name, df, *rest) if name != "kw_kwid" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            keyword_index.build_index(spark, searches.limit(1), names, heat, f"{scratch}/index")
    assert keyword_index.load_index(spark, f"{scratch}/index").kw_app.count() == 3
