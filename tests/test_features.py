"""Feature encodings, vocabularies and oversampling on hand-built rows."""

from adweave.operators import features as fe
from rows import impression, impressions

COLUMNS = ["adx", "ad_cat1"]


def _encoding(spark, rows):
    vocabulary = fe.column_vocabularies(rows, ["ad_cat1"], COLUMNS)
    return fe.global_vocabulary(vocabulary, fe.feature_offsets(vocabulary, COLUMNS))


def test_one_hot_and_multi_hot_vectors(spark):
    rows = impressions(spark, [
        impression("a", adx="y", ad_cat1="game|card|game"), impression("b", adx="x", ad_cat1=""),
        impression("b", adx="x", ad_cat1=""), impression("c", adx=None, ad_cat1="card|"),
    ])
    index = _encoding(spark, rows)
    assert {(r.column, r.value): r.feature_index for r in index.collect()} == {
        ("adx", "x"): 0, ("adx", "y"): 1, ("ad_cat1", "card"): 2, ("ad_cat1", "game"): 3}
    encoded = fe.sparse_encoding(rows, index, ["ad_cat1"], COLUMNS)
    labels = spark.createDataFrame([("a", 1)], "cid string, label int")
    found = {r.cid: (r.label, r.indices, r.n_features, r.size) for r in fe.labelled_vectors(rows, encoded, labels, 4).collect()}
    assert found == {"a": (1, [1, 2, 3], 3, 4), "b": (0, [0], 1, 4), "c": (0, [2], 1, 4)}


def test_unseen_words_are_counted_and_give_no_feature(spark):
    index = _encoding(spark, impressions(spark, [impression("a", adx="x", ad_cat1="card")]))
    later = impressions(spark, [impression("n", adx="new", ad_cat1="card|other"), impression("e")])
    found = {r.cid: (r.indices, r.unseen) for r in fe.unseen_encoding(later, index, ["ad_cat1"], COLUMNS).collect()}
    assert found == {"n": ([1], 2), "e": ([], 0)}


def test_merged_vocabulary_keeps_saved_indices(spark):
    saved = spark.createDataFrame([("adx", "m", 0), ("adx", "z", 1)], "column string, value string, index int")
    new = spark.createDataFrame([("adx", "z"), ("adx", "b"), ("adx", "a"), ("os", "q"), ("os", "q")], "column string, value string")
    found = {(r.column, r.value): (r["index"], r.is_new) for r in fe.merge_vocabularies(saved, new).collect()}
    assert found == {("adx", "m"): (0, False), ("adx", "z"): (1, False), ("adx", "a"): (2, True), ("adx", "b"): (3, True),
                     ("os", "q"): (0, True)}


def test_frequency_index_puts_the_most_common_value_first(spark):
    rows = impressions(spark, [impression(str(i), adx=x) for i, x in enumerate(["b", "a", "c", "c", None])])
    found = {r.value: (r["index"], r["count"]) for r in fe.frequency_index(rows, ["adx"]).collect()}
    assert found == {"c": (0, 2), "a": (1, 1), "b": (2, 1)}


def test_positive_rows_are_repeated(spark):
    labels = spark.createDataFrame([("p", None, 1), ("n", None, 0)], "cid string, day date, label int")
    found = sorted((r.cid, r.copy) for r in fe.oversample_positives(labels, bias=2).collect())
    assert found == [("n", 1), ("p", 1), ("p", 2), ("p", 3)]
