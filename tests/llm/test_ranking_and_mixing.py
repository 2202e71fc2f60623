"""Ranked search, source mixing and clustering against plain versions. All texts and vectors are made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from adweave.llm.centroid_clusters import cluster_vectors, nearest_centroids
from adweave.llm.sketch_search import TopDocuments, Query, best_documents
from adweave.llm.source_mixing import least_cost_flow, mix_sources, source_targets, take_words


def plain_ranking(documents, items, k):
    """Every document scored for every item, straight from the formula."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in split(text))
            scores += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, documents, prose):
    texts = [prose(i % 70, 5 + i % 60) for i in range(150)] + [None, "", " .,! ", "Éa éa ÉA zz", prose(3, 3000), "\u0000x\u007fx y"]
    rows = list(enumerate(texts))
    items = [(1, prose(3, 20)), (2, "éa Éa"), (3, None), (4, ""), (5, "unknownword"), (6, prose(9, 4) * 3), (7, texts[5]), (8, "X y")]
    queries = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, score string")
    found = best_documents(documents(rows).repartition(5), queries, 7)
    assert sorted(map(tuple, found.collect())) == plain_ranking(rows, items, 7)


def test_search_of_nothing(spark, documents):
    queries = spark.createDataFrame([(1, "ban")], "item_id long, text string")
    assert best_documents(documents([]), queries).count() == 0
    assert best_documents(documents([(1, "ban")]), queries.limit(0)).count() == 0


def test_sketches_rule_out_most_documents():
    """Documents without rare query terms aren't scored once good ones are known."""
    good, poor = Counter([b"rare", b"other"]), Counter([b"other", b"words"])
    query = Query(1, [b"rare", b"other"], np.array([5000.0, 10.0]), np.array([1, 2]))
    top = TopDocuments([query], 2, 1000, 2000)
    places = {b"rare": 1, b"other": 2, b"words": 3}
    top.sketches = lambda counts, part: np.array([[900.0 * (p in {places[t] for t in c}) for p in range(4)] for c in counts])
    top.look(list(range(100)), [good] * 3 + [poor] * 97)
    assert [doc for _, doc in top.best[0]] == [0, 1] and top.scored <= 3


def test_targets_stop_at_twice_the_size():
    targets = source_targets({"b": 100, "a": 10, None: 50, "c": 0})
    assert targets["a"] == 20 and targets["c"] == 0  # a weighs 3, b 1, c 2, null 3
    assert sum(targets.values()) == pytest.approx(240)
    assert targets["b"] == pytest.approx(140) or targets[None] == 100
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}


def test_flow_meets_all_it_can_with_the_fewest_repeats():
    rng = np.random.default_rng(5)
    for _ in range(40):
        names = list("abcd")[:rng.integers(1, 5)]
        groups = {tuple(n for n in names if rng.random() < 0.6): int(rng.integers(0, 50)) for _ in range(5)}
        quotas = {n: int(rng.integers(0, 90)) for n in names}

        def most(uses):  # the narrowest cut
            cuts = []
            for size in range(len(names) + 1):
                for inside in combinations(names, size):
                    reach = sum(uses * w for g, w in groups.items() if set(g) & set(inside))
                    cuts.append(reach + sum(q for n, q in quotas.items() if n not in inside))
            return min(cuts)

        once, twice = (least_cost_flow(groups, quotas, u) for u in (1, 2))
        assert sum(sum(f.values()) for f in once.values()) == most(1)
        assert sum(sum(f.values()) for f in twice.values()) == most(2)
        repeats = sum(max(0, sum(f.values()) - groups[g]) for g, f in twice.items())
        assert repeats == most(2) - most(1)
        for n in names:
            assert sum(f.get(n, 0) for f in twice.values()) <= quotas[n]


def test_overlapping_sources_get_their_quotas(spark):
    rows = [(i, 5 + i % 7, [["web"], ["web", "books"], ["books", None], [None, None], []][i % 5]) for i in range(200)]
    documents = spark.createDataFrame(rows + [(900, None, ["web"]), (901, 4, None)], "doc_id long, size long, sources array<string>")
    quotas = {"web": 700, "books": 501, None: 320}
    found = take_words(documents, quotas, 2, 1).collect()
    assert len(found) == 202
    given = Counter()
    for row in found:
        assert row["taken"] == sum(p["words"] for p in row["parts"]) <= 2 * row["size"]
        for p in row["parts"]:
            assert p["source"] in row["sources"]
            given[p["source"]] += p["words"]
    assert given == quotas
    again = take_words(documents.repartition(7), quotas, 2, 1).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def test_mix_of_documents(spark, prose):
    rows = [(i, prose(i, 3 + i % 40), [None, "b", "a", "a"][i % 4], 1) for i in range(80)]
    rows += [(100, None, "a", 1), (101, " \n", "z", 1), (102, "one word", "b", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    found = {r["doc_id"]: r for r in mix_sources(documents).collect()}
    assert len(found) == 83 and found[100]["size"] == found[101]["size"] == 0 and found[102]["size"] == 1
    for source in {r[2] for r in rows}:
        own = [found[r[0]] for r in rows if r[2] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert sum(r["taken"] for r in own) == int(own[0]["target"])
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert mix_sources(documents.limit(0)).count() == 0


def plain_clusters(vectors, k, rounds):
    """All distances in whole numbers."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: {i: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c)) for i, v in kept.items()}
    for _ in range(rounds):
        own = assign()
        for c in range(len(centroids)):
            rows = [kept[i] for i in own if own[i] == c]
            if rows:
                centroids[c] = [sum(x) // len(rows) for x in zip(*rows, strict=True)]
    own = assign()
    inertia = Counter()
    for i, c in own.items():
        inertia[c] += far(kept[i], centroids[c])
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, far(kept[i], centroids[c]), inertia[c], inertia.total(), sha[c]) for i, c in own.items())


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.integers(-9, 9, 3) / 8] for i in range(300)}
    vectors |= {300: None, 301: [1.0, None, 0.0], 302: [1.0, math.nan, 0.0], 303: [math.inf, 0.0, 0.0], 304: [1.0], 305: [], 306: vectors[7]}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, cluster int")
    found = cluster_vectors(table.repartition(4), 5, 4, dimensions=3)
    assert sorted(map(tuple, found.collect())) == plain_clusters(vectors, 5, 4)
    few = table.filter("vec_id in (1, 2, 300)")
    assert sorted(map(tuple, cluster_vectors(few, 5, 2, dimensions=3).collect())) == plain_clusters({i: vectors[i] for i in (1, 2, 300)}, 5, 2)
    assert cluster_vectors(table.limit(0), dimensions=3).count() == 0


def test_a_point_between_two_centroids_goes_to_the_smaller_number():
    best, distance = nearest_centroids(np.array([[0, 5], [1, 5], [-1, 5]]), np.array([[2, 5], [-2, 5], [2, 5]]))
    assert best.tolist() == [0, 0, 1] and distance.tolist() == [4, 1, 1]
