"""Exact copies, near duplicates and recurring lines against brute-force versions."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from adweave.llm.components import connected_components
from adweave.llm.exact_duplicates import exact_duplicates, repeated_fingerprints
from adweave.llm.line_templates import drop_recurring_lines
from adweave.llm.near_duplicates import near_duplicate_classes, prefix_length, without_near_duplicates

ODD = [(900, None), (901, ""), (902, " \n "), (903, "two words"), (904, "Two, words"), (905, "...")]


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def changed(text, every, word):
    words = text.split(" ")
    for i in range(every // 2, len(words), every):
        words[i] = word
    return " ".join(words)


def brute_classes(rows):
    sets = {i: shingles(t) for i, t in rows}
    links, label = dict.fromkeys(sets, 0), {i: i for i in sets}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in sets:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return {i: (label[i], links[i]) for i in sets}


def test_near_duplicates_match_all_pairs(documents, prose):
    rows = [(i, prose(i, 150)) for i in range(30)] + ODD
    rows += [(100 + i, changed(rows[i % 5][1], 60 + i, f"word{i}")) for i in range(40)]
    rows += [(200 + i, rows[7][1]) for i in range(5)] + [(300, prose(3, 150) * 40)]
    found = near_duplicate_classes(documents(rows)).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == brute_classes(rows)
    blocks = near_duplicate_classes(documents(rows), block_rows=4).collect()
    assert sorted(blocks) == sorted(found)


def test_near_duplicates_keep_one_of_each_class(documents, prose):
    docs = documents([(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(2, 80)), (4, None), (5, None)])
    kept = without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]
    assert kept.columns == docs.columns
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_prefix_is_shortened_to_the_recall():
    assert prefix_length(20, 6, 0.8, 0.5) == 6
    assert prefix_length(20, 6, 0.8, 0.9999) == 4
    assert prefix_length(1, 6, 0.8, 1.0) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 120)}


def test_exact_copies_match_grouping(documents, prose):
    rows = [(i, prose(i % 9, 30)) for i in range(40)] + ODD + [(50, "a\tb"), (51, "a  b"), (52, "a b"), (53, "a b")]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(documents(rows)).collect()} == expected
    assert exact_duplicates(documents(rows).limit(0)).count() == 0


def test_quotient_filters_merge_without_loss(spark):
    values = [int(v) for v in np.random.default_rng(1).integers(-2**63, 2**63 - 1, 500)] + [0, -1, 2**63 - 1, -2**63]
    prints = spark.createDataFrame([(v,) for v in values + values[::3]], "fingerprint long").repartition(7)
    assert sorted(r[0] for r in repeated_fingerprints(prints).collect()) == sorted(values[::3])


def test_recurring_lines_stay_in_the_first_document(documents):
    rows = [(1, "all rights reserved by team 1999\nonly in this one document here\nok"),
            (2, "all rights reserved by team 2024\nsomething else is written here now\nok"),
            (3, "report was sent to anna by the office today\nreport was sent to anna by the office today"),
            (4, "report was sent to boris by the office today"),
            (5, "report was never read by anyone in that place"), (6, None), (7, "")]
    docs = documents(rows).withColumn("first", F.lit("kept")).withColumn("own", F.lit(1))
    found = {r["doc_id"]: (r["text"], r["dropped_lines"], r["first"]) for r in drop_recurring_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0, "kept"), 2: ("something else is written here now", 2, "kept"),
                     3: (rows[2][1], 0, "kept"), 4: ("", 1, "kept"), 5: (rows[4][1], 0, "kept"), 6: (None, 0, "kept"),
                     7: ("", 0, "kept")}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_lines_with_several_changed_words_and_templates(documents):
    """The leaf has two templates; words change in different places of the line."""
    lines = ["please note that our office in berlin opens at nine every morning", "please note that our office in vienna opens at nine every evening",
             "please note that no refund can be given for tickets bought online", "please note that no refund will be given for tickets bought abroad",
             "please note that our office in vienna closes at noon every evening"]
    found = {r["doc_id"]: r["dropped_lines"] for r in drop_recurring_lines(documents([*enumerate([*lines, lines[0]])])).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 1, 4: 0, 5: 1}


def test_short_lines_recur_only_exactly(documents):
    rows = [(1, "All rights reserved.\n\n \t\r\nChapter 3\n7"), (2, "x\n\n \t\r\n  All rights reserved. \nChapter 4\n8\nAll rights"), (3, "Chapter 3")]
    found = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in drop_recurring_lines(documents(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("x\n\n \t\r\nChapter 4\n8\nAll rights", 1), 3: ("", 1)}
