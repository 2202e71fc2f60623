"""Checking CSV sources of the keyword index, and cutting texts into words. All rows are made up for the tests."""

import csv
import io
import random
import re
import unicodedata

import pytest
from adweave.plans.keyword_index import build_index_from_files, checked_sources, load_index
from adweave.sources.records import csv_records

GOOD = {"searches": [("1", "{a,b}"), ("2", "{b}\n,"), ("1", "{a}")], "keywords": [("1", 'on"e'), ("2", "")], "heat_hints": [("1", "5000")]}


def write(folder, sources):
    files = {}
    for name, rows in sources.items():
        files[name] = f"{folder}/{name}.csv"
        with open(files[name], "w", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    return files


def test_records_equal_those_of_a_plain_reader(spark, scratch):
    rng = random.Random(3)
    rows = [["".join(rng.choice(['"', ",", "\n", "x", "yy", "\r"]) for _ in range(rng.randrange(6))) for _ in range(rng.choice([1, 2, 2, 2, 3]))]
            for _ in range(3000)]
    files = write(scratch, {"odd": rows})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")  # many tasks start inside a field
    try:
        found = csv_records(spark, files).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.fields for r in found) == sorted(map(len, rows))
    assert sum(r.lines for r in found) == open(files["odd"], newline="").read().count("\n")

    def first_line(row):
        out = io.StringIO(newline="")
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerow(row)
        return out.getvalue().split("\n")[0]

    assert sorted(r.line for r in found if r.line is not None) == sorted(first_line(r) for r in rows if len(r) != 2)


def test_one_bad_record_refuses_only_its_own_file(spark, scratch):
    files = write(scratch, {"searches": [("1", "{a}"), ("2",)], "keywords": GOOD["keywords"], "heat_hints": []})
    found = {r.source: (r.records, r.bad_records, r.accepted) for r in checked_sources(spark, files, f"{scratch}/check").collect()}
    assert found == {"searches": (2, 1, False), "keywords": (2, 0, True), "heat_hints": (0, 0, True)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/check/bad_records").collect()] == [("searches", 1, '"2"')]


def test_a_refused_source_leaves_the_previous_index(spark, scratch):
    build_index_from_files(spark, write(scratch, GOOD), f"{scratch}/index", f"{scratch}/first")
    bad = write(scratch, GOOD | {"keywords": [("1", "new", "third")]})
    with pytest.raises(ValueError, match="keywords: 1 of 1"):
        build_index_from_files(spark, bad, f"{scratch}/index", f"{scratch}/second")
    index = load_index(spark, f"{scratch}/index")
    assert {(r.kwid, r.kw) for r in index.kwid_kw.collect()} == {("1", 'on"e'), ("2", "")}
    assert {(r.kwid, r.app, r.cnt) for r in index.kw_app.collect()} == {("1", "a", 2), ("1", "b", 1), ("2", "b}\n", 1)}


def plain_tokens(text, words):
    """Longest words from the left, character by character."""
    tokens, piece = [], ""
    for char in text + " ":
        if unicodedata.category(char)[0] in "LM" or unicodedata.category(char) == "Nd":
            piece += char
            continue
        rest, at = "", 0
        while at < len(piece):
            size = max((len(w) for w in words if piece.startswith(w, at)), default=0)
            if size:
                tokens += [rest] * bool(rest) + [piece[at:at + size]]
                rest = ""
            else:
                rest += piece[at]
            at += size or 1
        tokens += [rest] * bool(rest)
        piece = ""
    return tokens
