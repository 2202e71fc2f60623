"""Positions and running sums within groups against sorting in plain Python."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from adweave.operators.ordering import exclusive_running_sum, position_in_group


def _rows(seed=5, n=3000):
    rnd = random.Random(seed)
    # One hot group holds about a third of the rows.
    return [("hot" if rnd.random() < 0.33 else f"g{rnd.randint(0, 40)}", f"w{rnd.randint(0, 900):04d}",
             rnd.randint(0, 5)) for _ in range(n)]


def test_positions_cover_each_group_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, word string, v int")
    # Input from an aggregation, whose row order differs between runs.
    counted = df.groupBy("grp", "word").agg(F.sum("v").alias("v"))
    got = position_in_group(counted, ["grp"], [F.asc("word")], "pos", partitions=7, size_col="n").collect()
    want = defaultdict(set)
    for g, w, _ in rows:
        want[g].add(w)
    expect = {(g, w): i for g, ws in want.items() for i, w in enumerate(sorted(ws))}
    assert {(r.grp, r.word): r.pos for r in got} == expect
    assert {(r.grp, r.n) for r in got} == {(g, len(ws)) for g, ws in want.items()}


def test_running_sum_of_values(spark):
    rows = [(g, w, v) for g, w, v in {(g, w): (g, w, v) for g, w, v in _rows(9, 800)}.values()]
    df = spark.createDataFrame(rows, "grp string, word string, v int")
    got = exclusive_running_sum(df, ["grp"], [F.desc("word")], "v", "before", partitions=5).collect()
    by = defaultdict(list)
    for g, w, v in rows:
        by[g].append((w, v))
    expect = {}
    for g, items in by.items():
        acc = 0
        for w, v in sorted(items, reverse=True):
            expect[(g, w)] = acc
            acc += v
    assert {(r.grp, r.word): r.before for r in got} == expect
