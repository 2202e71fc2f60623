"""AUC and log-loss against brute-force pairwise and numpy computations."""

import math
import random

import pytest
from adweave.operators.ordering import exclusive_running_sum, top_per_group


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_sum_over_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds most rows, as a skewed key would.
    rows = [("hot" if rnd.random() < 0.8 else f"g{rnd.randint(0, 5)}", i, rnd.randint(1, 9))
            for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r.g, r.o): r.before for r in
           exclusive_running_sum(df, ["g"], ["o"], "v", "before", partitions=7).collect()}
    want, acc = {}, {}
    for g, o, v in sorted(rows, key=lambda t: (t[0], t[1])):
        want[(g, o)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + v
    assert got == want


def test_top_per_group_orders_and_cuts(spark):
    rows = [("a", 3), ("a", 1), ("a", 2), ("b", 5)]
    df = spark.createDataFrame(rows, "g string, s int")
    got = sorted((r.g, r.position, r.s) for r in top_per_group(df, ["g"], ["s"], 2).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("b", 1, 5)]
