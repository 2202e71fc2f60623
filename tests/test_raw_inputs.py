"""Raw text inputs: log folders, CSV records, comma click logs, labelled points and connections."""

import gzip
import os

import numpy as np
import pytest

from adweave.operators import regression
from adweave.sources import logs

# Made-up impression lines: 22 parts, a quoted comma, a quoted quote, a header, an empty id, a short line.
TAIL = "," * 19
LINES = [f"a1,x,{TAIL}", f'"b2","x, ""y""",{TAIL}\r', "cid,adx," + TAIL, f",x,{TAIL}", "c3,x"]


def test_log_folders_hold_plain_and_gzip_files(spark, scratch):
    os.makedirs(f"{scratch}/20260301")
    with open(f"{scratch}/20260301/sum_20260301_0.csv", "w") as file:
        file.write("\n".join(LINES[:1] + LINES[2:]) + "\n")
    with gzip.open(f"{scratch}/20260301/sum_20260301_1.csv.gz", "wt") as file:
        file.write(f"z9,x,{TAIL}\n")
    with open(f"{scratch}/20260301/.sum_20260301_2.csv", "w") as file:
        file.write(f"hidden,x,{TAIL}\n")
    found = logs.parse_impression_lines(logs.read_text_lines(spark, scratch, "sum*"))
    assert sorted((r.cid, r.adx, str(r.day)) for r in found.collect()) == [("a1", "x", "2026-03-01"), ("z9", "x", "2026-03-01")]


def test_csv_records_honour_quotes(spark):
    lines = spark.createDataFrame([("sum_1.csv", i, x) for i, x in enumerate(LINES)] + [("part_1.csv", 0, LINES[0])],
                                  "file_name string, line_no long, line string")
    found = [(r.line_no, r.cid, r.adx, r.ssp) for r in logs.parse_impression_csv(lines).orderBy("line_no").collect()]
    assert found == [(0, "a1", "x", None), (1, "b2", 'x, "y"', None)]


def test_comma_click_log_gives_its_own_weights(spark):
    rows = ["a", "a,3", "a,-7", "b,-2", "b,1.5", "c,x", "d,1,2", ",4", "", "e,99999999999999999999", "f", "f"]
    lines = spark.createDataFrame([("log", x) for x in rows] + [(".log", "hidden")], "src_file string, line string")
    found = {r.cid: (r.weight, r.lines) for r in logs.raw_click_weights(lines).collect()}
    assert found == {"a": (3, 3), "b": (-2, 1), "f": (1, 2)}


def test_gradient_descent_takes_all_steps(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(40, 8)).round(3)
    y = (x @ np.arange(8)).round(3)
    good = [f"{label},{' '.join(map(str, row))}" for label, row in zip(y, x, strict=True)]
    bad = ["", "1,2 3", good[0].replace(" ", "  ", 1), good[0] + " 1", "nan" + good[0][good[0].index(","):], "1e999" + good[0][good[0].index(","):]]
    points = regression.labelled_points(spark.createDataFrame([(line,) for line in [*good, good[0] + "\r", *bad]], "line string"))
    assert points.filter("point is null").count() == len(bad)
    x, y, w = np.vstack([x, x[:1]]), np.append(y, y[0]), np.zeros(8)
    for t in range(1, 101):
        w -= 0.01 / np.sqrt(t) * ((x @ w - y) @ x) / len(y)
    assert regression.descend(points, step=0.01) == pytest.approx(w.tolist(), rel=1e-9)
    assert regression.descend(points.limit(0)) == []
