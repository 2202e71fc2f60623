"""Click lines, click weights and attribution labels against plain-Python rules."""

import datetime as dt
import re

from adweave.operators.clicks import (
    attribution_labels, attribution_window_sweep, click_ids, click_weights,
)
from rows import conversions, impression, impressions

# Made-up log lines covering the dirty forms the parser must handle.
LINES = [
    "a1", "a1 86399", "  a1\t86400\r", "b2 132799", "b2 3.5", "c3 12x", "c3 -5",
    "d4 1 2", "", "   ", "e5 604800", "e5 604799", "f6 999999999999999999999",
    "g7", "g7", "0000000000000000 5",
]


def _weight(lag: float) -> int:
    for bound, w in [(86400, 10), (132800, 6), (259200, 4), (604800, 2)]:
        if lag < bound:
            return w
    return 1


def _expected_weights(lines):
    seen = {}
    for raw in lines:
        parts = re.split(r"[ \t]+", raw.strip(" \t\r\n"))
        if len(parts) == 1 and parts[0]:
            w = None
        elif len(parts) == 2 and re.fullmatch(r"[+-]?[0-9]+", parts[1]):
            w = _weight(float(parts[1]))
        else:
            continue
        cid = parts[0]
        ws, lag_n, plain_n = seen.get(cid, (None, 0, 0))
        if w is None:
            plain_n += 1
        else:
            lag_n += 1
            ws = w if ws is None else max(ws, w)
        seen[cid] = (ws, lag_n, plain_n)
    return {c: (1 if ws is None else ws, lag_n, plain_n) for c, (ws, lag_n, plain_n) in seen.items()}


def test_click_weights_follow_the_lag_rule(spark):
    got = {r.cid: (r.weight, r.lag_lines, r.plain_lines)
           for r in click_weights(conversions(spark, LINES)).collect()}
    assert got == _expected_weights(LINES)
    assert got["a1"] == (10, 2, 1)
    assert got["e5"] == (2, 2, 0)
    assert "d4" not in got


def test_files_outside_the_prefix_are_skipped(spark):
    kept = conversions(spark, ["x1 10"], src_file="logs/cov_20260302_01_p1.log")
    skipped = conversions(spark, ["y1 10"], src_file="logs/tmp_cov_20260302_01_p1.log")
    got = {r.cid for r in click_weights(kept.unionByName(skipped)).collect()}
    assert got == {"x1"}


def test_click_ids_keep_every_nonblank_line(spark):
    df = conversions(spark, ["a 1 2", "a", "  ", "b 3.5"])
    got = {r.cid: r.n_lines for r in click_ids(df).collect()}
    assert got == {"a": 2, "b": 1}


def _conv_table(spark, per_day):
    out = None
    for day, ids in per_day.items():
        name = "cov_" + day.replace("-", "") + "_00_p0.log"
        df = conversions(spark, ids, day=day, src_file=name)
        out = df if out is None else out.unionByName(df)
    return out


def test_attribution_labels_match_brute_force(spark):
    imps = [impression("i1", "2026-03-01"), impression("i1", "2026-03-01"),
            impression("i2", "2026-03-01"), impression("i3", "2026-03-03"),
            impression("i4", "2026-03-05"), impression("i5", "2026-03-05")]
    conv_days = {"2026-03-01": ["i1"], "2026-03-03": ["i2 40", "i3"], "2026-03-04": ["i5"],
                 "2026-03-02": ["i4"]}
    conv = _conv_table(spark, conv_days)
    by_id = {}
    for day, ids in conv_days.items():
        for line in ids:
            by_id.setdefault(line.split()[0], []).append(dt.date.fromisoformat(day))
    for window in (0, 1, 2):
        got = sorted((r.cid, r.label) for r in
                     attribution_labels(impressions(spark, imps), conv, window).collect())
        want = []
        for row in imps:
            cid, day = row[0], row[-3]
            hit = any(0 <= (d - day).days <= window for d in by_id.get(cid, []))
            want.append((cid, int(hit)))
        assert got == sorted(want), window
    sweep = {r.window_days: r.labelled for r in
             attribution_window_sweep(impressions(spark, imps), conv, 3).collect()}
    assert sweep == {0: 3, 1: 3, 2: 4, 3: 4}
