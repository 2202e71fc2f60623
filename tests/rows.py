"""Small hand-built tables for the unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from adweave.sources.tables import FEATURE_COLUMNS

IMPRESSION_SCHEMA = ", ".join(
    ["cid string"] + [f"{c} string" for c in FEATURE_COLUMNS]
    + ["day date", "logged_at timestamp", "received_at timestamp"])
CONVERSION_SCHEMA = "src_file string, line_no bigint, conv_day date, line string"


def impression(cid: str, day: str = "2026-03-01", **fields) -> tuple:
    """One impression row; feature columns not given are empty strings."""
    d = dt.date.fromisoformat(day)
    at = dt.datetime.combine(d, dt.time(12, 0))
    values = [fields.get(c, "") for c in FEATURE_COLUMNS]
    return (cid, *values, d, at, at)


def impressions(spark, rows):
    return spark.createDataFrame(rows, IMPRESSION_SCHEMA)


def conversions(spark, lines, day: str = "2026-03-02", src_file: str = "cov_20260302_00_p0.log"):
    d = dt.date.fromisoformat(day)
    return spark.createDataFrame([(src_file, i + 1, d, ln) for i, ln in enumerate(lines)],
                                 CONVERSION_SCHEMA)
