"""Labelling impressions straight from dated folders of raw logs. All log lines are made up for the tests."""

import datetime as dt
import gzip
import os

import pytest

from adweave.plans.labels import labelled_log_folders
from adweave.sources.logs import read_impression_csv

TAIL = ",".join(str(i) for i in range(21))


def write(root, day, name, lines, zipped):
    os.makedirs(f"{root}/{day}", exist_ok=True)
    opened = gzip.open(f"{root}/{day}/{name}.gz", "wb") if zipped else open(f"{root}/{day}/{name}", "wb")
    with opened as file:
        file.write("".join(line + "\n" for line in lines).encode())


def write_logs(root, zipped):
    """Days 1, 2 and 4 with impressions, 1, 3 and 6 with conversions."""
    shown = lambda *ids: [f"{i},{TAIL}" for i in ids]
    write(root, "20260301", "sum_20260301_0.csv", ["cid," + TAIL, *shown("a", "b", "b"), "bad,1"], zipped)
    write(root, "20260301", "part_20260301_0.csv", shown("skipped"), zipped)
    write(root, "20260302", "sum_20260302_0.csv", [f"\ta,{TAIL} \r", *shown("c")], not zipped)
    write(root, "20260304", "sum_20260304_0.csv", shown("c", "d"), zipped)
    write(root, "20260301", "cov_20260301_00.log", [" b 100\r", ""], not zipped)
    write(root, "20260303", "cov_20260303_00.log", ["a", "c\t5"], zipped)
    write(root, "20260303", "tmp_cov_20260303_00.log", ["d"], zipped)
    write(root, "20260306", "cov_20260306_00.log", ["d"], zipped)
    write(root, "notes", "sum_20260301_0.csv", shown("elsewhere"), False)


def labels(df):
    return sorted((r.day.day, r.cid, r.label) for r in df.collect())


@pytest.mark.parametrize("zipped", [False, True])
def test_labels_do_not_depend_on_compression(spark, scratch, zipped):
    write_logs(f"{scratch}/logs", zipped)
    found = labelled_log_folders(spark, f"{scratch}/logs", output=f"{scratch}/out")
    assert labels(found) == [(1, "a", 0), (1, "b", 1), (1, "b", 1), (2, "a", 1), (2, "c", 1), (4, "c", 0), (4, "d", 0)]
    assert {f"marketing_sdk={r.marketing_sdk}" for r in found.collect()} == {"marketing_sdk=20"}
    assert os.path.isdir(f"{scratch}/out/labelled/day=2026-03-02")


def test_range_of_days_with_missing_folders(spark, scratch):
    write_logs(f"{scratch}/logs", False)
    run = lambda start, end, **options: labels(labelled_log_folders(
        spark, f"{scratch}/logs", dt.date(2026, 3, start), dt.date(2026, 3, end), output=f"{scratch}/{start}-{end}", **options))
    assert run(2, 4) == [(2, "a", 1), (2, "c", 1), (4, "c", 0), (4, "d", 0)]
    assert run(4, 5, window_days=2) == [(4, "c", 0), (4, "d", 1)]
    assert run(8, 9) == []


def test_new_days_have_no_label(spark, scratch):
    write_logs(f"{scratch}/logs", False)
    found = labelled_log_folders(spark, f"{scratch}/logs", start=dt.date(2026, 3, 2), labelled=False, output=f"{scratch}/out")
    assert "label" not in found.columns and sorted(r.cid for r in found.collect()) == ["a", "c", "c", "d"]


def test_a_missing_root_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        labelled_log_folders(spark, f"{scratch}/nowhere", output=f"{scratch}/out")


def test_csv_files_of_several_days_are_one_table(spark, scratch):
    header = ",".join(["cid"] * 22)
    write(scratch, "20260301", "sum_0.csv", [header, f'"a,b",{TAIL}'], False)
    write(scratch, "20260302", "sum_0.csv", [header, f"c,,{TAIL[2:]}"], True)
    found = read_impression_csv(spark, [f"{scratch}/20260301", f"{scratch}/20260302/sum_0.csv.gz"])
    assert sorted((r.cid, r.adx, r.marketing_sdk) for r in found.collect()) == [("a,b", "0", "20"), ("c", None, "20")]
