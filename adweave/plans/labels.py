"""Labelling jobs: click labels and attribution-window conversion labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators import clicks, features
from adweave.plans.common import impressions, out_dir, table, weights
from adweave.sinks.tables import write_parquet
from adweave.sources.logs import (
    CONVERSION_PREFIX, IMPRESSION_PREFIX, parse_impression_csv, parse_impression_lines, read_day_folders,
)
from adweave.sources.tables import IMPRESSION_HEADER


def impression_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.label_by_clicks(impressions(spark, data_dir), weights(spark, data_dir))


def attribution_window_labels(spark: SparkSession, data_dir: str, window_days: int = 1,
                              start=None, end=None) -> DataFrame:
    return clicks.attribution_labels(impressions(spark, data_dir), table(spark, data_dir, "conversions"),
                                     window_days, start, end)


def attribution_window_sweep(spark: SparkSession, data_dir: str, max_window: int = 7) -> DataFrame:
    return clicks.attribution_window_sweep(impressions(spark, data_dir),
                                           table(spark, data_dir, "conversions"), max_window)


def daily_conversion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.daily_conversion_share(impressions(spark, data_dir), table(spark, data_dir, "conversions"))


def conversion_labels_per_id(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """Window labels of one row per distinct id (copies share a label)."""
    imp = features.distinct_ids(impressions(spark, data_dir))
    return clicks.attribution_labels(imp, table(spark, data_dir, "conversions"), window_days)


def positive_oversampling(spark: SparkSession, data_dir: str, bias: int = 99) -> DataFrame:
    return features.oversample_positives(conversion_labels_per_id(spark, data_dir), bias)


def csv_training_set(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Impression logs read as real CSV and labelled by the click list, written as a training table."""
    root = out_dir(spark, "csv_training_set", output)
    clicked = clicks.click_ids(table(spark, data_dir, "conversions")).select("cid", F.lit(1).alias("_clicked"))
    rows = parse_impression_csv(table(spark, data_dir, "impression_lines")).join(clicked, "cid", "left")
    columns = ["file_name", "line_no", *IMPRESSION_HEADER, F.coalesce("_clicked", F.lit(0)).alias("label")]
    write_parquet(rows.select(*columns), f"{root}/training_set")
    return spark.read.parquet(f"{root}/training_set")


def labelled_log_folders(spark: SparkSession, log_root: str, start: dt.date | None = None, end: dt.date | None = None,
                         window_days: int = 1, labelled: bool = True, output: str | None = None) -> DataFrame:
    """Impressions of dated log folders, labelled by the conversions there, written as a table by day.

    ``log_root`` has a folder ``YYYYMMDD`` per day with impression files (``sum*``) and conversion files (``cov*``),
    plain or gzip.  An impression gets label 1 when its id converts on its day or within ``window_days`` after it;
    conversions of missing days match nothing.  ``labelled=False`` is for new days that have no conversions yet:
    none are read, and there is no label.  Rows: ``day``, the 22 columns of the log and ``label``.
    """
    root = out_dir(spark, "labelled_log_folders", output)
    columns = ["day", *IMPRESSION_HEADER]
    rows = parse_impression_lines(read_day_folders(spark, log_root, IMPRESSION_PREFIX, start, end)).select(*columns)
    if labelled:
        until = end and end + dt.timedelta(window_days)
        lines = read_day_folders(spark, log_root, CONVERSION_PREFIX, start, until)
        conversions = lines.select(F.col("file_name").alias("src_file"), F.lit(None).cast("long").alias("line_no"),
                                   F.col("day").alias("conv_day"), "line")
        rows = clicks.attribution_labels(rows, conversions, window_days, keep=columns)
    # One file per day and task would be many small ones, so each day goes to a few tasks.
    spread = F.pmod(F.xxhash64("cid"), F.lit(8))
    write_parquet(rows.repartition("day", spread), f"{root}/labelled", ["day"])
    return spark.read.schema(rows.schema).parquet(f"{root}/labelled").select(rows.columns)
