"""Shared inputs of the jobs: tables of a data folder and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators.clicks import click_weights
from adweave.session import new_run_dir
from adweave.sources.tables import read_table

TRAIN_BEFORE = "2026-03-22"
SAVED_BEFORE = "2026-03-15"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impressions table; each row becomes many in most jobs, so a small table is first dealt to all cores."""
    rows = table(spark, data_dir, "impressions")
    cores = spark.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_weights(table(spark, data_dir, "conversions"))


def before(df: DataFrame, day: str) -> DataFrame:
    return df.filter(F.col("day") < F.lit(day).cast("date"))


def from_day(df: DataFrame, day: str) -> DataFrame:
    return df.filter(F.col("day") >= F.lit(day).cast("date"))


def out_dir(spark: SparkSession, name: str, given: str | None) -> str:
    """The folder a job writes to: the caller's, or a fresh one under the work root."""
    return given.rstrip("/") if given else new_run_dir(spark, name)
