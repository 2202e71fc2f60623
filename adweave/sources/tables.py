"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 22 column names of the impression log, in file order.
IMPRESSION_HEADER = [
    "cid", "adx", "ssp", "sid", "hod", "dow", "pub_cat1", "pub_cat2", "s_bundle",
    "yob", "gender", "conn_type", "make", "model", "os", "osv", "country",
    "third_ad_partner", "ad_cat1", "ad_cat2", "ad_bundle", "marketing_sdk",
]
# Feature columns: every column of the header after the id.
FEATURE_COLUMNS = IMPRESSION_HEADER[1:]
# User-side columns crossed with the ad-side columns by the rate table.
USER_COLUMNS = [
    "adx", "ssp", "sid", "hod", "dow", "pub_cat1", "pub_cat2", "s_bundle", "yob",
    "gender", "conn_type", "make", "model", "os", "osv",
]
AD_COLUMNS = ["ad_cat1", "ad_cat2", "ad_bundle", "marketing_sdk"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
