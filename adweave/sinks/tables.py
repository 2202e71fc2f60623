"""Table writers, including table sets that are replaced all at once.

A job that writes several tables which readers must see together (the six
index tables, the count and rate tables) writes them under a fresh version
folder and then appends one row to the set's commit log.  Readers take the
newest committed version, so a failed run leaves the previous set in force and
nothing is ever deleted or renamed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_LOG = "_commits"


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_json_lines(df: DataFrame, path: str) -> str:
    """Append the rows as JSON lines (a new file per call; earlier lines stay)."""
    df.coalesce(1).write.mode("append").json(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one text line per row from a string column."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)
    return path


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableSet:
    """Tables under ``root/<version>/<name>`` with a commit log ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def write(self, version: str, name: str, df: DataFrame, partition_by=None) -> str:
        return write_parquet(df, self.path(version, name), partition_by)

    def commit(self, version: str, names, tag: str | None = None) -> None:
        """Record ``version`` as complete; called only after all its tables are written."""
        row = [(version, ",".join(names), tag, time.time_ns())]
        (self.spark.createDataFrame(row, "version string, tables string, tag string, committed_ns long")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMIT_LOG}"))

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{COMMIT_LOG}")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # nothing was committed yet; a damaged log is an error
                return None
            raise

    def latest(self, tag_filter=None) -> tuple[str, str | None] | None:
        """Newest committed (version, tag), or None when nothing was committed."""
        log = self.commits()
        if log is None:
            return None
        if tag_filter is not None:
            log = log.filter(tag_filter)
        row = log.orderBy(F.desc("version")).select("version", "tag").limit(1).collect()
        return (row[0]["version"], row[0]["tag"]) if row else None

    def read(self, name: str, version: str | None = None) -> DataFrame | None:
        if version is None:
            found = self.latest()
            if found is None:
                return None
            version = found[0]
        return self.spark.read.parquet(self.path(version, name))
