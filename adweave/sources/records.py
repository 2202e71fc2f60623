"""Checks CSV files record by record, also where fields hold line breaks.

A quoted field may hold commas and line breaks, so whether a line starts a record depends on all quotes before
it: with an odd number of them it starts inside a field.  Spark's reader for such files gives each file to one task.
Here a file is read as lines by many tasks, the quotes are counted per line, and a running count tells where
each line starts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators.ordering import exclusive_running_sum


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.translate(text, char, ""))


def csv_records(spark: SparkSession, paths: Mapping[str, str], width: int = 2) -> DataFrame:
    """``source, fields, lines, line``: every record of the CSV files at ``paths`` (source name: file or folder).

    ``fields`` is the number of its fields and ``lines`` that of its text lines; ``line`` is the first of them,
    given for every record that has not ``width`` fields.  Quotes part as usual: a doubled quote inside a quoted
    field is a quote.  An empty line is a record with one empty field.  A field that is never closed ends with its file.
    """
    lines = None
    for source, path in paths.items():
        own = spark.read.option("lineSep", "\n").text(path).select(
            F.lit(source).alias("source"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
        lines = own if lines is None else lines.union(own)
    commas = lambda text: _count(F.regexp_replace(text, r'"[^"]*("|\z)', ""), ",")
    measured = lines.select("source", "file", "block", "place", _count(F.col("line"), '"').alias("quotes"),
                            commas(F.col("line")).alias("outside"), commas(F.concat(F.lit('"'), "line")).alias("inside"),
                            "line")
    # Most lines are a whole good record, and their text needn't be shuffled.
    suspect = (F.col("quotes") % 2 == 1) | (F.col("outside") != width - 1)
    order = ["block", "place"]
    walked = exclusive_running_sum(measured.withColumn("line", F.when(suspect, F.col("line"))), ["source", "file"], order, "quotes", "before")
    parts = walked.select("source", "file", *order, "line", (F.col("before") % 2 == 0).alias("starts"), (F.col("quotes") % 2 == 0).alias("even"),
                          F.when(F.col("before") % 2 == 0, F.col("outside")).otherwise(F.col("inside")).alias("commas"))
    whole = parts.filter("starts and even").select("source", (F.col("commas") + 1).alias("fields"), F.lit(1).cast("long").alias("lines"), "line")
    split = exclusive_running_sum(parts.filter("not (starts and even)").withColumn("start", F.col("starts").cast("long")),
                                  ["source", "file"], order, "start", "earlier")
    joined = (split.groupBy("source", "file", (F.col("earlier") + F.col("start")).alias("record"))
              .agg((F.sum("commas") + 1).cast("int").alias("fields"), F.count("*").alias("lines"),
                   F.min_by("line", F.struct(*order)).alias("line")))
    found = whole.union(joined.select("source", "fields", "lines", "line"))
    return found.withColumn("line", F.when(F.col("fields") != width, F.col("line")))


def check_sources(records: DataFrame, sources: list[str], width: int = 2) -> DataFrame:
    """``source, records, bad_records, accepted``: one bad record refuses its source; an empty source is accepted."""
    counts = records.groupBy("source").agg(F.count("*").alias("records"), F.count_if(F.col("fields") != width).alias("bad_records"))
    named = records.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    filled = named.join(counts, "source", "left").fillna(0, ["records", "bad_records"])
    return filled.withColumn("accepted", F.col("bad_records") == 0)
