"""Raw log sources: impression CSV lines and click/conversion lines.

Both logs arrive as text lines tagged with their file name.  They are parsed
with column expressions only (no CSV reader), because the impression format is
a naive comma split in which quotes mean nothing and empty fields must stay
empty strings, and a malformed line must be dropped alone rather than fail its
file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from adweave.functions.text import (
    day_from_file_name, first_token, has_prefix, is_signed_integer, split_blanks,
    split_keep_empty, strip_line,
)
from adweave.functions.weights import lag_weight
from adweave.sources.tables import IMPRESSION_HEADER

IMPRESSION_PREFIX = "sum"
CONVERSION_PREFIX = "cov"
HEADER_LINE = ",".join(IMPRESSION_HEADER)


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None,
                    recursive: bool = True) -> DataFrame:
    """Lines of text files, plain or gzip by their ending, as ``file_path, file_name, line``.

    ``glob`` filters file names (e.g. ``sum*``); Hadoop listing already skips
    names that start with a dot or an underscore.  Only LF ends a line.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (reader.text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def read_day_folders(spark: SparkSession, root: str, prefix: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Lines of the log files under ``<root>/YYYYMMDD``, with the folder's day: ``day, file_name, line``.

    Only files whose name starts with ``prefix`` are read, and only the folders from ``start`` to ``end`` (both
    included; None: no bound).  Days without a folder give no lines; a missing ``root`` is an error.
    """
    folders = "[0-9]" * 8
    if start and end:
        days = [start + dt.timedelta(n) for n in range((end - start).days + 1)]
        folders = "{" + ",".join(f"{d:%Y%m%d}" for d in days) + "}" if days else "-"
    root = root.rstrip("/")
    try:
        lines = read_text_lines(spark, f"{root}/{folders}", f"{prefix}*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = read_text_lines(spark, root, recursive=False).limit(0)  # fails as well if there is no root
    day = F.try_to_date(F.regexp_extract("file_path", r".*/([0-9]{8})/", 1), "yyyyMMdd")
    found = lines.select(day.alias("day"), "file_name", "line").filter("day is not null")
    if start:
        found = found.filter(F.col("day") >= F.lit(start))
    return found.filter(F.col("day") <= F.lit(end)) if end else found


def impression_parts(lines: DataFrame) -> DataFrame:
    """Add ``parts`` (stripped line split at every comma) and ``n_parts``."""
    return (lines
            .withColumn("parts", split_keep_empty(strip_line("line"), ","))
            .withColumn("n_parts", F.size("parts")))


def select_impression_files(lines: DataFrame, prefix: str = IMPRESSION_PREFIX) -> DataFrame:
    return lines.filter(has_prefix("file_name", prefix))


def _impression_valid(width: int = len(IMPRESSION_HEADER)):
    first = F.col("parts")[0]
    return (F.col("n_parts") == width) & (first != "") & (first != "cid")


def parse_impression_lines(lines: DataFrame, prefix: str = IMPRESSION_PREFIX,
                           header=IMPRESSION_HEADER) -> DataFrame:
    """Valid impression lines of the selected files as the declared text columns.

    A line is kept when it has exactly ``len(header)`` comma parts and its first
    part is neither empty nor the header name.  Output: file_name, line_no (if the
    lines have one), day (of the lines, else from the file name), then the header columns.
    """
    parts = impression_parts(select_impression_files(lines, prefix))
    keep = parts.filter(_impression_valid(len(header)))
    cols = [F.col("parts")[i].alias(name) for i, name in enumerate(header)]
    day = F.col("day") if "day" in lines.columns else day_from_file_name("file_name").alias("day")
    return keep.select("file_name", *(c for c in lines.columns if c == "line_no"), day, *cols)


def quarantine_impression_lines(lines: DataFrame, prefix: str = IMPRESSION_PREFIX,
                                width: int = len(IMPRESSION_HEADER)) -> DataFrame:
    """Lines of the selected files that are not impressions, with the reason."""
    parts = impression_parts(select_impression_files(lines, prefix))
    first = F.col("parts")[0]
    reason = (F.when(F.col("n_parts") != width, F.lit("width"))
              .when(first == "cid", F.lit("header"))
              .when(first == "", F.lit("empty_cid")))
    return (parts.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line",
                    F.col("n_parts").cast("int").alias("n_parts"), "reason"))


def click_lines(conversions: DataFrame, prefix: str = CONVERSION_PREFIX) -> DataFrame:
    """Valid click lines of the selected conversion files.

    Output: cid, conv_day, is_lag, weight (null for a plain one-part line),
    plus the source columns.  One-part lines are plain clicks; two-part lines
    whose second part is a signed decimal integer are lag clicks; every other
    line is dropped on its own.
    """
    stripped = strip_line("line")
    parts = split_blanks(stripped)
    df = (conversions.filter(has_prefix("src_file", prefix))
          .withColumn("_parts", parts)
          .withColumn("_n", F.size("_parts")))
    plain = (F.col("_n") == 1) & (F.col("_parts")[0] != "")
    lag_ok = (F.col("_n") == 2) & is_signed_integer(F.col("_parts")[1])
    # Digit text of any length is a valid lag, so compare it as a double.
    lag = F.when(lag_ok, F.col("_parts")[1].cast("double"))
    return (df.filter(plain | lag_ok)
            .withColumn("cid", F.col("_parts")[0])
            .withColumn("is_lag", lag_ok)
            .withColumn("lag_seconds", lag)
            .withColumn("weight", F.when(lag_ok, lag_weight(lag)))
            .drop("_parts", "_n"))


def raw_click_weights(lines: DataFrame) -> DataFrame:
    """``cid, weight, lines`` from a comma-separated click log (``src_file, line``) that gives the weights itself.

    A line is an id, or an id and a 64-bit integer that is its weight as it stands; other lines are ignored,
    and so are files whose name starts with a dot.  An id gets its largest given weight, or 1 without any.
    """
    parts = F.split(F.col("line"), ",", -1)
    weight = F.when(is_signed_integer(parts[1]), parts[1].try_cast("long"))
    return (lines.filter(~has_prefix("src_file", "."))
            .filter((F.size(parts) <= 2) & (parts[0] != ""))
            .select(parts[0].alias("cid"), F.size(parts).alias("n"), F.when(F.size(parts) == 2, weight).alias("weight"))
            .filter("n = 1 or weight is not null")
            .groupBy("cid").agg(F.coalesce(F.max("weight"), F.lit(1)).cast("long").alias("weight"), F.count("*").alias("lines")))


def conversion_ids(conversions: DataFrame, prefix: str = CONVERSION_PREFIX) -> DataFrame:
    """Nonblank lines of the selected files as ``cid, conv_day`` (id before the first blank)."""
    stripped = strip_line("line")
    return (conversions.filter(has_prefix("src_file", prefix))
            .withColumn("_s", stripped)
            .filter(F.col("_s") != "")
            .select(first_token("_s").alias("cid"), "conv_day", "src_file", "line_no"))


def impression_text_schema(header=IMPRESSION_HEADER) -> T.StructType:
    """Declared all-text schema of the impression log (no type inference)."""
    return T.StructType([T.StructField(c, T.StringType()) for c in header])


def parse_impression_csv(lines: DataFrame, prefix: str = IMPRESSION_PREFIX) -> DataFrame:
    """Impression lines read as real CSV records: ``file_name, line_no`` and the 22 declared text columns.

    Quotes are honoured, a doubled quote inside them stands for one, and empty fields are null.  Headers,
    records without an id and records of another width are left out.
    """
    schema = ", ".join(f"{c} string" for c in [*IMPRESSION_HEADER, "_bad"])
    options = {"columnNameOfCorruptRecord": "_bad", "escape": '"', "mode": "PERMISSIVE"}
    record = F.from_csv(strip_line("line"), schema, options)
    fields = [F.nullif(F.col("_r")[c], F.lit("")).alias(c) for c in IMPRESSION_HEADER]
    return (select_impression_files(lines, prefix).select("file_name", "line_no", record.alias("_r"))
            .filter("_r._bad is null").select("file_name", "line_no", *fields).filter("cid <> 'cid'"))


def read_impression_csv(spark: SparkSession, paths, header_present: bool = True) -> DataFrame:
    """Impression log files read with Spark's CSV reader and the declared schema.

    Spark's reader turns empty fields into nulls and honours quotes, so the
    line-based parser above is the one the rate jobs use; this reader serves
    the model jobs, which treat empty and missing alike.
    """
    return (spark.read.schema(impression_text_schema())
            .option("header", str(header_present).lower())
            .csv(paths))
