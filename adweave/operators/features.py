"""Feature vocabularies and sparse encodings of impressions.

Feature columns are the 21 impression columns after the id.  A column whose
values hold a bar is multi-valued: its words are the bar-split parts, encoded
multi-hot; every other column is one-hot on its whole value.  All encodings
are kept in long form (id, feature index) so they are exact, joinable and
testable; the model jobs assemble vectors from them with Spark ML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.text import BAR, split_keep_empty
from adweave.operators.ordering import position_in_group
from adweave.sources.tables import FEATURE_COLUMNS

MISSING_TOKEN = "unknown"
NAME_SEPARATOR = "&&"


def multi_valued_columns(impressions: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Per column: rows whose value contains a bar, and whether that makes it multi-valued."""
    aggs = [F.sum(F.coalesce(F.col(c).contains(BAR).cast("long"), F.lit(0))).alias(f"_{i}")
            for i, c in enumerate(columns)]
    stack = ", ".join(f"'{c}', coalesce(_{i}, 0L)" for i, c in enumerate(columns))
    return (impressions.agg(*aggs)
            .selectExpr(f"stack({len(columns)}, {stack}) as (column, rows_with_bar)")
            .withColumn("multi", F.col("rows_with_bar") > 0))


def detect_multi_columns(impressions: DataFrame, columns=FEATURE_COLUMNS) -> list[str]:
    """Names of the multi-valued columns; one aggregate row of per-column flags is fetched."""
    flags = multi_valued_columns(impressions, columns).filter("multi").select("column").collect()
    found = {r["column"] for r in flags}
    return [c for c in columns if c in found]


def words_expr(c: str, multi: bool):
    """Distinct non-empty words of one column value (null gives none)."""
    if multi:
        parts = split_keep_empty(F.col(c), BAR)
    else:
        parts = F.array(F.col(c))
    return F.array_distinct(F.filter(parts, lambda w: w.isNotNull() & (w != "")))


def column_words(df: DataFrame, multi_columns, keep=("cid",), columns=FEATURE_COLUMNS) -> DataFrame:
    """Long form (keep..., column, value): each distinct word of each feature column of a row."""
    multi = set(multi_columns)
    keep = list(keep)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), words_expr(c, c in multi).alias("words"))
                      for c in columns])
    return (df.select(*keep, F.explode(cells).alias("_cell"))
            .select(*keep, F.col("_cell.column").alias("column"),
                    F.explode("_cell.words").alias("value")))


def column_vocabularies(impressions: DataFrame, multi_columns, columns=FEATURE_COLUMNS) -> DataFrame:
    """Sorted vocabulary of every column with a contiguous index from 0 and row counts."""
    words = column_words(impressions, multi_columns, keep=(), columns=columns)
    counted = words.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    indexed = position_in_group(counted, ["column"], [F.asc("value")], "index")
    return indexed.select("column", "value", F.col("index").cast("int").alias("index"), "rows")


def column_positions(spark, columns=FEATURE_COLUMNS) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                 "column string, position int")


def feature_offsets(vocabularies: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Start of each column's block in the assembled vector, in header order.

    The running sum is over one row per feature column, a table whose size is
    fixed by the schema.
    """
    from pyspark.sql import Window
    sizes = vocabularies.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("size"))
    pos = column_positions(vocabularies.sparkSession, columns)
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (pos.join(sizes, "column", "left")
            .withColumn("size", F.coalesce("size", F.lit(0)))
            .withColumn("offset", F.coalesce(F.sum("size").over(w), F.lit(0)).cast("int"))
            .select("column", "position", "size", "offset"))


def vector_size(offsets: DataFrame) -> int:
    """Length of the assembled vector (one aggregate value)."""
    row = offsets.agg(F.sum("size").alias("n")).collect()[0]
    return int(row["n"] or 0)


def global_vocabulary(vocabularies: DataFrame, offsets: DataFrame) -> DataFrame:
    """(column, value, feature_index) with feature_index = column offset + index."""
    return (vocabularies.join(offsets.select("column", "offset"), "column", "inner")
            .select("column", "value", (F.col("offset") + F.col("index")).cast("int").alias("feature_index")))


def distinct_ids(impressions: DataFrame) -> DataFrame:
    """One row per id; rows with equal ids are copies."""
    return impressions.dropDuplicates(["cid"])


def sparse_encoding(impressions: DataFrame, vocab_index: DataFrame, multi_columns,
                    columns=FEATURE_COLUMNS) -> DataFrame:
    """Long form (cid, feature_index, column, value) of each distinct id's known words."""
    words = column_words(distinct_ids(impressions), multi_columns, keep=("cid",), columns=columns)
    return (words.join(vocab_index, ["column", "value"], "inner")
            .select("cid", "feature_index", "column", "value"))


def labelled_vectors(impressions: DataFrame, encoding: DataFrame, labels: DataFrame,
                     size: int) -> DataFrame:
    """Per distinct id: label, ascending distinct feature indices, their count, vector size."""
    ids = distinct_ids(impressions).select("cid")
    idx = encoding.groupBy("cid").agg(F.array_sort(F.collect_set("feature_index")).alias("indices"))
    return (ids.join(labels.select("cid", "label"), "cid", "left")
            .join(idx, "cid", "left")
            .select("cid", F.coalesce("label", F.lit(0)).cast("int").alias("label"),
                    F.coalesce("indices", F.array().cast("array<int>")).alias("indices"))
            .withColumn("n_features", F.size("indices").cast("int"))
            .withColumn("size", F.lit(size).cast("int")))


def unseen_encoding(test_rows: DataFrame, vocab_index: DataFrame, multi_columns,
                    columns=FEATURE_COLUMNS) -> DataFrame:
    """Per distinct test id: known feature indices and the count of unseen words."""
    words = column_words(distinct_ids(test_rows), multi_columns, keep=("cid",), columns=columns)
    looked = words.join(vocab_index, ["column", "value"], "left")
    ids = distinct_ids(test_rows).select("cid")
    per_id = (looked.groupBy("cid")
              .agg(F.array_sort(F.collect_set("feature_index")).alias("indices"),
                   F.sum(F.col("feature_index").isNull().cast("int")).alias("unseen")))
    return (ids.join(per_id, "cid", "left")
            .select("cid", F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
                    F.coalesce("unseen", F.lit(0)).cast("int").alias("unseen")))


def feature_frequencies(impressions: DataFrame, columns=FEATURE_COLUMNS,
                        missing: str = MISSING_TOKEN) -> DataFrame:
    """Count of each ``column:value`` feature; a null value is named ``missing``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.coalesce(F.col(c), F.lit(missing)).alias("value")) for c in columns])
    return (impressions.select(F.explode(cells).alias("_c"))
            .groupBy(F.col("_c.column").alias("column"), F.col("_c.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("column", "value", F.concat_ws(":", "column", "value").alias("feature"), "count"))


def frequency_index(impressions: DataFrame, single_columns) -> DataFrame:
    """Index of each whole value of single-valued columns by descending count, then value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                      for c in single_columns])
    counted = (impressions.select(F.explode(cells).alias("_c"))
               .filter(F.col("_c.value").isNotNull())
               .groupBy(F.col("_c.column").alias("column"), F.col("_c.value").alias("value"))
               .agg(F.count(F.lit(1)).alias("count")))
    ranked = position_in_group(counted, ["column"], [F.desc("count"), F.asc("value")], "index")
    return ranked.select("column", "value", "count", F.col("index").cast("int").alias("index"))


def merge_vocabularies(saved: DataFrame, new_words: DataFrame) -> DataFrame:
    """Saved (column, value, index) extended with new words after each column's largest index."""
    saved = saved.select("column", "value", "index")
    fresh = new_words.select("column", "value").distinct().join(
        saved.select("column", "value"), ["column", "value"], "left_anti")
    ranked = position_in_group(fresh, ["column"], [F.asc("value")], "_pos")
    top = saved.groupBy("column").agg(F.max("index").alias("_max"))
    appended = (ranked.join(top, "column", "left")
                .select("column", "value",
                        (F.coalesce("_max", F.lit(-1)) + 1 + F.col("_pos")).cast("int").alias("index"),
                        F.lit(True).alias("is_new")))
    return saved.withColumn("is_new", F.lit(False)).unionByName(appended)


def oversample_positives(labels: DataFrame, bias: int = 99) -> DataFrame:
    """Each labelled-1 row repeated ``bias + 1`` times (copy 1..bias+1), others once."""
    return labels.select("cid", "day", "label",
                         F.explode(F.sequence(F.lit(1), F.col("label") * bias + 1)).alias("copy")
                         ).withColumn("copy", F.col("copy").cast("int"))


def feature_names(vocab_index: DataFrame) -> DataFrame:
    """(feature_index, feature) with feature = column ``&&`` word."""
    return vocab_index.select("feature_index",
                              F.concat_ws(NAME_SEPARATOR, "column", "value").alias("feature"))
