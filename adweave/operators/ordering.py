"""Positions and running sums within groups without one task per group.

A window partitioned by a group key sends the whole group to one task, which
stalls a job when one key holds a large share of all rows.  Here the rows are
range-partitioned on (group, order) instead, so a large group is spread over
many partitions; each partition numbers its rows locally, and the totals of
earlier partitions of the same group are added as offsets.  The offsets table
has one row per (partition, group), so it stays small beside the data.

The range-partitioned rows are read twice (local numbering and partition
totals), and the two reads must see the same partition of every row.  Column
pruning gives the two reads different plans, and each would sample its own
range bounds, so the partitioned rows are checkpointed once into the session's
checkpoint folder and both reads use that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweave.session import ensure_checkpoint_dir


def _sort_cols(order):
    return [F.col(o) if isinstance(o, str) else o for o in order]


def exclusive_running_sum(df: DataFrame, group_cols, order, value: Column | str | None,
                          out_col: str, partitions: int | None = None,
                          total_col: str | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over the rows before each row in its group.

    ``order`` is a list of column names or sort Columns (``F.desc(...)``) that
    must be a total order on the rows that matter; rows equal in it may appear
    in any order among themselves.  With ``value=None`` the result is the
    0-based position of the row in its group.  With ``total_col`` the sum of
    ``value`` over the whole group (its row count when ``value`` is None) is
    added as well, taken from the small per-partition totals.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.lit(1).cast("long") if value is None else (F.col(value) if isinstance(value, str) else value)
    sort = [F.col(g) for g in group_cols] + _sort_cols(order)
    ranged = (df.withColumn("_v", v.cast("long") if value is None else v)
              .repartitionByRange(n, *sort)
              .withColumn("_pid", F.spark_partition_id()))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    local_w = (Window.partitionBy("_pid", *group_cols).orderBy(*_sort_cols(order))
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_v").over(local_w), F.lit(0)))
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum("_v").alias("_part"))
    off_w = (Window.partitionBy(*group_cols).orderBy("_pid")
             .rowsBetween(Window.unboundedPreceding, -1))
    extra = [F.sum("_part").over(Window.partitionBy(*group_cols)).alias(total_col)] if total_col else []
    offsets = totals.select("_pid", *group_cols,
                            F.coalesce(F.sum("_part").over(off_w), F.lit(0)).alias("_off"), *extra)
    joined = local.join(offsets, ["_pid", *group_cols], "inner")
    return (joined.withColumn(out_col, F.col("_local") + F.col("_off"))
            .drop("_v", "_pid", "_local", "_off"))


def position_in_group(df: DataFrame, group_cols, order, out_col: str,
                      partitions: int | None = None, size_col: str | None = None) -> DataFrame:
    """0-based position of each row in its group under ``order``; ``size_col`` adds the group size."""
    return exclusive_running_sum(df, group_cols, order, None, out_col, partitions, size_col)


def top_per_group(df: DataFrame, group_cols, order, n: int, out_col: str = "position") -> DataFrame:
    """First ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= n`` plans as a window group limit, which keeps only the
    ``n`` best rows of each group per partition before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_sort_cols(order))
    return (df.withColumn(out_col, F.row_number().over(w))
            .filter(F.col(out_col) <= n)
            .withColumn(out_col, F.col(out_col).cast("int")))
