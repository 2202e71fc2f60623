"""Click weights, click ids and impression labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.sources.logs import click_lines, conversion_ids


def click_weights(conversions: DataFrame) -> DataFrame:
    """One weight per clicked id: the largest lag weight, else 1 for plain clicks only.

    The group-by runs a partial aggregation before the shuffle, so a hot id
    (one that names a large share of all lines) is combined map-side.
    """
    lines = click_lines(conversions)
    return (lines.groupBy("cid")
            .agg(F.max("weight").alias("_maxw"),
                 F.sum(F.col("is_lag").cast("long")).alias("lag_lines"),
                 F.sum((~F.col("is_lag")).cast("long")).alias("plain_lines"))
            .select("cid", F.coalesce("_maxw", F.lit(1)).cast("int").alias("weight"),
                    "lag_lines", "plain_lines"))


def click_ids(conversions: DataFrame) -> DataFrame:
    """Distinct ids of nonblank conversion lines with line count and first/last day."""
    return (conversion_ids(conversions).groupBy("cid")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.min("conv_day").alias("first_day"),
                 F.max("conv_day").alias("last_day")))


def conversion_lag_buckets(conversions: DataFrame) -> DataFrame:
    """Valid click lines and distinct ids per weight class (null = plain click)."""
    return (click_lines(conversions).groupBy("weight")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("cid").alias("ids"))
            .select(F.col("weight").cast("int"), "lines", "ids"))


def label_by_clicks(impressions: DataFrame, weights: DataFrame,
                    keep=("cid", "day")) -> DataFrame:
    """Impression rows with ``label`` (id clicked) and ``weight`` (0 when not).

    ``weights`` has one row per cid, so the left join never duplicates an
    impression; adaptive execution broadcasts it when its measured size allows.
    """
    w = weights.select("cid", F.col("weight").alias("_w"))
    return (impressions.select(*keep).join(w, "cid", "left")
            .select(*keep,
                    F.col("_w").isNotNull().cast("int").alias("label"),
                    F.coalesce("_w", F.lit(0)).cast("int").alias("weight")))


def conversion_days(conversions: DataFrame) -> DataFrame:
    """Per id, the ascending array of distinct days it converted on.

    The array is bounded by the number of log days, whatever the number of
    lines of a hot id, so joining it to impressions is one row per id.
    """
    return (conversion_ids(conversions).select("cid", "conv_day").distinct()
            .groupBy("cid").agg(F.array_sort(F.collect_list("conv_day")).alias("conv_days")))


def _first_lag_days(impressions: DataFrame, conversions: DataFrame, keep) -> DataFrame:
    days = conversion_days(conversions)
    lag = F.aggregate(
        F.filter("conv_days", lambda d: d >= F.col("day")),
        F.lit(None).cast("int"),
        lambda acc, d: F.coalesce(F.least(acc, F.datediff(d, F.col("day"))),
                                  F.datediff(d, F.col("day"))))
    return (impressions.select(*keep).join(days, "cid", "left")
            .withColumn("first_lag_days", lag).drop("conv_days"))


def attribution_labels(impressions: DataFrame, conversions: DataFrame, window_days: int = 1,
                       start=None, end=None, keep=("cid", "day")) -> DataFrame:
    """Label 1 when the id converts on the impression day or within ``window_days`` after.

    The conversion day is the day of the log file.  Impression rows keep their
    repeats.  The plan is one equi-join on ``cid`` against the per-id day
    arrays, with the window test as an array expression.
    """
    imp = impressions
    if start is not None:
        imp = imp.filter(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        imp = imp.filter(F.col("day") <= F.lit(end).cast("date"))
    keep = list(keep)
    lagged = _first_lag_days(imp, conversions, keep)
    label = (F.col("first_lag_days").isNotNull()
             & (F.col("first_lag_days") <= F.lit(window_days))).cast("int")
    return lagged.select(*keep, label.alias("label"))


def attribution_window_sweep(impressions: DataFrame, conversions: DataFrame,
                             max_window: int = 7) -> DataFrame:
    """Share of impression rows labelled converted for each window 0..max_window.

    One join computes each row's first conversion lag; every window's count is
    then one conditional sum in the same aggregation.
    """
    lagged = _first_lag_days(impressions, conversions, ["cid", "day"])
    aggs = [F.count(F.lit(1)).alias("impressions")]
    for n in range(max_window + 1):
        aggs.append(F.sum((F.col("first_lag_days") <= n).cast("long")).alias(f"l{n}"))
    totals = lagged.agg(*aggs)
    stack = ", ".join(f"{n}, coalesce(l{n}, 0L)" for n in range(max_window + 1))
    return (totals.selectExpr("impressions", f"stack({max_window + 1}, {stack}) as (window_days, labelled)")
            .select(F.col("window_days").cast("int"), "impressions", "labelled",
                    F.try_divide("labelled", "impressions").alias("share")))


def daily_conversion_share(impressions: DataFrame, conversions: DataFrame,
                           window_days: int = 1) -> DataFrame:
    """Per impression day: rows, distinct ids, converted rows and their share."""
    labels = attribution_labels(impressions, conversions, window_days)
    return (labels.groupBy("day")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.countDistinct("cid").alias("distinct_ids"),
                 F.sum("label").cast("long").alias("converted"))
            .withColumn("share", F.col("converted") / F.col("impressions")))
