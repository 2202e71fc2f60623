"""Rate-table jobs: cross counts, rates, merges, day-by-day state, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators import crosses
from adweave.operators.clicks import click_weights as weights_of
from adweave.plans.common import TRAIN_BEFORE, before, from_day, impressions, out_dir, table, weights
from adweave.plans.count_state import CountState
from adweave.sinks.tables import TableSet, new_version, write_parquet
from adweave.sources.logs import parse_impression_lines


def cross_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosses.cross_counts(impressions(spark, data_dir), weights(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosses.cross_rates(cross_feature_counts(spark, data_dir))


def cross_count_json_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Key-joined count export, written as JSON lines."""
    root = out_dir(spark, "cross_count_json_export", output)
    rows = crosses.counts_to_json_rows(cross_feature_counts(spark, data_dir))
    rows.write.mode("overwrite").json(f"{root}/json_full")
    return spark.read.schema("key string, counts array<bigint>").json(f"{root}/json_full")


def train_rate_tables(spark: SparkSession, impression_rows: DataFrame, conversions: DataFrame,
                      tables_root: str) -> DataFrame:
    """Count crosses of parsed impression rows, add them to the saved counts, write counts and rates.

    The counts saved under ``tables_root`` by earlier runs stay as they are, and the new ones are written beside them
    (see ``CountState``).  Counts and rates take force together, after both are written.  Returns every cross with its
    rate (null without clicks), read back from the written counts.
    """
    state = CountState(spark, tables_root)
    version, tables = state.write(crosses.cross_counts(impression_rows, weights_of(conversions)))
    counts = state.read(tables)
    state.store.write(version, "rates", crosses.cross_rates(counts))
    state.commit(version, tables, ["counts", "rates"])
    return crosses.with_rate(counts)


def cross_rate_training(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """The whole rate-table job from raw impression lines and click lines."""
    root = out_dir(spark, "cross_rate_training", tables_root)
    rows = parse_impression_lines(table(spark, data_dir, "impression_lines"))
    return train_rate_tables(spark, rows, table(spark, data_dir, "conversions"), root)


def merge_saved_counts(spark: SparkSession, saved_path: str, new_impressions: DataFrame,
                       click_weights: DataFrame, output: str) -> DataFrame:
    """Add the counts of new impressions to a saved count table and write the result.

    The merged table goes to a new folder, so the saved table stays whole if
    the write fails.
    """
    saved = spark.read.parquet(saved_path)
    merged = crosses.merge_counts(saved, crosses.cross_counts(new_impressions, click_weights))
    write_parquet(merged, output)
    return spark.read.parquet(output)


def daily_cross_count_rollup(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Cross counts built day by day, with the state saved per day and resumable.

    The saved state is a table of per-day cross counts partitioned by day plus
    a commit log with one row per finished day; the state after day d is the
    sum of the partitions up to d.  A run counts the days not yet
    committed in one distributed job, replaces just their partitions and then
    commits them day by day.  A commit also names the newest arrival that was counted: a day that got
    late impressions since is counted anew, which replaces its partition.  The report (crosses, clicks and shows of
    the state after each day) is computed from the saved partitions in one
    pass: a cross enters the state on the first day it occurs.
    """
    imp = impressions(spark, data_dir)
    w = weights(spark, data_dir)
    root = out_dir(spark, "daily_cross_count_rollup", state_root)
    store = TableSet(spark, root)
    daily_path = f"{root}/daily"
    log = store.commits()
    finished = set() if log is None else {r["tag"] for r in log.select("tag").distinct().collect()}
    arrived = imp.groupBy("day").agg(F.count("*").alias("n"), F.max("received_at").cast("string").alias("newest"))
    tags = {r["day"]: f"{r['day']} {r['n']} {r['newest']}" for r in arrived.orderBy("day").collect()}
    days = list(tags)
    pending = [d for d in days if tags[d] not in finished]
    if pending:
        rows = imp.filter(F.col("day").isin(pending))
        counted = crosses.explode_crosses(_weighted_with_day(rows, w), ["day", "_clicks", "_shows"])
        daily = (counted.groupBy("day", *crosses.CROSS_KEY)
                 .agg(F.sum("_clicks").alias("clicks"), F.sum("_shows").alias("shows")))
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(daily_path))
        for day in pending:  # a stopped run goes on after the last day saved here
            store.commit(new_version(), ["daily"], tags[day])
    schema = crosses.cross_counts(imp, w).schema.add("day", "date")
    daily = spark.read.schema(schema).parquet(daily_path) if days else spark.createDataFrame([], schema)
    return rollup_report(daily, days)


_FEATURES = crosses.USER_COLUMNS + crosses.AD_COLUMNS


def _weighted_with_day(rows: DataFrame, w: DataFrame) -> DataFrame:
    ww = w.select("cid", F.col("weight").alias("_w"))
    return (rows.select("cid", "day", *_FEATURES).join(ww, "cid", "left")
            .select("day", *_FEATURES,
                    F.coalesce("_w", F.lit(0)).cast("long").alias("_clicks"),
                    F.coalesce("_w", F.lit(1)).cast("long").alias("_shows")))


def rollup_report(daily: DataFrame, days) -> DataFrame:
    """Per day: number of crosses, clicks and shows of the cumulative state after it."""
    from pyspark.sql import Window
    spark = daily.sparkSession
    daily = daily.withColumn("day", F.col("day").cast("date")).filter(F.col("day").isin(list(days)))
    firsts = (daily.groupBy(*crosses.CROSS_KEY).agg(F.min("day").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("new_crosses")))
    totals = daily.groupBy("day").agg(F.sum("clicks").alias("d_clicks"), F.sum("shows").alias("d_shows"))
    all_days = spark.createDataFrame([(d,) for d in days], "day date")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # The running sums are over one row per day, a table as long as the calendar.
    return (all_days.join(firsts, "day", "left").join(totals, "day", "left")
            .select("day",
                    F.coalesce(F.sum("new_crosses").over(upto), F.lit(0)).cast("long").alias("crosses"),
                    F.coalesce(F.sum("d_clicks").over(upto), F.lit(0)).cast("long").alias("clicks"),
                    F.coalesce(F.sum("d_shows").over(upto), F.lit(0)).cast("long").alias("shows")))


def cross_rate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosses.score_by_clicks(impressions(spark, data_dir), weights(spark, data_dir)).drop("weight")


def cross_count_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosses.score_by_clicks(impressions(spark, data_dir), weights(spark, data_dir), unclicked=True).drop("weight")


def cross_rate_scoring_by_day(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE,
                              output: str | None = None) -> DataFrame:
    """Score the days from ``train_before`` on with the rates of the days before; one score table per day."""
    root = out_dir(spark, "cross_rate_scoring_by_day", output)
    imp = impressions(spark, data_dir)
    write_parquet(crosses.cross_rates(crosses.cross_counts(before(imp, train_before), weights(spark, data_dir))), f"{root}/rates")
    scores = crosses.score_rows(from_day(imp, train_before), spark.read.parquet(f"{root}/rates"))
    write_parquet(scores.repartition("day", F.pmod(F.xxhash64("cid"), F.lit(16))), f"{root}/scores", ["day"])
    schema = "cid string, matched int, score double, day date"
    return spark.read.schema(schema).parquet(f"{root}/scores").select("cid", "day", "matched", "score")
