"""Evaluation jobs: profile ranking of clicks and score quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators import crosses, metrics, ranking
from adweave.plans.common import TRAIN_BEFORE, from_day, impressions, out_dir, weights
from adweave.sinks.tables import write_parquet


def profile_click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.profile_click_summary(impressions(spark, data_dir), weights(spark, data_dir))


def profile_click_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    imp, w = impressions(spark, data_dir), weights(spark, data_dir)
    return ranking.profile_click_ranks(imp, crosses.score_by_clicks(imp, w), w)


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_histogram(profile_click_ranks(spark, data_dir))


def profile_rank_evaluation(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE,
                            output: str | None = None) -> DataFrame:
    """Rates from the training days, ranks and histogram over the evaluated days, both written."""
    imp = impressions(spark, data_dir)
    w = weights(spark, data_dir)
    root = out_dir(spark, "profile_rank_evaluation", output)
    early = F.col("day") < F.lit(train_before).cast("date")
    scores = crosses.score_by_clicks(imp, w, counted=early, scored=~early)
    ranks = ranking.profile_click_ranks(from_day(imp, train_before), scores, w)
    write_parquet(ranks, f"{root}/ranks")
    hist = ranking.rank_histogram(spark.read.parquet(f"{root}/ranks"))
    write_parquet(hist, f"{root}/histogram")
    return spark.read.parquet(f"{root}/histogram")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows with click label and cross-rate score; rows without a score left out."""
    scores = crosses.score_by_clicks(impressions(spark, data_dir), weights(spark, data_dir))
    return scores.filter(F.col("score").isNotNull()).select("cid", F.col("weight").isNotNull().cast("int").alias("label"), "score")


def pairwise_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pairwise_auc(scored_rows(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(scored_rows(spark, data_dir))


def log_loss_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss_plain(scored_rows(spark, data_dir))


def log_loss_predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss_predicted_class(scored_rows(spark, data_dir))


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_squared_error(scored_rows(spark, data_dir))
