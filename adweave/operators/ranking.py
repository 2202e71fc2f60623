"""User profiles, rank of clicked impressions within a profile, rank histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.operators.ordering import position_in_group
from adweave.sources.tables import AD_COLUMNS, USER_COLUMNS

BUCKETS = 20


def profile_key(columns=USER_COLUMNS):
    """The user columns joined with commas, a null counting as the empty string."""
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def ad_key(columns=AD_COLUMNS):
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def profile_click_summary(impressions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per profile: impression rows, clicked rows, whether any is clicked."""
    w = weights.select("cid", F.lit(1).alias("_c"))
    return (impressions.select("cid", profile_key().alias("profile"))
            .join(w, "cid", "left")
            .groupBy("profile")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count("_c").alias("clicked"))
            .withColumn("has_click", F.col("clicked") > 0))


def profile_click_ranks(impressions: DataFrame, scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Rank of each clicked row among the scored rows of its profile.

    Only profiles with a clicked row count.  Rows without a score are dropped
    before ranking and sizing.  Order in a profile: score descending, weight
    ascending, ad text ascending, cid ascending; rank is 0-based and size is
    the number of scored rows of the profile.  The position is computed with a
    range-partitioned running count, so one large profile is ranked by many
    tasks.
    """
    w = weights.select("cid", F.col("weight").alias("_w"))
    # Most profiles have no click.  A hash of the profile is enough to leave them out early: one that stays
    # by a collision has no clicked row to return.
    hashed = F.xxhash64(profile_key()).alias("_hash")
    clicked = (impressions.select("cid", hashed).join(w.filter(F.col("_w") > 0), "cid", "left_semi")
               .select("_hash").distinct())
    base = (impressions.select("cid", profile_key().alias("profile"), ad_key().alias("ad"), hashed)
            .join(clicked, "_hash", "left_semi").drop("_hash")
            .join(w, "cid", "left")
            .withColumn("weight", F.coalesce("_w", F.lit(0)).cast("int")).drop("_w"))
    # Scores are per id (copies of an id are equal), so one row per id is joined.
    per_id = scores.select("cid", "score").dropDuplicates(["cid"])
    scored = (base.join(per_id, "cid", "inner")
              .filter(F.col("score").isNotNull()))
    ranked = position_in_group(scored, ["profile"],
                               [F.desc("score"), F.asc("weight"), F.asc("ad"), F.asc("cid")],
                               "rank", size_col="size")
    return (ranked.filter(F.col("weight") > 0)
            .select("cid", "profile", "score", "weight",
                    F.col("rank").cast("int").alias("rank"), F.col("size").cast("int").alias("size")))


def rank_histogram(ranks: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Share of clicked rows in each of ``buckets`` equal parts of the profile ranking."""
    spark = ranks.sparkSession
    counted = (ranks.select(F.floor(F.col("rank") / F.col("size") * buckets).cast("int").alias("bucket"))
               .groupBy("bucket").agg(F.count(F.lit(1)).alias("clicked_rows")))
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    step = 100 // buckets
    joined = all_buckets.join(counted, "bucket", "left").withColumn(
        "clicked_rows", F.coalesce("clicked_rows", F.lit(0)).cast("long"))
    # A window over the fixed bucket rows carries the total to each of them.
    return (joined.withColumn("_t", F.sum("clicked_rows").over(Window.partitionBy()))
            .select("bucket", (F.lit(step) * (F.col("bucket") + 1)).cast("int").alias("upper_pct"),
                    "clicked_rows",
                    F.when(F.col("_t") > 0, F.col("clicked_rows") / F.col("_t"))
                    .otherwise(F.lit(0.0)).alias("share")))
