"""Keyword index: search-result parsing, app counts, norms, reverse index, heat, names.

The index is kept in long form (one row per keyword and app) rather than as
nested maps, so every lookup of the expansion job is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.text import brace_items

TOP_NUM = 200
MIN_PRITY = 4605


def check_two_fields(searches: DataFrame, first: str = "kwid", second: str = "applist") -> DataFrame:
    """Refuse a source that does not carry exactly the two fields the index reads."""
    names = set(searches.columns)
    missing = [c for c in (first, second) if c not in names]
    if missing:
        raise ValueError(f"search source lacks field(s) {missing}: {searches.columns}")
    return searches


def parse_search_results(searches: DataFrame, top_num: int = TOP_NUM) -> DataFrame:
    """Ranked (kwid, crawled_at, position, app) rows of each crawl, cut to ``top_num``.

    Positions are 1-based in the list before empty items are dropped.
    """
    check_two_fields(searches)
    items = F.slice(brace_items("applist"), 1, top_num)
    return (searches.filter(F.col("applist").isNotNull())
            .select("kwid", "crawled_at", F.posexplode(items).alias("_pos", "app"))
            .filter(F.col("app") != "")
            .select("kwid", "crawled_at", (F.col("_pos") + 1).cast("int").alias("position"), "app"))


def search_result_quarantine(searches: DataFrame) -> DataFrame:
    """Crawls whose app list is not a well-formed brace list, with the reason."""
    a = F.col("applist")
    items = brace_items(a)
    reason = (F.when(a.isNull(), F.lit("null"))
              .when((F.length(a) < 2) | ~a.startswith("{") | ~a.endswith("}"), F.lit("braces"))
              .when((a != "{}") & F.exists(items, lambda x: x == ""), F.lit("empty_item"))
              .when(F.exists(items, lambda x: x.rlike(r"^[ \t]|[ \t]$")), F.lit("blank_item")))
    return (searches.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("kwid", "crawled_at", "reason", "applist"))


def keyword_app_counts(parsed: DataFrame) -> DataFrame:
    """How often each app appears in a keyword's cut results over all crawls."""
    return parsed.groupBy("kwid", "app").agg(F.count(F.lit(1)).alias("cnt"))


def keyword_norms(kw_app: DataFrame) -> DataFrame:
    """Euclidean norm of each keyword's app-count vector and its number of apps."""
    return (kw_app.groupBy("kwid")
            .agg(F.count(F.lit(1)).alias("apps"),
                 F.sqrt(F.sum(F.col("cnt").cast("double") * F.col("cnt"))).alias("norm")))


def app_keyword_sets(kw_app: DataFrame) -> DataFrame:
    """Reverse index: per app the sorted distinct keywords listing it."""
    return (kw_app.select("app", "kwid").distinct().groupBy("app")
            .agg(F.array_sort(F.collect_list("kwid")).alias("kwids"))
            .withColumn("n_kwids", F.size("kwids").cast("int")))


def keyword_heat(heat_hints: DataFrame) -> DataFrame:
    """Average heat per keyword: floor of the sum of non-null hints over their count."""
    s, n = F.col("_sum"), F.col("hints")
    return (heat_hints.filter(F.col("hint").isNotNull()).groupBy("kwid")
            .agg(F.count(F.lit(1)).alias("hints"), F.sum("hint").alias("_sum"))
            .select("kwid", "hints", ((s - F.pmod(s, n)) / n).cast("long").alias("heat")))


def keyword_name_by_id(keywords: DataFrame) -> DataFrame:
    """One name per id: the greatest of its names; null only when it has no other."""
    return keywords.groupBy("kwid").agg(F.max("kw").alias("kw"))


def keyword_id_by_name(keywords: DataFrame) -> DataFrame:
    """One id per name: the largest id compared as a number; null names skipped."""
    num = F.col("kwid").try_cast("decimal(38,0)")
    return (keywords.filter(F.col("kw").isNotNull()).select("kw", "kwid").distinct()
            .groupBy("kw")
            .agg(F.max_by("kwid", F.struct(num.alias("n"), F.col("kwid").alias("t"))).alias("kwid"),
                 F.count(F.lit(1)).cast("int").alias("ids")))


def heat_hint_audit(heat_hints: DataFrame, keywords: DataFrame, heat: DataFrame,
                    min_prity: int = MIN_PRITY) -> DataFrame:
    """Per keyword of the heat table: rows, null and non-positive hints, known, passes."""
    known = keywords.select("kwid").distinct().withColumn("known", F.lit(True))
    h = F.col("hint")
    return (heat_hints.groupBy("kwid")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(h.isNull().cast("long")).alias("null_hints"),
                 F.sum(F.coalesce((h <= 0).cast("long"), F.lit(0))).alias("nonpositive"))
            .join(known, "kwid", "left")
            .join(heat.select("kwid", "heat"), "kwid", "left")
            .select("kwid", "rows", "null_hints", "nonpositive",
                    F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce(F.col("heat") >= min_prity, F.lit(False)).alias("passes")))
