"""Cross-feature click counts, rates, merges and rate scoring.

A cross is (user column, ad column, user word, ad word).  Every impression
contributes one count to each cross formed by a word of each of the 15 user
columns and a word of each of the 4 ad columns, so a row expands into about
sixty crosses.  Only the 19 feature columns and the id are read, the
expansion is one generator over arrays of structs, and the counts go through
a partial (map-side) aggregation before the shuffle, so the shuffle carries
distinct crosses per task, not expanded rows.  A hot feature value (one app on
a tenth of all rows) is summed map-side as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.text import split_bar
from adweave.operators.slice_scores import ask_slice, count_slice, score_clicked_slice, score_slice
from adweave.sources.tables import AD_COLUMNS, USER_COLUMNS

CROSS_KEY = ["cf", "af", "cv", "av"]
#: A cross by two 64-bit hashes, of the user column with its word and of the ad column with its word.
HASHED_KEY = ["user", "ad"]
KEY_SEPARATOR = "&&"
#: Impressions that are scored together in one task.
ROWS_PER_SLICE = 250_000


def _cells(columns, name_alias: str, words_alias: str):
    """Array of struct(column name, bar-split words), one element per column."""
    return F.array(*[F.struct(F.lit(c).alias(name_alias), split_bar(c).alias(words_alias))
                     for c in columns])


def explode_crosses(df: DataFrame, keep, user_columns=USER_COLUMNS,
                    ad_columns=AD_COLUMNS) -> DataFrame:
    """One row per cross of each input row: ``keep`` columns plus cf, af, cv, av.

    Four plain generators (ad cells, ad words, user cells, user words) keep
    the expansion inside generated code; the ad side is expanded first since
    it is the narrower one.
    """
    keep = list(keep)
    ads = (df.select(*keep, *user_columns, F.explode(_cells(ad_columns, "af", "_aw")).alias("_a"))
           .select(*keep, *user_columns, F.col("_a.af").alias("af"),
                   F.explode("_a._aw").alias("av")))
    users = (ads.select(*keep, "af", "av", F.explode(_cells(user_columns, "cf", "_uw")).alias("_u"))
             .select(*keep, "af", "av", F.col("_u.cf").alias("cf"),
                     F.explode("_u._uw").alias("cv")))
    return users.select(*keep, "cf", "af", "cv", "av")


def weighted_impressions(impressions: DataFrame, weights: DataFrame,
                         user_columns=USER_COLUMNS, ad_columns=AD_COLUMNS) -> DataFrame:
    """Feature columns of each impression with its click and show increments.

    clicks = w or 0, shows = w or 1, where w is the click weight of the id.
    """
    w = weights.select("cid", F.col("weight").alias("_w"))
    return (impressions.select("cid", *user_columns, *ad_columns)
            .join(w, "cid", "left")
            .select(*user_columns, *ad_columns,
                    F.coalesce("_w", F.lit(0)).cast("long").alias("_clicks"),
                    F.coalesce("_w", F.lit(1)).cast("long").alias("_shows")))


def cross_counts(impressions: DataFrame, weights: DataFrame, user_columns=USER_COLUMNS,
                 ad_columns=AD_COLUMNS, hashed: bool = False) -> DataFrame:
    """Weighted clicks and shows per cross over all impression rows (repeats counted).

    With ``hashed`` a cross is given by ``HASHED_KEY``, which is all that scoring needs.
    """
    if hashed:
        return _hashed_counts(impressions, weights, user_columns, ad_columns)
    rows = weighted_impressions(impressions, weights, user_columns, ad_columns)
    return (explode_crosses(rows, ["_clicks", "_shows"], user_columns, ad_columns)
            .groupBy(*CROSS_KEY)
            .agg(F.sum("_clicks").alias("clicks"), F.sum("_shows").alias("shows")))


def _hashed_counts(impressions: DataFrame, weights: DataFrame, user_columns, ad_columns) -> DataFrame:
    """Each slice of impressions is counted in one task, next to the click weights of its ids.

    So neither words nor the crosses of single rows are shuffled.  ``score_rows`` deals the same impressions in the same
    way, and Spark then shuffles them once for both.
    """
    rows = sliced_words(impressions, user_columns, ad_columns)
    return (_slice_counts(rows, weights.select("cid", "weight", _slice_of("cid", _slices(impressions))))
            .groupBy(*HASHED_KEY).agg(F.sum("clicks").alias("clicks"), F.sum("shows").alias("shows")))


def _slice_counts(rows: DataFrame, clicked: DataFrame) -> DataFrame:
    return (rows.groupBy("slice").cogroup(clicked.groupBy("slice"))
            .applyInArrow(count_slice, "slice int, user long, ad long, clicks long, shows long"))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Add count tables per cross; a cross missing in a table counts 0, 0."""
    union = tables[0].select(*CROSS_KEY, "clicks", "shows")
    for t in tables[1:]:
        union = union.unionByName(t.select(*CROSS_KEY, "clicks", "shows"))
    return (union.groupBy(*CROSS_KEY)
            .agg(F.sum("clicks").cast("long").alias("clicks"),
                 F.sum("shows").cast("long").alias("shows")))


def _key(counts: DataFrame) -> list[str]:
    return HASHED_KEY if "user" in counts.columns else CROSS_KEY


def cross_rates(counts: DataFrame) -> DataFrame:
    """Crosses with at least one click and their rate clicks / shows."""
    return (counts.filter(F.col("clicks") != 0)
            .select(*_key(counts), "clicks", "shows",
                    (F.col("clicks") / F.col("shows")).alias("ctr")))


def with_rate(counts: DataFrame) -> DataFrame:
    """All crosses with ``ctr``; null where a cross has no click."""
    return counts.select(*CROSS_KEY, "clicks", "shows",
                         F.when(F.col("clicks") != 0,
                                F.col("clicks") / F.col("shows")).alias("ctr"))


def counts_to_json_rows(counts: DataFrame) -> DataFrame:
    """Key-joined export: ``cf&&af&&cv&&av`` and the array [clicks, shows]."""
    return counts.select(F.concat_ws(KEY_SEPARATOR, *CROSS_KEY).alias("key"),
                         F.array(F.col("clicks").cast("long"),
                                 F.col("shows").cast("long")).alias("counts"))


def json_rows_to_counts(rows: DataFrame) -> DataFrame:
    """Inverse of ``counts_to_json_rows`` for keys whose words hold no ``&&``."""
    parts = F.split("key", KEY_SEPARATOR, 4)
    return rows.select(*[parts[i].alias(k) for i, k in enumerate(CROSS_KEY)],
                       F.col("counts")[0].alias("clicks"), F.col("counts")[1].alias("shows"))


def _word_hashes(columns) -> Column:
    """Hashes of all (column, word) pairs of a row."""
    hashes = lambda c: F.transform(split_bar(c), lambda word: F.xxhash64(F.lit(c), word))
    return F.flatten(F.array(*map(hashes, columns)))


def _slices(impressions: DataFrame) -> int:
    return max(impressions.sparkSession.sparkContext.defaultParallelism, -(-impressions.count() // ROWS_PER_SLICE))


def _slice_of(cid: str, slices: int) -> Column:
    return F.pmod(F.xxhash64(cid), F.lit(slices)).cast("int").alias("slice")


def sliced_words(impressions: DataFrame, user_columns=USER_COLUMNS, ad_columns=AD_COLUMNS,
                 counted: Column | None = None, scored: Column | None = None) -> DataFrame:
    """``cid, day``, the hashed words ``users`` and ``ads`` of each row, the ``slice`` it is dealt to, and what it is for.

    Without a condition all rows are ``counted``, and all are ``scored``.
    """
    flag = lambda condition, name: (F.lit(True) if condition is None else condition).alias(name)
    return impressions.select("cid", "day", _word_hashes(user_columns).alias("users"), _word_hashes(ad_columns).alias("ads"),
                              _slice_of("cid", _slices(impressions)), flag(counted, "counted"), flag(scored, "scored"))


def slice_crosses(rows: DataFrame) -> DataFrame:
    """The different crosses of each slice: ``slice, user, ad``."""
    return rows.groupBy("slice").applyInArrow(ask_slice, "slice int, user long, ad long")


def score_rows(impressions: DataFrame, lookup: DataFrame, value_col: str = "ctr",
               user_columns=USER_COLUMNS, ad_columns=AD_COLUMNS) -> DataFrame:
    """Score each impression row by the mean ``value_col`` of its crosses found in ``lookup``.

    ``matched`` counts the crosses found (repeats counted), ``score`` is null when none is.  The rows are dealt to
    slices, and each slice asks once for every different cross in it.  So neither the many crosses of each row
    nor the whole lookup table are shuffled to a task, and a cross that most rows have is no hot key.
    A cross is known by ``HASHED_KEY``, which ``lookup`` may have in place of the names.
    """
    rows = sliced_words(impressions, user_columns, ad_columns)
    if "user" not in lookup.columns:
        lookup = lookup.select(F.xxhash64("cf", "cv").alias("user"), F.xxhash64("af", "av").alias("ad"), value_col)
    table = lookup.filter(F.col(value_col).isNotNull()).select(*HASHED_KEY, F.col(value_col).alias("rate"))
    rates = slice_crosses(rows).join(table, ["user", "ad"]).select(F.col("slice").alias("of"), "user", "ad", "rate")
    return (rows.groupBy("slice").cogroup(rates.groupBy("of"))
            .applyInArrow(score_slice, "cid string, day date, matched int, score double"))


def score_by_clicks(impressions: DataFrame, weights: DataFrame, counted: Column | None = None, scored: Column | None = None,
                    unclicked: bool = False) -> DataFrame:
    """Score impressions with the click rates of the crosses of impressions: ``cid, day, matched, score, weight``.

    The rates come from the rows that are ``counted``, and the ``scored`` ones get a score; without a condition all are.  With
    ``unclicked`` a cross without clicks has rate 0, else it has none.  ``weight`` is the click weight of the id, null without a click.

    The result is that of ``score_rows`` with the rates of ``cross_counts``.  But each slice of impressions sends its counts
    once and gets the rates of its crosses back, so it needn't ask for them apart, and clicks aren't joined with the scores again.
    """
    rows = sliced_words(impressions, counted=counted, scored=scored)
    clicked = weights.select("cid", "weight", _slice_of("cid", _slices(impressions)))
    # A cross has at most one row for each slice.
    cross = Window.partitionBy(*HASHED_KEY)
    counts = _slice_counts(rows, clicked).select("slice", *HASHED_KEY, F.sum("clicks").over(cross).alias("clicks"), F.sum("shows").over(cross).alias("shows"))
    rates = (counts.filter(F.col("slice").isNotNull() & (F.col("shows" if unclicked else "clicks") != 0))
             .select("slice", *HASHED_KEY, (F.col("clicks") / F.col("shows")).alias("rate")))
    found = rates.unionByName(clicked, allowMissingColumns=True).withColumnRenamed("slice", "of")
    return (rows.groupBy("slice").cogroup(found.groupBy("of"))
            .applyInArrow(score_clicked_slice, "cid string, day date, matched int, score double, weight int"))


def count_rate_lookup(counts: DataFrame) -> DataFrame:
    """Full count table as a lookup with rate clicks / shows (0 for crosses without clicks)."""
    return counts.select(*_key(counts), (F.col("clicks") / F.col("shows")).alias("ctr"))
