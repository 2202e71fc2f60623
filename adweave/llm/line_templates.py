"""Lines that recur across documents, found by a log-template tree and dropped.

Each line walks down a tree of fixed depth: first its number of words, then its leading words.
Digits are variable from the start.  In a leaf, the lines are taken by how often they occur, most first.
A line that agrees with a template in most of the words after the leading ones belongs to it, and the words
that differ are variable fields; any other line becomes a further template of the leaf.  Lines of a few words
have no variable fields, not even digits: "Chapter 3" isn't "Chapter 4".  A line stays in the first document
that has its template and is dropped from all later ones.

Everything is built from DataFrame functions, so it runs inside the JVM.  Lines are shuffled as hashes,
never as text, and word by word only to compare the lines of leaves that have several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.session import ensure_checkpoint_dir

LEADING_WORDS = 3
#: Lines of fewer words only match exactly.
LEAST_WORDS = 4
AGREEMENT = 0.75


def _lines(documents: DataFrame) -> DataFrame:
    """Lines that aren't blank: ``doc_id, place, words``, and hashes of the line's ``leaf`` and of all its words (``own``)."""
    words = F.split(F.regexp_replace("line", "[0-9]+", "0"), " ")
    short = F.size("words") < LEAST_WORDS
    exact = F.xxhash64("line")
    return (documents.filter("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .filter(F.col("line").rlike(r"[^\s\p{Z}]")).withColumn("line", F.trim("line"))
            .select("doc_id", "place", "line", words.alias("words"))
            .select("doc_id", "place", "words",
                    F.when(short, exact).otherwise(F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS))).alias("leaf"),
                    F.when(short, exact).otherwise(F.xxhash64("words")).alias("own")))


def _agree(line: Column, template: Column) -> Column:
    same = F.filter(F.zip_with(line["words"], template["words"], lambda a, b: a == b), lambda equal: equal)
    return F.size(same) >= AGREEMENT * F.size(line["words"])


def _templates(documents: DataFrame, shapes: DataFrame) -> DataFrame:
    """``own, template`` for the distinct lines of all leaves that have several."""
    several = shapes.groupBy("leaf").agg(F.count("*").alias("shapes")).filter("shapes > 1").select("leaf")
    compared = shapes.join(several, "leaf").select("leaf", "own", "lines", F.col("first").alias("doc_id"))
    rest = F.slice("words", LEADING_WORDS + 1, F.size("words"))
    # with fewer words after the leading ones, a single change is already too much
    words = (_lines(documents).filter((F.size("words") - LEADING_WORDS) * (1 - AGREEMENT) >= 1)
             .select("doc_id", "own", F.transform(rest, lambda word: (F.xxhash64(word) % 32768).cast("short")).alias("words")))
    leaves = (compared.join(words, ["doc_id", "own"]).groupBy("leaf")
              .agg(F.sort_array(F.collect_set(F.struct("lines", "own", "words")), asc=False).alias("shapes")))

    def grown(templates: Column, line: Column) -> Column:
        return F.when(F.exists(templates, lambda t: _agree(line, t)), templates).otherwise(
            F.concat(templates, F.array(F.struct(line["own"].alias("own"), line["words"].alias("words")))))

    def placed(templates: Column) -> Column:
        return F.transform("shapes", lambda line: F.struct(
            line["own"].alias("own"), F.filter(templates, lambda t: _agree(line, t))[0]["own"].alias("template")))

    none = F.array().cast("array<struct<own:bigint,words:array<smallint>>>")
    return leaves.select(F.explode(F.aggregate("shapes", none, grown, placed)).alias("line")).select("line.own", "line.template")


def recurring_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``own, first``: lines whose template occurs in more than one document, and the first such document."""
    shapes = (lines.groupBy("leaf", "own")
              .agg(F.count("*").alias("lines"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))).checkpoint()
    changed = _templates(documents, shapes).filter("own <> template")
    placed = (shapes.join(changed, "own", "left")
              .select("own", "first", "last", F.coalesce("template", "own").alias("template"))).checkpoint()
    spread = placed.groupBy("template").agg(F.min("first").alias("first"), F.max("last").alias("last")).filter("first < last")
    return placed.select("own", "template").join(spread.select("template", "first"), "template").select("own", "first")


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """The documents with every recurring line kept only in the first document that has its template.

    Adds ``dropped_lines`` (long).  Blank lines always stay, as do repeated lines within one document.  A null or empty text stays as it is.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lines = _lines(documents).select("doc_id", "place", "leaf", "own").checkpoint()
    again = (lines.select("doc_id", "place", "own").join(recurring_lines(documents, lines), "own")
             .filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("place").alias("_dropped")))
    joined = documents.join(again.hint("shuffle_hash"), "doc_id", "left")  # without a sort of the texts
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i)), "\n")
    return (joined.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
            .withColumn("dropped_lines", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
            .select(*documents.columns, "dropped_lines"))
