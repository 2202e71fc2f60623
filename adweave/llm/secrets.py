"""Secrets in texts: assigned passwords and tokens, access keys, long hexadecimal runs, and random-looking strings.

Three patterns give the plain finds.  On top of them, every long string of key-like characters
is scanned with a sliding window: the Shannon entropy of the window is kept up to date from the
character counts as one character enters and one leaves, and a string whose entropy exceeds the
limit of its character class is reported, unless an allow-list pattern explains it.

Everything is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex", "random_hex", "random_key")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 12
# A shorter run of the same characters can't hold a longer one, so the least lengths stand in the patterns.
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits a character above which a window looks random, for strings of hexadecimal digits and for others.
HEX_BITS, KEY_BITS = 3.0, 3.8
#: Strings that look random but are no secrets: UUIDs, alphabets, placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|0123456789|abcdefghij|example|sample|placeholder|"
           r"changeme|xxxxxx")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def match_spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first: array of (start, end, found), in code points, end exclusive."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.when(piece["found"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(none)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` neighboring characters of ``string``."""
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    place = lambda i: F.when(i > 0, F.instr(F.lit(ALPHABET), F.substring(string, i, 1))).otherwise(0)
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(1e9).alias("least"))

    def step(state: Column, i: Column) -> Column:
        enters, leaves = place(i), place(i - window)
        counts, old = state["counts"], F.element_at(state["counts"], enters + 1)
        total = state["sum"] + weight(old + 1) - weight(old)
        gone = F.element_at(counts, leaves + 1) + F.when(leaves == enters, 1).otherwise(0)
        total = F.when(leaves > 0, total + weight(gone - 1) - weight(gone)).otherwise(total)
        moved = F.transform(counts, lambda n, k: n + (k == enters).cast("int") - ((k == leaves) & (leaves > 0)).cast("int"))
        return F.struct(moved.alias("counts"), total.alias("sum"),
                        F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    indices = F.sequence(F.lit(1), F.length(string))
    return F.aggregate(indices, start, step, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                 s["end"].cast("long").alias("end"), F.lit(kind).alias("kind")))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, text, base, added`` for every document.

    ``base`` holds the finds of the three patterns and ``added`` those of the entropy scan that no pattern
    covers, both as arrays of (start, rank, end, kind) sorted by start and kind, in code points.  A null text
    counts as empty, and an empty text has no finds.
    """
    text = F.col("text")
    assigned = F.filter(match_spans(text, ASSIGNMENT), lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGNMENT, 2)) >= LEAST_ASSIGNED)
    base = F.array_sort(F.concat(_of_kind(assigned, "assign"), _of_kind(match_spans(text, ACCESS_KEY), "access"),
                                 _of_kind(match_spans(text, HEX_RUN), "hex")))
    strings = F.filter(match_spans(text, CANDIDATE), lambda s: s["found"].rlike("[A-Za-z]")
                       & ~s["found"].rlike(ALLOWED) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    is_hex = lambda s: s["found"].rlike("^([0-9a-f]+|[0-9A-F]+)$")
    hexes = F.filter(strings, lambda s: is_hex(s) & (highest_entropy(s["found"]) >= HEX_BITS))
    keys = F.filter(strings, lambda s: ~is_hex(s) & (highest_entropy(s["found"]) >= KEY_BITS))
    added = F.array_sort(F.concat(_of_kind(hexes, "random_hex"), _of_kind(keys, "random_key")))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
            .select("doc_id", "text", base.alias("base"))
            .withColumn("added", F.when(text.rlike(CANDIDATE), added).otherwise(F.slice("base", 1, 0))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked_text(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced once."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = F.struct(span["end"].alias("at"), F.concat(state["done"], between, F.lit(mask)).alias("done"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))
        return F.when(span["start"] >= state["at"], fresh).otherwise(longer)

    rest = lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with all secrets masked and ``n_chars`` brought up to date; documents without finds stay as they are."""
    found = find_secrets(documents).select("doc_id", F.array_sort(F.concat("base", "added")).alias("_spans")).filter("size(_spans) > 0")
    masked = documents.join(found, "doc_id", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked_text(F.col("text"), F.col("_spans")))
    masked = masked.withColumn("text", text)
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return masked.select(*documents.columns)
