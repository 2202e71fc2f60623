"""Mixes documents so that every source gives a wanted number of words.

A document may belong to several sources, and its words can serve any of them.  Documents with the same
sources are alike for this question, so they are added up first.  Their words then flow to the quotas of
their sources at the least cost, where a second use of a document costs more than a first one.  Last, the
documents of each such group are put in a seeded random order and laid out along a line; each source takes
the stretch that the flow gives it.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.operators.ordering import exclusive_running_sum
from adweave.session import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], share: float = 1.5, uses: int = 2,
                   weights: Iterable[int] = WEIGHTS) -> dict[str | None, float]:
    """Target of each source: a share of ``share`` times all words by weight, but at most ``uses`` times its own words.

    Sources in code point order (null last) get the ``weights`` in turn.  What a full source can't take is shared
    anew among the others, until none is above its limit.
    """
    weights = list(weights)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    rest, targets = share * sum(sizes.values()), {}
    open_names = set(names)
    while open_names:
        unit = rest / sum(weight[n] for n in open_names)
        full = {n for n in open_names if weight[n] * unit > uses * sizes[n]}
        if not full:
            return targets | {n: weight[n] * unit for n in open_names}
        targets |= {n: float(uses * sizes[n]) for n in full}
        rest -= sum(uses * sizes[n] for n in full)
        open_names -= full
    return targets


def least_cost_flow(groups: dict[tuple, int], quotas: dict[str | None, int], uses: int = 2) -> dict[tuple, dict]:
    """Words that each group of documents (its sources: its words) gives to each source.

    As many quotas as possible are met, with as few repeated words as possible.  All costs lie on how often a group's
    words are used, so the cheapest way to add flow is to use up the first use of all groups, then the second, and so
    on; within one use, words are rerouted between groups where that makes room.
    """
    given: dict[tuple, dict] = {group: defaultdict(int) for group in groups}
    takers: dict[str | None, dict] = defaultdict(dict)  # as ordered sets, so that reruns agree
    room = dict(quotas)
    for _ in range(uses):
        for group, supply in groups.items():
            while supply:
                before, last, queue = {}, [], deque([group])
                seen = {group}
                while queue and not last:
                    giver = queue.popleft()
                    for source in giver:
                        if source in before or source not in room:
                            continue
                        before[source] = giver
                        if room[source]:
                            last = [source]  # a source may be called None
                            break
                        for other in [g for g in takers[source] if g not in seen]:  # could give this source less, and another one more
                            seen.add(other)
                            before[other] = source
                            queue.append(other)
                if not last:
                    break
                path, source = [], last[0]
                while True:
                    giver = before[source]
                    path.append((giver, source))
                    if giver == group:
                        break
                    source = before[giver]
                # along the path each giver but the first takes its words back from the source before it
                back = [(path[i][0], path[i + 1][1]) for i in range(len(path) - 1)]
                amount = min([supply, room[last[0]], *(given[g][s] for g, s in back)])
                for giver, source in path:
                    given[giver][source] += amount
                    takers[source][giver] = None
                for giver, source in back:
                    given[giver][source] -= amount
                    if not given[giver][source]:
                        takers[source].pop(giver, None)
                supply -= amount
                room[last[0]] -= amount
    return {group: {s: n for s, n in flows.items() if n} for group, flows in given.items()}


def take_words(documents: DataFrame, quotas: dict[str | None, int], uses: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, size, sources, parts, taken``: the words that each source takes of each document.

    ``documents`` has ``doc_id``, ``size`` (its words; null or below zero counts as 0) and ``sources`` (array of names;
    null is a name too, a repeated name counts once, and without a source nothing is taken).  ``quotas`` gives the words
    that each source wants.  ``parts`` lists source and words, ``taken`` is their sum, at most ``uses`` times the size.
    A source gets its quota exactly unless its documents are used up; the document at the end of a stretch is
    taken in part.  The choice depends on ``seed`` and the ids only, so reruns agree.

    The flow is solved on the driver, on one number for each combination of sources that occurs.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("size"),
                            F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))).alias("sources"))
    words = {tuple(r["sources"]): r["words"] for r in rows.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    groups = {group: words[group] for group in sorted(words, key=repr)}
    stretches = []
    for group, flows in least_cost_flow(groups, quotas, uses).items():
        at, own = 0, []
        for source, words in flows.items():
            own.append((source, at, at + words))
            at += words
        stretches.append((list(group), groups[group], own))
    table = spark.createDataFrame(stretches, "sources array<string>, words long, stretches array<struct<source string, low long, high long>>")
    placed = exclusive_running_sum(rows, ["sources"], [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size"], "size", "before")

    def overlap(stretch: Column) -> Column:
        ends = [(F.col("words") * n + F.col("before"), F.col("words") * n + F.col("before") + F.col("size")) for n in range(uses)]
        return sum((F.greatest(F.least(stretch["high"], high) - F.greatest(stretch["low"], low), F.lit(0)) for low, high in ends), F.lit(0))

    # The table has a row for each combination of sources; the driver holds it already.
    parts = F.transform("stretches", lambda s: F.struct(s["source"].alias("source"), overlap(s).cast("long").alias("words")))
    return (placed.join(F.broadcast(table), "sources").withColumn("parts", F.filter(parts, lambda p: p["words"] > 0))
            .select("doc_id", "size", "sources", "parts",
                    F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken")))


def mix_sources(documents: DataFrame, share: float = 1.5, uses: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for ``doc_id, text, source``: a mix of ``share`` times all words.

    Each document has one source, which may be null.  ``source_size`` and ``target`` are those of its source (see
    ``source_targets``).  An empty table gives an empty result; texts without a word have size 0 and give nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Counted once: only numbers are read again.
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             word_count(F.col("text")).alias("size")).checkpoint()
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes, share, uses)
    taken = take_words(sized.select("doc_id", "size", F.array("source").alias("sources")), {s: int(t) for s, t in targets.items()}, uses, seed)
    table = documents.sparkSession.createDataFrame([([s], sizes[s], targets[s]) for s in sizes],
                                                   "sources array<string>, source_size long, target double")
    return taken.join(F.broadcast(table), "sources").select("doc_id", "size", "source_size", "target", "taken")
