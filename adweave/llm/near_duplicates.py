"""Near-duplicate documents: n-gram Jaccard join by a MinHash LSH forest with exact verification.

1. Every text becomes a row of MinHash values, cut into trees of a forest.  Equal
   texts (same words in the same order) are represented by their smallest id.
2. In each tree the rows are sorted by signature, so rows that share a prefix lie
   together.  The prefix is shortened from full depth until the forest finds a pair
   at the threshold with the target recall.
3. Within a prefix group, rows are linked to leaders: a row joins every leader that
   may be within the threshold's reach, and becomes a leader itself unless one is
   almost equal to it.  Jaccard distance is a metric, so two similar texts always
   share a leader, and no pairs of a large group are written out.
4. Each connected family of candidates is compared exactly, on its whole sets of
   word runs, block by block; links are counted inside the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.components import connected_components
from adweave.llm.word_arrays import Words, text_slices
from adweave.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 20, 6
TARGET_RECALL = 0.9999
BLOCK_ROWS = 512


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """The longest signature prefix with which ``trees`` trees find a pair at ``similarity`` with ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 2**32, n, np.uint32), rng.integers(0, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(texts: list[str], width: int, values: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of each text that has words, its MinHash row of ``values`` numbers, its content key)."""
    words = Words(texts)
    hashes, of = words.shingles(width)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros((0, values), np.uint32), np.zeros(0, np.int64)
    begin = np.flatnonzero(np.diff(of, prepend=-1))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    rows = np.empty((len(begin), values), np.uint32)
    for i, (flip, times) in enumerate(zip(*_multipliers(values), strict=True)):
        rows[:, i] = np.minimum.reduceat((short ^ flip) * times, begin)
    order = np.arange(len(hashes), dtype=np.uint64) - np.repeat(begin, np.diff([*begin, len(of)])).astype(np.uint64)
    content = np.add.reduceat(hashes * (order * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)), begin)
    return of[begin], rows, content.view(np.int64)


def _sketch(width: int, trees: int, depth: int, prefix: int):
    """Per text: content key, one key per tree and the low byte of every MinHash value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch.column(1).to_pylist()):
                at, rows, content = signatures(texts, width, trees * depth)
                mixed = np.zeros((len(rows), trees), np.uint64)
                for level in range(prefix):
                    mixed = (mixed ^ rows[:, level::depth].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(31)
                keys = pa.FixedSizeListArray.from_arrays(pa.array(mixed.view(np.int64).ravel()), trees)
                low = rows.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + at]), pa.array(content), keys.cast(pa.list_(pa.int64())),
                     pa.array([r.tobytes() for r in low], pa.binary())], ["doc_id", "content", "keys", "sketch"])
    return run


def leader_links(group: np.ndarray, rows: np.ndarray, reach: float, close: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(leaders, followers, all leaders) as row numbers; ``group`` must be sorted.

    In every round the first row left of each group becomes a leader, is linked to the rows whose
    estimated similarity is at least ``reach``, and takes those with at least ``close`` out.  Rows that
    earlier links already connect get no further link, so a large group has few more links than rows.
    """
    rest, heads, tails, leaders = np.arange(len(group)), [], [], []
    label = np.arange(len(group))
    while len(rest):
        begin = np.flatnonzero(np.diff(group[rest], prepend=-1))
        size = np.diff(np.append(begin, len(rest)))
        head = np.repeat(rest[begin], size)
        leaders.append(rest[begin])
        several = np.repeat(size > 1, size)
        rest, head = rest[several], head[several]
        same = (rows[rest] == rows[head]).mean(axis=1)
        near = (same >= reach) & (label[rest] != label[head])
        label[rest[near]] = label[head[near]]
        heads.append(head[near])
        tails.append(rest[near])
        rest = rest[same < close]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (heads, tails, leaders))


def _candidates(reach: float, close: float):
    """Links between the rows of each (tree, key) group, which arrive sorted; only leaders are held between batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, key, ids = (batch.column(i).to_numpy() for i in range(3))
            rows = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(ids), -1)
            if held is not None and (held[0][0], held[1][0]) == (tree[0], key[0]):
                tree, key, ids, rows = (np.concatenate(x) for x in zip(held, (tree, key, ids, rows), strict=True))
            group = np.cumsum((np.diff(tree, prepend=tree[0]) != 0) | (np.diff(key, prepend=key[0]) != 0))
            a, b, leaders = leader_links(group, rows, reach, close)
            last = np.sort(leaders[group[leaders] == group[-1]])
            held = tree[last], key[last], ids[last], rows[last]
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])
    return run


def exact_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of which sets (sorted distinct numbers) have a Jaccard similarity of at least ``similarity``."""
    size = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(column, minlength=len(values)) > 1
    keep = shared[column]
    column, member = (np.cumsum(shared) - 1)[column[keep]], member[keep]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    step = max(256, 4_000_000 // len(sets))
    for low in range(0, int(shared.sum()), step):
        begin, end = np.searchsorted(column, [low, low + step])
        table = np.zeros((len(sets), min(step, int(shared.sum()) - low)), np.float32)
        table[member[begin:end], column[begin:end] - low] = 1
        common += table @ table.T
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def _verified(width: int, similarity: float):
    """Per (family, block, block) group: each text's number of links there and the smallest text it is connected to."""
    def compare(ids, block, copies, texts, one, other):
        sets = []
        for _, part in text_slices(texts):
            hashes, of = Words(part).shingles(width)
            sets += [np.unique(x) for x in np.split(hashes, np.searchsorted(of, np.arange(1, len(part))))]
        linked = exact_links(sets, similarity)
        if one != other:
            linked &= block[:, None] != block[None, :]
        low = ids.copy()
        while True:  # the smallest id within reach, step by step
            new = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (new == low).all():
                return linked @ copies, low
            low = new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []

        def done() -> pa.RecordBatch:
            ids, block, copies = (np.array([r[k] for r in held], np.int64) for k in (3, 4, 5))
            links, low = compare(ids, block, copies, [r[6] for r in held], held[0][1], held[0][2])
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(low)], ["a", "links", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0][:3] != row[:3]:
                    yield done()
                    held = []
                held.append(row)
        if held:
            yield done()
    return run


def near_duplicate_classes(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                           trees: int = TREES, depth: int = DEPTH, recall: float = TARGET_RECALL,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    ``class_id`` is the smallest id of the documents that are connected by links, a link being a
    Jaccard similarity of at least ``similarity`` between the sets of ``width``-word runs.
    ``links`` counts the documents linked to this one, copies included.

    Needs ``doc_id`` (long, unique) and ``text``; other columns are ignored.  A text of fewer than
    ``width`` words has one run, all its words.  A null text and one without words have no links.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    prefix = prefix_length(trees, depth, similarity, recall)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = source.mapInArrow(_sketch(width, trees, depth, prefix),
                                 "doc_id long, content long, keys array<long>, sketch binary")
    sketches = sketches.withColumn("check", F.col("keys")[0]).checkpoint()
    texts = sketches.groupBy("content", "check").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    texts = texts.checkpoint()

    forest = (sketches.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", "sketch", F.posexplode("keys").alias("tree", "key")))
    forest = (forest.select("tree", "key", "doc_id", "sketch").repartition("tree", "key")
              .sortWithinPartitions("tree", "key", "doc_id"))
    reach, close = 1 - 1.35 * (1 - similarity) - 0.15, 0.95
    families = connected_components(forest.mapInArrow(_candidates(reach, close), "a long, b long"))

    size = families.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = (families.join(size, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
               .join(texts.select(F.col("text_id").alias("node"), "copies"), "node")
               .join(source.withColumnRenamed("doc_id", "node"), "node")
               .withColumn("other", other)
               .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "node", "block", "copies", "text"))
    compared = (members.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "node")
                .mapInArrow(_verified(width, similarity), "a long, links long, b long").checkpoint())
    counts = compared.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("others"))
    classes = connected_components(compared)

    labelled = (texts.join(counts, "text_id", "left")
                .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
                .select("content", "check", F.coalesce("component", "text_id").alias("class_id"),
                        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    found = sketches.select("doc_id", "content", "check").join(labelled, ["content", "check"])
    return (source.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id stays."""
    kept = near_duplicate_classes(documents, **options).filter("doc_id = class_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
