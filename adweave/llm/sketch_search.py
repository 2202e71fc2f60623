"""Ranked search for the best documents of each query, exact, with sketches that rule most documents out.

The impact of a term in a document depends on how often it occurs there and on the document's length.  A
document's sketch has a fixed number of places; every term is hashed to one, and a place keeps the largest
impact of its terms.  Looked up for the terms of a query, a sketch can only show too much, so it bounds the
document's score from above.  Documents are scored exactly in the order of their bounds, until the bound is
below the kth best score.

Each task searches its own documents for all queries and returns its k best per query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.operators.ordering import top_per_group

PLACES = 1 << 13
SLICE_DOCUMENTS = 256
SLICE_CHARS = 2_000_000
#: Queries searched in one pass over the documents, by the length of their texts.
BLOCK_CHARS = 4_000_000

#: Runs of ASCII letters and digits and of characters beyond ASCII, as bytes of UTF-8 in lower case.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A to Z are lower-cased."""
    return _TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """Impact of terms that occur ``times`` in documents with the given length part, as 64-bit integers."""
    return 1_000_000_000 * times // (1000 * times + 12 * length_part)


@dataclass
class Query:
    item_id: int
    terms: list[bytes]
    weights: np.ndarray
    places: np.ndarray


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[Counter]]]:
    """Ids and term counts of the documents that have terms, in slices of bounded size."""
    ids, counts, size = [], [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column(1)[row].as_py()
            found = Counter(terms(text))
            if found:
                ids.append(batch.column(0)[row].as_py())
                counts.append(found)
                size += len(text)
            if len(ids) == SLICE_DOCUMENTS or size >= SLICE_CHARS:
                yield ids, counts
                ids, counts, size = [], [], 0
    if ids:
        yield ids, counts


def corpus_statistics(documents: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, list[int]]:
    """Number of documents with terms, number of all their terms, and how many documents hold each given term."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(number) + 2, np.int64)
        for _, counts in _slices(batches):
            held[-2] += len(counts)
            held[-1] += sum(c.total() for c in counts)
            np.add.at(held, [number[t] for c in counts for t in c.keys() & number.keys()], 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "rows"])

    total = documents.select("doc_id", "text").mapInArrow(count, "term long, rows long").groupBy("term").agg(F.sum("rows").alias("rows"))
    found = {row["term"]: row["rows"] for row in total.collect()}
    held = [found.get(i, 0) for i in range(len(number) + 2)]
    return held[-2], held[-1], held[:-2]


class TopDocuments:
    """The ``k`` best documents of each query among those seen so far."""

    def __init__(self, queries: list[Query], k: int, documents: int, length: int):
        self.queries, self.k, self.documents, self.length = queries, k, documents, length
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.scored = 0

    def length_part(self, counts: list[Counter]) -> np.ndarray:
        return np.array([100 - 25 + 25 * c.total() * self.documents // self.length for c in counts], np.int64)

    def sketches(self, counts: list[Counter], length_part: np.ndarray) -> np.ndarray:
        """One row per document: the largest impact among the terms of each place."""
        sizes = [len(c) for c in counts]
        of = np.repeat(np.arange(len(counts)), sizes)
        place = np.fromiter((crc32(t) % PLACES for c in counts for t in c), np.int64, len(of))
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(of))
        sketch = np.zeros((len(counts), PLACES))
        np.maximum.at(sketch, (of, place), impacts(times, length_part[of]).astype(float))
        return sketch

    def look(self, ids: list[int], counts: list[Counter]) -> None:
        """Take a slice of documents into account."""
        length_part = self.length_part(counts)
        sketch = self.sketches(counts, length_part)
        for query, best in zip(self.queries, self.best, strict=True):
            bound = sketch[:, query.places] @ query.weights
            least = best[-1][0] * -1 if len(best) == self.k else 1
            hopeful = np.flatnonzero(bound >= least)
            for row in hopeful[np.argsort(-bound[hopeful])]:
                if len(best) == self.k and bound[row] < -best[-1][0]:
                    break
                self.scored += 1
                score = self.score(query, counts[row], int(length_part[row]))
                if score > 0:
                    best.append((-score, ids[row]))
                    best.sort()
                    del best[self.k:]

    @staticmethod
    def score(query: Query, counts: Counter, length_part: int) -> int:
        total = 0
        for term, weight in zip(query.terms, query.weights.tolist(), strict=True):
            times = counts.get(term)
            if times:
                total += int(weight) * (1_000_000_000 * times // (1000 * times + 12 * length_part))
        return total


def _search_block(documents: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    asked = {item: Counter(terms(text)) for item, text in items}
    vocabulary = sorted(set().union(*asked.values()))
    total, length, holding = corpus_statistics(documents, vocabulary)
    weight = {t: term_weight(total, n) for t, n in zip(vocabulary, holding, strict=True) if n}
    queries = []
    for item, counts in asked.items():
        known = [t for t in counts if t in weight]
        queries.append(Query(item, known, np.array([counts[t] * weight[t] for t in known], float),
                             np.array([crc32(t) % PLACES for t in known], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = TopDocuments(queries, k, total, length)
        for ids, counts in _slices(batches):
            found.look(ids, counts)
        rows = [(q.item_id, doc, -score) for q, best in zip(queries, found.best, strict=True) for score, doc in best]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return documents.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query, ranked from 1.

    ``documents`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other columns are ignored.  A score sums
    weight times impact over the terms of the query, repeats included; only scores above 0 count, and equal scores go
    by ascending ``doc_id``.  Null and empty texts have no terms, so they are neither found nor find anything.  Of
    several queries with one id the greatest text counts; repeated documents are ranked each.  Queries are searched in
    blocks of bounded size, with two passes over the documents for each block.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = (queries.filter("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.max("text").alias("text")))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = _search_block(source, [tuple(row) for row in own.collect()], k)
        found = part if found is None else found.union(part)
    return (top_per_group(found, ["item_id"], [F.desc("score"), "doc_id"], k, "rank")
            .select("item_id", "rank", "doc_id", "score"))
