"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and their beginnings, hashed into a fixed number
of buckets; each counts once.  Besides a weight, every term has a short factor
vector, and the dot products of these vectors model pairs of terms that matter only
together (an insult and the mention of a group).

The machine is fitted on a bounded sample of labelled texts.  Only terms whose share of
toxic texts differs clearly from the overall share take part.  The fit mixes parameters:
in each round every partition improves the shared weights on its own rows, and the mean of
the partitions' weights starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.llm.word_arrays import Words, text_slices
from adweave.session import ensure_checkpoint_dir

BITS = 18
FACTORS = 4
PREFIX_BYTES = (4, 5, 6)
SAMPLE_ROWS = 24_000
PART_ROWS = 6_000
ROUNDS = 3
LEAST_TEXTS = 3
LEAST_DEVIATION = 4.0
#: Log-odds of every text where nothing could be learned.
UNLEARNED_BIAS = -5.0


@dataclass
class TermMachine:
    """``bias`` and, for each term bucket that is ``used``, a row of one weight and the factor vector."""
    bias: float
    table: np.ndarray
    used: np.ndarray

    def raw(self, terms: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts whose distinct terms start at ``begin``, and the sums of their factors."""
        rows = self.table[terms]
        sums = np.add.reduceat(rows, begin, axis=0)
        squares = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), begin)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]


def hashed_terms(texts: list[str], used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct term buckets of each text that are ``used``, and the text of each, in text order."""
    words = Words(texts)
    shift = np.uint64(65 - len(used).bit_length())
    found = []
    for prefix in (None, *PREFIX_BYTES):
        term = words.hashes(prefix) >> shift
        take = used[term] & (True if prefix is None else words.end - words.start > prefix)
        found.append(words.text_of[take].astype(np.uint64) << np.uint64(32) | term[take])
    both = np.unique(np.concatenate(found))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), (both >> np.uint64(32)).astype(np.int64)


def _improved(machine: TermMachine, texts: list[np.ndarray], labels: np.ndarray, seed: int,
              epochs: int = 4, batch: int = 64, rate: float = 0.1, decay: float = 1e-4) -> TermMachine:
    """Adaptive gradient steps on the log-loss over the given rows."""
    table, bias = machine.table.copy(), machine.bias
    history = np.full_like(table, 1e-2)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            at = order[low:low + batch]
            terms = np.concatenate([texts[i] for i in at])
            size = np.array([len(texts[i]) for i in at])
            begin = np.cumsum(size) - size
            odds, sums = TermMachine(bias, table, machine.used).raw(terms, begin)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[at]
            bias -= rate / 10 * error.mean()
            each = np.repeat(error, size)
            used, place = np.unique(terms, return_inverse=True)
            step = np.empty((len(used), table.shape[1]), np.float32)
            step[:, 0] = np.bincount(place, each, len(used))
            pull = each[:, None] * (np.repeat(sums, size, axis=0) - table[terms, 1:])
            for k in range(pull.shape[1]):
                step[:, k + 1] = np.bincount(place, pull[:, k], len(used))
            step += decay * table[used]
            history[used] += step ** 2
            table[used] -= rate * step / np.sqrt(history[used])
    return TermMachine(float(bias), table, machine.used)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, bits: int = BITS, factors: int = FACTORS,
                 rounds: int = ROUNDS) -> TermMachine:
    """Fit the machine on the ``text`` of ``documents`` and the ``toxic`` label (0 or 1) of ``labels``, by ``doc_id``.

    At most ``sample_rows`` labels are used, chosen by a hash of the id; this bounds the cost of the fit at
    any corpus size, and the sample is small enough to be broadcast.  Null labels and texts are left out.
    If the labels left are all alike or none is left, there is nothing to learn, and no text counts as toxic.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    chosen_labels = (labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    known = documents.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen_labels), "doc_id")
    every = np.ones(1 << bits, bool)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                terms, of = hashed_terms(texts, every)
                rows = np.split(terms.astype(np.int32), np.searchsorted(of, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "terms"])

    sample = (known.select("toxic", "text")
              .mapInArrow(features, "toxic int, terms array<int>").checkpoint())
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, rows):
        return TermMachine(UNLEARNED_BIAS, np.zeros((1 << bits, factors + 1), np.float32), ~every)
    share = (toxic + 0.5) / (rows + 1)
    expected = F.col("texts") * share
    spread = F.sqrt(expected * (1 - share) * (1 - F.col("texts") / (rows + 1)))
    chosen = (sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
              .filter((F.col("texts") >= LEAST_TEXTS) & (F.abs(F.col("toxic") - expected) >= LEAST_DEVIATION * spread))
              .select("term").toArrow())
    used = np.zeros(1 << bits, bool)
    used[chosen.column(0).to_numpy()] = True
    start = np.random.default_rng(7).normal(0, 0.01, (1 << bits, factors + 1)).astype(np.float32)
    start[:, 0] = 0
    start[~used] = 0
    machine = TermMachine(float(np.log(share / (1 - share))), start, used)
    parts = sample.repartition(1 + rows // PART_ROWS)

    for number in range(rounds):
        sent = spark.sparkContext.broadcast(machine)

        def local(batches: Iterator[pa.RecordBatch], sent=sent, number=number) -> Iterator[pa.RecordBatch]:
            now, labels, texts = sent.value, [], []
            for batch in batches:
                terms = (np.array(t, np.int64) for t in batch.column(1).to_pylist())
                held = [(y, t[now.used[t]]) for y, t in zip(batch.column(0).to_pylist(), terms, strict=True)]
                labels += [y for y, t in held if len(t)]
                texts += [t for _, t in held if len(t)]
            if texts:
                own = _improved(now, texts, np.array(labels, np.float32), number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.bias]), pa.array([own.table[now.used].tobytes()], pa.binary())], ["bias", "rows"])

        done = parts.mapInArrow(local, "bias double, rows binary").collect()
        if not done:
            break
        table = np.zeros_like(start)
        table[used] = np.mean([np.frombuffer(r["rows"], np.float32).reshape(-1, factors + 1) for r in done], axis=0)
        machine = TermMachine(float(np.mean([r["bias"] for r in done])), table, used)
        sent.unpersist()
    return machine


def toxicity_scores(documents: DataFrame, machine: TermMachine) -> DataFrame:
    """``doc_id, score`` for every document; the score is the machine's probability of toxic text.

    A null text and one without words get the score of the bias alone.
    """
    sent = documents.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                odds = np.full(len(texts), model.bias)
                terms, of = hashed_terms(texts, model.used)
                if len(terms):
                    begin = np.flatnonzero(np.diff(of, prepend=-1))
                    odds[of[begin]] = model.raw(terms, begin)[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))],
                    ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the held-out part, by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part
