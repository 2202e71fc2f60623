"""Languages of mixed texts by expectation-maximisation.

For each language a character trigram model is counted from labelled texts.  It gives
every word a likelihood in every language.  Expectation-maximisation then finds the
shares of the languages that explain the words of a text best, and a language counts as
present only if it raises the likelihood by more than a penalty that grows with the
logarithm of the number of words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.word_arrays import text_slices

TRIGRAM_BITS = 18
SMOOTHING = 0.5
PENALTY = 3.0
STEPS = 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


@dataclass
class LetterModel:
    """Log-likelihood tables: ``trigrams[bucket, language]`` given ``pairs[bucket, language]``."""
    languages: list[str]
    trigrams: np.ndarray
    pairs: np.ndarray


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(trigram bucket, bucket of the two letters before, first trigram of each word, text of each word)."""
    coded = [t.lower().encode("utf-32-le", "surrogatepass") for t in texts]
    points = np.frombuffer(bytes(8).join([b"", *coded, b""]), np.uint32)
    inside = _letters()[points]
    last = np.where(inside, points, 0).astype(np.uint64)
    at = np.flatnonzero(inside[2:] | inside[1:-1]) + 2  # each letter, and the end of each word
    one, two, three = last[at - 2] * inside[at - 1], last[at - 1], last[at]
    pair = (one * np.uint64(0x9E3779B97F4A7C15)) ^ (two * np.uint64(0xC2B2AE3D27D4EB4F))
    pair ^= pair >> np.uint64(29)
    whole = (pair + three) * np.uint64(0xFF51AFD7ED558CCD)
    shift = np.uint64(64 - TRIGRAM_BITS)
    begin = np.flatnonzero(~inside[at - 1])
    ends = np.cumsum([len(c) // 4 + 2 for c in coded])
    return ((whole >> shift).astype(np.int64), ((pair * np.uint64(0xFF51AFD7ED558CCD)) >> shift).astype(np.int64),
            begin, np.searchsorted(ends, at[begin], side="right"))


def fit_letter_model(labelled: DataFrame) -> LetterModel:
    """Count the trigrams of all texts of ``labelled`` (``text``, ``lang``) per language.

    Rows with a null text or language teach nothing.  The counts are added up inside the tasks and hold at
    most 2**18 buckets per language, so what reaches the driver doesn't grow with the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            by: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by.setdefault(lang, []).append(text)
            for lang, own in by.items():
                table = held.setdefault(lang, np.zeros((2, 1 << TRIGRAM_BITS), np.int64))
                for _, texts in text_slices(own):
                    for row, buckets in zip(table, letter_runs(texts)[:2], strict=True):
                        row += np.bincount(buckets, minlength=len(row))
        for lang, table in held.items():
            kind, bucket = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kind)), pa.array(kind), pa.array(bucket),
                                              pa.array(table[kind, bucket])], ["lang", "kind", "bucket", "n"])

    counts = (labelled.filter("text is not null and lang is not null")
              .select(F.col("text").cast("string"), F.col("lang").cast("string"))
              .mapInArrow(count, "lang string, kind long, bucket long, n long")
              .groupBy("lang", "kind", "bucket").agg(F.sum("n").alias("n")).toArrow())
    lang = counts.column("lang").to_pandas()
    languages = sorted(lang.unique())
    table = np.zeros((2, 1 << TRIGRAM_BITS, len(languages)))
    place = lang.map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    table[counts.column("kind").to_numpy(), counts.column("bucket").to_numpy(), place] = counts.column("n").to_numpy()
    trigrams = np.log(table[0] + SMOOTHING / 30).astype(np.float32)
    return LetterModel(languages, trigrams, np.log(table[1] + SMOOTHING).astype(np.float32))


def shares(likelihood: np.ndarray, begin: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation on ``likelihood[language, word]``, the words of each text starting at ``begin``.

    Returns each text's shares of its ``allowed`` languages (``[language, text]``) and its log-likelihood.
    """
    words = np.diff(np.append(begin, likelihood.shape[1]))
    part = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(STEPS):
        joint = likelihood * np.repeat(part, words, axis=1)
        joint /= joint.sum(axis=0) + np.float32(1e-30)
        part = np.add.reduceat(joint, begin, axis=1) / words.astype(np.float32)
    total = (likelihood * np.repeat(part, words, axis=1)).sum(axis=0)
    return part, np.add.reduceat(np.log(total.astype(np.float64) + 1e-30), begin)


def mixtures(model: LetterModel, texts: list[str], penalty: float = PENALTY) -> np.ndarray:
    """Each text's language shares, ``[text, language]`` (zeros for a text without letters)."""
    trigram, pair, first, text = letter_runs(texts)
    out = np.zeros((len(texts), len(model.languages)))
    if not len(first) or not model.languages:
        return out
    logs = np.ascontiguousarray(np.add.reduceat(model.trigrams[trigram] - model.pairs[pair], first, axis=0).T)
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    some, words = text[begin], np.diff(np.append(begin, len(text)))
    single = np.add.reduceat(logs.astype(np.float64), begin, axis=1)
    leading = single.argmax(axis=0)
    out[some, leading] = 1
    # The likelihood is concave in the shares, so its slope at the leading language bounds what any mixture
    # can gain; most texts are settled by that.
    cost = penalty * np.log(words + 1)
    of = np.repeat(np.arange(len(begin)), words)
    ratio = np.exp(np.minimum(logs - logs[leading[of], np.arange(len(of))], 60))
    left = np.flatnonzero((np.add.reduceat(ratio, begin, axis=1) - words).max(axis=0) > cost)
    if not len(left):
        return out
    mine = np.isin(of, left)
    logs, words, cost = logs[:, mine], words[left], cost[left]
    begin = np.cumsum(words) - words
    best = logs.max(axis=0)
    likelihood, base = np.exp(logs - best), np.add.reduceat(best.astype(np.float64), begin)
    part, _ = shares(likelihood, begin, np.ones((len(logs), len(left))))
    rank = np.argsort(np.argsort(-part, axis=0, kind="stable"), axis=0)
    reached = single[:, left].max(axis=0)
    for size in range(2, len(logs) + 1):  # the languages with the largest shares, one more each time
        part, fit = shares(likelihood, begin, rank < size)
        fit += base - (size - 1) * cost
        better = fit > reached
        out[some[left[better]]], reached[better] = part.T[better], fit[better]
    return out


def detect_languages(documents: DataFrame, model: LetterModel, penalty: float = PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, languages, proportions`` for every document.

    ``lang_pred`` is the language with the largest share and ``score`` that share; the two arrays hold all
    languages found, largest share first.  A null text, one without a letter, and every text under a model
    without languages get ``und``, the score 0 and empty arrays.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, "und"], object)
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                part = mixtures(sent.value, texts, penalty)
                order = np.argsort(-part, axis=1, kind="stable")
                sizes = (part > 0).sum(axis=1)
                top = order[:, 0] if part.shape[1] else np.zeros(len(texts), np.int64)
                found = [list(o[:n]) for o, n in zip(order, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), pa.array(names[np.where(sizes > 0, top, len(names) - 1)]),
                    pa.array(np.clip(part.max(axis=1, initial=0), 0, 1)),
                    pa.array([names[f].tolist() for f in found], pa.list_(pa.string())),
                    pa.array([p[f].tolist() for p, f in zip(part, found, strict=True)], pa.list_(pa.float64())),
                ], ["doc_id", "lang_pred", "score", "languages", "proportions"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(detect, "doc_id long, lang_pred string, score double, languages array<string>, "
                                "proportions array<double>"))
