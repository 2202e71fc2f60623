"""Packing tokenized documents into few training sequences of a fixed length, by bin completion.

How many sequences are needed depends only on how many pieces there are of each length.  That
table has as many rows as a sequence has tokens, at any corpus size, so the search runs on it:
best-fit decreasing gives a first solution, and a branch-and-bound search completes sequences around
the longest length left, each filling used as often as the counts allow.  Pieces then find their place by their number among the pieces of
the same length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
CACHED_WORDS = 600_000
#: So many fillings are compared by their waste before the search takes the first.
FIRST_CHOICES = 3
#: Byte-level vocabularies write the bytes that have no visible Latin-1 character as the letters from U+0100 on.
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate([*range(33), *range(127, 161), 173])}
SEARCH_STEPS = 12_000


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, for a tokenizer that ignores case and splits text at
    white space and between letters and punctuation.

    Strings between blanks and line feeds are encoded once and remembered, up to about ``cached`` of them.
    """

    def __init__(self, definition: str, cached: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._cached = cached
        self._known: dict[str, bytes] = {"": b""}
        self._model = self._tokenizer.model
        self._ends = {end: self._encoded([end])[0] if end else b"" for end in ("", ".", ",")}

    def _encoded(self, words: list[str]) -> list[bytes]:
        coded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = np.searchsorted([begin for begin, _ in coded.offsets], ends).tolist()
        raw = np.array(coded.ids, "<u4").tobytes()
        return [raw[4 * begin:4 * end] for begin, end in zip([0, *cuts], cuts, strict=False)]

    def _learn(self, word: str) -> bytes | None:
        """The ids of a word of letters, with a full stop or comma after it or not; None for any other string."""
        end = word[-1] if word[-1] in ".," else ""
        stem = (word[:-1] if end else word).lower()
        if not stem.isalpha() or "\u03a3" in word or not is_normalized("NFC", stem):
            return None
        if stem not in self._known:
            shown = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_LETTERS)
            self._known[stem] = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(shown)])
        return self._known[stem] + self._ends[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        every = set().union(*split)
        new = every.difference(self._known)
        if len(self._known) + len(new) > self._cached:
            self._known, new = {"": b""}, every - {""}
        found = {word: self._learn(word) for word in new}
        others = [word for word, ids in found.items() if ids is None]
        for low in range(0, len(others), 1000):
            found.update(zip(others[low:low + 1000], self._encoded(others[low:low + 1000]), strict=True))
        self._known.update(found)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece of at most ``capacity`` tokens.

    A document's tokens are those of its text (null: empty) and an end token.  Only longer documents are cut.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part, rows = batch.slice(low, 256), []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids += END_ID.to_bytes(4, "little")
                    for number, begin in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[begin:begin + 4 * capacity]
                        rows.append((doc, number, begin // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(pieces, "doc_id long, piece long, start long, length long, ids_crc32 long")
            .withColumn("piece", F.col("piece").cast("int")))


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing on numbers of pieces: each piece, longest first, goes where it leaves the least room.

    Sequences with the same filling are kept as one, so the work doesn't grow with the number of pieces.
    """
    by_room: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in [*sorted(r for r in by_room if r >= length), capacity]:
            # a sequence stays the best fit until no further piece of this length fits
            each, waiting = room // length, by_room.pop(room, [])
            if room == capacity:
                waiting = [({}, left)]
            while waiting and left:
                filling, times = waiting.pop()
                full = min(times, left // each)
                rest = min(left - full * each, each - 1) if times > full else 0
                for number, own in ((each, full), (rest, 1 if rest else 0)):
                    if own:
                        by_room.setdefault(room - number * length, []).append(({**filling, length: number}, own))
                        left -= number * own
                        times -= own
                if times and room < capacity:
                    waiting.append((filling, times))
            if waiting:
                by_room.setdefault(room, []).extend(waiting)
            if not left:
                break
    return [group for groups in by_room.values() for group in groups]


def _completions(rest: np.ndarray, free: int, longest: int) -> Iterator[dict[int, int] | None]:
    """All ways to fill ``free`` tokens with pieces of at most ``longest``; None for one that leaves room for another piece."""
    able = np.flatnonzero(rest[:min(free, longest) + 1])
    if not len(able):
        yield None if rest[:free + 1].any() else {}
    for length in able[::-1].tolist():
        for number in range(min(int(rest[length]), free // length), 0, -1):
            rest[length] -= number
            for others in _completions(rest, free - number * length, length - 1):
                yield None if others is None else {length: number, **others}
            rest[length] += number


def _fillings(counts: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int] | None]:
    """Fillings of a sequence around the longest length left, with how often each can be used.

    First come those that promise the least waste, then all others, each made when the search asks for it.  None
    stands for a filling that another one dominates, since a further piece fits into it.
    """
    counts = counts.copy()
    lengths = np.arange(len(counts))
    longest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[longest] -= 1
    # with one more piece chosen, the longest piece that still fits dominates all shorter ones
    fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
    room = capacity - longest
    second = np.flatnonzero(left[:room + 1])
    total = second + fits[room - second]
    second = second[np.lexsort((-second, -total))].tolist() or [0]
    found = []
    for choice in second[:FIRST_CHOICES]:
        filling, free, rest = {longest: 1}, room, left.copy()
        take = choice
        while take:
            number = min(int(rest[take]), free // take) if take * 2 <= free and take != choice else 1
            filling[take] = filling.get(take, 0) + number
            rest[take] -= number
            free -= number * take
            able = np.flatnonzero(rest[:free + 1])
            take = int(able[-1]) if len(able) else 0
        found.append((free, filling))
    used = lambda filling: min(int(counts[length]) // number for length, number in filling.items())
    for _, filling in sorted(found, key=lambda x: x[0]):
        yield filling, used(filling)
    for others in _completions(left, room, longest):
        if others is None:
            yield None
            continue
        filling = {**others, longest: others.get(longest, 0) + 1}
        if all(filling != own for _, own in found):
            yield filling, used(filling)


def complete_bins(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[dict[int, int], int]]:
    """Fillings (length: number of pieces) and how often each is used, so that all pieces are packed.

    ``counts[n]`` is the number of pieces of length ``n``.  Best-fit decreasing gives the first solution.  The search
    then completes one sequence after the other around the longest piece left, and goes back to try other fillings,
    leaving a branch when its waste so far means that it can't need fewer sequences than the best solution.  It ends
    at the lower bound, when nothing is left to try, or after ``steps`` fillings.
    """
    counts = counts.astype(np.int64).copy()
    tokens = int(counts @ np.arange(len(counts)))
    least = max(-(-tokens // capacity), int(counts[capacity // 2 + 1:].sum()))
    best = best_fit(counts, capacity)
    best_size, used, path = sum(times for _, times in best), 0, []

    def use(filling: dict[int, int], times: int) -> None:
        nonlocal used, tokens
        for length, number in filling.items():
            counts[length] -= number * times
            tokens -= length * number * times
        used += times

    open_choices = [_fillings(counts, capacity)]
    while best_size > least and open_choices and steps > 0:
        steps -= 1
        try:
            choice = next(open_choices[-1])
        except StopIteration:
            open_choices.pop()
            if path:
                filling, times = path.pop()
                use(filling, -times)
            continue
        if choice is None:
            continue
        use(*choice)
        if tokens and used + -(-tokens // capacity) < best_size:
            path.append(choice)
            open_choices.append(_fillings(counts, capacity))
            continue
        if not tokens and used < best_size:
            best, best_size = [*path, choice], used
        use(choice[0], -choice[1])
    return best


@dataclass
class Places:
    """Where the pieces of each length go: runs of piece numbers, each with its first sequence and offset."""
    key: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 44) + number
        at = np.searchsorted(self.key, key, side="right") - 1
        along = key - self.key[at]
        return self.first[at] + along // self.each[at], self.offset[at] + along % self.each[at] * length


def places(fillings: list[tuple[dict[int, int], int]]) -> Places:
    rows, done, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length, number in filling.items():
            rows.append(((length << 44) + done.get(length, 0), sequence, number, offset))
            done[length] = done.get(length, 0) + number * times
            offset += length * number
        sequence += times
    rows.sort()
    return Places(*(np.array(c, np.int64) for c in (zip(*rows, strict=True) if rows else ([], [], [], []))))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, length``), so that sequences have no gaps."""
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks))).checkpoint()
    sizes = pieces.groupBy("length", "_chunk").agg(F.count("*").alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    sent = spark.sparkContext.broadcast(places(complete_bins(counts, capacity)))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_chunk").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_own", F.row_number().over(own)).join(offsets, ["length", "_chunk"])
                .withColumn("_number", F.col("_own") - 1 + F.col("_before")))
    columns = [c for c in pieces.columns if c != "_chunk"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = sent.value.find(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    rows = numbered.select(*columns, F.col("_number").cast("long"))
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(place, schema)


def packed_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack all documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    An empty table gives no rows.  ``tokenizer_file`` defaults to the word tokenizer in ``TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenized_pieces(documents, file, capacity), capacity)
