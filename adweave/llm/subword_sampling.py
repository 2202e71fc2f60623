"""Sampled SentencePiece segmentations without replacement, and decoding.

All segmentations of a text form a lattice.  A backward pass gives the exact probability of every
edge, so the best Gumbel-perturbed score behind any open node of the search is known without going
there, and following the best node first yields segmentations in the order of their scores.  That is
sampling without replacement.  The search draws these scores only where they decide: the next best
score of all open nodes is one truncated Gumbel draw, and it lies behind a node with the probability
of what is still open there.  A sample that has left all earlier ones goes on as a plain draw, which
is done for all words of many texts at once.  The random numbers depend on the row's key alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SAMPLES = 2
SHARPNESS = 1.0
#: Texts are worked on in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 500_000
#: Logarithm of the weight of a character that no piece covers.
BYTES_WEIGHT = -20.0


class Pieces:
    """What the ids of a SentencePiece model stand for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.size = self.processor.vocab_size()
        names = self.processor.id_to_piece(list(range(self.size)))
        self.byte_ids = np.full(256, self.processor.unk_id(), np.int32)
        # in here pieces keep the blank as it is, so that a written U+2581 is a character like any other
        written, self.pieces = [], []
        for i, name in enumerate(names):
            if self.processor.is_byte(i):
                self.byte_ids[int(name[1:-1], 16)] = i
                written.append(bytes([int(name[1:-1], 16)]))
            elif self.processor.is_control(i) or self.processor.is_unknown(i):
                written.append(self.processor.decode([i]).encode())
            else:
                self.pieces.append((name.replace("▁", " "), i))
                written.append(self.pieces[-1][0].encode())
        #: What each id stands for; the second half is for the start of a text, where one blank is left out.
        self.written = pa.array(written + [w.removeprefix(b" ") for w in written], pa.large_binary())


class Vocabulary(Pieces):
    """The pieces of a model as a trie, in which many places of a text are looked up at once.

    The weight of a piece falls with its rank in the vocabulary, to the power ``sharpness``.
    """

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        super().__init__(model)
        self.weight = np.zeros(self.size)
        for rank, (_, i) in enumerate(sorted(self.pieces, key=lambda x: -self.processor.get_score(x[1]))):
            self.weight[i] = -sharpness * log(rank + 2)
        self._build_trie(self.pieces)

    def _build_trie(self, pieces: list[tuple[str, int]]) -> None:
        """The child of state ``s`` for letter ``c`` stands at ``base[s] + c``, if ``s`` is the owner of that slot."""
        letters = {c: n for n, c in enumerate(sorted(set().union(*(text for text, _ in pieces))), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        #: ASCII characters that are in no piece; words can be cut on both sides of them
        self.alone = np.arange(256) < 128
        self.alone &= self.letter[:256] == 0
        children: list[dict[int, int]] = [{}]
        piece = [-1]
        for text, i in pieces:
            state = 0
            for c in text:
                state = children[state].setdefault(letters[c], len(piece))
                if state == len(piece):
                    children.append({})
                    piece.append(-1)
            piece[state] = i
        slots, random = 4 * len(piece), Random(0)
        owner, child, base = [-1] * (slots + len(letters) + 1), [0] * (slots + len(letters) + 1), [0] * len(piece)
        for state in sorted(range(len(piece)), key=lambda s: -len(children[s])):
            start = random.randrange(slots)
            while any(owner[start + c] >= 0 for c in children[state]):
                start = random.randrange(slots)
            base[state] = start
            for c, target in children[state].items():
                owner[start + c], child[start + c] = state, target
        self.piece, self.base, self.owner, self.child = (np.array(x, np.int32) for x in (piece, base, owner, child))


class Lattices:
    """The lattices of many words.

    A node is a place in a word; nodes with equally many characters behind them stand together, the ends of all
    words first.  The edges of a node stand together too, the longest first.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.StringArray):
        size = pc.utf8_length(words).to_numpy()
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.ends = len(words)
        rank = np.empty(self.ends, np.int64)
        rank[np.argsort(-size, kind="stable")] = np.arange(self.ends)
        level = np.concatenate([[0], np.cumsum(np.cumsum(np.bincount(size)[::-1])[::-1])])
        left = np.repeat(np.cumsum(size), size) - np.arange(len(codes))
        rank_of = np.repeat(rank, size)
        node = level[left] + rank_of
        code, after = np.zeros(level[-1], np.int64), np.zeros(level[-1], np.int64)
        code[node], after[node] = codes, level[left - 1] + rank_of
        self.size, self.begin = size, level[size] + rank
        self._find_edges(vocabulary, code, after)
        self._weigh(level)

    def _find_edges(self, vocabulary: Vocabulary, code: np.ndarray, after: np.ndarray) -> None:
        letter = vocabulary.letter[code]
        letter[:self.ends] = 0
        node = at = np.arange(self.ends, len(code))
        state = np.zeros(len(node), np.int32)
        found, number = [], np.zeros(len(code), np.int64)
        while len(node):
            slot = vocabulary.base[state] + letter[at]
            on = np.flatnonzero((vocabulary.owner[slot] == state) & (letter[at] > 0))
            node, at, state = node[on], after[at[on]], vocabulary.child[slot[on]]
            piece = vocabulary.piece[state]
            whole = np.flatnonzero(piece >= 0)
            found.append((node[whole], at[whole], piece[whole], vocabulary.weight[piece[whole]]))
            number[node[whole]] += 1
        bare = np.flatnonzero(number[self.ends:] == 0) + self.ends  # a character without a piece is written as its bytes
        piece = np.where(code[bare] < 128, vocabulary.byte_ids[code[bare] & 127], vocabulary.size + code[bare])
        number[bare] = 1
        self.first = np.concatenate([[0], np.cumsum(number)])
        edges = self.first[-1]
        self.to, self.piece, self.length = np.empty(edges, np.int64), np.empty(edges, np.int32), np.ones(edges, np.int64)
        self.score = np.empty(edges)
        free = self.first[:-1].copy()
        for length, (source, *values) in [*reversed([*enumerate(found, 1)]), (1, (bare, after[bare], piece, BYTES_WEIGHT))]:
            slot = free[source]
            self.to[slot], self.piece[slot], self.score[slot] = values
            self.length[slot] = length
            free[source] += 1

    def _weigh(self, level: np.ndarray) -> None:
        """Turn weights into the probabilities of the edges, from the words' ends to their starts."""
        total = np.zeros(level[-1])
        self.ways = np.ones(level[-1])  # number of segmentations from a node on, exact while small
        for low, high in zip(level[1:-1].tolist(), level[2:].tolist(), strict=True):
            begin = self.first[low]
            own = slice(begin, self.first[high])
            to, starts = self.to[own], self.first[low:high] - begin
            self.score[own] += total[to]
            total[low:high] = np.logaddexp.reduceat(self.score[own], starts)
            self.ways[low:high] = np.minimum(np.add.reduceat(self.ways[to], starts), 1e9)
        self.score -= np.repeat(total, np.diff(self.first))
        self.chance = np.exp(self.score)
        self.chance[self.first[self.ends + 1:] - 1] = 2.0  # the last edge is taken when no other was

    def draw(self, words: np.ndarray, places: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """A segmentation of each word: for every character the edge that starts there, or -1."""
        taken = np.full(len(noise), -1, np.int32)
        node, place = self.begin[words], places
        while len(node):
            edge = self.first[node]
            rest = noise[place] - self.chance[edge]
            more = np.flatnonzero(rest >= 0)
            rest = rest[more]
            while len(more):
                edge[more] += 1
                rest -= self.chance[edge[more]]
                on = rest >= 0
                more, rest = more[on], rest[on]
            taken[place] = edge
            node = self.to[edge]
            on = np.flatnonzero(node >= self.ends)
            node, place = node[on], (place + self.length[edge])[on]
        return taken


def _leave_earlier(lattices: Lattices, words: np.ndarray, later: np.ndarray, taken: np.ndarray, earlier: list[np.ndarray],
                   scores: list[float], random: np.random.Generator) -> None:
    """Lead the drawn segmentation ``taken`` of a text away from the earlier ones, with the right probabilities.

    ``later`` is the logarithm of the number of segmentations of all words after each word.
    """
    on = dict(enumerate(scores))  # the earlier samples that share the way so far: log-probability of the rest of each
    place = 0
    for word, behind in zip(words, later, strict=True):
        if not on:
            return
        taken[place:place + lattices.size[word]] = -1
        node = lattices.begin[word]
        while node >= lattices.ends:
            open_edges = []
            for edge in range(lattices.first[node], lattices.first[node + 1]):
                share = exp(lattices.score[edge])
                same = [i for i in on if earlier[i][place] == edge]
                if same:
                    left = share - sum(exp(on[i]) for i in same)
                    if left < 1e-6 * share:  # perhaps nothing is left; rounding can't tell, the number of segmentations can
                        ways = exp(min(log(lattices.ways[lattices.to[edge]]) + behind, 30.0))
                        left = 0.0 if len(same) >= round(ways) else max(left, 1e-300)
                    share = left
                open_edges.append((edge, share))
            rest = random.random() * sum(share for _, share in open_edges)
            for edge, share in open_edges:
                if share > 0:
                    follow = edge
                    rest -= share
                    if rest < 0:
                        break
            on = {i: score - lattices.score[follow] for i, score in on.items() if earlier[i][place] == follow}
            taken[place] = follow
            place += int(lattices.length[follow])
            node = lattices.to[follow]


def _with_bytes(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write the characters that stand among the ids, as numbers from the vocabulary's size on, as ids of their bytes."""
    wide = np.flatnonzero(ids >= vocabulary.size)
    if not len(wide):
        return ids, bounds
    coded = [chr(c).encode() for c in (ids[wide] - vocabulary.size).tolist()]
    number = np.ones(len(ids), np.int64)
    number[wide] = [len(c) for c in coded]
    out = np.repeat(ids, number)
    out[out >= vocabulary.size] = vocabulary.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
    return out, np.concatenate([[0], np.cumsum(number)])[bounds]


def sample_texts(vocabulary: Vocabulary, texts: list[str], seeds: list[int], samples: int) -> Iterator[tuple]:
    """For each sample number: (rows of the texts that have so many segmentations, ids, log-probabilities, inclusion probabilities).

    The ids of a sample are a list array.  An empty text has one segmentation, without ids.
    """
    rows = np.array([i for i, text in enumerate(texts) if text], np.int64)
    empty = np.array([i for i, text in enumerate(texts) if not text], np.int64)
    if not len(rows):
        yield empty, pa.array([[]] * len(empty), pa.list_(pa.int32())), np.zeros(len(empty)), np.ones(len(empty))
        return
    coded = [b" " + texts[i].encode() for i in rows]
    data = b"".join(coded)
    begins = np.cumsum([0, *map(len, coded)])
    # pieces never reach across the start of a run of blanks, nor across characters that are in no piece
    letters = np.frombuffer(data, np.uint8)
    blank, alone = letters == 32, vocabulary.alone[letters]
    cut = blank | alone
    cut[1:] &= ~blank[:-1] | alone[1:]
    cut[1:] |= alone[:-1]
    cut[begins[:-1]] = True
    cuts = np.append(np.flatnonzero(cut), len(data)).astype(np.int32)
    coded_words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    lattices, words = Lattices(vocabulary, coded_words.dictionary), coded_words.indices.to_numpy()
    word_bounds = np.searchsorted(cuts, begins)
    places = np.concatenate([[0], np.cumsum(lattices.size[words])])
    bounds = places[word_bounds]
    ways = np.concatenate([[0], np.cumsum(np.log(lattices.ways[lattices.begin[words]]))])
    all_ways = np.round(np.exp(np.minimum(ways[word_bounds[1:]] - ways[word_bounds[:-1]], 30)))

    randoms = [np.random.default_rng(seeds[i]) for i in rows]
    waits = np.array([r.exponential(size=samples + 1) for r in randoms])
    drawn: list[np.ndarray] = []
    scores = np.full((samples, len(rows)), -np.inf)
    results = []
    for number in range(samples):
        noise = np.concatenate([r.random(n) for r, n in zip(randoms, np.diff(bounds).tolist(), strict=True)])
        taken = lattices.draw(words, places[:-1], noise)
        has = np.flatnonzero(all_ways > number)
        for text in has if number else ():
            own, chars = slice(*word_bounds[text:text + 2]), slice(*bounds[text:text + 2])
            later = ways[word_bounds[text + 1]] - ways[own.start + 1:own.stop + 1]
            _leave_earlier(lattices, words[own], later, taken[chars], [d[chars] for d in drawn], scores[:number, text].tolist(), randoms[text])
        drawn.append(taken)
        at = np.flatnonzero(taken >= 0)
        edges, token_bounds = taken[at], np.searchsorted(at, bounds)
        scores[number, has] = np.add.reduceat(lattices.score[edges], token_bounds[:-1])[has]
        results.append((has, *_with_bytes(vocabulary, lattices.piece[edges], token_bounds)))
    # exp(-perturbed score) grows from sample to sample by a wait over what is still open; the last is what samples had to beat
    still_open = np.maximum(1 - np.vstack([np.zeros(len(rows)), np.cumsum(np.exp(scores), axis=0)]), 1e-300)
    limit = np.where(all_ways > samples, (waits.T / still_open).sum(axis=0), np.inf)
    for number, (has, ids, token_bounds) in enumerate(results):
        lists = pa.ListArray.from_arrays(pa.array(token_bounds, pa.int32()), pa.array(ids, pa.int32())).take(pa.array(has))
        own = scores[number, has]
        included = np.where(np.isinf(limit[has]), 1.0, -np.expm1(-np.exp(own) * np.minimum(limit[has], 1e300)))
        included = np.maximum(included, np.finfo(float).tiny)
        if number == 0 and len(empty):
            lists = pa.concat_arrays([lists, pa.array([[]] * len(empty), lists.type)])
            own, included = np.append(own, np.zeros(len(empty))), np.append(included, np.ones(len(empty)))
            yield np.append(rows[has], empty), lists, own, included
        else:
            yield rows[has], lists, own, included


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per Python worker."""
    return Vocabulary(model)


def _model(file: str | None) -> bytes:
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def _groups(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``GROUP_BYTES``."""
    group = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
    starts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), batch.num_rows]
    for low, high in zip(starts, starts[1:], strict=False):
        yield batch.slice(low, high - low)


def sample_segmentations(rows: DataFrame, key: Column, samples: int = SAMPLES, model_file: str | None = None) -> DataFrame:
    """``key, sample, ids, log_prob, inclusion``: up to ``samples`` distinct segmentations of each row's ``text``.

    ``key`` seeds the row's random numbers: equal keys and texts give equal samples in every run.  A null text
    counts as empty; an empty text has one segmentation, without ids.  ``inclusion`` is the probability of being
    among the samples, given the score they had to beat; where it is too small for a double, the smallest normal
    one stands for it.
    """
    sent = rows.sparkSession.sparkContext.broadcast(_model(model_file))
    names = ["key", "sample", "ids", "log_prob", "inclusion"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        for batch in batches:
            for part in _groups(batch, pc.binary_length(batch.column(2))):
                keys, seeds, texts = part.column(0), part.column(1).to_numpy().view(np.uint64).tolist(), part.column(2).to_pylist()
                for number, (own, ids, scores, included) in enumerate(sample_texts(vocabulary, texts, seeds, samples)):
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(own)), pa.array(np.full(len(own), number, np.int32)), ids, pa.array(scores), pa.array(included)], names)

    name = F.coalesce(key.cast("string"), F.lit(""))
    return (rows.select(name.alias("key"), F.xxhash64(name).alias("seed"), F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "key string, sample int, ids array<int>, log_prob double, inclusion double"))


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """Decoding needs no trie."""
    return Pieces(model)


def decode_texts(vocabulary: Pieces, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids (null: null)."""
    number = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(number)])
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    flat[bounds[:-1][number > 0]] += vocabulary.size
    parts = vocabulary.written.take(pa.array(flat))
    ends = np.frombuffer(parts.buffers()[1], np.int64)[:len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[bounds]), parts.buffers()[2]])
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:  # ids of bytes that are no characters
        texts = pa.array([vocabulary.processor.decode(own or []) for own in ids.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, None)


def decode_ids(rows: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the ``ids`` column (null ids: null)."""
    sent = rows.sparkSession.sparkContext.broadcast(_model(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value)
        for batch in batches:
            for part in _groups(batch, pc.list_value_length(batch.column("ids"))):
                yield pa.RecordBatch.from_arrays([*part.columns, decode_texts(pieces, part.column("ids"))], [*part.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", StringType())]))
