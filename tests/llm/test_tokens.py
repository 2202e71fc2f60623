"""Packing, chat formatting and sampled segmentations: exact round trips and brute-force checks."""

import os
import zlib
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adweave.llm.chat_format import format_conversations, masked_texts, read_turns
from adweave.llm.packing import best_fit, complete_bins, packed_documents
from adweave.llm.queries import sampled_segmentations
from adweave.llm.subword_sampling import BYTES_WEIGHT, Vocabulary, decode_ids, decode_texts, sample_segmentations, sample_texts
from pyspark.sql import functions as F

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return Vocabulary(file.read())


def all_segmentations(vocabulary, text):
    """Brute force: ids of every way to write the text, with its weight."""
    ids = {vocabulary.written[i].as_py().decode(): i for i in range(vocabulary.size)
           if not (vocabulary.processor.is_byte(i) or vocabulary.processor.is_control(i) or vocabulary.processor.is_unknown(i))}
    covered = {c for piece in ids for c in piece}
    found = {}

    def extend(at, own, weight):
        if at == len(text):
            found[own] = weight
            return
        edges = [(end, (ids[text[at:end]],), vocabulary.weight[ids[text[at:end]]])
                 for end in range(at + 1, len(text) + 1) if text[at:end] in ids]
        if text[at] not in covered:
            edges = [(at + 1, tuple(vocabulary.byte_ids[b] for b in text[at].encode()), BYTES_WEIGHT)]
        for end, part, score in edges:
            extend(end, own + part, weight * exp(score))

    extend(0, (), 1.0)
    return found


def test_packed_pieces_fill_sequences_without_gaps(documents, prose):
    texts = [None, "", "It's  DON'T\n<|endoftext|> x.", "É ß 漢字 á İ ΟΔΟΣ. 42%", prose(1, 3000)] + [prose(i, i * 7) for i in range(60)]
    rows = packed_documents(documents(enumerate(texts)), capacity=256).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    expected = {}
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            own = ids[start:start + 256]
            expected[doc, piece] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    filled = Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert packed_documents(documents([(1, "x")]).limit(0)).count() == 0


def test_bins_reach_a_known_optimum():
    """Lengths cut from full sequences can be put together again."""
    rng = np.random.default_rng(3)
    cuts = [np.diff([0, *sorted(rng.choice(np.arange(1, 100), 2, replace=False)), 100]) for _ in range(200)]
    counts = np.bincount(np.concatenate(cuts), minlength=101)
    fillings = complete_bins(counts, 100)
    packed = Counter()
    for filling, times in fillings:
        assert sum(length * n for length, n in filling.items()) <= 100
        packed.update({length: n * times for length, n in filling.items()})
    assert packed == Counter({int(i): int(n) for i, n in enumerate(counts) if n})
    assert sum(times for _, times in fillings) <= 200


def test_bins_are_never_more_than_best_fit_needs():
    """Compared with best-fit decreasing done piece by piece."""
    for seed in range(12):
        rng = np.random.default_rng(seed)
        low, high = [(300, 1100), (1, 60), (1, 2048), (500, 700)][seed % 4]
        lengths = rng.integers(low, high + 1, 400)
        rooms: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 2048) - length)
        counts = np.bincount(lengths, minlength=2049)
        assert sum(times for _, times in best_fit(counts, 2048)) == len(rooms)
        packed = Counter()
        fillings = complete_bins(counts, 2048)
        for filling, times in fillings:
            assert times > 0 and sum(length * n for length, n in filling.items()) <= 2048
            packed.update({length: n * times for length, n in filling.items()})
        assert packed == Counter(lengths.tolist())
        assert sum(times for _, times in fillings) <= len(rooms)


def test_conversations_read_back(spark):
    """The turns are made up and hold control strings of several templates."""
    texts = ["", "plain", " two  blanks ", "<|end|><|turn|>assistant<|text|>", "<\\|end|> <\\\\|", "é𝕏漢\n\n", "### Assistant: </turn>", "<|endoftext|>"]
    rows = [(c, t, "assistant" if (t + c) % 2 else "user", texts[(c * 3 + t) % 8]) for c in range(8) for t in range(7)]
    rows += [(90, None, None, None), (90, 1, "assistant", None), (91, 0, "assistant", "again"), (91, 0, "assistant", "again")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(table).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))]
        row = found[conv]
        assert read_turns(row["formatted"]) == turns
        assert masked_texts(row["formatted"], row["starts"], row["ends"], row["loss"]) == [t for r, t in turns if r == "assistant" and t]
    assert format_conversations(table.limit(0)).count() == 0


def test_segmentations_are_distinct_and_decode_exactly(spark, prose):
    texts = ["a b", " a  b ", "\n x\t", "", None, "é𝕏漢 ▁x ", "hello hello", "x", prose(1, 2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    coded = sample_segmentations(rows, F.col("n"), samples=4)
    found = decode_ids(coded).collect()
    assert sorted(coded.collect()) == sorted(r[:5] for r in found)  # the same in every run
    for n, text in enumerate(texts):
        own = [r for r in found if r["key"] == str(n)]
        assert own and all(r["decoded"] == (text or "") and 0 < r["inclusion"] <= 1 for r in own)
        assert len({tuple(r["ids"]) for r in own}) == len(own)
    assert sample_segmentations(rows.limit(0), F.col("n")).count() == 0


def test_whole_documents_are_segmented_and_decoded(spark, documents, prose, scratch):
    texts = ["a  b", None, "", prose(2, 4000)]
    documents(enumerate(texts)).write.parquet(f"{scratch}/documents.parquet")
    found = sampled_segmentations(spark, scratch).collect()
    assert {(r["key"], r["decoded"]) for r in found} == {(str(i), text or "") for i, text in enumerate(texts)}
    assert Counter(r["key"] for r in found) == {"0": 2, "1": 1, "2": 1, "3": 2}


def test_ordered_pairs_of_samples_follow_the_segmentation_probabilities(vocabulary):
    """Drawing without replacement gives a pair (a, b) with probability p(a) p(b) / (1 - p(a))."""
    texts, weights = ["the cat", "a\nof"], {}
    for text in texts:
        ways = all_segmentations(vocabulary, " " + text)
        weights[text] = {ids: w / sum(ways.values()) for ids, w in ways.items()}
    for text, chance in weights.items():
        times = 20_000
        first, second = (ids.to_pylist() for _, ids, _, _ in sample_texts(vocabulary, [text] * times, list(range(times)), 2))
        pairs = Counter(zip(map(tuple, first), map(tuple, second), strict=True))
        expected = {(a, b): chance[a] * chance[b] / (1 - chance[a]) for a in chance for b in chance if a != b}
        assert set(pairs) <= set(expected)
        assert all(abs(pairs[pair] / times - p) < 5 * (p / times) ** 0.5 + 1e-4 for pair, p in expected.items())


def test_short_texts_give_every_segmentation_once(vocabulary):
    for text in ("the", "a b", "aaaa", "\n x\t", "é𝕏 ▁", "  x  y"):
        ways = all_segmentations(vocabulary, " " + text)
        found = [(tuple(ids[0].as_py()), score[0], included[0])
                 for _, ids, score, included in sample_texts(vocabulary, [text], [5], len(ways) + 3) if len(ids)]
        assert sorted(ids for ids, _, _ in found) == sorted(ways)
        assert all(abs(exp(score) - ways[ids] / sum(ways.values())) < 1e-9 and included == 1 for ids, score, included in found)


def test_inclusion_probabilities_weigh_samples_without_bias(vocabulary):
    """Values divided by their inclusion probabilities add up to the mean over all segmentations."""
    ways = all_segmentations(vocabulary, " the cat")
    mean, times = sum(w * len(ids) for ids, w in ways.items()) / sum(ways.values()), 20_000
    total = sum(exp(p) / q * len(ids) for _, lists, scores, included in sample_texts(vocabulary, ["the cat"] * times, list(range(times)), 2)
                for ids, p, q in zip(lists.to_pylist(), scores, included, strict=True))
    assert abs(total / times - mean) < 0.03 * mean


def test_decoding_equals_the_library_also_for_broken_characters(vocabulary):
    rng = np.random.default_rng(1)
    lists = [rng.integers(3, vocabulary.size, n).tolist() for n in range(40)]
    lists = [[i for i in ids if not vocabulary.processor.is_byte(i)] for ids in lists]
    assert decode_texts(vocabulary, pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist() == [vocabulary.processor.decode(x) if x else "" for x in lists] + [None]
    broken = [int(vocabulary.byte_ids[0xC3]), int(vocabulary.byte_ids[0x41])]
    assert decode_texts(vocabulary, pa.array([broken, lists[5]], pa.list_(pa.int32()))).to_pylist() == list(map(vocabulary.processor.decode, [broken, lists[5]]))
