"""Chat conversations as token sequences with a loss mask on the assistant's texts.

A conversation is rendered whole, ``<|turn|>role<|text|>text<|end|>`` for each turn, and encoded once.
The three marks are tokens of their own, so no token spans the edge of a text.  The mask comes from
the sorted spans of the assistant's texts: a binary search finds the span that a token's offsets meet.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
FORMAT_SCHEMA = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escaped(text: str) -> str:
    """The text with a backslash more in each ``<|``, ``<\\|``, ``<\\\\|`` ..., so that it holds no mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of the assistant's texts in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token meets one of the sorted, disjoint ``spans``."""
    filled = np.array([s for s in spans if s[0] < s[1]], np.int64).reshape(-1, 2)
    if not len(filled):
        return np.zeros(len(starts), bool)
    at = np.minimum(np.searchsorted(filled[:, 1], starts, side="right"), len(filled) - 1)
    return (starts < filled[at, 1]) & (ends > filled[at, 0])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation: (role, text)."""
    pairs = (turn.split(TEXT) for turn in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN)) if formatted else ()
    return [(unescaped(role), unescaped(text)) for role, text in pairs]


def masked_texts(formatted: str, starts: list[int], ends: list[int], loss: list[bool]) -> list[str]:
    """The stretches of text under the loss mask, in order.  Tokens of one character's bytes share its offsets."""
    spans: list[list[int]] = []
    for start, end, on in zip(starts, ends, loss, strict=True):
        if on and spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        elif on:
            spans.append([start, end])
    return [unescaped(formatted[a:b]) for a, b in spans]


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, ids, starts, ends, loss``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn`` (null first), then role and text.
    A null role or text counts as empty; an empty text adds nothing to the mask.  ``tokenizer_file`` is a
    byte-level tokenizer and defaults to the one in ``TOKENIZER_DIR``.  A conversation is one training example,
    so its turns meet in one task.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        sent = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer, processors

        tokenizer = Tokenizer.from_str(sent.value)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        tokenizer.add_special_tokens(list(MARKS))
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(low, 500)
                for conv, held in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    formatted, spans = render([(t["role"] or "", t["text"] or "") for t in held])
                    coded = tokenizer.encode(formatted, add_special_tokens=False)
                    offsets = np.array(coded.offsets, np.int32).reshape(-1, 2)
                    rows.append((conv, formatted, coded.ids, offsets[:, 0], offsets[:, 1], loss_mask(offsets[:, 0], offsets[:, 1], spans)))
                ints, flags = pa.list_(pa.int32()), pa.list_(pa.bool_())
                kinds = (pa.int64(), pa.string(), ints, ints, ints, flags)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    grouped = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", "role", "text").alias("one"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns")))
    return grouped.mapInArrow(encode, FORMAT_SCHEMA)
