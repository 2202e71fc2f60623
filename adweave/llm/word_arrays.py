"""Hashes of words and word runs for whole batches of texts, as numpy arrays.

A word is a run of ASCII letters and digits and of non-ASCII characters, in
lower case.  Texts are handled in slices of bounded size, so memory follows the
longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SLICE_CHARS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[128:] = True
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _WORD_BYTE[_c] = True


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Cut a list of texts (null: empty) into runs of about ``limit`` characters: (first index, texts)."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= limit:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    v = values ^ (values >> np.uint64(33))
    v = v * np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(29)
    v = v * np.uint64(0xC4CEB9FE1A85EC53)
    return v ^ (v >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words of some texts: ``text_of`` (index of each word's text) and byte spans for hashing."""

    def __init__(self, texts: list[str]):
        coded = [t.lower().encode("utf-8", "replace") for t in texts]
        raw = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
        inside = _WORD_BYTE[raw]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.start, self.end = edges[0::2], edges[1::2]
        size = 1 << int(len(raw) + 1).bit_length()
        up, self._down = _powers(size)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=self._sums[1:])
        self.text_of = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), self.start, side="right")
        self.texts = len(texts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and the text of each.

        A text with fewer words, but at least one, has one shingle made of all its words.
        """
        words, of = self.hashes(), self.text_of
        total = np.zeros(len(words) + 1, np.uint64)
        up, down = _powers(1 << int(len(words) + 1).bit_length())
        np.cumsum(words * up[:len(words)], out=total[1:])
        counts = np.bincount(of, minlength=self.texts)
        first = np.cumsum(counts) - counts
        number = np.maximum(counts - width + 1, np.minimum(counts, 1))
        text = np.repeat(np.arange(self.texts), number)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + first[text]
        end = np.minimum(begin + width, (first + counts)[text])
        return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64)), text
