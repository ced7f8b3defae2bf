"""Whole texts as flat arrays of characters, so that counting words and n-grams is array work.

A batch of texts is cut into chunks of about half a million characters; in a chunk the code points of all
texts stand in one array with a line feed after each text.  Words are runs of characters other than
ASCII white space (space and ``\\t \\n \\v \\f \\r``).  A text is never split over chunks, so its
counts are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_CHARACTERS = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_known_powers: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 ** 64, kept for the next chunk."""
    if len(_known_powers.get(base, ())) < n:
        out = np.full(max(n, 2 * CHUNK_CHARACTERS), base, np.uint64)
        out[0] = 1
        _known_powers[base] = np.multiply.accumulate(out)
    return _known_powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class TextChunk:
    """Some texts of a batch as one array of code points."""

    def __init__(self, texts: list[str]):
        self.n = len(texts)
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, self.n) + 1)  # after each text's line feed
        self.starts = np.concatenate([[0], self.ends[:-1]])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of one whole number or truth value for each character."""
        return np.add.reduceat(values, self.starts, dtype=np.int64)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text, by its place in the chunk, that holds each character."""
        return np.repeat(np.arange(self.n), self.ends - self.starts)

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.codes != 0x20) & (self.codes - np.uint32(9) >= 5)  # wraps round below 9

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        edge = np.diff(np.concatenate([[False], self.in_word]).astype(np.int8))
        return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    @property
    def word_starts(self) -> np.ndarray:
        return self._spans[0]

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that holds each word."""
        return self.text_of[self.word_starts]

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.word_text, minlength=self.n)

    @cached_property
    def _prefix(self) -> np.ndarray:
        terms = (self.codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(self.codes))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the characters of each span; equal spans have equal hashes anywhere."""
        shift = _powers(_BASE_INVERSE, len(self.codes) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * shift[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self._spans)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null counts as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def cut(texts: list[str], limit: int = CHUNK_CHARACTERS) -> Iterator[TextChunk]:
    """Cut texts into chunks of about ``limit`` characters; a longer text is a chunk of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield TextChunk(texts[first:i])
            first, size = i, 0
        size += len(text) + 1
    if size:
        yield TextChunk(texts[first:])


def decoded(column: pa.Array) -> list[str]:
    """The texts of a string column; a null counts as an empty text, invalid bytes as U+FFFD."""
    return [x.decode("utf-8", "replace") for x in utf8(column)]
