"""Words of many texts at once, as numpy arrays over the UTF-8 bytes.

A word is a run of bytes that are no separators, so any set of ASCII separators
works. Words get 64-bit hashes that are equal on every machine; two different words
share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([*range(9, 14), 32])
#: Everything in ASCII but digits and letters.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_KEYS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """``begins`` and ``ends`` are byte places in ``data``; text i has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins and ends; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """The words of every text, with A-Z in lower case if asked."""
    data, bounds = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    begin = word.copy()
    begin[1:] &= ~word[:-1]
    edges = bounds[:-1]
    begin[edges] = word[edges]
    begins = np.flatnonzero(begin)
    end = np.zeros(len(data) + 1, bool)
    end[1:] = word[:-1] & (~word[1:] | begin[1:])
    return Words(_LOWER[data] if lower else data, begins, np.flatnonzero(end), np.searchsorted(begins, bounds), bounds)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        _powers[:] = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n, 1 << 20), step, np.uint64))))
                      for step in (_STEP, _STEP_BACK)]
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _running_sums(words: Words) -> np.ndarray:
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[words.data] * _power_tables(len(words.data))[0][:len(words.data)], out=sums[1:])
    return sums


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash for each word: a polynomial of its bytes, from running sums."""
    return prefix_hashes(words)


class SpanHashes:
    """Hashes of any stretches of bytes of a batch; a word's stretch has the word's hash."""

    def __init__(self, words: Words):
        self._sums, self._down = _running_sums(words), _power_tables(len(words.data))[1]

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[begins]) * self._down[begins])


def prefix_hashes(words: Words, *lengths: int) -> np.ndarray:
    """Hashes of the words, or a column of hashes of their first bytes for each length (0 for shorter words)."""
    sums, down = _running_sums(words), _power_tables(len(words.data))[1][words.begins]
    before = sums[words.begins]
    if not lengths:
        return mixed((sums[words.ends] - before) * down)
    long_enough = [words.ends - words.begins >= n for n in lengths]
    return np.column_stack([np.where(fits, mixed((sums[np.minimum(words.begins + n, words.ends)] - before) * down), 0)
                            for n, fits in zip(lengths, long_enough)])


def slices(batches: Iterator[pa.RecordBatch], text_column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most_bytes`` of text; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text_column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
