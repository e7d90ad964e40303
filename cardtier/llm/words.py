"""Word hashes of whole Arrow columns of text, computed with numpy.

A word is a run of bytes other than ASCII white space.  Texts are read straight
from Arrow's buffers, so no Python string is built, and every word gets a 64-bit
content hash that is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; keeps temporary arrays at a few dozen MB.
SLICE_BYTES = 2 << 20
_PRIME = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _power(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:size]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hash of each byte span ``[begin, end)``; spans are in ascending order."""
    out = np.empty(len(begins), np.uint64)
    first = 0
    while first < len(begins):
        low = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = int(ends[first:last].max())
        codes = _BYTE_CODES[data[low:high]] * _power(_PRIME, high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes, out=sums[1:])
        b, e = begins[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[b]) * _power(pow(_PRIME, -1, 2**64), high - low + 1)[b]
        first = last
    return mix(out + (ends - begins).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts: their bytes and where each begins (last entry: the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of some texts; text ``i`` has words ``ptr[i]`` to ``ptr[i + 1]``."""

    hashes: np.ndarray
    ptr: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.ptr)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.ptr) - 1), self.counts())


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a text column into runs of rows of about ``size`` bytes; null is empty text.

    A text longer than that is a run of its own and is never cut.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        own = offsets[first:last + 1]
        yield Texts(first, data[own[0]:own[-1]], own - own[0])
        first = last


def split_words(texts: Texts) -> Words:
    """Find and hash the words of each text."""
    inside = np.zeros(len(texts.data) + 1, bool)
    np.logical_not(_SPACE[texts.data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]  # a text's first byte never continues a word
    starts[edges] = inside[edges]
    begins = np.flatnonzero(starts)
    stops = ~inside
    stops[edges] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, begins, "right")] if len(begins) else begins
    ptr = np.searchsorted(begins, texts.offsets)
    return Words(span_hashes(texts.data, begins, ends), ptr, begins, ends)


def word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of a column."""
    for part in text_slices(column):
        words = split_words(part)
        for first, end in zip(words.ptr[:-1], words.ptr[1:]):
            yield words.hashes[first:end]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and each text's first window (CSR pointer).

    Windows never cross texts; a text of fewer words has none.
    """
    n = len(words.hashes) - size + 1
    counts = np.maximum(words.counts() - size + 1, 0)
    ptr = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return np.empty(0, np.uint64), ptr
    sums = words.hashes[:n].copy()
    for j in range(1, size):
        sums *= np.uint64(_PRIME)
        sums += words.hashes[j:j + n]
    return mix(sums[window_starts(words, size)]), ptr


def window_hashes(hashes: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The hash that ``windows`` gives for the ``size`` words from each of ``places`` on."""
    factors = _power(_PRIME, size)[::-1]
    return mix((hashes[places[:, None] + np.arange(size)] * factors).sum(axis=1, dtype=np.uint64))


def window_starts(words: Words, size: int) -> np.ndarray:
    """Index of the first word of each window that ``windows`` returns."""
    counts = np.maximum(words.counts() - size + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(words.ptr[:-1] - before, counts)
