"""Vectorised words, hashes and shingles over the UTF-8 bytes of Arrow text columns.

Texts of an Arrow batch lie one after another in one buffer, so whole batches
are cut into words and hashed with a few numpy passes.  All separators used
here are ASCII, and every byte of a non-ASCII character is above 0x7F, so
working on bytes gives the same words as working on characters.

A string's fingerprint is the sum of its bytes' random codes times powers of
an odd constant, modulo 2^64.  Prefix sums give the fingerprint of every
substring in constant time, independent of where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Word bytes: anything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, *range(9, 14)]] = False
# Word bytes after lower-casing: digits, a-z and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, kept for later calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins, with the end; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into runs of whole texts of about ``limit`` bytes: (rows, bytes, bounds)."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[bounds[first]: bounds[last]],
                   bounds[first: last + 1] - bounds[first])
            first = last


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``fingerprints`` takes any substring's fingerprint."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the substrings [begin, end)."""
    return mixed((sums[end] - sums[begin]) * powers(BASE_INVERSE, len(sums))[begin])


def word_bounds(data: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word; words end at the end of their text."""
    inside = word_byte[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and for each text the index of its first word, with the end."""
    data = LOWER[data]
    begin, end = word_bounds(data, bounds, word_byte)
    return fingerprints(prefix_sums(data), begin, end), np.searchsorted(begin, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words (of all words as one run, if there are fewer)."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total + words[k: k + n]) * BASE
    return mixed(total)
