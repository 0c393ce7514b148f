"""Arrow text columns as NumPy byte buffers, with fingerprints of words and word shingles.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
STEP = 1 << 18  # bytes fingerprinted at a time

_codes = np.arange(256)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
SOLID = ~((_codes == 32) | ((_codes >= 9) & (_codes <= 13)))
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C1B
PLACE = np.random.default_rng(7).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * STEP), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes back to back, and where each begins and the last ends. Null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges (from, to) of at most ``limit`` bytes of text, or of one longer row."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j
        i = j


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word fingerprints, their starts and ends in ``data``, and each text's first word (n + 1 values).

    ``letters`` tells for each byte value whether words are made of it.
    """
    solid = letters[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    full = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first], stops[last] = solid[first], solid[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    out = np.empty(len(start), np.uint64)
    inverse = pow(BASE, -1, 1 << 64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + STEP)))
        low, high = int(start[i]), int(end[j - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUES[LOWER[data[low:high]]] * _power_table(BASE, high - low), out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * _power_table(inverse, high - low)[s]
        i = j
    return mixed(out), start, end, np.searchsorted(start, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """For each text the sorted distinct fingerprints of its shingles of five words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    for i, j in row_slices(offsets):
        low = offsets[i]
        prints, _, _, first = words(data[low:offsets[j]], offsets[i:j + 1] - low)
        count = max(0, len(prints) - SHINGLE_WORDS + 1)
        grams = np.zeros(count, np.uint64)
        for k in range(SHINGLE_WORDS):
            grams += prints[k:k + count] * PLACE[k]
        grams = mixed(grams)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                short = (prints[a:b] * PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mixed(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)
