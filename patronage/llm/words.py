"""Word hashes for whole Arrow batches at once.

A batch of texts is one long byte array, so words are found and hashed with array operations
over it instead of a Python loop over words. Hashes are polynomials modulo 2^64 over randomly
mapped bytes: equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_BASE = 0x9E3779B97F4A7C15  # odd, and one more than twice an odd number plus two: long periods
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Everything in ASCII but letters and digits, for matching that ignores punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of ``base`` and of its inverse, modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(1 << 16, 1 << int(n).bit_length())
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            pair.append(np.multiply.accumulate(p))
        have = _powers[base] = (pair[0], pair[1])
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in order: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def windows(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words from each word on; wrong where a text ends earlier."""
        return window_hashes(self.hashes, n)

    def inside(self, n: int) -> np.ndarray:
        """Whether ``n`` words from each word on lie in one text."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        return left >= n


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of ``n`` consecutive word hashes from each position on; the last ``n - 1`` are 0."""
    out = np.zeros(len(hashes), np.uint64)
    if len(hashes) >= n:
        up, down = powers(_WORD_BASE, len(hashes) + 1)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
        out[: len(hashes) - n + 1] = mix((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1])
    return out


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    up, down = powers(_WORD_BASE, len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * up[: len(words.hashes)], out=sums[1:])
    return mix((sums[words.first[1:]] - sums[words.first[:-1]]) * down[words.first[:-1]])


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = False) -> Words:
    """The words of each text: longest runs of bytes that are no separators. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold_case:
        data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), data)
    gap = separators[data]
    starts, ends = ~gap, ~gap
    starts[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    edge = offsets[offsets < n]
    starts[edge] = ~gap[edge]
    edge = offsets[offsets > 0] - 1
    ends[edge] = ~gap[edge]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(_BYTE_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return Words(mix((sums[e] - sums[s]) * down[s]), s, e, np.searchsorted(s, offsets), data)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, one row at least.

    Rows stay whole; this only bounds the memory that array operations take at a time.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = 0, 0
        for i, size in enumerate(sizes):
            if i > begin and total + size > max_bytes:
                yield batch.slice(begin, i - begin)
                total, begin = 0, i
            total += int(size)
        if batch.num_rows > begin:
            yield batch.slice(begin)
