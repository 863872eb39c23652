"""Shingle sets of texts and sketches that agree as often as the sets overlap."""

from __future__ import annotations

import numpy as np

from patronage.llm.words import Words, mix, sequence_hashes

COORDINATES = 128


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of every text, as hashes in ascending order.

    Returns the hashes and where each text's begin. A text with fewer words has its whole
    sequence as only shingle, one without words none.
    """
    counts = np.diff(words.first)
    inside = words.inside(size)
    short = (counts > 0) & (counts < size)
    rows = np.concatenate([np.repeat(np.arange(len(counts)), counts)[inside], np.flatnonzero(short)])
    hashes = np.concatenate([words.windows(size)[inside], sequence_hashes(words)[short] if short.any() else np.zeros(0, np.uint64)])
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def fast_sketches(sets: np.ndarray, first: np.ndarray, t: int = COORDINATES) -> np.ndarray:
    """One sketch of ``t`` coordinates per set; two agree in a coordinate with their similarity.

    Rounds of bin placement: in each of the first ``t`` rounds every element falls into one bin
    with a random value, and a bin keeps its least value; values of later rounds are larger. In
    the ``t`` rounds after these, round ``t + j`` offers all elements to bin ``j``, so every bin is
    filled in the end. A set takes part until its bins are full, for large sets one or two rounds.
    """
    n = len(first) - 1
    none = np.uint64(2**64 - 1)
    bins = np.full(n * t, none, np.uint64)
    counts = np.diff(first)
    owner = np.repeat(np.arange(n), counts)
    elements = sets
    for r in range(2 * t):
        if not len(elements):
            break
        h = mix(elements + np.uint64((0x9E3779B97F4A7C15 * (r + 1)) & (2**64 - 1)))
        value = (h >> np.uint64(8)) | np.uint64(r << 56)
        place = (h % np.uint64(t)).astype(np.int64) if r < t else r - t
        np.minimum.at(bins, owner * t + place, value)
        open_sets = (bins.reshape(n, t) == none).any(1)
        stay = open_sets[owner]
        if not stay.all():
            owner, elements = owner[stay], elements[stay]
    return bins.reshape(n, t)


def bands(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A hash for every ``rows`` coordinates of each sketch; it also depends on their position."""
    n, t = sketches.shape
    out = np.broadcast_to(np.arange(1, t // rows + 1, dtype=np.uint64), (n, t // rows)).copy()
    for k in range(rows):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + sketches[:, k : t // rows * rows : rows])
    return out
