"""Documents that hold passages of benchmark items, also slightly changed ones.

The random walk of Chakraborty, Goldenberg and Koucky (CGK) turns edit distance into Hamming
distance: two near sequences agree in most coordinates of their embeddings. Samples of a few
coordinates, repeated with several walks, are the keys under which item-sized windows of documents
meet the items. Every window found so is then compared with its item word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import PUNCTUATION, Words, slices, split

#: An item is found where at most this share of its words must be inserted, deleted or replaced.
EDITS = 0.2
#: Shorter items have too few coordinates to sample; they are looked up by a run of unchanged words.
SAMPLED_WORDS = 10
#: Random walks, and the steps at which each is sampled. A walk takes its random bits from the word hashes.
WALKS, STEPS = 12, (0, 2, 4)
#: Words of benchmark text that one pass over the documents holds in memory.
BLOCK_WORDS = 1_000_000
#: Window and item pairs that are looked at together.
PAIRS = 1 << 19

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9)]


def walk_samples(walk: int, words: Words) -> np.ndarray:
    """A sample of the embedding begun at each word; 0 where it leaves the text or saw a word twice.

    In each step the walk writes the current word, then moves on to the next if a bit drawn from
    the word, the step and the walk says so. Begun anew at every word of a window, the walks after
    an edit are in step again at once. A walk moves at most one word a step, so its samples are
    the same for windows of all sizes.
    """
    ends = np.repeat(words.first[1:], np.diff(words.first))
    place = np.arange(len(words.hashes))
    current, sampled = words.hashes, place
    key, valid = current * _FACTORS[0], np.ones(len(place), bool)
    for step in range(STEPS[-1]):
        place = place + (current >> np.uint64(walk * STEPS[-1] + step) & np.uint64(1)).view(np.int64)
        current = words.hashes.take(place, mode="clip")
        if step + 1 in STEPS:
            key = key + current * _FACTORS[STEPS.index(step + 1)]
            valid &= place > sampled
            sampled = place
    return np.where(valid & (place < ends), key, np.uint64(0))


def unchanged_run(size: int, words: Words) -> np.ndarray:
    """The hash of ``size`` words from each word on; 0 where the text ends earlier."""
    return np.where(words.inside(size), words.windows(size), np.uint64(0))


def run_length(size: int) -> int:
    """Words in a row that a near window surely shares with an item of ``size`` words.

    The allowed edits cut the item's other words into one run more than there are edits.
    """
    edits = int(EDITS * size)
    return -(-(size - edits) // (edits + 1))


@dataclass
class Keys:
    """The items' words under one kind of key, sorted by it."""

    of: Callable[[Words], np.ndarray]
    keys: np.ndarray
    at: np.ndarray
    shift: np.uint64
    known: np.ndarray

    @classmethod
    def build(cls, of: Callable[[Words], np.ndarray], items: Words, wanted: np.ndarray) -> Keys:
        keys = of(items)
        at = np.flatnonzero((keys != 0) & np.repeat(wanted, np.diff(items.first)))
        at = at[np.argsort(keys[at], kind="stable")]
        bits = min(26, max(10, len(at).bit_length() + 5))
        shift, known = np.uint64(64 - bits), np.zeros(1 << bits, bool)
        known[(keys[at] >> shift).astype(np.int64)] = True
        return cls(of, keys[at], at, shift, known)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``words`` with a known key, and where its entries begin and end."""
        keys = self.of(words)
        places = np.flatnonzero(self.known[(keys >> self.shift).view(np.int64)] & (keys != 0))
        low, high = (np.searchsorted(self.keys, keys[places], side) for side in ("left", "right"))
        found = high > low
        return places[found], low[found], high[found]


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from ``low`` to ``high``, with the range that each is from."""
    size = high - low
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)


def _matrix(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One row per range of ``hashes``, filled up with zeros."""
    places = low[:, None] + np.arange((high - low).max())
    return np.where(places < high[:, None], hashes.take(places, mode="clip"), np.uint64(0))


def edit_distances(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least insertions, deletions and replacements that turn each item into a run of its text.

    Rows are word hashes filled up with zeros; ``sizes`` are the items' numbers of words.
    """
    ramp = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row, out = np.zeros((len(texts), len(ramp)), np.int32), np.zeros(len(texts), np.int32)
    for i in range(items.shape[1]):
        change = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != items[:, i : i + 1]))
        row = np.concatenate([np.full((len(texts), 1), i + 1, np.int32), change], 1)
        row = np.minimum.accumulate(row - ramp, 1) + ramp
        last = sizes == i + 1
        out[last] = row[last].min(1)
    return out


@dataclass
class Items:
    """Benchmark items ready for matching: their ids, words and keys."""

    ids: list
    words: Words
    keys: list[Keys]

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Items:
        words = split(pa.array(texts, pa.string()), PUNCTUATION, fold_case=True)
        sizes = np.diff(words.first)
        keys = [Keys.build(partial(walk_samples, walk), words, sizes >= SAMPLED_WORDS) for walk in range(WALKS)]
        runs = np.array([run_length(n) if n < SAMPLED_WORDS else 0 for n in sizes.tolist()])
        keys += [Keys.build(partial(unchanged_run, n), words, runs == n) for n in np.unique(runs[runs > 0]).tolist()]
        return cls(ids, words, [k for k in keys if len(k.at)])

    def near_windows(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Text, item, begin and end of each window that shares a key with an item.

        Windows are wider than their item by the allowed edits on both sides, within their text.
        """
        found = [(*k.find(words), np.full(1, i)) for i, k in enumerate(self.keys)]
        if not found:
            return
        kind = np.concatenate([np.repeat(i, len(places)) for places, _, _, i in found])
        places, low, high = (np.concatenate([f[c] for f in found]) for c in range(3))
        order = np.argsort(places, kind="stable")
        kind, places, low, high = kind[order], places[order], low[order], high[order]
        first = np.cumsum([0, *[len(k.at) for k in self.keys]])
        entries = np.concatenate([k.at for k in self.keys])
        block = np.cumsum(high - low) // PAIRS
        for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(block)) + 1):
            which, entry = _expand(low[part] + first[kind[part]], high[part] + first[kind[part]])
            place, at = places[part][which], entries[entry]
            item = np.searchsorted(self.words.first, at, "right") - 1
            text = np.searchsorted(words.first, place, "right") - 1
            begin, size = place - (at - self.words.first[item]), np.diff(self.words.first)[item]
            allowed = (EDITS * size).astype(np.int64)
            windows = [text, item, np.maximum(words.first[text], begin - allowed), np.minimum(words.first[text + 1], begin + size + allowed)]
            yield tuple(np.unique(np.stack(windows), axis=1))


def _matches(texts: pa.Array, items: Items) -> list[tuple[int, int, int]]:
    """Row, item and edits of each item found in each text, by its best window."""
    words = split(texts, PUNCTUATION, fold_case=True)
    best: dict[tuple[int, int], int] = {}
    for windows in items.near_windows(words):
        for begin in range(0, len(windows[0]), 4096):
            text, item, low, high = (w[begin : begin + 4096] for w in windows)
            sizes = np.diff(items.words.first)[item]
            wanted = _matrix(items.words.hashes, items.words.first[item], items.words.first[item + 1])
            edits = edit_distances(wanted, sizes, _matrix(words.hashes, low, high))
            for i in np.flatnonzero(edits <= (EDITS * sizes).astype(np.int64)).tolist():
                pair = int(text[i]), int(item[i])
                best[pair] = min(int(edits[i]), best.get(pair, int(edits[i])))
    return [(row, item, edits) for (row, item), edits in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item that a document holds.

    Case and punctuation are ignored; ``edits`` counts changed words, at most ``EDITS`` of the
    item's. Only documents with a match are returned, once per item and row. Items without
    words match nothing, as do empty texts.

    Items are the query set: they are read in blocks of bounded size, and each block is compared
    with all documents where these lie, without a shuffle.
    """
    spark, found = docs.sparkSession, None
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def leaks_of(ids: list, texts_of_items: list[str]) -> DataFrame:
        shared = spark.sparkContext.broadcast(Items.of(ids, texts_of_items))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for part in slices(batches, "text"):
                if hits := _matches(part.column("text"), items):
                    rows, which, edits = zip(*hits)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), pa.array([items.ids[i] for i in which], pa.int64()), pa.array(edits, pa.int64())], ["doc_id", "item_id", "edits"])

        return texts.mapInArrow(match, "doc_id long, item_id long, edits long")

    ids, block, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        block.append(row["text"])
        size += row["text"].count(" ") + 1
        if size >= BLOCK_WORDS:
            part = leaks_of(ids, block)
            found = part if found is None else found.union(part)
            ids, block, size = [], [], 0
    if block or found is None:
        part = leaks_of(ids, block)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` holds a benchmark item; rows without id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
