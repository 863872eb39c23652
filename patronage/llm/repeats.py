"""Passages of many words that occur more than once in a corpus, found and cut out exactly."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import broadcast_numbers, stored
from patronage.llm.words import slices, split, window_hashes

#: Words of the phrases whose least hash names the windows that contain it.
PHRASE_WORDS = 8

#: Runs whose passages share one automaton; this bounds its size to some 100,000 passages.
AUTOMATON_RUNS = 4096

#: Windows of one anchor that a task compares at once; those of larger groups meet by their own hashes.
GROUP_WINDOWS = 1 << 15

#: Bits that mark each anchor found more than once, and all of them at most (32 MB).
ANCHOR_BITS, MOST_BITS = 16, 1 << 28

_RUNS = {"anchor": "long", "places": "int", "windows": "int", "key": "long", "start": "int", "again": "boolean", "words": "array<long>"}


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on (fewer at the end)."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out, np.concatenate([out[span:], np.full(min(span, len(out)), out.max(initial=0))]))
        span *= 2
    rest = width - span
    return np.minimum(out, np.concatenate([out[rest:], np.full(min(rest, len(out)), out.max(initial=0))])) if rest else out


def _marks(anchors: DataFrame) -> Broadcast:
    """One bit for each of ``anchors``, at the place that its lowest bits name, for every task.

    Its size is bounded however many anchors there are. Others may share a bit, so what a bit marks
    may have to be told apart later.
    """
    bits = min(1 << (ANCHOR_BITS * anchors.count()).bit_length(), MOST_BITS)
    place = F.col("anchor").bitwiseAND(F.lit(max(bits, 64) - 1))
    found = anchors.groupBy((place / 64).cast("int").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(anchor & 63 as int)))").alias("marks")).toArrow()
    marks = np.zeros(max(bits // 64, 1), np.uint64)
    marks[found.column("at").to_numpy()] = found.column("marks").to_numpy().view(np.uint64)
    return anchors.sparkSession.sparkContext.broadcast(marks)


def _marked(marks: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which of ``anchors`` have their bit in ``marks``."""
    at = (anchors >> np.uint64(6)) & np.uint64(len(marks) - 1)
    return (marks[at] >> (anchors & np.uint64(63)) & np.uint64(1)).astype(bool)


def _runs(texts: DataFrame, window: int, *columns: str, marks: Broadcast | None = None) -> DataFrame:
    """All windows of each text, as runs of neighbours that share an anchor.

    A window's anchor is the least hash among its phrases, so equal windows have equal anchors,
    and neighbouring windows mostly share theirs. ``words`` are the hashes of a run's words. Texts
    that recur within a task's batch are taken once and marked ``again``. ``places`` is 2 where a
    window of the run is known to recur, else 1; ``windows`` is their number. With ``marks``, runs
    whose anchor has no bit there are left out.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, first, counts = np.unique(part.column("key").to_numpy(), return_index=True, return_counts=True)
            words = split(part.column("text").take(pa.array(first)))
            at = np.flatnonzero(words.inside(window))
            if not len(at):
                continue
            row = np.repeat(np.arange(len(keys)), np.diff(words.first))[at]
            anchor = _sliding_least(words.windows(PHRASE_WORDS), window - PHRASE_WORDS + 1)[at]
            begins = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])]))
            sizes = np.diff(np.append(begins, len(at)))
            wanted = np.ones(len(begins), bool) if marks is None else _marked(marks.value, anchor[begins])
            if not wanted.any():
                continue
            again = counts[row[begins]] > 1
            found = {"anchor": pa.array(anchor[begins][wanted].view(np.int64)), "key": pa.array(keys[row[begins]][wanted]), "again": pa.array(again[wanted])}
            if "places" in columns:
                hashes = words.windows(window)[at]
                order = np.argsort(hashes)
                same = hashes[order][1:] == hashes[order][:-1]
                repeated = np.zeros(len(at), bool)
                repeated[order[1:][same]] = True
                found["places"] = pa.array((1 + (again | np.logical_or.reduceat(repeated, begins)))[wanted].astype(np.int32))
            if "windows" in columns:
                found["windows"] = pa.array(sizes[wanted].astype(np.int32))
            if "words" in columns:
                begins, sizes = begins[wanted], sizes[wanted] + window - 1
                ends = np.cumsum(sizes)
                inside = np.arange(ends[-1]) + np.repeat(at[begins] - ends + sizes, sizes)
                codes = words.hashes[inside].view(np.int64)
                found["words"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(codes))
                found["start"] = pa.array((at - words.first[row])[begins].astype(np.int32))
            yield pa.RecordBatch.from_arrays([found[c] for c in columns], list(columns))

    return texts.mapInArrow(runs, ", ".join(f"{c} {_RUNS[c]}" for c in columns))


def _occurrences(codes: np.ndarray, passages: np.ndarray, window: int) -> np.ndarray:
    """Where in ``codes`` any of the passages of ``window`` words occurs that begin at ``passages``.

    Every word becomes one letter, so the automaton compares words and not bytes.
    """
    found = np.zeros(len(codes), bool)
    if len(passages):
        letters = np.unique(codes, return_inverse=True)[1].astype(np.uint32)
        letters[letters >= 0xD800] += 0x800  # surrogates are no letters
        text = letters.tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in passages.tolist():
            automaton.add_word(text[p : p + window])
        automaton.make_automaton()
        found[np.fromiter((end for end, _ in automaton.iter(text)), np.int64) - window + 1] = True
    return found


def _unfolded(runs: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word hashes of ``runs``; and where in them each window begins, its run, and its place there."""
    lists = runs.column("words")
    sizes = np.diff(lists.offsets.to_numpy())
    size = sizes - window + 1
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return lists.flatten().to_numpy().view(np.uint64), np.repeat(np.cumsum(sizes) - sizes, size) + step, np.repeat(np.arange(len(size)), size), step


def _single_windows(runs: DataFrame, window: int) -> DataFrame:
    """Every window of ``runs`` by its hash, with its text's key and its place there."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, AUTOMATON_RUNS) for b in batches for i in range(0, b.num_rows, AUTOMATON_RUNS)):
            codes, at, run, step = _unfolded(batch, window)
            key, start, again = (batch.column(c).to_numpy(zero_copy_only=False)[run] for c in ("key", "start", "again"))
            hashes = window_hashes(codes, window)[at].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(key), pa.array((start + step).astype(np.int64)), pa.array(1 + again.astype(np.int32))], ["window", "key", "first", "places"])

    return runs.mapInArrow(unfold, "window long, key long, first long, places int")


def _recurring(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor, the places of windows that occur more than once.

    Passages are confirmed by their hashes, compiled into an automaton, and located by passing the
    runs through it. Of the anchor that an automaton's runs end in, the hash and one place of each
    distinct window are carried on; ``told`` marks those already returned.
    """
    carried = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))
    for batch in (b.slice(i, AUTOMATON_RUNS) for b in batches for i in range(0, b.num_rows, AUTOMATON_RUNS)):
        codes, at, run, step = _unfolded(batch, window)
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)[run]
        new = (window_hashes(codes, window)[at], column("key"), column("start") + step, np.zeros(len(step), bool), column("anchor"))
        old = len(carried[0])
        hashes, key, start, told, anchor = (np.concatenate(x) for x in zip(carried, new))
        again = np.concatenate([np.zeros(old, bool), column("again")])
        order = np.argsort(hashes, kind="stable")
        edges = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        counts = np.diff(np.append(edges, len(order)))
        many = (counts > 1) | np.logical_or.reduceat((told | again)[order], edges)
        last = order[edges + counts - 1]  # of each distinct window; a new place if there is one
        repeated = np.zeros(len(order), bool)
        repeated[order] = np.repeat(many, counts)
        repeated[old:] = _occurrences(codes, at[last[many & (last >= old)] - old], window)[at]
        keep = order[edges][anchor[order[edges]] == anchor[-1]]
        carried = (hashes[keep], key[keep], start[keep], repeated[keep], anchor[keep])
        out = np.flatnonzero(repeated & ~told)
        out = out[np.lexsort((start[out], key[out]))]
        if len(out):
            k, s = key[out], start[out]
            begins = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (s[1:] > s[:-1] + 1)]))
            yield pa.RecordBatch.from_arrays([pa.array(k[begins]), pa.array(s[begins]), pa.array(s[np.append(begins[1:], len(s)) - 1])], ["key", "first", "last"])


def cut_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts elsewhere.

    Words are what white space separates. Windows are judged on the whole input, places in the
    same document included, before anything is removed; no copy stays. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    blanks. Null and empty texts have no words; ids may be null or repeated.

    Only runs whose anchor occurs more than once are compared. They meet by anchor, and each task
    locates its passages with automata of its own, so every part of a text passes one automaton
    however large the corpus is. Runs of anchors found once are dropped where they are made, by a
    table of bits; the few that share a bit with others meet no equal window. A phrase that very many documents hold in different surroundings anchors too many
    windows for one task: these are counted by their own hashes, and only recurring ones are kept.
    """
    if window <= PHRASE_WORDS:
        raise ValueError(f"a window needs more than {PHRASE_WORDS} words")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))
    texts = keyed.select("key", "text")
    found = _runs(texts, window, "anchor", "places", "windows").groupBy("anchor").agg(F.sum("places").alias("n"), F.sum("windows").alias("windows"))
    anchors = stored(found.where("n > 1").select("anchor", "windows"), "anchors")
    runs = _runs(texts, window, "anchor", "key", "start", "again", "words", marks=_marks(anchors))
    # so few that each fills a task: no more than one for GROUP_WINDOWS windows of the corpus
    large = F.broadcast(anchors.where(F.col("windows") > GROUP_WINDOWS).select("anchor"))
    shared = runs.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    places = shared.mapInArrow(lambda batches: _recurring(batches, window), "key long, first long, last long")
    if not large.isEmpty():
        windows = stored(_single_windows(runs.join(large, "anchor", "left_semi"), window), "windows")
        recurring = stored(windows.groupBy("window").agg(F.sum("places").alias("n")).where("n > 1").select("window"), "recurring-windows")
        places = places.union(windows.join(broadcast_numbers(recurring), "window", "left_semi").select("key", "first", F.col("first").alias("last")))
    places = places.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, n_removed, kept = [], [], []
            for whole, found in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                words, left, at = whole.encode().split(), [], 0
                for place in found or ():
                    left += words[at : place["first"]]
                    at = max(at, place["last"] + window)
                left += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return keyed.join(places, "key", "left").select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
