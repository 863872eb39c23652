"""Documents whose sets of word shingles are nearly equal, linked into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.sketches import bands, fast_sketches, shingle_sets
from patronage.llm.storage import broadcast_numbers, stored
from patronage.llm.words import mix, slices, split

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Coordinates per band. With 32 bands of 4, two sets of similarity 0.8 share none in 1 of 20 million cases.
BAND_ROWS = 4
#: Bits of a set's parity map, 64 to a number.
PARITY_BITS = 1024
#: Growth of the share of members that lead once single leaders link nothing more, out of all ``DRAWS``.
GROWTH, DRAWS = 8, 1 << 30


def _set_keys(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set, the same for equal sets; 0 for the empty set."""
    sums = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    size = np.diff(first)
    return np.where(size > 0, mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _parities(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set and hash range, whether an odd number of its shingles falls into it, as a bit map.

    The maps of two sets differ in no more bits than there are shingles in only one of them.
    """
    n = len(first) - 1
    place = np.repeat(np.arange(n), np.diff(first)) * PARITY_BITS + (mix(sets) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """Each row's id with the size, key, band hashes and parity map of its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets, first = shingle_sets(split(part.column("text"), fold_case=True), size)
            found = bands(fast_sketches(sets, first), BAND_ROWS)
            ends = np.arange(len(found) + 1) * found.shape[1]
            parity = _lists(_parities(sets, first), np.arange(len(found) + 1) * (PARITY_BITS // 64))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first)), pa.array(_set_keys(sets, first)), _lists(found.ravel(), ends), parity], ["id", "n", "node", "bands", "parity"])

    return docs.mapInArrow(sketch, "id long, n long, node long, bands array<long>, parity array<long>")


def _sets(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of the ``wanted`` nodes, one row each."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets, first = shingle_sets(split(part.column("text"), fold_case=True), size)
            yield pa.RecordBatch.from_arrays([pa.array(_set_keys(sets, first)), _lists(sets, first)], ["node", "shingles"])

    found = docs.select("text").mapInArrow(whole, "node long, shingles array<long>")
    return found.join(broadcast_numbers(wanted), "node", "left_semi").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    leaders = broadcast_numbers(stored(pairs.select(F.col("a").alias("node")).distinct(), "leaders"))
    of_leader = sets.join(leaders, "node", "left_semi").select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    of_member = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")).join(broadcast_numbers(pairs), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    rows = of_member.join(of_leader, "a").select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return stored(rows.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"), "links")


def _unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with their components, without the buckets that lie in one component."""
    labelled = members.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    return labelled.join(open_buckets, "bucket", "left_semi")


def _remaining_links(members: DataFrame, rows: DataFrame, sets: DataFrame, percent: int, links: DataFrame | None, found: DataFrame | None) -> DataFrame | None:
    """Compare all ``members`` of a bucket that are not connected yet; returns the components.

    A growing share of all members leads at a time, drawn by their keys, so that links found early
    spare later pairs, and each pair is met in one round only. Sets whose parity maps differ in more
    bits than similar sets have different shingles are not fetched; no similar pair is lost by that.
    """
    nodes = stored(members.select("node").distinct(), "unsettled-nodes")
    parities = rows.select("node", "parity").join(broadcast_numbers(nodes), "node", "left_semi").dropDuplicates(["node"])
    rest = stored(members.select("bucket", "node", "n", "component").join(parities, "node").withColumn("draw", F.pmod("node", F.lit(DRAWS))), "unsettled-members")
    largest = rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).agg(F.max("size")).first()[0]
    led = 0
    while largest and led < DRAWS:
        until = min(DRAWS, max(GROWTH * led, GROWTH * DRAWS // largest))
        leaders = rest.where((F.col("draw") >= led) & (F.col("draw") < until)).select("bucket", F.struct("node", "n", "component", "parity").alias("leader"))
        others = rest.where(F.col("draw") >= led)
        differing = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("leader.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
        near = (
            (F.col("component") != F.col("leader.component"))
            & ((F.col("draw") >= until) | (F.col("node") > F.col("leader.node")))
            & (100 * F.least("n", "leader.n") >= percent * F.greatest("n", "leader.n"))
            & ((100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("leader.n")))
        )
        pairs = others.join(leaders, "bucket").where(near).select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct()
        new = _confirmed(pairs, sets, percent)
        led = until
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            found = connected_components(links)
            if led < DRAWS:
                rest = stored(_unsettled(rest, found), "unsettled-members")
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Link documents with similar shingle sets; of each group the smallest ``doc_id`` is kept.

    Two texts are linked when their shingles in common are at least ``percent`` per cent of all
    their distinct shingles. Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept``. Texts without words, and null ones, are linked with
    nothing. Rows of equal sets form one node from the start, however many they are. Null ids
    never name a group that has others; rows repeated with the same id are all kept or none.

    Sets that share a band of their sketches are candidates. Within a bucket members are not
    compared all with all: the most central one, which shares most buckets with others, is
    compared with all members; then the next one with those not yet connected with it, until a
    round connects nothing more. In groups of copies the original is the central one. Members that
    have not led by then are compared with each other, unless they are connected.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    rows = stored(_sketched(texts, shingle_words), "sketches")
    nodes = rows.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("bands").alias("bands"))
    spread = stored(nodes.select("node", "n", F.explode("bands").alias("bucket")), "bands")
    shared = stored(spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-bands")
    members = spread.join(shared, "bucket")
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    members = stored(members.join(central, "node").select("bucket", "node", "n", F.struct("central", "node", "n").alias("rank")), "bucket-members")
    sets = stored(_sets(texts, shingle_words, stored(members.select("node").distinct(), "bucket-nodes")), "shingles")

    links = found = last = None
    while True:
        open_members = members
        if last is not None:
            open_members = stored(_unsettled(members, found), "open-members")
            candidates = open_members.join(last, "bucket").where(F.col("rank") < F.col("leader")).drop("leader")
        else:
            candidates = open_members
        last = stored(candidates.groupBy("bucket").agg(F.max("rank").alias("leader")), "leaders")
        similar_size = (100 * F.least("n", "leader.n") >= percent * F.greatest("n", "leader.n"))
        pairs = open_members.join(last, "bucket").where((F.col("node") != F.col("leader.node")) & similar_size)
        if found is not None:
            of_leader = found.select(F.col("node").alias("leader_node"), F.col("component").alias("leader_component"))
            pairs = pairs.join(of_leader, F.col("leader.node") == F.col("leader_node"), "left").where(F.col("component") != F.coalesce("leader_component", "leader.node"))
        new = _confirmed(pairs.select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct(), sets, percent)
        if new.isEmpty():
            labelled = open_members.withColumn("component", F.col("node")) if found is None else open_members
            rest = labelled.join(last, "bucket").where(F.col("rank") < F.col("leader"))
            found = _remaining_links(rest, rows, sets, percent, links, found)
            break
        links = new if links is None else links.union(new)
        found = connected_components(links)

    if found is None:
        grouped = rows.withColumn("component", F.col("node"))
    else:
        grouped = rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    component_id = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id"))
    return grouped.join(names, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component_id.alias("component_id"), F.col("id").eqNullSafe(component_id).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the rows of each group of near duplicates that are not kept.

    Rows are matched by ``doc_id``; where an id is repeated, all its rows go if one does.
    """
    dropped = stored(near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(broadcast_numbers(dropped), "doc_id", "left_anti")
