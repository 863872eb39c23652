"""A trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are dealt out by their opening, so that each shard holds whole subtrees. A shard numbers
its distinct turns, packs its nodes into the BASE and CHECK arrays of a double-array trie and walks
all conversations through them. Openings shared by more conversations than a shard holds are
divided by their next turn; these few upper nodes get their figures by adding up the shards'.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import broadcast_numbers, stored

#: An opening with more distinct conversations than this is divided by its next turn.
SHARD = 512
#: Small shards are packed together into arrays of about so many conversations.
PACKED = 4096
#: Conversation ids are written out in stretches of this many numbers.
STRETCH = 1 << 16

NO_IDS = hashlib.sha256(b"").hexdigest()
#: The digest that stands for the empty opening.
_ROOT = b""

NODES = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class DoubleArray:
    """A trie in two arrays: child ``t`` of node ``s`` lies at ``base[s] + t``, where ``check`` names ``s``.

    Node 0 is the root. Bases may be negative; a place outside the arrays holds no node.
    """

    def __init__(self, ids: int):
        self.ids = ids
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.used = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _fit(self, ids: np.ndarray) -> int:
        """The least base that puts all of ``ids`` on free places, the first on a place above 0."""
        begin = 1
        while True:
            self._reserve(begin + 64 + self.ids)
            bases = begin + np.flatnonzero(self.check[begin : begin + 64] < 0) - ids[0]
            free = (self.check[bases[:, None] + ids] < 0).all(1)
            if free.any():
                return int(bases[free.argmax()])
            begin += 64

    def add(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Add children, sorted by parent and id, to nodes that have none yet."""
        begins = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(begins, len(parents)))
        for begin, n in zip(begins[counts > 1], counts[counts > 1]):
            own = ids[begin : begin + n]
            base = self.base[parents[begin]] = self._fit(own)
            self.check[base + own] = parents[begin]
        # nodes with one child take the gaps
        only = begins[counts == 1]
        self._reserve(self.used + len(parents) + 1)
        gaps = np.flatnonzero(self.check < 0)[: len(only)]
        self.check[gaps] = parents[only]
        self.base[parents[only]] = gaps - ids[only]
        self.used += len(parents)

    def step(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The child that each id leads to from each node; -1 where there is none."""
        at = self.base[nodes] + ids
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == nodes), at, -1)


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (``role``, ``text``), from one row per turn.

    Turns are sorted by number (null first, ties by role, then text). Null roles and texts count as
    empty; rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _digested(conversations: DataFrame) -> DataFrame:
    """Each conversation by digests: of every turn, and of all turns up to it."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, prefixes, chars = [], [], []
            for conversation in batch.column("turns").to_pylist():
                own, openings, so_far = [], [], b""
                for turn in conversation or ():
                    role, text = (turn["role"] or "").encode(), turn["text"] or ""
                    own.append(hashlib.blake2b(b"%d:%s%s" % (len(role), role, text.encode()), digest_size=16).digest())
                    so_far = hashlib.blake2b(so_far + own[-1], digest_size=16).digest()
                    openings.append(so_far)
                turns.append(own)
                prefixes.append(openings)
                chars.append([len(turn["text"] or "") for turn in conversation or ()])
            lists = [pa.array(turns, pa.list_(pa.binary())), pa.array(prefixes, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *lists], ["conv_id", "turns", "prefixes", "chars"])

    found = conversations.select("conv_id", "turns").mapInArrow(digests, "conv_id long, turns array<binary>, prefixes array<binary>, chars array<long>")
    return found.withColumn("key", F.coalesce(F.try_element_at("prefixes", F.lit(-1)), F.lit(_ROOT)))


def _id_digests(members: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 digest of its ``conv_id`` values in ascending order, comma-joined.

    Ids are sorted and written in stretches of bounded length. Only the digest itself reads a
    group's stretches one after the other, since it can't be divided.
    """
    stretches = members.groupBy("key", F.floor(F.col("conv_id") / STRETCH).alias("stretch")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, so_far = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if k == key:
                    so_far.update(b",")
                else:
                    if so_far:
                        done.append((key, so_far.hexdigest()))
                    key, so_far = k, hashlib.sha256()
                so_far.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["key", "ends"])
        if so_far:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([so_far.hexdigest()])], ["key", "ends"])

    return stretches.repartition("key").sortWithinPartitions("key", "stretch").select("key", "ids").mapInArrow(digests, "key binary, ends string")


def _shard_nodes(rows: pa.Table) -> pa.RecordBatch:
    """All nodes below the upper ones, of conversations whose first turns here name whole subtrees."""
    column = lambda name: rows.column(name).combine_chunks()
    turns, top = column("turns"), column("top")
    lengths = pc.list_value_length(turns).to_numpy().astype(np.int64)
    first = np.cumsum(lengths) - lengths
    words = np.array(pc.list_flatten(turns).to_pylist(), "S16")
    words[first] = np.array(top.to_pylist(), "S16")  # equal turns after different openings are different nodes
    known, ids = np.unique(words, return_inverse=True)
    chars = pc.list_flatten(column("chars")).to_numpy()
    n, conv, shared = (column(c).to_numpy() for c in ("n", "conv_id", "shared"))

    trie, levels, at = DoubleArray(len(known)), [], np.zeros(len(lengths), np.int64)
    steps = []
    for depth in range(int(lengths.max(initial=0))):
        here = np.flatnonzero(lengths > depth)
        turn = ids[first[here] + depth]
        new = np.unique(at[here] * len(known) + turn)
        trie.add(new // len(known), new % len(known))
        at[here] = trie.step(at[here], turn)
        steps.append((here, at[here]))
        levels.append(np.unique(at[here]))
    size = len(trie.check)
    convs, leaves, saved, last, depths, source = (np.zeros(size, np.int64) for _ in range(6))
    least = np.full(size, np.iinfo(np.int64).max)
    for depth, (here, node) in enumerate(steps):
        np.add.at(convs, node, n[here])
        np.minimum.at(least, node, conv[here])
        last[node], depths[node], source[node] = chars[first[here] + depth], shared[here] + depth + 1, here
    nodes = np.concatenate(levels)
    children = np.bincount(trie.check[nodes], minlength=size)
    for level in reversed(levels):
        leaves[level] += children[level] == 0
        saved[level] += (convs[level] - 1) * last[level]
        inner = level[trie.check[level] > 0]
        np.add.at(leaves, trie.check[inner], leaves[inner])
        np.add.at(saved, trie.check[inner], saved[inner])
    ends = np.full(size, NO_IDS, object)
    ends[at] = column("ends").to_numpy(zero_copy_only=False)
    is_top = trie.check[nodes] == 0
    values = [depths[nodes], least[nodes], pa.array(least[trie.check[nodes]], mask=is_top), convs[nodes], children[nodes], leaves[nodes], saved[nodes], pa.array(ends[nodes], pa.string())]
    up = pc.if_else(pa.array(is_top), column("up").take(pa.array(source[nodes])), pa.scalar(None, pa.binary()))
    return pa.RecordBatch.from_arrays([*[pa.array(v) for v in values], up], [*[c.split()[0] for c in NODES.split(", ")], "up"])


def _whole_shards(batches: Iterator[pa.RecordBatch], packed: int) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by ``top`` between shards, about ``packed`` rows at a time, into nodes."""
    waiting: list[pa.RecordBatch] = []
    for batch in (b.slice(i, packed) for b in batches for i in range(0, b.num_rows, packed)):
        tops = batch.column("top").to_pylist()
        if waiting and sum(b.num_rows for b in waiting) >= packed:
            before = waiting[-1].column("top")[-1].as_py()
            cut = next((i for i, t in enumerate(tops) if t != before), len(tops))
            waiting.append(batch.slice(0, cut))
            if cut == len(tops):
                continue
            yield _shard_nodes(pa.Table.from_batches(waiting))
            waiting, batch = [], batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield _shard_nodes(pa.Table.from_batches(waiting))


def _upper_nodes(openings: DataFrame, parts: DataFrame) -> DataFrame:
    """The nodes above the shards, with ``prefix``.

    ``openings`` lists them with ``path``, the digests from the root to the node itself; ``parts``
    has figures of what hangs directly below each.
    """
    direct = parts.groupBy("prefix").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved"), F.sum("tops").alias("tops"), F.max("ends").alias("ends"),
    )
    nodes = stored(openings.join(direct, "prefix", "left"), "upper-nodes")
    totals = nodes.select(F.explode("path").alias("prefix"), "n_convs", "conv_id", "n_leaves", "saved").groupBy("prefix").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    below = nodes.where("depth > 0").groupBy(F.get("path", F.size("path") - 2).alias("prefix")).agg(F.count("*").alias("inner"))
    own = nodes.select("prefix", "path", "depth", "chars", "tops", "ends").join(totals, "prefix").join(below, "prefix", "left")
    own = stored(own.where("n_convs > 0").withColumn("own", (F.col("n_convs") - 1) * F.col("chars")), "upper-nodes")
    shared = own.select(F.explode("path").alias("prefix"), "own").groupBy("prefix").agg(F.sum("own").alias("shared"))
    parent = own.select(F.col("prefix").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    children = F.coalesce("tops", F.lit(0)) + F.coalesce("inner", F.lit(0))
    return own.join(shared, "prefix").join(parent, F.get("path", F.size("path") - 2) == F.col("up"), "left").select(
        "depth", "conv_id", "parent_conv_id", "n_convs", children.alias("n_children"),
        F.when(children == 0, F.lit(1)).otherwise(F.col("n_leaves")).alias("n_leaves"), (F.col("saved") + F.col("shared")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"), "prefix",
    )


def prefix_trie(conversations: DataFrame, shard: int = SHARD, packed: int = PACKED) -> DataFrame:
    """One row per distinct opening of ``conversations``, from the empty one on.

    ``conversations`` has one row per ``conv_id`` with ``turns``, an array of (``role``, ``text``);
    null counts as empty, for the array, a role or a text. The members of an opening are the
    conversations that start with it. Returns ``depth`` (its turns), ``conv_id`` (the smallest
    member), ``parent_conv_id`` (that of the opening one turn shorter; null for the empty one),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (openings below, or itself, that nobody
    continues), ``saved_tokens`` (characters that need no second reading if members share what
    lies in this subtree) and ``ends_sha256`` (a digest of the members that end here). Without
    conversations there are no rows.

    Copies of a conversation are counted once and weighted, so any number of them fits. A single
    conversation's turns, as digests, must fit into a task.
    """
    members = stored(_digested(conversations), "conversations")
    alike = members.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    # one copy stands for all
    whole = members.select("conv_id", "turns", "prefixes", "chars").join(alike, "conv_id").join(_id_digests(members.select("key", "conv_id")), "key")
    whole = stored(whole, "distinct-conversations")

    turns = whole.select("key", F.posexplode("prefixes").alias("place", "prefix"))
    heavy = turns.groupBy("prefix").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.max("place").alias("place")).where(F.col("n") > shard)
    heavy = stored(heavy.select("prefix", "key", "place"), "shared-openings")
    shared = turns.join(broadcast_numbers(heavy.select("prefix")), "prefix", "left_semi").groupBy("key").agg(F.count("*").alias("shared"))
    placed = whole.join(shared, "key", "left").withColumn("shared", F.coalesce("shared", F.lit(0)).cast("int"))
    placed = stored(placed.withColumn("up", F.when(F.col("shared") > 0, F.get("prefixes", F.col("shared") - 1)).otherwise(F.lit(_ROOT))).withColumn("top", F.get("prefixes", F.col("shared"))), "placed-conversations")

    rest = lambda name: F.slice(name, F.col("shared") + 1, F.size(name)).alias(name)
    rows = placed.where("top is not null").select("top", "up", F.col("shared").cast("long"), "conv_id", "n", rest("turns"), rest("chars"), "ends")
    rows = rows.repartition("top").sortWithinPartitions("top")
    nodes = stored(rows.mapInArrow(lambda batches: _whole_shards(batches, packed), f"{NODES}, up binary"), "trie-nodes")

    openings = heavy.join(whole.select("key", "prefixes", "chars"), "key").select(
        "prefix", (F.col("place") + 1).cast("long").alias("depth"), F.concat(F.array(F.lit(_ROOT)), F.slice("prefixes", F.lit(1), F.col("place") + 1)).alias("path"), F.get("chars", F.col("place")).alias("chars")
    )
    root = conversations.sparkSession.range(1).select(F.lit(_ROOT).alias("prefix"), F.col("id").alias("depth"), F.array(F.lit(_ROOT)).alias("path"), F.lit(0).cast("long").alias("chars"))
    tops = nodes.where("up is not null")
    none = F.lit(0).cast("long")
    parts = tops.select(F.col("up").alias("prefix"), "n_convs", "conv_id", "n_leaves", "saved_tokens", F.lit(1).alias("tops"), F.lit(None).cast("string").alias("ends")).unionByName(
        placed.where("top is null").select(F.col("up").alias("prefix"), F.col("n").alias("n_convs"), "conv_id", none.alias("n_leaves"), none.alias("saved_tokens"), F.lit(0).alias("tops"), "ends")
    )
    upper = stored(_upper_nodes(openings.unionByName(root), parts), "upper-nodes")
    parents = upper.select(F.col("prefix").alias("up"), F.col("conv_id").alias("up_conv_id"))
    joined = tops.join(broadcast_numbers(parents), "up").withColumn("parent_conv_id", F.col("up_conv_id"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    return nodes.where("up is null").select(columns).unionByName(joined.select(columns)).unionByName(upper.select(columns))
