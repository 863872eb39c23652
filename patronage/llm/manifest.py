"""A Merkle manifest of a dataset: one root that changes with any row, and a proof for each row.

Rows are the leaves of one tree per group (for documents, per language); the roots of these trees
are the leaves of a tree of their own, whose root stands for the whole dataset. Trees grow level by
level: every node meets its siblings in an equijoin on their computed numbers, and the first node
of each run emits the parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.ordering import with_total_before
from patronage.llm.storage import broadcast_numbers, stored

#: Nodes that share a parent.
WIDTH = 2

#: What ``build_manifest`` adds to each row.
ADDED = ("i", "proof", "subroot", "group_i", "group_proof", "root")


def digest(text: Column) -> Column:
    """The SHA-256 digest of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def written(value: Column) -> Column:
    """A digest as lowercase hexadecimal text."""
    return F.lower(F.hex(value))


def leaf(*values: Column) -> Column:
    """The digest of a row: its values in order, each with its length in bytes, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, written), "")


def _sibling(i: Column, step: int, width: int) -> Column:
    """The number of the node that lies ``step`` slots further in the same run, going round."""
    return i.bitwiseXOR(F.lit(1)) if width == 2 else i - i % width + (i + step) % width


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Add ``siblings``: the digests of the other nodes of each node's run, from left to right."""
    joined, found = nodes, []
    for step in range(1, width):
        other = nodes.select(F.col("tree").alias(f"tree_{step}"), F.col("i").alias(f"i_{step}"), F.struct("i", "digest").alias(f"node_{step}"))
        joined = joined.join(other, (F.col("tree") == F.col(f"tree_{step}")) & (_sibling(F.col("i"), step, width) == F.col(f"i_{step}")), "left")
        found.append(F.col(f"node_{step}"))
    there = F.sort_array(F.filter(F.array(*found), lambda n: n.isNotNull()))
    return joined.select(*nodes.columns, F.transform(there, lambda n: n["digest"]).alias("siblings"))


def _grown(leaves: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``proof``, and the ``root`` of every tree.

    ``leaves`` has the columns ``tree``, ``i`` (from 0), ``size`` (leaves of the tree), ``digest``
    and any others. A proof lists, from the leaf up, the siblings on each level.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots, nodes = [], None, leaves
    while True:
        level = stored(_with_siblings(nodes, width), "tree-level")
        levels.append(level)
        tops = level.where("size = 1").select("tree", F.col("digest").alias("root"))
        roots = tops if roots is None else roots.union(tops)
        if largest <= 1:
            break
        largest = -(-largest // width)
        slot = F.col("i") % width
        whole = F.concat(F.array("digest"), F.col("siblings"))
        nodes = level.where((F.col("size") > 1) & (slot == 0)).select(
            "tree", ((F.col("i") - slot) / width).cast("long").alias("i"), F.ceil(F.col("size") / width).cast("long").alias("size"), digest(_joined(whole)).alias("digest")
        )
    step = F.when(F.col("size") > 1, F.array("siblings")).otherwise(F.array().cast("array<array<binary>>"))
    above = None
    for level in reversed(levels):
        proved = level.withColumn("proof", step)
        if above is not None:
            up = above.select(F.col("tree").alias("up_tree"), F.col("i").alias("up_i"), F.col("proof").alias("up_proof"))
            parent = (F.col("tree") == F.col("up_tree")) & (((F.col("i") - F.col("i") % width) / width).cast("long") == F.col("up_i")) & (F.col("size") > 1)
            proved = proved.join(up, parent, "left").withColumn("proof", F.when(F.col("up_proof").isNull(), F.col("proof")).otherwise(F.concat("proof", "up_proof"))).drop("up_tree", "up_i", "up_proof")
        above = proved
    return above.drop("siblings"), stored(roots, "tree-roots")


def folded(start: Column, i: Column, proof: Column, width: int = WIDTH) -> Column:
    """The root that a leaf digest leads to by the proof of the leaf numbered ``i``."""
    first = F.struct(start.alias("digest"), i.cast("long").alias("i"))

    def up(node: Column, siblings: Column) -> Column:
        slot = (node["i"] % width).cast("int")
        run = F.concat(F.slice(siblings, F.lit(1), slot), F.array(node["digest"]), F.slice(siblings, slot + 1, F.lit(width)))
        return F.struct(digest(_joined(run)).alias("digest"), ((node["i"] - slot) / width).cast("long").alias("i"))

    return F.aggregate(proof, first, up)["digest"]


@dataclass
class Manifest:
    """``rows`` has, beside the given columns, what proves each row; see ``build_manifest``."""

    rows: DataFrame
    width: int

    def root_from(self, start: Column) -> Column:
        """The root of the dataset if the row's digest were ``start``: compare it with ``root``."""
        return folded(folded(start, F.col("i"), F.col("proof"), self.width), F.col("group_i"), F.col("group_proof"), self.width)


def proof_digest() -> Column:
    """A digest of all siblings on the way from a row to the root."""
    return digest(_joined(F.flatten(F.concat("proof", "group_proof"))))


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf_col: str = "leaf", width: int = WIDTH) -> Manifest:
    """One tree per value of ``group``, its leaves sorted by ``order``, and a tree of their roots.

    While a tree has several nodes, every ``width`` neighbours become one, the digest of theirs in
    hexadecimal; a shorter last run, also of one node, does too. Groups are sorted bytewise, null
    first. Rows that agree in ``order`` are sorted by their digest, so equal rows are
    interchangeable. A table without rows has no root and gives no rows.

    Adds ``i`` and ``proof`` (the row's place in its tree, and the siblings on each level),
    ``subroot``, ``group_i`` and ``group_proof`` (the same for the tree of roots) and ``root``, in
    place of columns that already have these names. Keep ``rows`` narrow: all its columns are
    stored. Digests and paths stay distributed however large a group is.
    """
    keys = [f"order_{k}" for k in range(len(order))]
    given = F.struct(*[c for c in rows.columns if c not in ADDED]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree")
    one = F.lit(1).cast("long").alias("one")
    named = stored(rows.select(tree, F.col(leaf_col).alias("digest"), one, *[F.col(c).alias(k) for c, k in zip(order, keys)], given), "leaves")
    placed = with_total_before(named, "one", [*keys, "digest"], ["tree"], "i").drop("one", *keys)
    sizes = stored(named.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    leaves, subroots = _grown(placed.join(broadcast_numbers(sizes), "tree"), width)
    groups = subroots.select(F.col("tree").alias("group_tree"), F.col("root").alias("digest"), one, F.lit("").alias("tree"))
    tops, roots = _grown(with_total_before(groups, "one", ["group_tree"], ["tree"], "i").withColumn("size", F.lit(subroots.count()).cast("long")).drop("one"), width)
    tops = stored(tops.join(roots, "tree").select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("i").alias("group_i"), F.col("proof").alias("group_proof"), "root"), "tree-tops")
    return Manifest(leaves.join(broadcast_numbers(tops), "tree").select("row.*", *ADDED), width)
