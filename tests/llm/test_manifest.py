"""The Merkle manifest against trees built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from patronage.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(level, width):
    levels = [level]
    while len(level) > 1:
        level = [sha(*level[i : i + width]) for i in range(0, len(level), width)]
        levels.append(level)
    return levels


def siblings(levels, i, width):
    found = []
    for level in levels[:-1]:
        start = i - i % width
        found += [x for j, x in enumerate(level[start : start + width], start) if j != i]
        i //= width
    return found


ROWS = [(i, lang, f"text {i}") for i, lang in enumerate(["en"] * 13 + ["de"] * 2 + ["fr"] + [None] * 5 + [""] * 4)] + [(None, "en", None), (7, "en", "text 7"), (7, "en", "text 7"), (8, "en", "")]


@pytest.mark.parametrize("width", [2, 3])
def test_roots_and_proofs_equal_plain_python(spark, width):
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string")
    leaves = docs.withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("lang"), F.col("text"))).selectExpr("*", "1 as i", "2 as tree", "'x' as root", "4 as size")
    built = manifest.build_manifest(leaves, "lang", ["doc_id"], width=width)
    text = lambda name: manifest.written(F.col(name)).alias(name)
    got = built.rows.select("doc_id", "lang", text("leaf"), text("subroot"), text("root"), manifest.written(manifest.proof_digest()), manifest.written(built.root_from(F.col("leaf"))), built.root_from(manifest.digest(F.lit("changed"))) == F.col("root"))

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, body in ROWS:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), sha(*map(written, (doc_id, lang, body))), doc_id))
    langs = sorted(groups, key=lambda x: (x is not None, x or ""))
    trees = {lang: tree([leaf for _, leaf, _ in sorted(groups[lang], key=lambda g: g[:2])], width) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs], width)
    want = []
    for g, lang in enumerate(langs):
        for i, (_, leaf, doc_id) in enumerate(sorted(groups[lang], key=lambda g: g[:2])):
            proof = siblings(trees[lang], i, width) + siblings(top, g, width)
            want.append((doc_id, lang, leaf, trees[lang][-1][0], top[-1][0], sha(*proof), top[-1][0], False))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_small_tables(spark):
    none = spark.createDataFrame([], "lang string, doc_id long, leaf binary")
    assert manifest.build_manifest(none, "lang", ["doc_id"]).rows.count() == 0
    one = spark.createDataFrame([(None, 1)], "lang string, doc_id long").withColumn("leaf", manifest.leaf(F.col("doc_id")))
    (row,) = manifest.build_manifest(one, "lang", ["doc_id"]).rows.collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == row["group_proof"] == []
