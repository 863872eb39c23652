"""The class-based language model: exact counts, proper probabilities, held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patronage.llm import class_ngrams as lm

DOCS = "doc_id long, text string"


def sentences(n, seed=1):
    """Articles, nouns and verbs in fixed order, so that classes tell more than single words do."""
    rng = random.Random(seed)
    kinds = [[f"{kind}{i}" for i in range(size)] for kind, size in (("the", 3), ("noun", 40), ("verb", 30))]
    return [" ".join(rng.choice(k) for _ in range(rng.randrange(1, 9)) for k in kinds) for _ in range(n)]


def test_counts_and_base_scores_equal_brute_force(spark):
    texts = ["A b\ta", "ä Ä b", None, "", " \n ", "new b", "b " * 3000, "zzz"]
    rows = [*enumerate(texts), (None, "b"), (5, "new b")]
    frame = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as score", "'x' as classes")
    words = lambda text: [*"".join(c.lower() if c < "\x80" else c for c in text or "").split(), None]
    out = {5, 7}
    counts = collections.Counter(w for i, t in rows if i not in out for w in words(t))
    total = sum(counts.values()) + len(counts) + 1
    want = [(i, i in out, len(words(t)), sum(w in counts for w in words(t)), sum(counts.values()), round(sum(math.log10((counts[w] + 1) / total) for w in words(t)), 6)) for i, t in rows]
    got = lm.class_scores(frame, F.col("doc_id").isin(*out)).collect()
    assert sorted(((*r[:5], round(r["base_score"], 6)) for r in got), key=str) == sorted(want, key=str)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)


def test_memory_of_a_chunk():
    texts = pa.RecordBatch.from_pydict({"doc_id": range(4000), "held_out": [False] * 4000, "text": ["some words " * 95] * 4000})
    tracemalloc.start()
    hashes, sizes = lm._hashed_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes.tolist() == [190] * 4000 and len(set(hashes.tolist())) == 2
    assert peak < 64 << 20  # hashing the four megabytes at once takes some 170


def test_classes_make_unseen_texts_likelier(spark):
    rows = list(enumerate(sentences(600)))
    got = lm.class_scores(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # three kinds in turn save log10(3) a word or nearly so
    assert (got[0] - got[1]) / got[2] > 0.3


def test_without_training_texts(spark):
    assert lm.class_scores(spark.createDataFrame([], DOCS), F.lit(False)).count() == 0
    (row,) = lm.class_scores(spark.createDataFrame([(1, "a b")], DOCS), F.lit(True)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0)


def test_exchange_finds_kinds_of_words():
    kinds = np.append(0, np.arange(60) % 3 + 1)
    rng = np.random.default_rng(3)
    pairs = np.where((kinds[None] == kinds[:, None] % 3 + 1), rng.integers(20, 40, (61, 61)), 0)
    found = lm.exchange(pairs, classes=4)
    assert found[0] == 0 and len({(k, f) for k, f in zip(kinds, found)}) == 4


def test_probabilities_add_up_to_one(spark):
    words = [(i, n, 1 + i % 3) for i, n in enumerate([1, 1, 1, 2, 2, 5, 9, 30])]
    emissions = lm.Emissions.of(spark.createDataFrame(words, "word long, n long, class int"))
    for c in (1, 2, 3):
        own = np.array([n for _, n, k in words if k == c])
        assert abs((10 ** emissions.logs(own, np.full(len(own), c))).sum() + emissions.unseen[c] - 1) < 1e-9
    counts = np.zeros((lm.SIDE, lm.SIDE))
    counts[1:4, 1:4] = [[5, 0, 1], [2, 2, 2], [0, 9, 0]]
    after = 10 ** lm.transitions(counts, emissions.unseen)
    assert np.allclose(after[:, :-1].sum(1), 1) and np.allclose(after[:, -1], after[:, :-1] @ emissions.unseen)


def test_numbering_words_takes_a_few_times_the_text():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 100_000, 700))) for _ in range(1000)]
    part = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "held_out": [False] * 1000, "text": texts})
    lm._chunk(part.slice(0, 1))  # tables that are kept from then on
    tracemalloc.start()
    lm._chunk(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 9 * sum(map(len, texts))
