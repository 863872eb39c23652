"""A toxicity score from subword embeddings, trained here on labelled documents.

Each word is the mean of the vectors of its character n-grams (and of itself), each text the mean
of its words, and a linear softmax judges the text. A misspelt insult shares n-grams with the
known spelling, so its text scores far above a clean one, if not always over one half. Vectors and softmax are trained jointly in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.words import PUNCTUATION, Words, mix, powers, slices, split

NGRAMS = (4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 4
BATCH = 64
STEPS = 1000
LEARNING_RATE = 0.05
DECAY = 0.05
#: Insults are a few words in a hundred; this brings their share of a mean towards one.
SCALE = 25.0
#: An n-gram gets a vector if so many toxic texts have it, so many standard deviations above chance.
MIN_TOXIC_TEXTS, MIN_SURPRISE = 4, 4.5
#: At most so many labelled documents are learnt from, drawn by a hash of their id.
TRAINING_ROWS = 8000

_GRAM_BASE = 0xA0761D6478BD6429


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word index of every n-gram of every word, edges included, and of whole words.

    Words are written one after the other with a blank before and after each, so one pass over
    the bytes hashes the n-grams of all of them.
    """
    sizes = words.ends - words.starts + 2
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(bounds[-1]) - bounds[owner]
    inner = (place > 0) & (place < sizes[owner] - 1)
    text = np.full(bounds[-1], 32, np.uint64)
    text[inner] = words.data[(words.starts[owner] + place - 1)[inner]]
    up, down = powers(_GRAM_BASE, len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mix(text + np.uint64(1)) * up[: len(text)], out=sums[1:])
    buckets, owners = [(words.hashes % np.uint64(BUCKETS)).astype(np.int32)], [np.arange(len(sizes))]
    left = sizes[owner] - place
    for n in NGRAMS:
        at = np.flatnonzero(left >= n)
        buckets.append((mix((sums[at + n] - sums[at]) * down[at]) >> np.uint64(64 - 17)).astype(np.int32))
        owners.append(owner[at])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class Model:
    """``weights`` is what each bucket adds to the log odds of a text that consists of it alone."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; an empty text gets that of the bias alone."""
        words = split(texts, PUNCTUATION, fold_case=True)
        n_words = np.diff(words.first)
        if len(words.hashes):
            buckets, owner = _features(words)
            by_word = np.bincount(owner, self.weights[buckets], len(words.hashes)) / np.bincount(owner, minlength=len(words.hashes))
            sums = np.concatenate([[0.0], np.cumsum(by_word)])
            odds = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(n_words, 1)
        else:
            odds = np.zeros(len(n_words))
        return 1 / (1 + np.exp(-np.clip(odds + self.bias, -500, 500)))


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of each in the mean over its words."""
    words = split(pa.array([text], pa.string()), PUNCTUATION, fold_case=True)
    if not len(words.hashes):
        return np.zeros(0, np.int32), np.zeros(0)
    buckets, owner = _features(words)
    share = 1 / (np.bincount(owner, minlength=len(words.hashes))[owner] * len(words.hashes))
    found, place = np.unique(buckets, return_inverse=True)
    return found, np.bincount(place, share)


def _telling_buckets(texts: list[str | None], y: np.ndarray) -> np.ndarray:
    """Buckets found in toxic texts far more often than their frequency lets expect."""
    toxic, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for text, label in zip(texts, y):
        found = _bag(text)[0]
        total[found] += 1
        toxic[found] += label
    expected = total * y.mean()
    return (toxic >= MIN_TOXIC_TEXTS) & (toxic - expected >= MIN_SURPRISE * np.sqrt(expected))


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> Model:
    """Fit vectors and softmax jointly by Adam on the cross entropy.

    Only telling n-grams get a vector; all others count as zero in the means. With one label only,
    every text gets that label.
    """
    y = np.asarray(labels, np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS), 5.0 if len(y) and y[0] else -5.0)
    known = _telling_buckets(texts, y)
    column = np.cumsum(known) - 1
    bags = []
    for text in texts:
        found, share = _bag(text)
        bags.append((column[found[known[found]]], SCALE * share[known[found]]))
    rng = np.random.default_rng(seed)
    n = max(1, int(known.sum()))
    vectors = rng.uniform(-0.01, 0.01, (n, DIMENSIONS))
    softmax, bias = rng.uniform(-1, 1, (DIMENSIONS, 2)), np.zeros(2)
    parameters = [vectors, softmax, bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        rows = rng.integers(0, len(y), BATCH)
        bucket, share = (np.concatenate([bags[r][k] for r in rows]) for k in (0, 1))
        row = np.repeat(np.arange(BATCH), [len(bags[r][0]) for r in rows])
        mean = np.zeros((BATCH, DIMENSIONS))
        np.add.at(mean, row, vectors[bucket] * share[:, None])
        odds = mean @ softmax + bias
        slope = np.exp(odds - odds.max(1, keepdims=True))
        slope /= slope.sum(1, keepdims=True)
        slope[np.arange(BATCH), y[rows]] -= 1
        slope /= BATCH
        by_bucket = np.zeros_like(vectors)
        np.add.at(by_bucket, bucket, (slope @ softmax.T)[row] * share[:, None])
        rate = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for value, g, m, v in zip(parameters, (by_bucket, mean.T @ slope, slope.sum(0)), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value -= rate * m / (np.sqrt(v) + 1e-8)
        vectors *= 1 - LEARNING_RATE * DECAY
    weights = np.zeros(BUCKETS)
    weights[known] = SCALE * (vectors @ (softmax[:, 1] - softmax[:, 0]))[: known.sum()]
    return Model(weights, float(bias[1] - bias[0]))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = TRAINING_ROWS) -> tuple[list, list]:
    """Texts and labels of at most ``max_rows`` labelled documents.

    Ids are drawn from the narrow label table first, so only the chosen texts leave the executors.
    Rows without id or label are passed over; a repeated id counts once.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    return [r["text"] for r in rows], [r["label"] for r in rows]


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the text is toxic.

    A column of that name is replaced.     Whole texts are read; a null text scores as an empty one. The model, of a fixed size, is sent
    to every executor once; rows stay where they are.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 19):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(part.column("text")))], [*part.schema.names, "score"])

    return docs.mapInArrow(scored, out)
