"""Likelihood of texts under a class-based bigram model after Brown et al., learnt from a corpus.

Every word belongs to one class. A word's probability is that of its class after the class of the
word before, times that of the word within its class. Exchange clustering finds the classes: a
word moves to the class under which the corpus becomes likeliest. The most frequent words are
moved about until none gains, then every word of the corpus is placed among them by its neighbours.

Texts are read once and kept as numbers, in chunks of whole documents with a dictionary each. What is
known of a word reaches the chunks that hold it by a join, so the vocabulary stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored
from patronage.llm.words import slices, split

CLASSES = 32
#: So many of the most frequent words are clustered first.
FREQUENT = 1000
#: Rounds of exchange at most; a few are enough until no word moves.
ROUNDS = 20
#: Bytes of text in a chunk, unless a single document is longer.
CHUNK_BYTES = 4 << 20
#: Bytes of text whose words are hashed at a time, which takes some forty times as much memory.
HASHED_BYTES = 1 << 17
#: Tokens whose classes are followed at a time, unless a single document is longer.
FOLLOWED = 1 << 18
#: Class pairs are trusted over single classes once the first has been seen about so often.
PRIOR = 20.0

#: Stands for the end of a text, the only member of class 0.
END = np.uint64(0x5851F42D4C957F2D)
#: Contexts: a known class before and after, or ``CLASSES`` for any other word or none.
SIDE = CLASSES + 1

CHUNK = "doc_ids array<long>, held_out array<boolean>, sizes array<int>, n_words int, words binary, tokens binary"
DOCUMENT = "doc_id long, held_out boolean, n_tokens long, n_known long, plus_one double, emitted double, classes binary"


def _hashed_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a chunk's texts, and how many each text has."""
    found = [split(few.column("text"), fold_case=True) for few in slices(iter([part]), "text", HASHED_BYTES)]
    return np.concatenate([f.hashes for f in found]), np.concatenate([np.diff(f.first) for f in found])


def _numbered(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sizes of a chunk's documents, its dictionary, and each token's place in that.

    Sorting once and letting go of what is done takes less memory than ``numpy.unique``.
    """
    found, n_words = _hashed_words(part)
    sizes = n_words + 1
    hashes = np.insert(found, np.cumsum(n_words), END)
    del found
    by_word = np.argsort(hashes)
    hashes = hashes[by_word]
    new = np.append(True, hashes[1:] != hashes[:-1])
    words = hashes[new]
    del hashes
    counts = np.diff(np.append(np.flatnonzero(new), len(new)))
    order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which pack better
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    tokens = np.empty(len(by_word), np.uint32)
    tokens[by_word] = np.repeat(place, counts)
    return sizes, words[order], tokens


def _chunk(part: pa.RecordBatch) -> pa.RecordBatch:
    sizes, words, tokens = _numbered(part)
    packed = pa.Codec("zstd", 1).compress(pa.py_buffer(tokens), asbytes=True)
    one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind))
    row = [one(part.column("doc_id"), pa.int64()), one(part.column("held_out"), pa.bool_()), one(pa.array(sizes), pa.int32()), pa.array([len(words)], pa.int32()), pa.array([words.tobytes()]), pa.array([packed])]
    return pa.RecordBatch.from_arrays(row, ["doc_ids", "held_out", "sizes", "n_words", "words", "tokens"])


def _encoded(docs: DataFrame) -> DataFrame:
    """Chunks of documents: each token is the place of its word in the chunk's dictionary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CHUNK_BYTES):
            yield _chunk(part)

    return docs.mapInArrow(encode, CHUNK).withColumn("chunk", F.monotonically_increasing_id())


@dataclass
class Chunk:
    """A chunk's tokens, the documents' sizes, and which tokens are learnt from."""

    tokens: np.ndarray
    sizes: np.ndarray
    learnt: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table, i: int = 0) -> Chunk:
        sizes = np.array(row.column("sizes")[i].as_py(), np.int64)
        raw = pa.Codec("zstd").decompress(row.column("tokens")[i].as_py(), int(4 * sizes.sum()))
        return cls(np.frombuffer(raw, np.uint32), sizes, np.repeat(~np.array(row.column("held_out")[i].as_py(), bool), sizes))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Chunk, np.ndarray]]:
    """Each chunk with the hashes of its words."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield Chunk.of(batch, i), np.frombuffer(batch.column("words")[i].as_py(), np.uint64)


def _frequent_words(chunks: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, the end of a text first. Each chunk names its own most
    frequent ones, and these are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _chunks(batches):
            n = np.bincount(chunk.tokens[chunk.learnt], minlength=len(words))
            top = np.argsort(-n, kind="stable")[:FREQUENT]
            top = top[n[top] > 0]
            yield pa.RecordBatch.from_arrays([pa.array(words[top].view(np.int64)), pa.array(n[top])], ["word", "n"])

    found = chunks.select("held_out", "sizes", "words", "tokens").mapInArrow(count, "word long, n long").where(F.col("word") != int(END.view(np.int64)))
    rows = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.array([int(END), *[r["word"] & (2**64 - 1) for r in rows]], np.uint64)


def _looked_up(words: np.ndarray, keys: np.ndarray, values: np.ndarray, default: int) -> np.ndarray:
    """The value of each word in a small table, or the default."""
    order = np.argsort(keys)
    at = np.minimum(np.searchsorted(keys[order], words), len(keys) - 1)
    return np.where(keys[order][at] == words, values[order][at], default)


def _summed(counts: DataFrame, size: int) -> np.ndarray:
    """Counts of numbered pairs, added up over all tasks. There are ``size`` squared at most."""
    out = np.zeros(size * size)
    for row in counts.groupBy("pair").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["pair"]] = row["n"]
    return out.reshape(size, size)


def _pairs(total: np.ndarray) -> pa.RecordBatch:
    found = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])


def _word_pairs(chunks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each frequent word directly follows each other."""
    size = len(frequent) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for chunk, words in _chunks(batches):
            now = _looked_up(words, frequent, np.arange(len(frequent)), size - 1)[chunk.tokens]
            before = np.append(0, now[:-1])
            total += np.bincount((before * size + now)[chunk.learnt], minlength=size * size)
        yield _pairs(total)

    found = chunks.select("held_out", "sizes", "words", "tokens").mapInArrow(count, "pair long, n long")
    return _summed(found, size)[:-1, :-1]


def _part(n: np.ndarray) -> np.ndarray:
    """What a count adds to the log likelihood."""
    return n * np.log(np.maximum(n, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each word, by moving words to better classes until none gains.

    ``pairs[a, b]`` counts word ``b`` after word ``a``. Word 0 has class 0 to itself; the others
    start dealt out in turn.
    """
    n = len(pairs)
    found = np.append(0, np.arange(n - 1) % (classes - 1) + 1)
    member = np.eye(classes)[found]
    between = member.T @ pairs @ member
    for _ in range(ROUNDS):
        moved = False
        for w in range(1, n):
            after, before, itself = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = found[w]
            after[old] -= itself
            before[old] -= itself
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            rows, columns = between.sum(1), between.sum(0)
            gain = (_part(between + after) - _part(between)).sum(1) + (_part(between + before[:, None]) - _part(between)).sum(0)
            own = between.diagonal()
            gain += _part(own + after + before + itself) + _part(own) - _part(own + after) - _part(own + before)
            gain -= _part(rows + after.sum() + itself) - _part(rows) + _part(columns + before.sum() + itself) - _part(columns)
            gain[0] = -np.inf
            new = int(gain.argmax())
            new = old if gain[new] <= gain[old] + 1e-6 else new
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            if new != old:
                found[w], moved = new, True
                member[w] = np.eye(classes)[new]
        if not moved:
            break
    return found


def _contexts(chunks: DataFrame, frequent: np.ndarray, classes: np.ndarray) -> DataFrame:
    """For every word of a chunk, the classes around each of its occurrences, two bytes each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _chunks(batches):
            now = _looked_up(words, frequent, classes, CLASSES)[chunk.tokens]
            before, after = np.append(0, now[:-1]), np.append(now[1:], CLASSES)
            after[np.cumsum(chunk.sizes) - 1] = CLASSES
            both = (chunk.tokens.astype(np.uint64) << np.uint64(16) | (before * SIDE + after).astype(np.uint64))[chunk.learnt]
            both.sort()
            word = both >> np.uint64(16)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
            places = np.append(begins, len(word)).astype(np.int32) * 2
            codes = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(both.astype(np.uint16))])
            yield pa.RecordBatch.from_arrays([pa.array(words[word[begins].astype(np.int64)].view(np.int64)), codes], ["word", "contexts"])

    return chunks.select("held_out", "sizes", "words", "tokens").mapInArrow(gather, "word long, contexts binary")


def _placed(contexts: DataFrame, between: np.ndarray) -> DataFrame:
    """Every word with its count and the class under which its neighbours are likeliest."""
    smooth = between + PRIOR * np.outer(between.sum(1), between.sum(0)) / max(between.sum(), 1) / np.maximum(between.sum(1), 1)[:, None] + 1e-3
    gain = np.zeros((SIDE, SIDE, CLASSES), np.float32)
    gain[:CLASSES] += np.log(smooth / smooth.sum(0))[:, None]
    gain[:, :CLASSES] += np.log(smooth / smooth.sum(1)[:, None]).T[None]
    gain += 1e-3 * np.log(smooth.sum(0))  # decides where no neighbour is known
    gain[:, :, 0] = -1e9
    gain = gain.reshape(SIDE * SIDE, CLASSES)
    end = int(END.view(np.int64))

    def told(word: np.ndarray, n: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
        best = np.where(word == end, 0, score.argmax(1)) if len(word) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(best.astype(np.int32))], ["word", "n", "class"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, CLASSES)))
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("contexts")
            n = pc.binary_length(column).to_numpy().astype(np.int64) // 2
            codes = np.frombuffer(b"".join(column.to_pylist()), np.uint16)
            score, ends = np.zeros((len(n), CLASSES)), np.cumsum(n)
            for begin in range(0, len(codes), 1 << 16):
                part = codes[begin : begin + (1 << 16)]
                first, final = np.searchsorted(ends, [begin, begin + len(part) - 1], "right")
                score[first : final + 1] += np.add.reduceat(gain[part], np.maximum(ends[first : final + 1] - n[first : final + 1] - begin, 0))
            word = np.append(last[0], batch.column("word").to_numpy())
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            n, score = np.add.reduceat(np.append(last[1], n), begins), np.add.reduceat(np.concatenate([last[2], score]), begins)
            yield told(word[begins][:-1], n[:-1], score[:-1])
            last = (word[begins][-1:], n[-1:], score[-1:])
        yield told(*last)

    return contexts.repartition("word").sortWithinPartitions("word").mapInArrow(place, "word long, n long, class int")


@dataclass
class Emissions:
    """Word probabilities within each class: every count is lowered a little for unseen words."""

    total: np.ndarray
    discount: np.ndarray
    unseen: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Emissions:
        total, words, once, twice = np.zeros((4, CLASSES))
        stats = vocabulary.groupBy("class").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2))
        for c, *values in stats.collect():
            total[c], words[c], once[c], twice[c] = values
        discount = (once + 0.5) / (once + 2 * twice + 1)
        return cls(total, discount, discount * words / np.maximum(total, 1))

    def logs(self, n: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The log10 probabilities of words with these counts."""
        return np.log10((n - self.discount[classes]) / self.total[classes])


def transitions(counts: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """log10 probabilities of each class after each; the last column is any unseen word.

    ``counts`` has a last row and column for unseen words, which are 0. After such a word, classes
    are as likely as in the whole corpus. Without counts, unseen words are certain.
    """
    known = counts[:CLASSES, :CLASSES]
    if not known.sum():
        return np.zeros_like(counts)
    share = known.sum(0) / known.sum()
    after = np.vstack([(known + PRIOR * share) / (known.sum(1)[:, None] + PRIOR), share])
    return np.log10(np.maximum(np.column_stack([after, after @ unseen]), 1e-300))


def _classified(chunks: DataFrame, vocabulary: DataFrame, emissions: Emissions) -> DataFrame:
    """Every document as the classes of its tokens, with what depends on single words summed up."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(batch.column("chunk").to_pylist(), batch.column("words").to_pylist()):
                word = np.frombuffer(words, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), chunk)), pa.array(np.arange(len(word), dtype=np.int32)), pa.array(word)], ["chunk", "place", "word"])

    def classify(chunk: pa.Table, known: pa.Table) -> pa.Table:
        size = chunk.column("n_words")[0].as_py()
        place, counts, classes = (known.column(c).to_numpy() for c in ("place", "n", "class"))
        n, of_word, emitted = np.zeros(size, np.int64), np.full(size, CLASSES, np.uint8), np.zeros(size)
        n[place], of_word[place], emitted[place] = counts, classes, emissions.logs(counts, classes)
        row = Chunk.of(chunk)
        begins = np.cumsum(row.sizes) - row.sizes
        total = lambda values: pa.array(np.add.reduceat(values[row.tokens], begins))
        places = np.append(begins, len(row.tokens)).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(of_word[row.tokens])])
        lists = [pc.list_flatten(chunk.column(c)).combine_chunks() for c in ("doc_ids", "held_out")]
        values = [*lists, pa.array(row.sizes), total((n > 0).astype(np.int64)), total(np.log10(n + 1)), total(emitted), found]
        return pa.Table.from_arrays(values, [c.split()[0] for c in DOCUMENT.split(", ")])

    entries = chunks.select("chunk", "words").mapInArrow(spread, "chunk long, place int, word long")
    known = entries.join(vocabulary, "word").select("chunk", "place", "n", "class")
    return chunks.drop("words").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(classify, DOCUMENT)


def _steps(classes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class with the one before as one number, and where each document begins."""
    sizes = pc.binary_length(classes).to_numpy().astype(np.int64)
    now = np.frombuffer(b"".join(classes.to_pylist()), np.uint8).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    before = np.append(0, now[:-1])
    before[begins] = 0
    return before * SIDE + now, begins


def class_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text of ``docs``, learnt from those not ``held_out``.

    Words are what white space separates, A-Z in lower case; the end of a text counts as one more.
    A null text is empty. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``score`` and, for comparison, ``base_score``: that of single words
    with one added to every count. Without training texts both scores are 0. Rows that repeat an
    id are rows of their own; other columns are left out.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = stored(_encoded(rows), "text-chunks")
    frequent = _frequent_words(chunks)
    pairs = _word_pairs(chunks, frequent)
    classes = exchange(pairs)
    member = np.eye(CLASSES)[classes]
    vocabulary = stored(_placed(_contexts(chunks, frequent, classes), member.T @ pairs @ member), "vocabulary")
    emissions = Emissions.of(vocabulary)
    documents = stored(_classified(chunks, vocabulary, emissions), "text-classes")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIDE * SIDE, np.int64)
        for batch in slices(batches, "classes", FOLLOWED):
            total += np.bincount(_steps(batch.column("classes"))[0], minlength=SIDE * SIDE)
        yield _pairs(total)

    logs = transitions(_summed(documents.where("not held_out").select("classes").mapInArrow(count, "pair long, n long"), SIDE), emissions.unseen).ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes", FOLLOWED):
            steps, begins = _steps(batch.column("classes"))
            scores = np.add.reduceat(logs[steps], begins) + batch.column("emitted").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(scores)], [*batch.schema.names[:-2], "score"])

    scored = documents.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, plus_one double, score double")
    tokens, words = int(emissions.total.sum()), vocabulary.count()
    base = F.col("plus_one") - F.col("n_tokens") * float(np.log10(tokens + words + 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
