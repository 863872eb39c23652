"""Byte-level BPE: texts to token ids and back, from a file of ranked byte strings.

A piece of text that is a token as a whole is found at once through a minimal perfect hash.
Any other piece is merged from its bytes, held as a linked list, by a heap of possible merges.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.words import slices

#: White space as the split pattern means it: Unicode's property, which Python's ``\s`` exceeds.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: Pieces remembered per task, and the longest that is remembered.
REMEMBERED, REMEMBERED_CHARS = 350_000, 64


class PerfectHash:
    """A minimal perfect hash of a fixed set of byte strings: key ``i`` of ``keys`` gives ``i``.

    Keys are dealt into buckets; each bucket has a displacement that sends its keys to free slots,
    largest buckets first. A bucket of one key names its slot outright, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n = n = len(keys)
        self.buckets = max(1, n // 3)
        dealt: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            dealt.setdefault(h % self.buckets, []).append((h, i))
        self.displacement = [0] * self.buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        free = None
        for bucket, members in sorted(dealt.items(), key=lambda b: -len(b[1])):
            if len(members) > 1:
                d = 0
                while True:
                    slots = [self._slot(h, d) for h, _ in members]
                    if len(set(slots)) == len(slots) and all(self.slots[s] is None for s in slots):
                        break
                    d += 1
            else:
                free = free or [s for s in range(n) if self.slots[s] is None]
                slots = [free.pop()]
                d = -slots[0] - 1
            self.displacement[bucket] = d
            for slot, (_, i) in zip(slots, members):
                self.slots[slot] = (keys[i], i)

    def _slot(self, h: int, d: int) -> int:
        return ((h ^ d * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 24 & 0xFFFFFFFF) % self.n

    def get(self, key: bytes) -> int | None:
        """The number of ``key``, or None if it is none of the keys."""
        if not self.n:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacement[h % self.buckets]
        found = self.slots[-d - 1 if d < 0 else self._slot(h, d)]
        return found[1] if found and found[0] == key else None


class _Pieces(dict):
    """Token ids, as bytes of 32-bit numbers, by text between two blanks; worked out when first asked for.

    When full, it becomes the older generation; what is still in use is taken over from there.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text) or self.encode(text)
        if len(text) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class Tables:
    """What encoding looks up: built once, then sent to every task.

    ``merged[a]`` gives, by the id that follows ``a``, the id of both joined.
    """

    def __init__(self, rank_file: bytes, split_pattern: str):
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in rank_file.splitlines() if line))
        rank_of = {token: rank for rank, token in ranked}
        self.split_pattern = split_pattern
        self.letters = np.frombuffer(b"".join(token for _, token in ranked), np.uint8)
        self.lengths = np.zeros(ranked[-1][0] + 1, np.int64)
        self.lengths[[rank for rank, _ in ranked]] = [len(token) for _, token in ranked]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ranks = [rank for rank, _ in ranked]
        self.whole = PerfectHash([token for _, token in ranked])
        self.byte = [rank_of[bytes([b])] for b in range(256)]
        self.merged: dict[int, dict[int, int]] = {rank: {} for rank in self.ranks}
        for rank, token in ranked:
            for cut in range(1, len(token)):
                left, right = rank_of.get(token[:cut]), rank_of.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left][right] = rank


class Encoder:
    """Encodes and decodes single texts."""

    def __init__(self, tables: Tables):
        self.tables = tables
        pattern = tables.split_pattern.replace(r"[^\s", "[^" + _SPACE).replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]")
        self.cut = regex.compile(pattern).findall
        self.joined_space = regex.compile(f"[{_SPACE}] (?:[{_SPACE}]|\\Z)").search
        self.first, self.later = _Pieces(self.encode_exactly), _Pieces(self._encode_word)
        self.marks = {m: self.encode_exactly(m) for m in ".,"}

    def encode_exactly(self, text: str) -> bytes:
        """The ids of ``text``, each match of the split pattern by itself."""
        ids: list[int] = []
        for piece in self.cut(text):
            data = piece.encode()
            i = self.tables.whole.get(data)
            if i is None:
                ids += self._merge(data)
            else:
                ids.append(self.tables.ranks[i])
        return array("i", ids).tobytes()

    def _encode_word(self, text: str) -> bytes:
        """The ids of a blank and ``text``; letters alone, or before a full stop or comma, are one match."""
        if text.isalpha():
            data = b" " + text.encode()
            i = self.tables.whole.get(data)
            return array("i", self._merge(data) if i is None else (self.tables.ranks[i],)).tobytes()
        if text[:-1].isalpha() and text[-1] in self.marks:
            return self.later[text[:-1]] + self.marks[text[-1]]
        return self.encode_exactly(" " + text)

    def _merge(self, data: bytes) -> list[int]:
        """Join neighbours, always those of the lowest rank and leftmost first, until none join."""
        merged, n = self.tables.merged, len(data)
        ids: list[int | None] = [*map(self.tables.byte.__getitem__, data), None]
        after, before = list(range(1, n + 1)), list(range(-1, n))
        bits = n.bit_length()
        places = (1 << bits) - 1
        heap = [rank << bits | i for i in range(n - 1) if (rank := merged[ids[i]].get(ids[i + 1]))]
        heapify(heap)
        while heap:
            first = heappop(heap)
            rank, i = first >> bits, first & places
            left = ids[i]
            if left is None:
                continue
            j = after[i]
            if merged[left].get(ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, None
            k = after[i] = after[j]
            before[k] = i
            if k < n and (joined := merged[rank].get(ids[k])):
                heappush(heap, joined << bits | i)
            h = before[i]
            if h >= 0 and (joined := merged[ids[h]].get(rank)):
                heappush(heap, joined << bits | h)
        return [i for i in ids if i is not None]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``.

        No match of the split pattern spans the start of a blank between words, so the text is cut
        there and recurring pieces are encoded once. Where blanks follow other white space the
        pattern looks further, and the whole text is matched instead.
        """
        if self.joined_space(text):
            return np.frombuffer(self.encode_exactly(text), np.int32)
        head, *rest = text.split(" ")
        return np.frombuffer((self.first[head] if head else b"") + b"".join(map(self.later.__getitem__, rest)), np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        lengths = self.tables.lengths[ids]
        ends = np.cumsum(lengths)
        return self.tables.letters[np.repeat(self.tables.starts[ids] - ends + lengths, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def tables_of(rank_file: bytes, split_pattern: str) -> Tables:
    """The tables of a rank file, built once per process."""
    return Tables(rank_file, split_pattern)


_encoders: dict[int, Encoder] = {}


def _encoder(shared: Broadcast[Tables]) -> Encoder:
    """This process's encoder for tables that were sent to it; it keeps what it has worked out."""
    tables = shared.value
    if id(tables) not in _encoders:
        _encoders.clear()
        _encoders[id(tables)] = Encoder(tables)
    return _encoders[id(tables)]


def _share(docs: DataFrame, rank_path: str, split_pattern: str) -> Broadcast[Tables]:
    with open(rank_path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(tables_of(f.read(), split_pattern))


def encode_documents(docs: DataFrame, rank_path: str, split_pattern: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text; null counts as empty.

    Rows stay where they are, and other columns are passed through; an earlier ``token_ids`` is
    replaced.
    """
    docs = docs.drop("token_ids")
    shared = _share(docs, rank_path, split_pattern)
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for part in slices(batches, "text"):
            ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(encoded, schema)


def decode_tokens(encoded: DataFrame, rank_path: str, split_pattern: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for, in place of any such column."""
    encoded = encoded.drop("decoded")
    shared = _share(encoded, rank_path, split_pattern)
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                lists = part.column("token_ids").fill_null([])
                ids = lists.flatten().to_numpy()
                ends = np.cumsum(np.concatenate([[0], encoder.tables.lengths[ids]]))
                rows = np.cumsum(np.concatenate([[0], pc.list_value_length(lists).to_numpy()]))
                data = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(encoder.decode(ids))])
                yield pa.RecordBatch.from_arrays([*part.columns, data], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, schema)


def round_trip_digests(docs: DataFrame, rank_path: str, split_pattern: str) -> DataFrame:
    """Digests of the ids of every text and of what they decode to.

    ``ids_sha256`` covers the decimal ids joined by blanks, ``decoded_sha256`` the decoded bytes.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), rank_path, split_pattern).drop("text")
    return decode_tokens(encoded, rank_path, split_pattern).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
