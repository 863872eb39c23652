"""Token counts of documents, with a stored count for every text seen before."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, as letter to byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _byte_level_counter(config: dict) -> Callable[[list[str]], list[int]] | None:
    """A counter by tiktoken for a plain byte-level BPE file, three times as fast as tokenizers.

    None if the file has anything that tiktoken would treat otherwise.
    """
    import tiktoken

    model, cut = config["model"], config.get("pre_tokenizer") or {}
    plain = (
        model.get("type", "BPE") == "BPE"
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"])
    )
    if not plain:
        return None
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if sorted(ranks.values()) != list(range(len(ranks))) or [model["vocab"][m] for m in merged] != list(range(256, len(ranks))):
        return None
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [len(encoding.encode(t, allowed_special="all")) for t in texts]


@lru_cache(maxsize=4)
def counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """What counts the tokens of texts by a tokenizer file: ``.json`` or sentencepiece ``.model``.

    No begin or end tokens are added, nothing is cut off or padded; special strings inside a text
    are handled as the file's own library does by default.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    fast = _byte_level_counter(json.loads(content))
    if fast:
        return fast
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``cache_path`` is a Parquet table of counts by digest of the text and of the tokenizer file,
    made if missing. Texts it knows are not encoded; each new text is encoded once, however many
    rows share it, and its count is appended. A null text counts as empty. Texts are taken as
    they are: any normalising would change their counts.

    Copies are reduced on the map side, so a text that a third of all rows share puts no load on
    one task. Two runs at a time may both store a count; readers take one of them.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    name, version = os.path.basename(tokenizer_file), hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    def stored() -> DataFrame:
        try:
            rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        except AnalysisException:
            rows = spark.createDataFrame([], CACHE_SCHEMA)
        return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(name, shared.value)
        for batch in batches:
            counts = count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())], ["digest", "tokenizer", "n_tokens"])

    distinct = docs.select(digest.alias("digest"), text.alias("text")).dropDuplicates(["digest"])
    distinct.join(stored(), "digest", "left_anti").select("digest", "text").mapInArrow(encoded, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    return rows.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
