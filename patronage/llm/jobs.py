"""The text operators applied to the tables of a data folder.

Each job takes a Spark session and the folder, reads whole tables and returns one row per document,
page or match. Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import byte_bpe, class_ngrams, decontaminate, exact_dedup, near_dedup, repeats, token_counts, toxicity, url_filter, wrappers
from patronage.llm.storage import new_path
from patronage.sources.tables import read_table

TOKENIZER = "byte_bpe_50k"

#: The site policy: commercial sites are fine but for some language sections.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, cache_path: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; name a ``cache_path`` to keep the counts for later runs."""
    path = tokenizer_file(f"{TOKENIZER}.json", tokenizer_dir)
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), path, cache_path or new_path(spark, "token-counts"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_file(f"{TOKENIZER}.tiktoken", tokenizer_dir)
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), path, token_counts.SPLIT_PATTERN)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, on which no model is trained."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learnt from labelled documents that are not held out."""
    return toxicity.train(*toxicity.training_sample(docs, labels.where(~held_out()), "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url policy and the links between hosts allow."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left once passages of 35 repeated words are cut."""
    cut = repeats.cut_repeats(read_table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a model learnt from six sevenths of them."""
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return class_ngrams.class_scores(read_table(spark, data_dir, "documents"), out)
