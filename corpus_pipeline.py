"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Every stage takes a Spark session, the documents so far and the data folder, and returns what it
keeps. ``run`` stores each stage's result before the next one reads it, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import byte_bpe, decontaminate, exact_dedup, jobs, near_dedup, token_counts, toxicity
from patronage.llm.storage import stored
from patronage.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose text is more likely toxic than not."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    row = docs.select("text", F.struct(*docs.columns).alias("row"))
    return toxicity.score_toxicity(row, model).where("score < 0.5").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts that differ in white space at most."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    path = jobs.tokenizer_file(f"{jobs.TOKENIZER}.tiktoken")
    return byte_bpe.encode_documents(docs, path, token_counts.SPLIT_PATTERN).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES):
            docs = stored(docs, f"stage-{i}")
    return docs
