"""Groups of documents whose texts are equal but for white space, found by ever finer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_length: bool = False) -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Texts are equal when identical after deleting white space; a null text counts as empty. The
    longest original text stays, then the smallest id (null ids last). Returns one row per input
    row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (``n_chars`` too on
    request). Rows that repeat both
    id and text are all ``kept``; ``without_exact_duplicates`` leaves one of them.

    Groups are refined step by step: by length, then by a hash of the first characters, then by
    the whole digest. Rows alone at one step take no part in the next, and only these short keys
    are shuffled, never texts. A text that a third of all rows share is counted on the map side
    before its key moves, and the joins that return the result may split it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = stored(
        docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("n_chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("bare")).select(
            "id",
            "n_chars",
            F.octet_length("bare").alias("length"),
            F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)).alias("prefix"),
            F.sha2("bare", 256).alias("digest"),
        ),
        "text-keys",
    )
    lengths = keys.groupBy("length").count().where("count > 1").select("length")
    prefixes = keys.join(lengths, "length", "left_semi").groupBy("length", "prefix").count().where("count > 1").select("length", "prefix")
    first = F.min(F.struct((-F.col("n_chars")).alias("minus_chars"), F.col("id").isNull().alias("no_id"), "id")).alias("best")
    groups = (
        keys.join(prefixes, ["length", "prefix"], "left_semi")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), first)
        .where("n > 1")
    )
    alone = F.col("n").isNull()
    return keys.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("best.id")) & (-F.col("n_chars") == F.col("best.minus_chars")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
        *([F.col("n_chars")] if with_length else []),
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are matched to their group by id, digest and length. Rows that repeat all three are
    reduced to one; only then, and where the dropped keys are too many to broadcast, do texts move.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = {"_id": F.col(id_col), "_digest": F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256), "_chars": F.char_length(text)}
    marked = stored(exact_duplicates(docs, id_col, text_col, with_length=True), "exact-duplicates")
    marked = marked.select(F.col(id_col).alias("k_id"), F.col("text_sha256").alias("k_digest"), F.col("n_chars").alias("k_chars"), "kept")
    same = F.col("_id").eqNullSafe(F.col("k_id")) & (F.col("_digest") == F.col("k_digest")) & (F.col("_chars") == F.col("k_chars"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[value.alias(name) for name, value in key.items()])
    left = rows.join(marked.where("not kept"), same, "left_anti")
    repeated = marked.where("kept").groupBy("k_id", "k_digest", "k_chars").count().where("count > 1")
    if not repeated.isEmpty():
        left = left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates(list(key)))
    return left.select("row.*")
