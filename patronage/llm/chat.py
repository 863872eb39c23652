"""Conversations as training text, with the assistant's words marked for the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template. Inside a text, ``<|`` is escaped, so none can occur there.
TURN, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Double every backslash, then break up ``<|``, so that no control string remains."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are sorted by number (null first, ties by role, then text). Neighbours of one role share
    a block: the block names the role once, and ``NEXT`` stands between their texts. Null roles
    and texts count as empty; rows without a ``conv_id`` form one conversation.

    Returns ``conv_id``, ``formatted`` and ``segments``, an array of (``text``, ``in_loss``) whose
    texts joined give ``formatted``; exactly the trained role's own words are ``in_loss``.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    t = F.col("turns")

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def pieces(x: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get(t, i - 1)["role"] == x["role"])
        opening = F.when(follows, F.lit(NEXT)).otherwise(F.concat(F.when(i > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(TURN), _escape_role(x["role"]), F.lit("\n")))
        return F.array(segment(opening, F.lit(False)), segment(escape(x["text"]), x["role"] == trained_role))

    segments = F.concat(F.flatten(F.transform(t, pieces)), F.array(segment(F.lit(END + "\n"), F.lit(False))))
    return sorted_turns.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (``role``, ``text``), as they were given."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.char_length(role) + 2, F.char_length(block) - F.char_length(role) - len(END) - 2)
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda x: F.struct(_unescape_role(role).alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and digest what can be read back from the result.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the text under the loss mask.
    """
    out = format_conversations(turns)
    return out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
