"""Chat conversations as training texts with a loss mask.

A conversation's turns are collected as structs and sorted; neighbouring turns
of one role become one block; the blocks are concatenated::

    <|im_start|>ROLE<|im_sep|>TEXT<|im_next|>TEXT<|im_end|>

Control strings inside roles and texts are escaped by a backslash after their
first character, so none of them can open or close a turn, and the escape can
be undone exactly.  ``segments`` is the same text in parts that say whether the
loss counts there; it does for each text of an assistant and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of a control string: this template's own
# strings, and those of other common templates and tokenizers.
_REST = r"(?=\|[A-Za-z_]+\||/?s>|/?INST\]|</?SYS>>)"
_PLAIN = r"([<\[])(\\*)" + _REST
_ESCAPED = r"([<\[])\\(\\*)" + _REST


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in everything that looks like a control string."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, segments)`` from ``(conv_id, turn, role, text)`` rows.

    ``segments`` is an array of ``(text, loss)``; joined, it is ``formatted``.
    NULL roles and texts count as empty; rows without ``conv_id`` are one
    conversation; a NULL turn comes first; equal turns are ordered by role and
    text; repeated rows are repeated turns.  Other columns are ignored.
    """
    blank = F.lit("")
    said = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    # Where a block begins, from 1, and one place past the last turn.
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    talks = talks.withColumn("begins", F.concat(begins, F.array(F.size("turns") + 1)))
    blocks = F.transform(
        F.slice("begins", F.lit(1), F.size("begins") - 1),
        lambda begin, n: F.slice("turns", begin, F.element_at("begins", n + 2) - begin))
    segments = F.flatten(F.transform(blocks, _block_segments))
    return talks.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_segments(block: Column) -> Column:
    """The parts of one block: its opening, its texts with marks between them, its end."""
    role = block[0]["role"]
    texts = F.flatten(F.transform(block, lambda t, i: F.array(
        _segment(F.when(i == 0, F.concat(F.lit(START), escaped(role), F.lit(SEPARATOR)))
                 .otherwise(F.lit(NEXT)), F.lit(False)),
        _segment(escaped(t["text"]), role == LEARNED_ROLE))))
    return F.concat(texts, F.array(_segment(F.lit(END), F.lit(False))))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, merged ones apart again."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, SEPARATOR, 1)
        marks = F.length(role) + len(SEPARATOR)
        body = F.substring(block, marks + 1, F.length(block) - marks - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda text: F.struct(
            unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn and
    ``loss_sha256`` the text under the loss mask.
    """
    done = formatted_conversations(turns)
    return (done.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        learned_text(F.col("segments")).alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
