"""Conversations as training text, with Spark expressions only.

Turns of one speaker in a row share a block::

    <turn>user
    first text<next>second text</turn>
    <turn>assistant
    answer</turn>

A control string inside a text gets a backslash after its ``<``; one that
has backslashes there already gets one more.  Taking one away again restores
the text, so formatted conversations can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<turn>", "<next>", "</turn>\n"
CONTROL = r"(turn>|next>|/turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + CONTROL, r"<$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + CONTROL, r"<$1$2")


def _role(role: Column) -> Column:
    """A role on one line: backslashes and line ends are spelled out."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _read_role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Turns are put in order of ``turn``, then role and text, so ties and
    repeated rows have one order; a null turn comes first.  Null roles and
    texts are empty.  Returns ``conv_id``, ``formatted`` and ``loss_spans``:
    the ``start`` (from 1) and ``length`` in characters of every text that a
    model should learn to write, those of ``learned_role``, without markup.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, k: Column) -> Column:
        header = F.concat(F.lit(OPEN), _role(t["role"]), F.lit("\n"))
        before = F.get("turns", k - 1)["role"]
        markup = F.when(k == 0, header).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(CLOSE), header))
        return F.struct(markup.alias("markup"), t["text"].alias("text"), (t["role"] == learned_role).alias("learned"))

    def advance(state: Column, p: Column) -> Column:
        start = state["next"] + F.length(p["markup"])
        span = F.struct(start.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct((start + F.length(p["text"])).alias("next"),
                        F.when(p["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.lit(None).cast("array<struct<start:int,length:int>>")
    begin = F.struct(F.lit(1).alias("next"), F.coalesce(none, F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["markup"], p["text"])), "")
    return pieces.select("conv_id", F.concat(joined, F.lit(CLOSE)).alias("formatted"),
                         F.aggregate("pieces", begin, advance, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.split(formatted, CLOSE)

    def turns_of(block: Column) -> Column:
        line = F.substring_index(F.substring(block, len(OPEN) + 1, 2**31 - 1), "\n", 1)
        texts = F.substring(block, F.length(line) + len(OPEN) + 2, F.lit(2**31 - 1))
        return F.transform(F.split(texts, NEXT), lambda text: F.struct(_read_role(line).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, all read back from its formatted text."""
    done = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("read"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
