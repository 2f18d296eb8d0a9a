"""Chat formatting of conversations, with a loss mask, in column expressions only.

A conversation's turns are collected, sorted and written out in one pass:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Adjacent turns of one role share a block and are parted by `<|im_sep|>`. Control strings inside
texts and roles are escaped by one backslash between `<` and `|`, one more than was there, so the
written text never holds a false marker and every turn can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LINE_BREAK_IN_ROLE = "<|im_line|>"
TRAINED_ROLE = "assistant"


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: conv_id and its segments (text, trained) in order.

    The segments joined together are the formatted conversation; those marked `trained` are what the
    loss covers: each text of `trained_role`, without markers. Turns are ordered by turn, then role,
    then text, nulls first; repeated rows stay. Null text and null role read as empty, and a null
    conv_id is a conversation of its own. An empty table gives an empty result.

    A conversation is one value in the result, so its turns meet in one task by nature.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.select("conv_id", turn.alias("entry")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("entry")).alias("turns"))

    def segments(entry: Column, place: Column) -> Column:
        before = F.when(place > 0, F.try_element_at("turns", place))
        after = F.when(place + 1 < F.size("turns"), F.try_element_at("turns", place + 2))
        continues = F.coalesce(before["role"] == entry["role"], F.lit(False))
        continued = F.coalesce(after["role"] == entry["role"], F.lit(False))
        role = F.replace(escape(entry["role"]), F.lit("\n"), F.lit(LINE_BREAK_IN_ROLE))
        opening = F.when(continues, SEPARATOR).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        closing = F.when(continued, "").otherwise(END)
        return F.array(_segment(opening, F.lit(False)),
                       _segment(escape(entry["text"]), entry["role"] == trained_role),
                       _segment(closing, F.lit(False)))

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """Everything under the loss mask, unescaped, with nothing between the texts."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, _literal(END)), lambda block: block != "")

    def turns_of(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.replace(header, F.lit(START), F.lit("")),
                                  F.lit(LINE_BREAK_IN_ROLE), F.lit("\n")))
        body = F.substring(block, F.length(header) + 2, F.length(block))
        return F.transform(F.split(body, _literal(SEPARATOR)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _literal(marker: str) -> str:
    return marker.replace("|", r"\|")
