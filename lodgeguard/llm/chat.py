"""Chat formatting: conversations to training text with a loss mask, and back.

A template declares the control strings, the roles that may follow each role, and the roles whose
texts are learned.  A finite-state machine over the roles checks the turn order, and the turns
become text segments, each with a loss flag.  Control strings inside texts are escaped, so the
formatted text can always be read back.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``start`` role newline text ``end``.  Control strings begin with ``<|``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    # The roles that may follow each role; "" stands for the beginning of the conversation.
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)


def escaped(text: Column) -> Column:
    """``text`` without the control prefix ``<|``: a backslash goes before its bar and before backslashes."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _in_order(turns: Column, template: ChatTemplate) -> Column:
    """True if every role may follow the one before it; the state is the last role, null once one may not."""
    allowed = [F.lit(f"{before}\n{role}") for before, roles in template.follows.items() for role in roles]

    def step(state: Column, turn: Column) -> Column:
        return F.when(F.concat(state, F.lit("\n"), turn["role"]).isin(*allowed), turn["role"])
    return F.aggregate(turns, F.lit("").cast("string"), step).isNotNull()


def chat_segments(rows: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, n_turns, in_order and segments.

    ``segments`` is an array of (text, loss) whose texts, joined, are the formatted conversation;
    ``loss`` marks the texts of learned roles.  Turns go by ``turn_col`` (null first, ties by role
    and text).  Null roles and texts count as empty.  A conversation whose turns are out of order
    is still formatted, with ``in_order`` false.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    turns = F.col("turns")

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        # A line break ends the role, so one inside a role is written as a backslash and an n.
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("\\n"))
        return F.array(segment(F.concat(F.lit(template.start), role, F.lit("\n")), F.lit(False)),
                       segment(escaped(turn["text"]), turn["role"].isin(*template.learned)),
                       segment(F.lit(template.end), F.lit(False)))
    return (rows.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"), _in_order(turns, template).alias("in_order"),
                    F.flatten(F.transform(turns, segments)).alias("segments")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    parts = F.split(formatted, "\\Q" + template.start + "\\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        begin = F.length(role) + 2
        text = F.substring(part, begin, F.length(part) - F.length(role) - 1 - len(template.end))
        # Between escaped backslashes, a backslash and an n are a line break.
        lines = F.transform(F.split(role, r"\\\\"), lambda plain: F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\\|"), F.lit("|")))
        return F.struct(F.array_join(lines, "\\").alias("role"), unescaped(text).alias("text"))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)
