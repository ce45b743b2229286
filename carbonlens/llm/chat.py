"""Chat formatting: conversations to training text with a loss mask.

Turns are collected as structs, sorted, and adjacent turns of one role merged
into one message; Spark expressions do all of it. Control strings that occur
inside a text are escaped by a backslash after their first character, and one
is taken away on reading, so any text survives the round trip.

Defined cases: a null text or role is an empty one; a null turn sorts first;
turns with equal numbers are ordered by role, then text, and repeated rows all
stay. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.common import let


@dataclass(frozen=True)
class Template:
    """Control strings of the format. `reserved` names further strings that must not appear raw in a text."""

    start: str = "<|im_start|>"
    body: str = "<|im_body|>"
    turn: str = "<|im_turn|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.controls}
        if any(firsts & set(c[1:]) or "\\" in c or len(c) < 2 for c in self.controls):
            raise ValueError("a control string may hold an opening character only at its start, and no backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.turn, self.end, *self.reserved)

    def _openings(self, escape: str) -> str:
        """Pattern for the first character of a control string and `escape`, before the (already escaped) rest of it."""
        rests: dict[str, list[str]] = {}
        for c in self.controls:
            rests.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(rf"({re.escape(c)}){escape}(?=\\*(?:{'|'.join(r)}))" for c, r in rests.items())

    @property
    def _first(self) -> str:
        """What `_openings` matched, without the escape."""
        return "".join(f"${i}" for i, _ in enumerate({c[0] for c in self.controls}, 1))

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(""), self._first + r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(r"\\"), self._first)


def format_conversations(
    turns: DataFrame, template: Template = Template(), loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One row per conversation: conv_id, messages, formatted.

    `messages` are the merged turns as they stand in `formatted`, each with its
    role, its escaped texts and `loss`: whether the model is trained on them.
    """
    text = lambda name: template.escaped(F.coalesce(F.col(name), F.lit("")))
    rows = turns.select("conv_id", F.struct("turn", text("role").alias("role"), text("text").alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.collect_list("t").alias("turns"))

    def merged(t: Column) -> Column:
        opens = lambda i: (i == 0) | (F.get(t, i)["role"] != F.get(t, i - 1)["role"])
        starts = F.filter(F.sequence(F.lit(0), F.size(t) - 1), opens)

        def message(starts: Column, at: Column, k: Column) -> Column:
            role = F.get(t, at)["role"]
            size = F.coalesce(F.get(starts, k + 1), F.size(t)) - at
            texts = F.transform(F.slice(t, at + 1, size), lambda x: x["text"])
            return F.struct(role.alias("role"), texts.alias("texts"), role.isin(*loss_roles).alias("loss"))

        return let(starts, lambda s: F.transform(s, lambda at, k: message(s, at, k)))

    def joined(m: Column) -> Column:
        texts = F.array_join(m["texts"], template.turn)
        return F.concat(F.lit(template.start), m["role"], F.lit(template.body), texts, F.lit(template.end))

    messages = grouped.select("conv_id", let(F.sort_array("turns"), merged).alias("messages"))
    return messages.select("conv_id", "messages", F.array_join(F.transform("messages", joined), "").alias("formatted"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turns(part: Column) -> Column:
        role = template.unescaped(F.substring_index(part, template.body, 1))
        texts = F.substring_index(F.get(F.split(part, re.escape(template.body), 2), F.lit(1)), template.end, 1)
        turn = lambda r: lambda t: F.struct(r.alias("role"), template.unescaped(t).alias("text"))
        return let(role, lambda r: F.transform(F.split(texts, re.escape(template.turn), -1), turn(r)))

    return let(
        F.split(formatted, re.escape(template.start), -1),
        lambda parts: F.flatten(F.transform(F.slice(parts, 2, F.size(parts)), turns)),
    )


def trained_text(messages: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    texts = F.flatten(F.transform(F.filter(messages, lambda m: m["loss"]), lambda m: m["texts"]))
    return F.array_join(F.transform(texts, template.unescaped), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what the output reads back as."""
    out = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("messages")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
