"""Chat conversations as training text, and back, with Spark expressions only.

Turns are collected for each conversation and sorted; neighbours of one role become one message, and
messages are joined to text. ``ChatTemplate`` says which strings mark messages and turns. Where a text
has one of them itself, an escape goes behind its first character, and one more where escapes stood
already; so texts come back exactly, and those without such strings look as they did.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``<s>role[INST]text[/INST]another text</s>`` for each message, by default."""

    start: str = "<s>"
    text: str = "[INST]"
    next_text: str = "[/INST]"
    end: str = "</s>"
    #: Other strings that mean something to the model or its tokenizer and must not come from texts.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<|im_start|>", "<|im_end|>")
    escape: str = "\\"
    #: Messages of this role are what the model learns to write.
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        firsts = {c[:1] for c in self.controls}
        if len({*self.controls}) < len(self.controls) or any(
            len(c) < 2 or self.escape in c or firsts & {*c[1:]} for c in self.controls
        ):
            raise ValueError("control strings must differ, and have no escape and no other's first character inside")
        if len(self.escape) != 1:
            raise ValueError("the escape is a single character")

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that texts can only hold escaped."""
        return (self.start, self.text, self.next_text, self.end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """``text`` without any control string."""
        return F.regexp_replace(text, self._inside_controls(""), re.escape(self.escape))

    def unescaped(self, text: Column) -> Column:
        """What ``escaped`` was given."""
        return F.regexp_replace(text, self._inside_controls(re.escape(self.escape)), "")

    def _inside_controls(self, found: str) -> str:
        """``found`` behind the first character of control strings, which may have been escaped before."""
        more, rests = f"{re.escape(self.escape)}*", {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        # Found by their first character, which few places of a text have.
        found_after = (f"(?<={re.escape(c)}){found}(?={more}(?:{'|'.join(rest)}))" for c, rest in rests.items())
        return "|".join(found_after)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, messages, segments``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. ``segments`` lists the
    formatted text in parts (``text``, ``learned``); ``learned`` is the loss mask, true for exactly the
    texts of the template's learned role. ``formatted_text`` joins them. ``messages`` counts runs of
    turns with one role.

    Turns are put in the order of ``turn``; those without a number come last, and equal numbers are
    ordered by role, then text. Repeated rows are turns of their own. A null role or text is empty.
    Rows without a ``conv_id`` belong to no common conversation, so each is one by itself. A
    conversation becomes one row, and so has to fit into one; an empty table gives no rows.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    single = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rows = turns.select("conv_id", single.alias("single"), turn.alias("turn"))
    talks = rows.groupBy("conv_id", "single").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def opens(turn: Column, place: Column) -> Column:
        return (place == 0) | (turn["role"] != F.get("turns", place - 1)["role"])

    # Places where the role changes, and with them the runs of turns that become messages.
    numbered = F.transform("turns", lambda t, n: F.when(opens(t, n), n))
    starts = F.filter(numbered, lambda n: n.isNotNull())
    run_end = lambda n: F.coalesce(F.get("starts", n + 1), F.size("turns"))
    message = lambda at, n: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.transform(F.slice("turns", at + 1, run_end(n) - at), lambda t: t["text"]).alias("texts"),
    )
    merged = talks.withColumn("starts", starts).select("conv_id", F.transform("starts", message).alias("messages"))
    return merged.select(
        "conv_id",
        F.size("messages").cast("long").alias("messages"),
        F.flatten(F.transform("messages", lambda m: _segments(m, template))).alias("segments"),
    )


def _segments(message: Column, template: ChatTemplate) -> Column:
    """A message as parts of text: its head, its texts with a mark between them, and its end."""
    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    fixed = lambda text: part(text, F.lit(False))
    head = F.concat(F.lit(template.start), template.escaped(message["role"]), F.lit(template.text))
    learned = message["role"] == template.learned_role
    texts = F.transform(
        message["texts"],
        lambda text, n: F.array(
            fixed(F.when(n == 0, head).otherwise(F.lit(template.next_text))), part(template.escaped(text), learned)
        ),
    )
    return F.concat(F.flatten(texts), F.array(fixed(F.lit(template.end))))


def formatted_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask as it was before formatting, without anything in between."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: template.unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, in order and as they were."""
    split = lambda text, mark: F.split(text, re.escape(mark), -1)

    def of_message(message: Column) -> Column:
        parts = split(message, template.text)
        texts = split(F.get(parts, F.lit(1)), template.next_text)
        role = template.unescaped(F.get(parts, F.lit(0)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), template.unescaped(t).alias("text")))

    messages = F.transform(split(formatted, template.end), lambda m: F.substring(m, len(template.start) + 1, 2**31 - 1))
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), of_message))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and report what can be read back from the result.

    Columns: ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars, loss_sha256`` (of the text under the loss mask), ``formatted_chars, n_messages``.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id",
        "messages",
        formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments"), template).alias("learned"),
    )
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.col("messages").alias("n_messages"),
    )
