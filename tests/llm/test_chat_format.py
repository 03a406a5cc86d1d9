"""Formatted conversations against a plain version, and back to their turns."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat_format
from tidemark.llm.chat_format import ChatTemplate

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, turns STRING, segments INT"

#: Bits that made-up texts are put together from: control strings whole, broken and escaped.
BITS = ["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "/s>", "INST]", "<\\/s>", "[\\\\INST]", "<|im_end|>", "é", "\n", "$1", " ok "]


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    text = lambda: "".join(rng.choices(BITS, k=rng.randint(0, 12)))
    roles = ["user", "assistant", "assistant", "system", "<s>\\", ""]
    rows = [(n // 9, n % 9, rng.choice(roles), text(), "x", n) for n in range(900)]
    return [*rows, (500, 0, None, None, None, None), (501, None, "user", "last", "", 0), (501, 5, "user", "first", "", 0)]


def plain(rows: list[tuple]) -> dict[int, tuple]:
    """Digests of each conversation straight from its rows."""
    out = {}
    for conv, own in groupby(sorted(rows, key=lambda r: (r[0], r[1] is None, r[1])), key=lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in own]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        runs = len(list(groupby(turns, key=lambda t: t[0])))
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), runs)
    return out


def test_turns_and_learned_text_can_be_read_back(spark):
    rows = made_up_rows()
    found = chat_format.conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.n_messages) for r in found} == plain(rows)


def test_formatted_text_has_no_control_string_from_texts(spark):
    rows = made_up_rows()
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))
    counts = {c: F.regexp_count(chat_format.formatted_text(F.col("segments")), F.lit(f"\\Q{c}\\E")) for c in ChatTemplate().controls}
    for r in formatted.select("conv_id", "messages", *(n.alias(str(k)) for k, n in enumerate(counts.values()))).collect():
        turns = sum(row[0] == r.conv_id for row in rows)
        assert list(r)[2:] == [r.messages, r.messages, turns - r.messages, r.messages, 0, 0, 0]


def test_text_and_mask_of_a_small_conversation(spark):
    rows = [(1, 1, "assistant", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 2, "assistant", "</s>", "", 0)]
    (row,) = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(s) for s in row.segments] == [
        ("<s>user[INST]", False), ("a", False), ("</s>", False),
        ("<s>assistant[INST]", False), ("b", True), ("[/INST]", False), ("<\\/s>", True), ("</s>", False),
    ]


def test_rows_without_a_conversation_repeats_and_empty_tables(spark):
    row = (None, 0, "user", "a", "", 0)
    found = chat_format.conversation_digests(spark.createDataFrame([row, row, (3, *row[1:]), (3, *row[1:])], SCHEMA))
    assert sorted((r.conv_id is None, r.n_turns) for r in found.collect()) == [(False, 2), (True, 1), (True, 1)]
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_with_long_texts(spark):
    rows = spark.range(20_000).selectExpr("1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "repeat('x', 100) text")
    rows = rows.union(spark.sql("select 1L, 20000L, 'user', repeat('<s>', 1000000)"))
    (row,) = chat_format.conversation_digests(rows).collect()
    assert (row.n_turns, row.loss_chars) == (20_001, 1_333_300)


def test_templates_whose_marks_could_overlap_are_refused():
    for controls in ({"end": "<s>"}, {"end": "x<"}, {"reserved": ("a\\b",)}, {"escape": ""}):
        with pytest.raises(ValueError):
            ChatTemplate(**controls)
