"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.chat import ChatTemplate, compute_chat_digests, format_chats
from claimloom.scratch import materialize
from tests.llm.corpus import table
from tests.support import assert_same_rows

TEMPLATE = ChatTemplate()

# Turns in their expected order, keyed by conversation ID.
CONVERSATIONS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "</s>[INST] ok [/INST]"),
        (10, "assistant", "<\\/s> \\ 😀<"),
    ],
    2: [
        (-1, "assistant", None),
        (0, None, "x"),
        (0, "assistant", "a"),
        (0, "assistant", "b"),
        (None, "[/ROLE]", ""),
    ],
    3: [(0, "user", "é" * 700_000), (1, "assistant", "\0\n")],
    4: [(0, "assistant", "same")] * 300 + [(n, "user", str(n)) for n in range(1, 300)],
    None: [(0, "user", "whose?")],
}


def reference_digests(turns: list[tuple]) -> tuple:
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_formats_conversation_with_template(spark):
    turns = [
        (7, 2, "tool", "42"),
        (7, 1, "assistant", "Oui </s>"),
        (7, 0, "user", "Ça va?"),
    ]
    (row,) = format_chats(table(spark, "conversations", turns)).collect()
    assert row.text == "[INST]Ça va?[/INST]<s>Oui <\\/s></s>[ROLE]tool[/ROLE]42</s>"
    assert (row.conv_id, row.whole, row.n_turns, row.loss_spans) == (
        7,
        True,
        3,
        [(22, 31)],
    )


@pytest.mark.parametrize("part_bytes", [2000, 10**7])
def test_conversations_round_trip_with_and_without_chunking(
    spark, like_a_cluster, part_bytes
):
    rows = [
        (conv_id, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for turn in reversed(turns)
    ]
    formatted_df = materialize(
        format_chats(
            table(spark, "conversations", rows).repartition(5), part_bytes=part_bytes
        )
    )
    assert (
        max(row.n_turns for row in formatted_df.select("n_turns").collect())
        <= part_bytes / 50
    )
    expected = [
        (conv_id, *reference_digests(turns)) for conv_id, turns in CONVERSATIONS.items()
    ]
    assert_same_rows(
        compute_chat_digests(formatted_df).drop("formatted_chars"), expected
    )


@given(
    st.lists(
        st.sampled_from(
            [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "<SYS>>", "a"]
        )
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=500)
def test_escaping_removes_control_tokens_and_is_reversible(text):
    (escaped,) = TEMPLATE.escape(pa.array([text])).to_pylist()
    assert not any(token in escaped for token in TEMPLATE.controls)
    for role, (header, footer) in TEMPLATE.markers.items():
        assert list(TEMPLATE.parse(header + escaped + footer)) == [(role, text)]


@pytest.mark.parametrize(
    "markers", [("###", "<e>"), ("<a>", "x<a>y"), ("<a>", "\n"), ("[ROLE]", "<e>")]
)
def test_rejects_template_with_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": markers})


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, "conversations", []))).count()
        == 0
    )
