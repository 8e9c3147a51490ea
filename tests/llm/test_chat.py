"""Chat formatting tests. All conversations are synthetic, and many deliberately contain template delimiters."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterclick.llm.chat import (
    ChatSyntaxError,
    ChatTemplate,
    Turn,
    conversation_digests,
    format_conversations,
)
from tests.llm.corpora import documents

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|s|>", "\n", "<|e|>"),
    ChatTemplate("@#", "::", "@@"),
]
TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    ": ",
    ":",
    "\n",
    "@",
    "<|s|>",
    "<|e|>",
    "é",
]
fields = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(TEMPLATES), st.lists(st.builds(Turn, fields, fields), max_size=3)
)
def test_render_parse_round_trip(template, turns):
    assert (
        list(
            template.parse(
                "".join(
                    segment for turn in turns for segment in template.render(turn)[:3]
                )
            )
        )
        == turns
    )


@pytest.mark.parametrize(
    ("text", "written"),
    [
        (r"C:\dir # note", r"C:\dir # note"),
        (r"C:\dir </turn>", r"C:\dir \</turn>"),
        ("ends in \\", "ends in \\\\"),
        (r"\### Assistant: </turn> ok", r"\\\### Assistant: \</turn> ok"),
    ],
)
def test_render_applies_minimal_escaping(text, written):
    assert ChatTemplate().render(Turn("user", text)) == (
        "### user: ",
        written,
        "</turn>\n",
        text != written,
    )


@pytest.mark.parametrize(
    "formatted",
    ["hello", "### user: no end", "### user: a ### b</turn>\n", "### user</turn>\n"],
)
def test_parse_rejects_malformed_input(formatted):
    with pytest.raises(ChatSyntaxError):
        list(ChatTemplate().parse(formatted))


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = documents(
        spark, [(1, 1, "assistant", "é</turn>"), (1, 0, "user", "\U0001f600")], SCHEMA
    )
    [row] = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "### user: \U0001f600</turn>\n### assistant: é\\</turn></turn>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "é\\</turn>"
    ]


def test_long_and_edge_case_conversations_round_trip_in_order_when_split(spark):
    long_conversation = [
        (1, turn, ("user", "assistant")[turn % 2], f"### {turn}\\")
        for turn in range(-5, 300)
    ]
    edge_case_turns = [
        (2, 0, None, None),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "b" * 300_000),
    ]
    rows = [
        *long_conversation,
        *edge_case_turns,
        (2, None, "assistant", "last"),
        (None, 0, "user", ""),
    ]
    parts_df = format_conversations(
        documents(spark, rows[::-1], SCHEMA), section_turns=64, part_chars=500
    )
    assert parts_df.filter("conv_id = 1").agg({"n_turns": "max"}).first()[0] < 30

    digests = {row.conv_id: row for row in conversation_digests(parts_df).collect()}
    assert digests.keys() == {1, 2, None}
    for conv_id, digest in digests.items():
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (
            digest.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest()
        )
        assert (digest.n_turns, digest.loss_chars) == (len(turns), len(loss_text))
        assert digest.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(
        format_conversations(documents(spark, [], SCHEMA))
    ).isEmpty()
