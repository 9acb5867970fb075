"""Tests for chat normalization and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import index_by_id, create_df
from tests.support import assert_rows_equal
from varvelake.llm.chat_format import ChatTemplate, format_chats, parse_chats, unescape
from varvelake.llm.chat_layouts import (
    LAYOUTS,
    TurnListSpec,
    normalize_chat_records,
    turns_from_rows,
)
from varvelake.llm.queries import chat_digests
from varvelake.llm.tables import CORPUS_SCHEMAS

TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "<|say|>", "<|end|>")]
FRAGMENTS = [
    *"#\\: \n<é😀",
    "### ",
    "</turn>",
    "/turn>",
    "<|end|>",
    "<|say|>",
    "assistant",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.tuples(st.just("assistant") | TEXT_STRATEGY, TEXT_STRATEGY)),
)
def test_escaping_prevents_turn_marker_injection(template, turns):
    formatted, spans = template.render(turns)
    assert template.parse(formatted) == turns
    assert (
        formatted.count(template.turn_start)
        == formatted.count(template.turn_end)
        == len(turns)
    )
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in spans] == assistant_texts


@pytest.mark.parametrize("turn_end", ["#", "a\\b", "##"])
def test_template_rejects_ambiguous_markers(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_layouts_are_chosen_by_fingerprint(spark):
    exchange = user_turn, assistant_turn = [("user", "Hi"), ("assistant", "Yes")]
    parts = [{"type": "text", "text": "H"}, {"type": "text", "text": "i"}]
    cases = [
        ({"prompt": "Hi", "completion": "Yes"}, "prompt_completion", exchange),
        (
            {"completion": None, "prompt": "Hi"},
            "prompt_completion",
            [user_turn, ("assistant", "")],
        ),
        (
            {"question": "Hi", "answer": 1.5},
            "question_answer",
            [user_turn, ("assistant", "1.5")],
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Yes"},
            "instruction_output",
            exchange,
        ),
        (
            {"output": "Yes", "input": "b", "instruction": "a", "system": "s"},
            "instruction_output",
            [("system", "s"), ("user", "a\n\nb"), assistant_turn],
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": parts},
                    {"role": None, "content": "Yes"},
                ]
            },
            "messages",
            [user_turn, ("", "Yes")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yes"},
                ]
            },
            "from_value",
            exchange,
        ),
        (
            {"log": {"lines": [{"by": {"kind": "guest"}, "said": "Hi"}]}},
            "own",
            [user_turn],
        ),
        ({"title": "no conversation"}, None, None),
    ]
    malformed = [None, "", "[1]", '{"prompt": ', "[" * 10**5]
    malformed.append('{"prompt": "\\ud800", "completion": ""}')
    records = [json.dumps(record) for record, _, _ in cases] + malformed
    rows = [(n, record, "x") for n, record in enumerate(records)]
    layouts = {
        **LAYOUTS,
        "own": [TurnListSpec("log.lines", "by.kind", ["said"], {"guest": "user"})],
    }
    turns_df = normalize_chat_records(
        create_df(spark, rows, "id int, record string, turns string"), layouts
    )
    actual = index_by_id(parse_chats(format_chats(turns_df).drop("turns")), "id")

    for record_id, (_, layout, expected) in enumerate(cases):
        row = actual[record_id]
        assert row["layout"] == layout and row["fingerprint"]
        assert (
            row["turns"] and [tuple(turn.values()) for turn in row["turns"]]
        ) == expected
    fingerprints = [
        actual[record_id]["fingerprint"] for record_id in range(len(records))
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints[1:9])) == 8
    assert fingerprints[len(cases) :] == [None] * len(malformed)


def test_flat_field_name_is_not_treated_as_nested_path(spark):
    nested = {"messages": [{"role": "user", "content": "Hi"}]}
    flat = {"messages[].role": "user", "messages[].content": "Hi"}
    records = map(json.dumps, [nested, flat, {**flat, "messages": None}])
    actual = index_by_id(
        normalize_chat_records(
            create_df(spark, enumerate(records), "id int, record string")
        ),
        "id",
    )
    assert [actual[record_id]["layout"] for record_id in range(3)] == [
        "messages",
        None,
        None,
    ]
    assert len({row["fingerprint"] for row in actual.values()}) == 3


def test_chat_digests_handle_edge_case_rows(spark):
    marker_text, long_text = r"\### Assistant: </turn> ok", "é😀" * 500_000
    conversations = {
        1: [
            (0, "system", "Be brief."),
            (1, "user", marker_text),
            (2, "assistant", marker_text),
        ],
        2: [
            (3, "assistant", "a"),
            (3, "assistant", "a"),
            (3, "user", None),
            (None, None, "last"),
        ],
        -3: [(0, "user", "")],
        4: [(9, "assistant", long_text), (10, "assistant", "!")],
    }
    rows = [
        (conv_id, *turn, "x")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    rows = [*reversed(rows), (None, 0, "user", "no conversation", "x")]

    def build_expected_row(conv_id: int, turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    schema = f"{CORPUS_SCHEMAS['conversations']}, record string"
    segments_df = turns_from_rows(create_df(spark, rows, schema), segment_turns=2)
    assert segments_df.count() == 7
    messages_expr = (
        "transform(turns, turn -> struct(turn.role AS role, turn.text AS content))"
    )
    records_df = segments_df.selectExpr(
        "*", f"to_json(struct({messages_expr} AS messages)) AS record"
    )
    actual = chat_digests(records_df).drop("formatted_chars", "layout")
    assert_rows_equal(
        actual, map(build_expected_row, conversations, conversations.values())
    )
    assert_rows_equal(chat_digests(records_df.limit(0)), [])


def test_duplicate_or_null_turn_numbers_are_split_into_ordered_segments(
    spark, as_if_huge
):
    # Simulate a logger that stopped incrementing the turn number and later omitted it.
    texts_by_turn = {
        7: [f"{n % 50:02d}" for n in range(200)],
        None: ["again"] * 150 + ["b", "a"],
        99: ["z"],
    }
    rows = [
        (1, turn, "user", text)
        for turn, texts in texts_by_turn.items()
        for text in texts
    ]
    df = create_df(
        spark, [*rows, (2, 7, "user", "other")], CORPUS_SCHEMAS["conversations"]
    )
    *segments, other_conv = (
        turns_from_rows(df, 10).orderBy("conv_id", "segment").collect()
    )
    assert max(len(row.turns) for row in segments) <= 20 and other_conv.turns == [
        ("user", "other")
    ]
    expected = [*sorted(texts_by_turn[7]), "z", *sorted(texts_by_turn[None])]
    assert [turn.text for row in segments for turn in row.turns] == expected
