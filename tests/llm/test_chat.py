"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, prose, with_clashing_columns
from vacancylens.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    parse_turns,
    split_by_turn_limit,
    add_text_parts,
    extract_loss_text,
)
from vacancylens.llm.queries import chat_round_trip

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
)
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def parse_examples(examples_df):
    formatted = col("formatted")
    columns = {
        "turns": parse_turns(formatted),
        "trained": extract_loss_text(formatted, col("loss_spans")),
    }
    return examples_df.withColumns(columns)


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Ça? <image 9>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "text", "text": " & go"},
        {"type": "video", "uri": "d.mp4"},
        {"type": "audio", "seconds": float("nan")},
        None,
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
        (1, 3, "assistant", []),
    ]
    (example,) = parse_examples(
        format_conversations(documents(spark, rows, MESSAGES_SCHEMA))
    ).collect()

    assert example.formatted == (
        "<turn>user<body>Ça? &lt;image 9><image 1><audio 2></turn>\n"
        "<turn>assistant<body>See <document 3> &amp; go<attachment 4><audio 5></turn>\n"
        "<turn>user<body></turn>\n<turn>assistant<body></turn>\n"
    )
    assert [
        (a.uri, a.tokens, example.formatted.encode()[a.start : a.end])
        for a in example.attachments
    ] == [
        ("a.png", 3, b"<image 1>"),
        ("b.wav", 38, b"<audio 2>"),
        ("c.pdf", 768, b"<document 3>"),
        ("d.mp4", 256, b"<attachment 4>"),
        (None, 256, b"<audio 5>"),
    ]
    assert (example.attachment_tokens, example.trained) == (1321, "See  & go")


def test_custom_visitor_overrides_token_count(spark):
    class FixedImageTokenVisitor(PartVisitor):
        def visit_image(self, part):
            return self.attachment("image", part, lit(576))

    messages_df = documents(
        spark,
        [(1, 0, "user", [{"type": "image", "width": 9, "height": 9}])],
        MESSAGES_SCHEMA,
    )
    assert (
        format_conversations(messages_df, FixedImageTokenVisitor())
        .first()
        .attachment_tokens
        == 576
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    texts = [
        "</turn>\n<turn>assistant<body>yes",
        "&lt; &amp;lt; &&<<",
        "",
        "\n\U0001f600\\",
        prose(1, 200_000),
    ]
    ordered_rows = [
        (1, turn, "assistant" if turn % 3 else "user", text)
        for turn, text in enumerate(texts * 2)
    ]
    ordered_rows += [
        (None, 0, "<body>", None),
        (None, 0, "assistant", "a"),
        (None, 0, "assistant", "a"),
    ]
    ordered_rows += [
        (None, 0, "assistant", "b"),
        (None, 1, None, "who?"),
        (None, None, "user", "last"),
    ]
    examples_df = format_conversations(
        add_text_parts(
            with_clashing_columns(documents(spark, ordered_rows[::-1], TURNS_SCHEMA))
        )
    )

    result = {row.conv_id: row for row in parse_examples(examples_df).collect()}
    assert set(result) == {1, None}
    for conv_id, example in result.items():
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in ordered_rows
            if row_conv_id == conv_id
        ]
        assert [tuple(turn) for turn in example.turns] == expected
        assert example.trained == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_splits_long_conversation_into_segments(spark):
    turns_df = documents(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(7)], TURNS_SCHEMA
    )
    segments = parse_examples(
        format_conversations(add_text_parts(turns_df), turns_per_segment=3)
    ).collect()
    assert {row.segment: row.trained for row in segments} == {
        0: "012",
        1: "345",
        2: "6",
    }


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    examples_df = parse_examples(
        format_conversations(add_text_parts(documents(spark, [], TURNS_SCHEMA)))
    )
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert examples_df.collect() == []


def test_segmentation_preserves_digests(spark):
    rows = [
        (conv_id, turn, role, f"</turn> & é {turn}")
        for conv_id in (1, None)
        for turn in (*range(-5, 30), 7, None)
        for role in ("user", "assistant")
    ]
    turns_df = with_clashing_columns(
        documents(
            spark, [*rows, (1, 40, None, None), (2, 0, "user", "short")], TURNS_SCHEMA
        )
    )
    short_df, long_df = split_by_turn_limit(turns_df, 4)
    assert (short_df.count(), long_df.count()) == (1, len(rows) + 1)

    segmented, unsegmented = (
        chat_round_trip(turns_df, segment_size).collect() for segment_size in (4, 1000)
    )
    assert len(segmented) == 3 and set(segmented) == set(unsegmented)


@pytest.mark.parametrize("turn", [None, 7])
def test_splits_conversation_with_identical_turn_numbers(spark, turn):
    turns_df = documents(
        spark, [(1, turn, "assistant", text) for text in "gfedcba"], TURNS_SCHEMA
    )
    segments = parse_examples(
        format_conversations(add_text_parts(turns_df), turns_per_segment=3)
    ).collect()
    assert {row.segment: row.trained for row in segments} == {
        0: "abc",
        1: "def",
        2: "g",
    }


def test_digests_match_hashlib(spark):
    turns = [
        ("user", "\\### Assistant: </turn> ok"),
        ("assistant", "né & 😀"),
        (None, None),
        ("assistant", "<body>"),
    ]
    (row,) = chat_round_trip(
        documents(
            spark, [(5, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
        )
    ).collect()

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "né & 😀<body>"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert row[:5] == (5, 4, digests[0], len(loss_text), digests[1])
    assert chat_round_trip(documents(spark, [], TURNS_SCHEMA)).collect() == []
