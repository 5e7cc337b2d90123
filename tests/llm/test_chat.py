"""Tests for chat template round trips and span detection in black-box templates. All turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.chat import conversation_digests, format_conversations, locate_turns
from tallyhouse.llm.chat_template import Turn, parse_turns, render, unescape
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, sort_rows, random_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST] ",
    " [/INST]",
    "[TEXT]",
    "[/",
    "INST]",
    "<",
    "&",
    "&lt;",
    "amp;",
    " ",
    "\n",
    "",
    "ñ",
]
text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def loss_span_texts(rows: list[dict]) -> list[str]:
    return [
        row["text"][turn["text_start"] : turn["text_end"]]
        for row in rows
        for turn in row["turns"]
        if turn["loss"]
    ]


@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["system", "user", "assistant"]) | text_strategy,
            text_strategy,
        ),
        min_size=1,
    )
)
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    (row,) = rows = locate_turns(render, turns, 0, ["assistant"])
    assert (
        row["text"] == render(turns)
        and parse_turns(row["text"]) == turns
        and not row["rewrites_history"]
    )
    assert [
        parse_turns(row["text"][turn["start"] : turn["end"]])[0]
        for turn in row["turns"]
    ] == turns
    assert list(map(unescape, loss_span_texts(rows))) == [
        text for role, text in turns if role == "assistant"
    ]
    assert row["text"].count("</s>") == len(loss_span_texts(rows))


def forgetful(turns) -> str:
    stripped_history = [
        (role, re.sub(r"\(.*?\) ", "", text)) for role, text in turns[:-1]
    ]
    return "".join(f"{role}: {text}\n" for role, text in [*stripped_history, turns[-1]])


def formatted_rows(spark, conversation: list[tuple], template, **options) -> list[dict]:
    turns = documents(
        spark,
        [(1, index, *turn) for index, turn in enumerate(conversation)],
        TURNS_SCHEMA,
    )
    rows = format_conversations(turns, template, **options).collect()
    return [
        row.asDict(recursive=True)
        for row in sorted(rows, key=lambda row: row.first_turn)
    ]


# A synthetic conversation of 71 turns.
LONG_CONVERSATION = [
    ("system", "Count."),
    *(
        turn
        for n in range(35)
        for turn in [("user", "Next?"), ("assistant", f"(add) {n}")]
    ),
]


def test_late_rewrite_in_long_conversation_includes_full_history(spark):
    rows = formatted_rows(spark, LONG_CONVERSATION, forgetful)
    assert [row["text"] for row in rows] == [
        forgetful(LONG_CONVERSATION[:end]) for end in range(3, 72, 2)
    ]
    assert loss_span_texts(rows) == [
        text for role, text in LONG_CONVERSATION if role == "assistant"
    ]


def test_position_dependent_template_receives_full_prefixes(spark):
    def render_numbered(turns) -> str:
        return "".join(
            f"{index}. {role}: {text}\n" for index, (role, text) in enumerate(turns)
        )

    assert "".join(
        row["text"] for row in formatted_rows(spark, LONG_CONVERSATION, render_numbered)
    ) == render_numbered(LONG_CONVERSATION)


def test_turn_local_template_renders_in_chunks_and_cannot_rewrite_history(spark):
    rows = formatted_rows(
        spark, LONG_CONVERSATION, lambda turns: render(turns).upper(), turn_local=True
    )
    assert (
        len(rows) == 3
        and "".join(row["text"] for row in rows) == render(LONG_CONVERSATION).upper()
    )
    with pytest.raises(PythonException, match="not turn_local"):
        formatted_rows(spark, LONG_CONVERSATION, forgetful, turn_local=True)


def test_detects_template_that_strips_earlier_reasoning(spark):
    conversation = [
        ("user", "2+2?"),
        ("assistant", "(add) 4"),
        ("user", "Twice?"),
        ("assistant", "(double) 8"),
    ]
    turns = documents(
        spark,
        [(1, index, *turn) for index, turn in enumerate(conversation)],
        TURNS_SCHEMA,
    )
    rows = (
        format_conversations(turns, forgetful)
        .orderBy("first_turn")
        .toArrow()
        .to_pylist()
    )
    assert [(row["first_turn"], row["rewrites_history"]) for row in rows] == [
        (0, False),
        (2, True),
    ]
    assert [row["text"] for row in rows] == [
        forgetful(conversation[:2]),
        forgetful(conversation),
    ]
    assert loss_span_texts(rows) == ["(add) 4", "(double) 8"]


def test_locates_text_that_is_trimmed_or_resembles_template_delimiters():
    def render_trimmed(turns) -> str:
        return "".join(f"assistant> {text.strip()}>\n" for _, text in turns)

    turns = [Turn("assistant", text) for text in ("  padded ", "assistant> ", ">", "")]
    assert loss_span_texts(locate_turns(render_trimmed, turns, 0, ["assistant"])) == [
        "padded",
        "assistant>",
        ">",
        "",
    ]


def test_distributed_rendering_of_long_conversation_matches_local_rendering(at_scale):
    conversation = [
        Turn(["user", "assistant"][index % 2], random_text(index, 5))
        for index in range(320)
    ]
    formatted = format_conversations(
        documents(
            at_scale,
            [(1, 3 * n, *turn) for n, turn in enumerate(conversation)],
            TURNS_SCHEMA,
        )
    )
    rows = (
        formatted.withColumn("task", spark_partition_id())
        .toArrow()
        .sort_by("first_turn")
        .to_pylist()
    )
    assert "".join(row["text"] for row in rows) == render(
        conversation
    ) and loss_span_texts(rows) == [text for _, text in conversation[1::2]]
    assert [row["first_turn"] for row in rows] == list(range(0, 320, 32)) and len(
        {row["task"] for row in rows}
    ) > 1


def test_conversation_digests_handle_edge_cases(spark):
    conversations = {
        None: [(0, "user", "whose?")],
        1: [
            (0, None, None),
            (1, "assistant", ""),
            (2, "tool", "[ROLE] x"),
            (None, "assistant", "last"),
        ],
        2: [
            (5, "assistant", "a🛒"),
            (5, "assistant", "a🛒"),
            (5, "assistant", "b"),
            (5, "user", "a"),
        ],
        3: [
            (-1, "user", "</s>[INST] ok [/INST]"),
            (2**40, "assistant", random_text("long", 50_000) + "</s>"),
        ],
    }
    expected = []
    for conv_id, rows in conversations.items():
        conversation = [Turn(role or "", text or "") for _, role, text in rows]
        loss_text = "".join(text for role, text in conversation if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in conversation)
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(conversation),
                full_digest,
                len(loss_text),
                loss_digest,
                len(render(conversation)),
            )
        )
    turns = documents(
        spark,
        [
            (conv_id, *row)
            for conv_id, rows in conversations.items()
            for row in reversed(rows)
        ],
        TURNS_SCHEMA,
    )
    assert sorted_tuples(
        conversation_digests(format_conversations(turns, part_turns=2))
    ) == sort_rows(expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        sorted_tuples(
            conversation_digests(
                format_conversations(documents(spark, [], TURNS_SCHEMA))
            )
        )
        == []
    )
