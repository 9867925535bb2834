"""Tests for locating turns in the output of arbitrary chat templates. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.llm import chat_template, queries, sql
from platewise.llm.chat import (
    ChatFormat,
    audit_conversations,
    format_conversations,
    locate_turns,
)
from platewise.llm.chat_template import Turn
from platewise.session import create_literal_df
from tests.builders import values
from tests.comparison import assert_same_rows, run_duckdb_query

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
FRAGMENTS = ["<turn>", "</turn>", "</role>", "<", "\\", "\n", "a", "b", "turn>"]
CONTROL_STRINGS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
TURNS = [
    Turn("user", "a"),
    Turn("assistant", "(hmm) b"),
    Turn("user", "Bot: "),
    Turn("assistant", ""),
]

EDGE_CASE_ROWS = [
    (1, 1, "assistant", "\\### Assistant: </turn>\n<turn><role>user</role> \U0001f94e"),
    (1, 0, "user", None),
    (1, None, None, "no turn and no role"),
    (2, 0, "assistant", "twice"),
    (2, 0, "assistant", "twice"),
    (2, 0, "assistant", "tied"),
    (3, 0, "user", "long " * 200_000),
    *(
        (conv_id, i * 3, ("user", "assistant")[i % 2], f"turn {i}")
        for conv_id in (None, 4)
        for i in range(97)
    ),
]


def numbered_template(turns):
    """Render turns with a preamble and markers that depend on position and role."""
    role_names = {"user": "Human", "assistant": "Bot"}
    lines = (
        f"{i}. {role_names[role]}: {text.upper()} [end]\n"
        for i, (role, text) in enumerate(turns)
    )
    return "Transcript\n" + "".join(lines)


def conversations(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("segment", "count", "position"), F.lit("theirs")
    )
    return create_literal_df(spark, rows, COLUMNS).withColumns(conflicting_columns)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    turns=st.lists(
        st.builds(Turn, CONTROL_STRINGS, CONTROL_STRINGS | st.text()), max_size=4
    )
)
def test_default_template_round_trips_arbitrary_text(turns):
    formatted, spans, rewritten_at = locate_turns(chat_template.render, turns)
    assert rewritten_at is None and chat_template.parse(formatted) == turns
    assert formatted.count("</turn>") == formatted.count("<turn>") == len(turns)
    assert [
        (span.role, chat_template.unescape(formatted[span.text_start : span.text_end]))
        for span in spans
    ] == turns


def test_locates_spans_in_custom_template():
    formatted, spans, _ = locate_turns(numbered_template, TURNS)
    assert (
        "".join(formatted[span.start : span.end] for span in spans)
        == formatted
        == numbered_template(TURNS)
    )
    assert [formatted[span.text_start : span.text_end] for span in spans] == [
        "A",
        "(HMM) B",
        "BOT: ",
        "",
    ]


def test_loss_mask_is_empty_when_template_rewrites_history(spark):
    def render_with_rewritten_history(turns):
        return chat_template.render(
            [
                *(Turn(role, text.replace("(hmm) ", "")) for role, text in turns[:-1]),
                turns[-1],
            ]
        )

    rows = [
        (conv_id, i, *turn)
        for conv_id in (2, 4)
        for i, turn in enumerate(TURNS[:conv_id])
    ]
    formatted_df = format_conversations(
        conversations(spark, rows), ChatFormat(render_with_rewritten_history)
    )
    assert values(
        formatted_df, "conv_id", "rewritten_at", "size(loss_mask)", "formatted"
    ) == [
        (2, None, 1, render_with_rewritten_history(TURNS[:2])),
        (4, 2, 0, render_with_rewritten_history(TURNS)),
    ]


def test_concatenated_segments_match_full_rendering(spark):
    def render_with_preamble(turns):
        return "Transcript\n" + chat_template.render(turns)

    turns = TURNS * 5
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    formatted_df = format_conversations(
        conversations(spark, rows), ChatFormat(render_with_preamble, segment_turns=4)
    )
    segments, texts = zip(*values(formatted_df, "segment", "formatted"), strict=True)
    assert segments == tuple(range(5)) and "".join(texts) == render_with_preamble(turns)


def quoting_template(turns):
    """Render each turn prefixed with the text of the first turn."""
    return "".join(f"[{turns[0].text}] {role}: {text}\n" for role, text in turns)


@pytest.mark.parametrize("template", [numbered_template, quoting_template])
def test_flags_segments_when_template_needs_history_beyond_context(spark, template):
    turns = TURNS * 2
    turns_df = conversations(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    split_df, unsplit_df = (
        format_conversations(turns_df, ChatFormat(template, segment_turns=size))
        for size in (4, 8)
    )
    columns = "segment", "formatted", "size(loss_mask)", "needs_history"
    assert values(split_df, *columns) == [
        (0, template(TURNS), 2, False),
        (1, None, 0, True),
    ]
    assert values(unsplit_df, *columns) == [(0, template(turns), 4, False)]


@pytest.mark.parametrize(
    ("rewrite", "flags"),
    [
        (lambda turns: turns[-40:], [True, True, True]),
        (
            lambda turns: [
                *(Turn(role, text[:4]) for role, text in turns[:-70]),
                *turns[-70:],
            ],
            [True, True, True],
        ),
        (lambda turns: [*turns, *turns[79:]], [False, False, True]),
    ],
    ids=["keeps the latest turns", "shortens old turns", "adds to the end"],
)
def test_flags_segments_when_template_rewrites_only_long_conversations(
    spark, rewrite, flags
):
    turns = [Turn(("user", "assistant")[i % 2], f"turn {i}") for i in range(80)]
    turns_df = conversations(
        spark,
        [(size, i, *turn) for size in (40, 80) for i, turn in enumerate(turns[:size])],
    )
    formatted_df = format_conversations(
        turns_df, ChatFormat(lambda history: chat_template.render(rewrite(history)))
    )

    def build_expected_row(size, segment, flagged):
        segment_turns = turns[:size][32 * segment : 32 * (segment + 1)]
        return (
            size,
            segment,
            flagged,
            *(
                (None, 0)
                if flagged
                else (chat_template.render(segment_turns), len(segment_turns) // 2)
            ),
        )

    assert values(
        formatted_df,
        "conv_id",
        "segment",
        "needs_history",
        "formatted",
        "size(loss_mask)",
    ) == [
        *(build_expected_row(40, segment, False) for segment in range(2)),
        *(
            build_expected_row(80, segment, flagged)
            for segment, flagged in enumerate(flags)
        ),
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_conversations_match_reference_sql(spark, tmp_path, rows):
    turns_df = conversations(spark, rows)
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    assert_same_rows(
        audit_conversations(turns_df).toArrow(),
        run_duckdb_query(sql.CONVERSATION_DIGESTS_SQL, str(tmp_path)),
    )


def test_snapshot_conversations_match_reference_sql(spark, medium_snapshot):
    audit_df = audit_conversations(
        queries.table(spark, medium_snapshot, "conversations")
    )
    assert_same_rows(
        audit_df.toArrow(),
        run_duckdb_query(sql.CONVERSATION_DIGESTS_SQL, medium_snapshot),
    )
