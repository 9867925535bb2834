"""Format conversations with any chat template and compute loss masks, treating the template as a black box.

Each conversation prefix is rendered in order: the first turn, then the first two, and so on. A turn's span is the text
appended to the previous rendering. If a rendering does not start with the previous one, the template rewrites history,
for example by removing earlier reasoning, and the spans found so far are invalid.

A *turns* DataFrame has the columns `conv_id`, `turn`, `role` and `text`.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName
from platewise.llm import chat_template
from platewise.llm.batches import map_rows
from platewise.llm.chat_template import Turn
from platewise.llm.documents import coalesce_to_empty
from platewise.llm.shuffles import LookupTable, with_global_position

Template = Callable[[Sequence[Turn]], str]

_SEGMENT_SCHEMA = (
    "conv_id bigint, segment bigint, formatted string, "
    "spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "rewritten_at bigint, needs_history boolean"
)

# Placeholders substituted for a turn's text to detect which parts of the rendering depend on it.
_PROBE_TEXTS = ("a", "b")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the settings for applying it to conversations."""

    template: Template = chat_template.render
    trained_roles: tuple[str, ...] = ("assistant",)
    # Rendering every prefix is quadratic, so longer conversations are rendered in segments of this many turns. Each
    # segment is preceded by the last `context_turns` turns of the previous one, which limits the template's lookback.
    segment_turns: int = 32
    context_turns: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.context_turns <= self.segment_turns:
            raise ValueError(
                "The context must have at least one turn and at most those of a segment."
            )


class TurnSpan(NamedTuple):
    """Zero-based code point offsets of a turn and of its text content in the formatted output."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


def _get_affix_lengths(
    template: Template,
    history: Sequence[Turn],
    role: str,
    start: int,
    rendered_turn: str,
) -> tuple[int, int]:
    """Return the prefix and suffix lengths of `rendered_turn`: the parts that stay constant when its text changes."""
    variants = [
        rendered_turn,
        *(template([*history, Turn(role, probe)])[start:] for probe in _PROBE_TEXTS),
    ]
    prefix_len = len(commonprefix(variants))
    return prefix_len, len(
        commonprefix([variant[prefix_len:][::-1] for variant in variants])
    )


def locate_turns(
    template: Template, turns: Sequence[Turn], n_context: int = 0
) -> tuple[str, list[TurnSpan], int | None]:
    """Render the turns after the first `n_context` and return their formatted text, their spans and `None`.

    If a turn makes the template rewrite history, return the full rendering, no spans and that turn's index.
    """
    previous = template(turns[:n_context]) if n_context else ""
    base_offset, spans = len(previous), []
    for index in range(n_context, len(turns)):
        current = template(turns[: index + 1])
        role = turns[index].role
        if not current.startswith(previous):
            return template(turns), [], index
        prefix_len, suffix_len = _get_affix_lengths(
            template, turns[:index], role, len(previous), current[len(previous) :]
        )
        start = len(previous) - base_offset
        end = len(current) - base_offset
        spans.append(TurnSpan(role, start, end, start + prefix_len, end - suffix_len))
        previous = current
    return previous[base_offset:], spans, None


def _needs_history(
    template: Template, turns: Sequence[Turn], n_context: int, formatted: str
) -> bool:
    """Check whether prepending history changes the `formatted` text of the turns after the first `n_context`."""
    probe_history = [
        Turn(role, probe) for probe in _PROBE_TEXTS for role, _ in turns[:n_context]
    ]
    return (
        template([*probe_history, *turns])
        != template([*probe_history, *turns[:n_context]]) + formatted
    )


def _turn_order() -> list[ColumnOrName]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _assign_segments(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Assign each turn a `segment`, duplicating context turns into the next segment."""
    ranked = with_global_position(turns, ["conv_id", *_turn_order()])
    conv_stats = ranked.groupBy("conv_id").agg(
        F.min("position").alias("first"), F.count("*").alias("n_turns")
    )
    index = F.col("position") - F.col("first")
    lookahead_index = F.least(index + chat_format.context_turns, F.col("n_turns") - 1)
    segments = F.explode(
        F.sequence(
            F.floor(index / chat_format.segment_turns),
            F.floor(lookahead_index / chat_format.segment_turns),
        )
    )
    return (
        LookupTable(conv_stats, ["conv_id"], "n_turns")
        .join(ranked, "position")
        .withColumn("segment", segments)
    )


def _verify_segments(
    segments: Iterator[tuple[Any, ...]], template: Template
) -> Iterator[tuple[Any, ...]]:
    """Compare segments with the full conversation's rendering and flag them from the first mismatch onward."""
    for conv_id, group in groupby(segments, itemgetter(0)):
        conv_segments = list(group)
        full_text = template(
            [Turn(**turn) for *_, turns in conv_segments for turn in turns]
        )
        offset = 0
        matches = True
        for _, segment, formatted, spans, rewritten_at, *_ in conv_segments:
            matches = (
                matches
                and formatted is not None
                and full_text.startswith(formatted, offset)
            )
            offset += len(formatted or "")
            is_truncated = segment == len(conv_segments) - 1 and offset < len(full_text)
            if rewritten_at is None and (is_truncated or not matches):
                formatted, spans = None, []
            yield conv_id, segment, formatted, spans, rewritten_at, formatted is None


def _render_segments(
    df: DataFrame, chat_format: ChatFormat, verify: bool = False
) -> DataFrame:
    def render_partition(rows: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
        for (conv_id, segment), group in groupby(rows, itemgetter(0, 1)):
            turns = [Turn(*row[2:]) for row in group]
            n_context = chat_format.context_turns if segment else 0
            formatted, spans, rewritten_at = locate_turns(
                chat_format.template, turns, n_context
            )
            if rewritten_at is not None:
                rewritten_at += segment * chat_format.segment_turns - n_context
            elif n_context and _needs_history(
                chat_format.template, turns, n_context, formatted
            ):
                formatted, spans = None, []
            yield conv_id, segment, formatted, spans, rewritten_at, formatted is None, (
                turns[n_context:] if verify else []
            )

    sorted_turns = df.repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", *_turn_order()
    )
    schema = f"{_SEGMENT_SCHEMA}, said array<struct<role: string, text: string>>"
    segments = map_rows(
        sorted_turns.select("conv_id", "segment", "role", "text"),
        render_partition,
        schema,
    )
    if not verify:
        return segments.drop("said")
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(
        sorted_segments,
        partial(_verify_segments, template=chat_format.template),
        _SEGMENT_SCHEMA,
    )


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Apply the chat template and return one row per conversation and `segment`.

    Concatenating the segments' `formatted` values in order gives the conversation's text. `spans` locates every turn in
    the segment's text, and `loss_mask` holds the spans of the trained roles. If the template rewrites history, both are
    empty and `rewritten_at` is the index of the turn where this was detected. `is_whole` marks single-segment
    conversations, which are the common case.

    A later segment is flagged `needs_history` if the template looks back beyond its context, for example to number the
    turns. It then has null text and no spans rather than incorrect ones; increase `segment_turns` for such
    conversations. With a custom template, each long conversation is also rendered once in full, in a single task. From
    the first segment that differs from that rendering (for example, if the template keeps only the latest turns), all
    segments without a `rewritten_at` are flagged in the same way.

    Rows are ordered by `turn` with nulls last, then by role and text. Null roles and texts are treated as empty,
    duplicate rows are rendered as separate turns, and rows with a null `conv_id` form one conversation. Long texts are
    not truncated, other columns are ignored, and empty input returns an empty result.
    """
    df = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        coalesce_to_empty("role"),
        coalesce_to_empty("text"),
    )
    long_convs = LookupTable(
        df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > chat_format.segment_turns),
        ["conv_id"],
        "count",
    )
    short_df, long_df = (
        long_convs.join(df, F.struct("turn", "text"), how)
        for how in ("left_anti", "left_semi")
    )
    segments = _render_segments(
        short_df.withColumn("segment", F.lit(0)), chat_format
    ).withColumn("is_whole", F.lit(True))
    if long_convs.size:
        # The default template renders turns independently, so its segments always concatenate to the full rendering.
        verify = chat_format.template is not chat_template.render
        long_conv_segments = _render_segments(
            _assign_segments(long_df, chat_format), chat_format, verify
        )
        segments = segments.union(
            long_conv_segments.withColumn("is_whole", F.lit(False))
        )
    return segments.withColumn(
        "loss_mask",
        F.filter("spans", lambda span: span["role"].isin(*chat_format.trained_roles)),
    )


def _summarize_conversations(
    segments: Iterator[tuple[Any, ...]],
) -> Iterator[tuple[Any, ...]]:
    for conv_id, group in groupby(segments, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, loss_mask in group:
            for role, text in chat_template.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in loss_mask:
                text = chat_template.unescape(
                    formatted[span["text_start"] : span["text_end"]]
                )
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format the turns with the default template and checksum each conversation using only the formatted text.

    `turns_sha256` covers the role and text of all `n_turns` turns, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. Both checksums match the input's if formatting was
    lossless. Hashing is sequential, so a conversation's segments are streamed in order through a single task.
    """
    segments = format_conversations(turns)
    long_conv_segments = (
        segments.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    sorted_segments = segments.filter("is_whole").union(long_conv_segments)
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    return map_rows(
        sorted_segments.select("conv_id", "formatted", "loss_mask"),
        _summarize_conversations,
        schema,
    )
