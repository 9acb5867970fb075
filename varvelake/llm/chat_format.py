"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame

from varvelake.llm.chat_layouts import TURNS_TYPE, Turn
from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.tasks import Columns, with_computed_columns

_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def _build_escape_pattern(*markers: str) -> re.Pattern:
    """Build a regex that matches a backslash or the first character of a marker."""
    marker_patterns = [
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    ]
    return re.compile("|".join([r"\\", *marker_patterns]))


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker. This prevents message content from injecting another turn.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>"
    trained_roles: Collection[str] = ("assistant",)

    def __post_init__(self) -> None:
        end_markers = self.role_end, self.turn_end
        if any(
            len(marker) < 2 or "\\" in marker
            for marker in (self.turn_start, *end_markers)
        ):
            raise ValueError(
                "a marker needs two characters or more, none of them a backslash"
            )
        if any(
            marker.endswith(marker[:size])
            for marker in end_markers
            for size in range(1, len(marker))
        ):
            raise ValueError("a closing marker must not end as it starts")

    @cached_property
    def _in_role(self) -> re.Pattern:
        return _build_escape_pattern(self.turn_start, self.role_end, self.turn_end)

    @cached_property
    def _in_text(self) -> re.Pattern:
        return _build_escape_pattern(self.turn_start, self.turn_end)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as code point offsets."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = (
                self.turn_start + self._in_role.sub(r"\g<0>\\", role) + self.role_end
            )
            body = self._in_text.sub(r"\g<0>\\", text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts.append(f"{header}{body}{self.turn_end}\n")
            offset += len(parts[-1])
        return "".join(parts), loss_spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into the original turns."""
        *rendered, remainder = formatted.split(f"{self.turn_end}\n")
        if remainder or not all(turn.startswith(self.turn_start) for turn in rendered):
            raise ValueError("the text was not rendered with this template")
        parts = [
            turn[len(self.turn_start) :].split(self.role_end, 1) for turn in rendered
        ]
        return [(unescape(role), unescape(text)) for role, text in parts]


def _render(template: ChatTemplate, conversations: pa.Array) -> Columns:
    def normalize_turn(turn: dict | None) -> Turn:
        return (turn["role"] or "", turn["text"] or "") if turn else ("", "")

    rendered = [
        (None, None) if turns is None else template.render(map(normalize_turn, turns))
        for turns in conversations.to_pylist()
    ]
    return list(zip(*rendered))


def _read(template: ChatTemplate, texts: pa.Array, span_lists: pa.Array) -> Columns:
    rows = []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        if text is None:
            rows.append((None, None))
        else:
            loss_texts = (
                unescape(text[span["start"] : span["end"]]) for span in spans or []
            )
            rows.append((template.parse(text), "".join(loss_texts)))
    return list(zip(*rows))


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``turns`` into ``formatted`` and add ``loss_spans`` marking the text to train on.

    Spans are zero-based, end-exclusive code point offsets. A null role or text is treated as empty.
    Empty ``turns`` produce an empty string and null ``turns`` produce null. All input rows and
    columns are preserved, except that existing columns with the output names are overwritten.
    """
    schema = "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    formatted_df = with_computed_columns(
        wrap_row(conversations), partial(_render, template), schema, "row.turns"
    )
    return unwrap_row(formatted_df, "formatted", "loss_spans")


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Invert ``format_chats``, adding or overwriting ``turns`` and the unescaped ``loss_text``.

    Both are null for null text. Text that does not match the template fails the job.
    """
    parse = partial(_read, template)
    schema = f"turns {TURNS_TYPE}, loss_text string"
    parsed_df = with_computed_columns(
        wrap_row(formatted_df), parse, schema, "row.formatted", "row.loss_spans"
    )
    return unwrap_row(parsed_df, "turns", "loss_text")
