"""Convert conversations from several JSON layouts into a canonical list of turns.

A record's schema fingerprint is a hash of its nested field paths. The layout is resolved once per
fingerprint, using specs that declare the paths of the role and text fields.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.tasks import Columns, stored, with_computed_columns
from varvelake.operators.joins import lookup_join

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURNS_PER_SEGMENT = 1000

Turn = tuple[str, str]

_PATH_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\.["})


def _iter_leaves(node: object, path: str = "") -> Iterator[tuple[str, object]]:
    """Every scalar under ``node`` with its path, such as ``messages[].content``.

    Dots and brackets within a name are escaped, so that it cannot pose as a nested field.
    """
    if isinstance(node, dict):
        for name, child in node.items():
            escaped_name = name.translate(_PATH_ESCAPES) or '""'
            yield from _iter_leaves(
                child, f"{path}.{escaped_name}" if path else escaped_name
            )
    elif isinstance(node, list):
        for child in node:
            yield from _iter_leaves(child, f"{path}[]")
    else:
        yield path, node


def _extract_text(node: object, paths: Sequence[str], separator: str = "") -> str:
    leaves = [
        (path, value) for path, value in _iter_leaves(node) if value not in (None, "")
    ]
    values = [
        value for target_path in paths for path, value in leaves if path == target_path
    ]
    return separator.join(
        value if isinstance(value, str) else json.dumps(value) for value in values
    )


@dataclass(frozen=True)
class TurnSpec:
    """Builds one ``role`` turn from the text at ``paths``. Empty ``optional`` turns are skipped."""

    role: str
    paths: Sequence[str]
    optional: bool = False

    def fits(self, paths: set[str]) -> bool:
        return self.optional or self.paths[0] in paths

    def turns(self, record: dict) -> list[Turn]:
        text = _extract_text(record, self.paths, "\n\n")
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class TurnListSpec:
    """Builds one turn per element of the list at ``items``, renaming roles with ``aliases``."""

    items: str
    role: str
    paths: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def fits(self, paths: set[str]) -> bool:
        has_text = any(f"{self.items}[].{path}" in paths for path in self.paths)
        return has_text and f"{self.items}[].{self.role}" in paths

    def turns(self, record: dict) -> list[Turn]:
        items = record
        for name in self.items.split("."):
            items = items.get(name, []) if isinstance(items, dict) else []
        raw_turns = [
            (_extract_text(item, [self.role]), _extract_text(item, self.paths))
            for item in items
        ]
        return [(self.aliases.get(role, role), text) for role, text in raw_turns]


Layouts = Mapping[str, Sequence[TurnSpec | TurnListSpec]]

_SYSTEM_TURN = TurnSpec("system", ["system", "system_prompt"], optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "model": "assistant"}

# Layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_TURN,
        TurnListSpec("messages", "role", ["content", "content[].text"]),
    ],
    "from_value": [
        _SYSTEM_TURN,
        TurnListSpec("conversations", "from", ["value"], _ROLE_ALIASES),
    ],
    "content_parts": [
        _SYSTEM_TURN,
        TurnListSpec("contents", "role", ["parts[].text"], _ROLE_ALIASES),
    ],
    "instruction_output": [
        _SYSTEM_TURN,
        TurnSpec("user", ["instruction", "input"]),
        TurnSpec("assistant", ["output"]),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        TurnSpec("user", ["instruction", "context"]),
        TurnSpec("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        TurnSpec("user", ["prompt"]),
        TurnSpec("assistant", ["completion"]),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        TurnSpec("user", ["question"]),
        TurnSpec("assistant", ["answer"]),
    ],
}


def _parse_json_object(text: str | None) -> tuple[dict, set[str]] | None:
    """Return the parsed JSON object and its field paths, or None for any other input."""
    try:
        record = json.loads(text or "", parse_int=str, parse_float=str)
        json.dumps(record, ensure_ascii=False).encode()
        return (
            (record, {path for path, _ in _iter_leaves(record)})
            if isinstance(record, dict)
            else None
        )
    except (ValueError, RecursionError):
        return None


def _canonicalize(layouts: Layouts, records: pa.Array) -> Columns:
    layout_cache, rows = {}, []
    for parsed in map(_parse_json_object, records.to_pylist()):
        if parsed is None:
            rows.append((None, None, None))
            continue
        record, paths = parsed
        fingerprint = hashlib.blake2b(
            json.dumps(sorted(paths)).encode(), digest_size=8
        ).hexdigest()
        if fingerprint not in layout_cache:
            matches = (
                name
                for name in layouts
                if all(spec.fits(paths) for spec in layouts[name])
            )
            layout_cache[fingerprint] = next(matches, None)
        name = layout_cache[fingerprint]
        turns = (
            [turn for spec in layouts[name] for turn in spec.turns(record)]
            if name
            else None
        )
        rows.append((fingerprint, name, turns))
    return list(zip(*rows))


def normalize_chat_records(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse the JSON column ``record`` and add ``fingerprint``, ``layout`` and ``turns``.

    Unmatched records get only a fingerprint; count them to see which layout to add next. All three
    columns are null unless the record is a JSON object with valid Unicode. A null role or text
    becomes an empty string. All input rows and columns are preserved, except that existing
    columns with the output names are overwritten.
    """
    schema = f"fingerprint string, layout string, turns {TURNS_TYPE}"
    parsed_df = with_computed_columns(
        wrap_row(records), partial(_canonicalize, layouts), schema, "row.record"
    )
    return unwrap_row(parsed_df, "fingerprint", "layout", "turns")


def _split_oversized_spans(df: DataFrame, max_rows: int) -> DataFrame:
    """Split each ``span`` exceeding ``max_rows`` into chunks, numbered by ``share`` in turn order."""
    key_cols = ["conv_id", "span"]
    oversized_keys_df = stored(
        df.groupBy(key_cols).count().filter(F.col("count") > max_rows).drop("count")
    )
    unsplit_df = df.withColumn("share", F.lit(0).cast("bigint"))
    if oversized_keys_df.isEmpty():
        return unsplit_df
    # A unique tiebreaker lets the sort spread even identical rows across partitions.
    row_id = F.monotonically_increasing_id()
    oversized_df = stored(
        lookup_join(df, oversized_keys_df, key_cols, "semi").withColumn(
            "serial", row_id
        )
    )
    sorted_df = oversized_df.orderBy(*key_cols, "turn", "role", "text", "serial")
    split_df = stored(
        sorted_df.withColumn(
            "share", F.floor(F.monotonically_increasing_id() / max_rows)
        )
    )
    return lookup_join(unsplit_df, oversized_keys_df, key_cols, "anti").unionByName(
        split_df.drop("serial")
    )


def turns_from_rows(
    turns_df: DataFrame, segment_turns: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Aggregate (turn, role, text) rows into canonical ``turns`` per ``conv_id`` and ``segment``.

    A segment covers ``segment_turns`` turn numbers and has at most twice that many rows, even with
    duplicate turn numbers. A typical conversation produces one row, while a very long one is spread
    across tasks; concatenate its formatted segments in ``segment`` order to reassemble it.

    Rows are sorted by ``turn`` (nulls last), then role, then text. A null role or text becomes an
    empty string. Duplicate rows are kept, rows with a null ``conv_id`` are dropped, and other
    columns are ignored.
    """
    message_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    span = F.floor(F.col("turn") / segment_turns).alias("span")
    valid_df = turns_df.filter("conv_id is not null").select(
        "conv_id", span, "turn", *message_cols
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segment = F.struct(F.isnull("span").alias("is_unnumbered"), "span", "share")
    return (
        _split_oversized_spans(valid_df, 2 * segment_turns)
        .groupBy("conv_id", "span", "share")
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
                "turns"
            )
        )
        .select("conv_id", segment.alias("segment"), "turns")
    )
