"""Parse raw CSV files whose headers differ from file to file.

Spark's CSV source applies one column order to all files, so it would silently misalign the columns
of a file with a different header, and it cannot split files with multiline fields. This module
parses each record against its own file's header, from either whole files or individual lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varvelake.functions.arrays import prevent_inlining
from varvelake.sources.parsed import REJECT_REASON, REJECTED_TEXT
from varvelake.sources.scratch import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_QUOTED = f'{_OPEN_QUOTED}"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NON_BLANK_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_WELL_QUOTED_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_WELL_QUOTED_RECORD = rf"\A{_WELL_QUOTED_FIELD}(?:,{_WELL_QUOTED_FIELD})*+\z"
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+{_OPEN_QUOTED}\z'

_SPLIT_KEY = ["file_path", "split"]


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _unquote_field(field: Column) -> Column:
    """Return the unquoted, unescaped field value, or null if it is empty."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _extract_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_NON_BLANK_RECORD), 0)


def _with_header_layout(
    df: DataFrame, header_record: Column, names: list[str]
) -> DataFrame:
    """Add the header's column count (``width``) and 1-based positions of ``names`` (``places``)."""
    positions = F.transform(
        F.lit(names), lambda name: F.array_position("header", name).cast("int")
    )
    return (
        df.withColumn(
            "header", F.transform(_split_fields(header_record), _unquote_field)
        )
        .withColumns({"width": F.size("header"), "places": positions})
        .drop("header")
    )


def _parse_records(records: DataFrame, names: list[str]) -> DataFrame:
    """Parse each ``line`` using its file's header layout, skipping the header (``index`` 0)."""
    line = F.col("line")
    reject_reason = (
        F.when(line.contains('"') & ~line.rlike(_WELL_QUOTED_RECORD), "broken quoting")
        .when(F.size("fields") < F.col("width"), "too few fields")
        .when(F.size("fields") > F.col("width"), "too many fields")
    )
    tokenized = records.filter("index > 0").withColumn(
        "fields", prevent_inlining(_split_fields(line))
    )
    return tokenized.withColumn(REJECT_REASON, reject_reason).select(
        "file_path",
        F.col("index").cast("int").alias("record_position"),
        *[
            _unquote_field(F.get("fields", F.col("places")[i] - 1)).alias(name)
            for i, name in enumerate(names)
        ],
        REJECT_REASON,
        F.when(F.col(REJECT_REASON).isNotNull(), line).alias(REJECTED_TEXT),
    )


def parse_csv(files: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Parse packed files into one row per record, with its position and named fields as strings.

    A byte order mark and blank lines are skipped. Columns match the header by exact name; missing
    columns are null. A record with malformed quoting, or a field count that differs from its
    header, gets a reject reason and keeps its raw text.
    """
    names = list(field_names)
    text = F.regexp_replace("file_text", r"\A\x{FEFF}", "")
    file_records = files.select("file_path", _extract_records(text).alias("lines"))
    records = _with_header_layout(file_records, F.get("lines", 0), names).select(
        "file_path",
        "width",
        "places",
        F.posexplode_outer("lines").alias("index", "line"),
    )
    return _parse_records(records, names)


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions, each of which either ``sets`` the quote state (0 or 1) or ``flips`` it.

    ``so_far`` is the single transition equivalent to all transitions through the current row.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    base_state = F.last(F.col("sets") - F.col("_flips"), ignorenulls=True).over(
        running_window
    )
    composed = F.struct(
        F.pmod(base_state + F.col("_flips"), F.lit(2)).alias("sets"),
        (F.col("_flips") % 2).alias("flips"),
    )
    return transitions.withColumn(
        "_flips", F.sum("flips").over(running_window)
    ).withColumn("so_far", composed)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field, assigning each record to the split where it starts.

    Whether a line starts inside quotes depends on all preceding lines. Each split is first reduced
    to one quote-state transition, and these few transitions are then composed across the file.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_number")
    file_window = Window.partitionBy("file_path").orderBy("split")
    end_state_if_unquoted = F.col("line").rlike(_ENDS_INSIDE_QUOTES).cast("int")
    end_state_if_quoted = (
        F.concat(F.lit('"'), "line").rlike(_ENDS_INSIDE_QUOTES).cast("int")
    )
    transitions = lines.withColumns(
        {
            "sets": F.when(
                end_state_if_unquoted == end_state_if_quoted, end_state_if_unquoted
            ),
            "flips": (end_state_if_unquoted > end_state_if_quoted).cast("int"),
        }
    )
    previous_state = F.lag("so_far").over(split_window).alias("before")
    with_state = _with_quote_state(transitions, split_window)
    line_states = materialize(
        with_state.select(*lines.columns, "so_far", previous_state)
    )

    def get_record_start(entry_state: Column | int) -> Column:
        flipped_state = (F.col("before.flips") + entry_state) % 2
        is_outside_quotes = (
            F.coalesce("before.sets", flipped_state, F.lit(entry_state)) == 0
        )
        return F.when(is_outside_quotes, F.struct("split", "line_number"))

    split_transitions = line_states.groupBy(*_SPLIT_KEY).agg(
        F.max_by("so_far", "line_number").alias("effect"),
        F.array(F.max(get_record_start(0)), F.max(get_record_start(1))).alias(
            "last_starts"
        ),
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_entry_states = (
        _with_quote_state(split_transitions.select("*", "effect.*"), file_window)
        .withColumn("_after", F.coalesce("so_far.sets", "so_far.flips").cast("int"))
        .withColumn("entry_state", F.lag("_after", 1, 0).over(file_window))
        .withColumn(
            "carried", F.max(F.get("last_starts", "entry_state")).over(preceding_window)
        )
        .select(*_SPLIT_KEY, "entry_state", "carried")
    )
    record_start = F.coalesce(
        F.max(get_record_start(F.col("entry_state"))).over(split_window), "carried"
    )
    line_struct = F.struct("split", "line_number", "line").alias("own")
    sorted_lines = F.sort_array(F.collect_list("own"))["line"]
    return (
        line_states.join(split_entry_states, _SPLIT_KEY)
        .select("file_path", record_start.alias("start"), line_struct)
        .select("file_path", "start.*", "own")
        .repartition(*_SPLIT_KEY)
        .groupBy(*_SPLIT_KEY, "line_number")
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
        .select("*", F.posexplode(_extract_records(F.col("text"))).alias("pos", "line"))
    )


def parse_csv_lines(lines: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Parse ``read_lines`` output like ``parse_csv``. No task holds more than one file split."""
    names = list(field_names)
    index_in_split = (
        F.row_number().over(
            Window.partitionBy(*_SPLIT_KEY).orderBy("line_number", "pos")
        )
        - 1
    )
    records = materialize(
        _merge_multiline_records(lines).select(
            *_SPLIT_KEY, "line", index_in_split.alias("place")
        )
    )

    file_window = Window.partitionBy("file_path").orderBy("split")
    splits = (
        records.groupBy(*_SPLIT_KEY)
        .agg(F.count("*").alias("size"), F.min_by("line", "place").alias("opening"))
        .withColumn("earlier", F.sum("size").over(file_window) - F.col("size"))
        .withColumn("opening", F.first("opening").over(file_window))
    )
    with_layout = records.join(
        _with_header_layout(splits, F.col("opening"), names), _SPLIT_KEY
    )
    return _parse_records(
        with_layout.withColumn("index", F.col("earlier") + F.col("place")), names
    )
