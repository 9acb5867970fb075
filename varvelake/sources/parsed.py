"""The output format of the JSON and CSV readers, and helpers to split it into records and rejects.

A reader returns one row per record, with the declared fields as strings, and one row per rejected
file or record. Only rejects have a ``reject_reason``. Keeping both in one DataFrame lets a job
parse its input once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_col
from varvelake.functions.numbers import convert

# Sort key for arrival order, assuming that file names contain their load timestamp.
FILE_ORDER = ("file_path", "record_position")

REJECT_REASON = "reject_reason"
REJECTED_TEXT = "rejected_text"

# A declared schema: maps each field name to its target Spark type.
Fields = Mapping[str, str]


def cast_fields(parsed_df: DataFrame, fields: Fields) -> DataFrame:
    """Cast the string fields to their declared types; unparseable values become null."""
    return parsed_df.withColumns(
        {
            name: convert(quoted_col(name), "string", dtype)
            for name, dtype in fields.items()
        }
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col(REJECT_REASON).isNull()).drop(
        REJECT_REASON, REJECTED_TEXT
    )


def get_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the location and reject reason of each rejected file or record."""
    detail_cols = (
        ["record_position", REJECTED_TEXT] if REJECTED_TEXT in parsed_df.columns else []
    )
    return parsed_df.filter(F.col(REJECT_REASON).isNotNull()).select(
        "file_path", REJECT_REASON, *detail_cols
    )
