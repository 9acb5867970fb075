"""Date parsing, calendar attributes and load timestamps, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON options that preserve microseconds; Spark's default formats truncate to milliseconds.
LOSSLESS_JSON_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ISO_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PARTS_PATTERN = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def day_of(value: Column, dtype: str = "string") -> Column:
    """Convert a column to a date. Strings without a valid ``YYYY-MM-DD`` prefix become null."""
    if dtype != "string":
        return value.cast("date")
    return F.when(
        value.rlike(_ISO_DATE_PREFIX_PATTERN),
        F.substring(value, 1, 10).try_cast("date"),
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return year, month, quarter and weekday (Sunday 0 to Saturday 6) by mart column name."""
    attributes = {
        "ano": F.year(date_col),
        "mes": F.month(date_col),
        "trimestre": F.quarter(date_col),
        "dia_semana": F.dayofweek(date_col) - 1,
    }
    return {name: value.cast("bigint") for name, value in attributes.items()}


def load_stamp(loaded_at: Column) -> Column:
    """Format a load timestamp as ``YYYYmmdd_HHMMSS``.

    Avoids ``date_format``, which uses the session time zone and shifts times in a DST gap.
    """
    return F.translate(F.substring(loaded_at.cast("string"), 1, 19), " -:", "_")


def load_time_in_path(path: Column, extension: str = ".json") -> Column:
    """Parse the ``YYYYmmdd_HHMMSS`` suffix before the file extension; null if absent or invalid."""
    timestamp_str = F.regexp_extract(
        path, rf"(?!0000)(\d{{8}}_\d{{6}}){re.escape(extension)}\z", 1
    )
    return F.regexp_replace(
        timestamp_str, _TIMESTAMP_PARTS_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
