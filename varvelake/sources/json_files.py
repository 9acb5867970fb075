"""Parse and profile raw JSON source files, each containing an array of objects.

Parsing is all-or-nothing per file: a truncated file yields no records, not even complete ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.arrays import prevent_inlining
from varvelake.functions.dates import load_time_in_path
from varvelake.functions.names import quoted
from varvelake.sources.folders import TOP_LEVEL_JSON, matches_glob
from varvelake.sources.parsed import REJECT_REASON

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def _with_records(files: DataFrame, record_type: str, text: Column) -> DataFrame:
    """Parse ``text`` into a ``records`` column, null unless it is a valid array of objects."""
    # On its own, from_json accepts a single object and ignores content after the first value.
    # Wrapping the text in an envelope makes both errors and flags partial parses as corrupt. To
    # break out of the envelope, the text would have to contain its own checksum.
    checksum = F.xxhash64("file_text")
    envelope = F.concat(
        F.lit('{"arrays":['),
        text,
        F.lit(',[]],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = f"arrays array<array<{record_type}>>, seal bigint, corrupt string"
    arrays = F.col("envelope.arrays")
    records = F.get(arrays, 0)
    is_valid = (
        F.col("envelope.corrupt").isNull()
        & (F.col("envelope.seal") == checksum)
        & (F.size(arrays) == 2)
        & F.forall(records, lambda record: record.isNotNull())
    )
    return (
        files.withColumn(
            "envelope", prevent_inlining(F.from_json(envelope, schema, _STRICT_JSON))
        )
        .withColumn("records", F.when(is_valid, records))
        .drop("envelope")
    )


def parse_json(files: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Parse JSON files into one row per record and one reject row per malformed file.

    Each record has its position and the named fields as strings. Fields match by exact name in
    any order; missing fields are null and extra fields are ignored. Each row keeps the columns
    of its source file, except for ``file_text``.
    """
    record_type = "struct<{}>".format(
        ", ".join(f"{quoted(name)} string" for name in field_names)
    )
    file_cols = files.drop("file_text").columns
    reason = F.when(F.col("records").isNull(), "not a well-formed array of objects")
    return (
        _with_records(files, record_type, F.col("file_text"))
        .withColumn(REJECT_REASON, reason)
        .select(
            *file_cols,
            REJECT_REASON,
            F.posexplode_outer("records").alias("index", "record"),
        )
        .filter(F.col("index").isNotNull() | F.col(REJECT_REASON).isNotNull())
        .select(
            *file_cols,
            (F.col("index") + 1).alias("record_position"),
            "record.*",
            REJECT_REASON,
        )
    )


def build_file_inventory(files: DataFrame, pattern: str = TOP_LEVEL_JSON) -> DataFrame:
    """Classify each file as 'ignored', 'rejected', 'empty' or 'ok', with record count and size."""
    matches_pattern = matches_glob(pattern)
    record_count = F.array_size("records")
    status = (
        F.when(~matches_pattern, "ignored")
        .when(record_count.isNull(), "rejected")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return _with_records(
        files, "struct<>", F.when(matches_pattern, F.col("file_text"))
    ).select(
        "file_path",
        status.alias("status"),
        record_count.cast("bigint").alias("record_count"),
        F.octet_length("file_text").cast("bigint").alias("size_bytes"),
        load_time_in_path(F.col("file_path")).alias("loaded_at"),
    )


def _parse_valid_files(files: DataFrame, text: Column) -> DataFrame:
    """Return the well-formed files, with each record as a map of field names to string values."""
    return _with_records(files, "map<string, string>", text).filter(
        F.col("records").isNotNull()
    )


def _count_record_schemas(files: DataFrame) -> DataFrame:
    """Count each file's records by field ``names`` and each value's first character (``initials``).
    Parsed as strings, 12 and "12" are indistinguishable, so every JSON string, including field
    names, is prefixed with "s". The first character of a value then identifies its type.
    """
    prefixed_text = F.regexp_replace("file_text", _JSON_STRING, '"s$1')
    first_chars = F.transform(
        F.map_values("record"), lambda value: F.substring(value, 1, 1)
    )
    return (
        _parse_valid_files(files, prefixed_text)
        .select("file_path", F.explode("records").alias("record"))
        .groupBy(
            "file_path",
            F.map_keys("record").alias("names"),
            first_chars.alias("initials"),
        )
        .count()
    )


def _typed_field(prefixed_name: Column, initial: Column) -> Column:
    json_type = F.when(initial.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(initial == first_char, type_name)
    return F.struct(
        F.substr(prefixed_name, F.lit(2)).alias("field_name"),
        json_type.otherwise("number").alias("json_type"),
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Return record and file counts, and the first and last file, per field name and JSON type."""
    fields = F.array_distinct(F.zip_with("names", "initials", _typed_field))
    per_file_df = (
        _count_record_schemas(files)
        .select("file_path", "count", F.inline(fields))
        .groupBy("file_path", "field_name", "json_type")
        .agg(F.sum("count").alias("count"))
    )
    return per_file_df.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("file_count"),
        F.min("file_path").alias("first_file"),
        F.max("file_path").alias("last_file"),
    )


def check_columns(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Report the missing and extra columns of each well-formed file.

    A column is present if any record has the field. A file passes if it has at least one record
    and no missing columns.
    """

    def join_sorted(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    field_names = F.flatten(F.transform("records", lambda record: F.map_keys(record)))
    expected = F.lit(list(required_columns))
    missing = F.array_except(expected, "present")
    return (
        _parse_valid_files(files, F.col("file_text"))
        .select(
            "file_path",
            F.size("records").cast("bigint").alias("record_count"),
            F.array_distinct(field_names).alias("present"),
        )
        .select(
            "file_path",
            "record_count",
            join_sorted(missing).alias("missing_columns"),
            join_sorted(F.array_except("present", expected)).alias("extra_columns"),
            ((F.col("record_count") > 0) & (F.size(missing) == 0)).alias("passed"),
        )
    )
