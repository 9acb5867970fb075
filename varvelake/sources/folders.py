"""Read raw folders as DataFrames with one row per file: ``file_path`` and ``file_text``.

A raw folder is either a directory or, if its location ends in ``.parquet``, a *packed* folder:
a Parquet table with those two columns. Packing avoids storing millions of small files.
Paths are relative to the folder, so both forms produce the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import MalformedRawDataError, MissingInput
from varvelake.sources.parsed import REJECT_REASON
from varvelake.sources.scratch import create_small_df
from varvelake.sources.storage import Folder
from varvelake.sources.tables import UNLIMITED_FILE_AGE, stream_table, table_exists

PACKED_SCHEMA = "file_path string, file_text string"
TOP_LEVEL_JSON = "*.json"
ALL_FILES = "**/*"

# Reasons why Spark skips a file in a directory.
HIDDEN_NAME = "name starts with an underscore or a dot"
NO_BYTES = "file has no bytes"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_WILDCARDS = {"**/": "(?s:.*/)?", "*": "[^/]*", "?": "[^/]"}
_SCHEME_AND_HOST = r"\A[^/]*:(//[^/]*)?"
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def _glob_to_regex(pattern: str) -> str:
    tokens = re.split(r"(\*\*/|\*|\?)", pattern)
    return "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)


def matches_glob(pattern: str) -> Column:
    """True if ``file_path`` matches a glob. Only ``**/`` is recursive, not ``*`` or ``?``."""
    return F.col("file_path").rlike(rf"\A{_glob_to_regex(pattern)}\z")


def is_packed(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _to_relative_path(path: Column, folder: Folder) -> Column:
    root = re.sub(_SCHEME_AND_HOST, "", folder.qualified_path()).rstrip("/")
    return F.regexp_replace(path, _SCHEME_AND_HOST + re.escape(f"{root}/"), "").alias(
        "file_path"
    )


def _decode_uri(uri: Column | str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _decode_binary_files(binary_files_df: DataFrame, folder: Folder) -> DataFrame:
    text = F.col("content").cast("string").alias("file_text")
    return binary_files_df.select(_to_relative_path(F.col("path"), folder), text)


def _listing_options(pattern: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern.rpartition("/")[2]}


def _scan_binary_files(spark: SparkSession, folder: Folder, pattern: str) -> DataFrame:
    return spark.read.load(folder.path, "binaryFile", **_listing_options(pattern))


def _find_zero_byte_files(scan_df: DataFrame, folder: Folder) -> DataFrame:
    """Return the files that a scan lists but emits no row for. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    to_scala_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray
    uris = to_scala_seq(scan_df._jdf.inputFiles())
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    non_empty_df = scan_df.select(_to_relative_path(F.col("path"), folder))
    return listed_df.select(_to_relative_path(_decode_uri("value"), folder)).exceptAll(
        non_empty_df
    )


def _find_hidden_files(spark: SparkSession, folder: Folder, pattern: str) -> list[str]:
    """Return the matching files that Spark skips because they or a parent folder are hidden."""

    def glob_recursive(root: Folder, name_pattern: str) -> Iterator[tuple[str, bool]]:
        for depth in count() if "**" in pattern else range(pattern.count("/") + 1):
            if depth and not next(root.glob("*/" * depth + "*"), None):
                return
            yield from root.glob("*/" * depth + name_pattern)

    hidden_files = set()
    for name, is_folder in glob_recursive(folder, "[_.]*"):
        entries = (
            glob_recursive(Folder(spark, f"{folder.path}/{name}"), "*")
            if is_folder
            else ()
        )
        hidden_files.update(
            f"{name}/{path}" for path, is_subfolder in entries if not is_subfolder
        )
        if not is_folder:
            hidden_files.add(name)
    return sorted(filter(re.compile(_glob_to_regex(pattern)).fullmatch, hidden_files))


def require_no_hidden_files(spark: SparkSession, location: str, pattern: str) -> None:
    """Raise if a directory contains matching hidden files, which Spark would silently skip."""
    hidden = (
        []
        if is_packed(location)
        else _find_hidden_files(spark, Folder(spark, location), pattern)
    )
    if hidden:
        raise MalformedRawDataError(
            f"cannot read {', '.join(hidden)} in {location}: {HIDDEN_NAME}; rename or move them"
        )


def find_skipped_files(
    spark: SparkSession, location: str, pattern: str = TOP_LEVEL_JSON
) -> DataFrame:
    """Return the matching files that ``stream_folder`` skips, each with a reject reason."""
    folder = Folder(spark, location)
    schema = f"file_path string, {REJECT_REASON} string"
    if is_packed(location):
        return create_small_df(spark, [], schema)
    hidden_files = _find_hidden_files(spark, folder, pattern)
    hidden_rows = [
        {"file_path": path, REJECT_REASON: HIDDEN_NAME} for path in hidden_files
    ]
    zero_byte_df = _find_zero_byte_files(
        _scan_binary_files(spark, folder, pattern), folder
    ).filter(matches_glob(pattern))
    return create_small_df(spark, hidden_rows, schema).union(
        zero_byte_df.select("file_path", F.lit(NO_BYTES))
    )


def _repartition_if_small(files_df: DataFrame, packed_folder: Folder) -> DataFrame:
    """Repartition a packed folder across all cores if it is too small for Spark to split.

    Packed text compresses so well that a single input split is expensive to parse.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    has_too_few_splits = packed_folder.size_bytes() < _MIN_SPLIT_BYTES * parallelism / 2
    return (
        files_df.repartition(parallelism, "file_path")
        if has_too_few_splits
        else files_df
    )


def read_folder(
    spark: SparkSession,
    location: str,
    pattern: str = TOP_LEVEL_JSON,
    required: bool = True,
) -> DataFrame:
    """Read the files that match ``pattern``. Raise if there are none and ``required`` is set.

    Also raises if a matching file is hidden, as Spark cannot read it. ``ALL_FILES`` skips this
    check, since hidden files include the marker files written by other tools.
    """
    folder = Folder(spark, location)
    if not table_exists(spark, location):
        raise MissingInput(
            f"the raw folder {location} does not exist; run the ingest first"
        )
    if pattern != ALL_FILES:
        require_no_hidden_files(spark, location, pattern)
    if is_packed(location):
        files_df = spark.read.schema(PACKED_SCHEMA).parquet(location)
    else:
        scan_df = _scan_binary_files(spark, folder, pattern)
        zero_byte_df = _find_zero_byte_files(scan_df, folder).withColumn(
            "file_text", F.lit("")
        )
        files_df = _decode_binary_files(scan_df, folder).unionByName(zero_byte_df)
    files_df = files_df.filter(matches_glob(pattern))
    if required and files_df.isEmpty():
        raise MissingInput(
            f"no raw file in {location} matches '{pattern}'; run the ingest first"
        )
    return _repartition_if_small(files_df, folder) if is_packed(location) else files_df


def read_lines(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read the same files as ``read_folder`` with one row per ``line``, for files of any size.

    A file's lines are ordered by ``split``, then by ``line_number``.
    """
    read_folder(spark, directory, pattern)
    lines_df = spark.read.options(**_listing_options(pattern)).text(
        directory, lineSep="\n"
    )
    return lines_df.select(
        _to_relative_path(_decode_uri("_metadata.file_path"), Folder(spark, directory)),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_number"),
        F.col("value").alias("line"),
    ).filter(matches_glob(pattern))


def stream_folder(
    spark: SparkSession,
    location: str,
    pattern: str = TOP_LEVEL_JSON,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that match ``pattern``, emitting each file once.

    Files must be added to a directory atomically, by a rename. See also ``find_skipped_files``.
    """
    if is_packed(location):
        files_df = stream_table(spark, location, PACKED_SCHEMA, max_files_per_batch)
    else:
        options = {**_listing_options(pattern), "maxFileAge": UNLIMITED_FILE_AGE}
        if max_files_per_batch:
            options["maxFilesPerTrigger"] = str(max_files_per_batch)
        stream_df = spark.readStream.load(
            location, "binaryFile", BINARY_FILE_SCHEMA, **options
        )
        files_df = _decode_binary_files(stream_df, Folder(spark, location))
    return files_df.filter(matches_glob(pattern))
