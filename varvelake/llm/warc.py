"""A content-addressed store of WARC records.

An archive is a directory with two tables. ``payloads`` stores each distinct payload once, keyed by
its SHA-256 content address. ``heads`` stores each record's exact header bytes (the WARC header and
any HTTP header) and that address. Joining the tables reconstructs the records byte for byte.

Payloads are append-only and are written before the headers that reference them. A later crawl
therefore stores only new payloads, and a failed write leaves every existing record readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.llm.frames import with_group_aggregates
from varvelake.llm.tasks import freeing_shuffle_files, stored
from varvelake.operators.joins import lookup_join
from varvelake.sources.tables import (
    append_to_table,
    read_table,
    table_exists,
    write_table,
)

BLANK_LINE = "\r\n\r\n"
PAGE_URN = "urn:page:"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Base32 alphabets used by Spark and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADER_SCHEMA = "head binary, address binary, holds_payload boolean"
_PAYLOAD_SCHEMA = "address binary, payload binary"


def base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = [
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        ]
        digits = F.concat(*[F.lpad(part, 8, "0") for part in parts])
        return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def header_field(record: Column, name: str) -> Column:
    """Return the value of a field in a record's WARC header, or null if it is absent."""
    header = F.substring_index(record.cast("string"), BLANK_LINE, 1)
    values = F.regexp_extract_all(
        header, F.lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)")
    )
    return F.get(values, 0)


def split_record(record: Column) -> tuple[Column, Column]:
    """Split a record into headers and payload. An HTTP payload starts after the HTTP header."""
    is_http = F.lower(header_field(record, "Content-Type")).startswith(
        "application/http"
    )

    def header_end(num_headers: int) -> Column:
        headers = F.substring_index(record.cast("string"), BLANK_LINE, num_headers)
        return F.octet_length(headers) + len(BLANK_LINE)

    size = F.octet_length(record) - len(BLANK_LINE)
    header_size = F.least(F.when(is_http, header_end(2)).otherwise(header_end(1)), size)
    return F.substring(record, 1, header_size), F.substring(
        record, header_size + 1, size - header_size
    )


def _write_archive(
    headers_df: DataFrame, payloads_df: DataFrame, path: str, append: bool
) -> None:
    """Write new payloads, then headers, so a header is never published without its payload."""
    spark = headers_df.sparkSession
    payloads_path = f"{path}/payloads"
    payload = F.col("payload")
    checksum = F.xxhash64(payload, F.octet_length(payload))
    verified_payload = F.when(
        F.min("witness") == F.max("witness"), F.first(payload)
    ).otherwise(F.raise_error("different payloads have the same SHA-256"))
    new_payloads_df = (
        payloads_df.select(
            _content_address(payload).alias("address"),
            checksum.alias("witness"),
            payload,
        )
        .groupBy("address")
        .agg(verified_payload.alias("payload"))
    )
    if table_exists(spark, payloads_path):
        existing_df = read_table(spark, payloads_path, _PAYLOAD_SCHEMA).select(
            "address"
        )
        new_payloads_df = new_payloads_df.join(
            existing_df.hint("merge"), "address", "anti"
        )
    write_headers = append_to_table if append else write_table
    with freeing_shuffle_files(spark):
        append_to_table(new_payloads_df, payloads_path)
        write_headers(headers_df, f"{path}/heads")


def archive_records(records_df: DataFrame, path: str, append: bool = False) -> None:
    """Write the complete WARC records in the binary column ``record`` to an archive at ``path``.

    With ``append``, records are added to the existing archive. Duplicate records are preserved
    and null records are dropped.
    """
    header, payload = split_record(F.col("record"))
    split_df = (
        records_df.filter("record is not null")
        .select(header, payload)
        .toDF("head", "payload")
    )
    split_df = stored(split_df)
    headers_df = split_df.select(
        "head",
        _content_address(F.col("payload")).alias("address"),
        F.lit(True).alias("holds_payload"),
    )
    _write_archive(headers_df, split_df, path, append)


def _build_page_header(captured_at: str) -> Column:
    """Build the WARC and HTTP headers for a page, omitting null lines."""

    def format_field(name: str, *value_parts: Column | str) -> Column:
        parts = [F.lit(part).cast("string") for part in (name, ": ", *value_parts)]
        return F.concat(*parts)

    def format_header(*lines: Column) -> Column:
        return F.concat(F.concat_ws("\r\n", *lines), F.lit(BLANK_LINE))

    is_revisit = F.col("refers_to").isNotNull()
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for unsafe_char in " \t\r\n":
        uri = F.replace(uri, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    http = format_header(
        F.lit("HTTP/1.1 200 OK"),
        format_field("Content-Type", "text/html; charset=utf-8"),
        format_field("Content-Length", F.col("size")),
    )
    warc = format_header(
        F.lit("WARC/1.1"),
        format_field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", f"<{PAGE_URN}", F.col("page_id"), ">"),
        format_field("WARC-Date", captured_at),
        format_field("WARC-Target-URI", uri),
        format_field("WARC-Payload-Digest", "sha1:", F.col("sha1")),
        format_field("WARC-Profile", F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE)),
        format_field("WARC-Refers-To", f"<{PAGE_URN}", F.col("refers_to"), ">"),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field(
            "Content-Length",
            F.length(http) + F.when(is_revisit, 0).otherwise(F.col("size")),
        ),
    )
    return F.concat(warc, http).cast("binary")


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    append: bool = False,
) -> None:
    """Write an archive to ``path`` with one record per row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes
    a response record and the rest become revisit records that refer to it. The record id is
    ``PAGE_URN`` followed by the page id. With ``append``, records are added to those of earlier
    crawls and payloads are deduplicated across crawls; a revisit always refers to a page from the
    same crawl.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Whitespace
    in URLs is percent-encoded to prevent header injection. Duplicate rows produce duplicate
    records, rows with a null id are dropped, other columns are ignored, and empty input produces
    an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.filter("page_id is not null").select(
        "page_id", "url", payload.alias("payload")
    )
    metadata_df = stored(
        pages_df.select(
            "page_id",
            "url",
            _content_address(F.col("payload")).alias("address"),
            base32_sha1(F.col("payload")).alias("sha1"),
            F.octet_length("payload").cast("bigint").alias("size"),
        )
    )
    is_revisit = (F.col("page_id") > F.col("first_id")) & (
        F.col("size") >= min_revisit_bytes
    )
    headers_df = (
        with_group_aggregates(
            metadata_df, "address", "page_id", first_id=(F.min, "page_id")
        )
        .withColumn("refers_to", F.when(is_revisit, F.col("first_id")))
        .select(_build_page_header(captured_at), "address", F.col("refers_to").isNull())
        .toDF("head", "address", "holds_payload")
    )
    _write_archive(headers_df, pages_df, path, append)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each complete ``record`` from an archive, plus ``revisited_payload`` for page revisits.

    The job fails if a payload is missing or no longer matches its content address. To handle
    skew, the join for a payload shared by many records is spread across several tasks.
    """
    headers_df = read_table(spark, f"{path}/heads", _HEADER_SCHEMA)
    joined_df = lookup_join(
        headers_df, read_table(spark, f"{path}/payloads", _PAYLOAD_SCHEMA), "address"
    )
    error_message = F.concat(F.lit("payload missing or damaged: "), F.hex("address"))
    digest_matches = _content_address(F.col("payload")) == F.col("address")
    payload = F.when(digest_matches, F.col("payload")).otherwise(
        F.raise_error(error_message)
    )
    body = F.when(F.col("holds_payload"), payload).otherwise(F.lit(b""))
    record_struct = F.struct(
        F.concat("head", body, F.lit(BLANK_LINE.encode())).alias("record"),
        F.when(~F.col("holds_payload"), payload).alias("revisited_payload"),
    )
    # Use a generator so each record is built once, no matter how many expressions reference it.
    return joined_df.select(F.inline(F.array(record_struct)))
