from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.support import create_df
from tests.support import assert_rows_equal, data_files, to_tuples
from varvelake.llm import warc
from varvelake.llm.queries import archived_pages
from varvelake.llm.warc_files import read_warc_files, write_warc_files
from varvelake.sources.tables import write_table

SCHEMA = "page_id bigint, url string, html string, payload int, address int"

# Synthetic test pages, including a URL and a page body that imitate WARC headers.
PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (-2, "http://b.example/\r\nWARC-Type: revisit", "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (3, "", None),
    (4, "http://c.example/ü", ""),
    (
        6,
        "http://d.example/",
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1>\r\n\r\n",
    ),
    (7, "http://e.example/", "long " * 400_000),
    (8, "http://f.example/", "twice"),
    (8, "http://f.example/", "twice"),
]


def create_pages_df(spark, rows=PAGES):
    return create_df(
        spark,
        [(*row, 0, 0) for row in [*rows, (None, "http://g.example/", "")]],
        SCHEMA,
    )


def record(header_fields: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\n{header_fields}\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd rows", "empty"])
def test_pages_are_read_back_as_responses_and_revisits(
    spark, tmp_path, as_if_huge, rows
):
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id: int, _url: str, html: str | None) -> tuple:
        payload = (html or "").encode()
        first_page_id = min(
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        return page_id, len(payload), digest, *type_and_reference

    assert_rows_equal(
        archived_pages(spark, str(tmp_path)), [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_payloads_are_deduplicated_and_records_round_trip_through_files(
    spark, tmp_path, compressed
):
    warc.archive_pages(
        create_pages_df(spark), f"{tmp_path}/archive", min_revisit_bytes=1
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 5
    records_df = warc.read_archive(spark, f"{tmp_path}/archive").select("record")
    record_types = to_tuples(
        records_df.select(warc.header_field(F.col("record"), "warc-type"))
    )
    assert sorted(record_types) == [("response",)] * 7 + [("revisit",)] * 2
    write_warc_files(records_df, f"{tmp_path}/files", 2, compressed)
    assert_rows_equal(read_warc_files(spark, f"{tmp_path}/files"), records_df)


def test_external_records_are_rebuilt_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n\xff"
    content_type = "Content-Type: Application/HTTP"
    records = [
        record("WARC-Type: warcinfo", b"software: none\r\n\r\nmore"),
        record(
            f"WARC-Type: response\r\n{content_type}",
            b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n" + image,
        ),
        record(
            f"X-Odd:   spaced \r\n{content_type}", b"HTTP/1.1 200 OK\r\n\r\n" + image
        ),
        record("WARC-Type: resource", image),
        record(content_type, b"HTTP/1.1 200 cut short"),
        record(content_type, b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_records(
        read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/archive/payloads").select("payload")
    assert_rows_equal(payloads_df, [(image,), (b"",), (b"software: none\r\n\r\nmore",)])
    assert_rows_equal(
        warc.read_archive(spark, f"{tmp_path}/archive"),
        [(raw_record, None) for raw_record in records],
    )


def create_resource_records_df(spark, *payloads: bytes):
    records = [(record("WARC-Type: resource", payload),) for payload in payloads]
    return create_df(spark, records, "record binary")


def test_append_stores_only_new_payloads(spark, tmp_path, as_if_huge):
    warc.archive_records(
        create_resource_records_df(spark, b"old", b"both"), str(tmp_path)
    )
    files_before = data_files(tmp_path)
    warc.archive_records(
        create_resource_records_df(spark, b"both", b"new", b"new"),
        str(tmp_path),
        append=True,
    )
    assert files_before.items() < data_files(tmp_path).items()
    payloads_df = spark.read.parquet(f"{tmp_path}/payloads").select("payload")
    assert_rows_equal(payloads_df, [(b"old",), (b"both",), (b"new",)])
    expected_df = create_resource_records_df(
        spark, b"old", b"both", b"both", b"new", b"new"
    )
    assert_rows_equal(
        warc.read_archive(spark, str(tmp_path)).select("record"), expected_df
    )


@pytest.mark.parametrize("failing", ["payloads", "heads"])
def test_failed_write_preserves_existing_records(spark, tmp_path, monkeypatch, failing):
    def inject_write_failure(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        if f"/_{failing}." in path:
            raise OSError("no space left")
        original_write(writer, path, **options)

    old_df = create_resource_records_df(spark, b"old")
    new_df = create_resource_records_df(spark, b"new")
    warc.archive_records(old_df, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", inject_write_failure)
        warc.archive_records(new_df, str(tmp_path))
    assert_rows_equal(warc.read_archive(spark, str(tmp_path)).select("record"), old_df)
    warc.archive_records(new_df, str(tmp_path))
    assert_rows_equal(warc.read_archive(spark, str(tmp_path)).select("record"), new_df)


def test_detects_corrupted_payload_and_truncated_record(spark, tmp_path):
    warc.archive_pages(create_pages_df(spark, PAGES[:1]), str(tmp_path))
    ((address, _),) = to_tuples(spark.read.parquet(f"{tmp_path}/payloads"))
    # Deliberately corrupted for the test.
    corrupted_df = create_df(
        spark, [(address, b"other")], "address binary, payload binary"
    )
    write_table(corrupted_df, f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()
    (tmp_path / "cut.warc").write_bytes(record("WARC-Type: resource", b"payload")[:-6])
    with pytest.raises(Exception, match="cut.warc has a WARC record that is cut off"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
