"""Read and write standard WARC files, compatible with crawlers and other tools."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.llm.tasks import ship_package
from varvelake.llm.warc import BLANK_LINE

_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 100


def _parse_records(path: str, content: bytes) -> Iterator[bytes]:
    """Split a file into records by Content-Length, as a payload may itself look like a record."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        header_lines = [version, *iter(lambda: stream.readline() or b"\r\n", b"\r\n")]
        fields = (line.partition(b":") for line in header_lines)
        lengths = [
            value.strip()
            for name, _, value in fields
            if name.lower() == b"content-length"
        ]
        if not version.startswith(b"WARC/") or not lengths or not lengths[0].isdigit():
            raise ValueError(f"{path} has a malformed WARC header")
        size = int(lengths[0]) + len(BLANK_LINE)
        body = stream.read(size)
        if len(body) < size or not body.endswith(BLANK_LINE.encode()):
            raise ValueError(f"{path} has a WARC record that is cut off")
        yield b"".join([*header_lines, b"\r\n", body])


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = _parse_records(path.as_py(), content.as_py())
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"record": chunk})


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one binary ``record`` per row.

    Each task holds one raw file in memory at a time. Spark cannot read files larger than 2 GB,
    twice the typical WARC size. A malformed file fails the job with an error naming the file.
    """
    ship_package(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_split_files, "record binary")


def write_warc_files(
    records_df: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compressed: bool = True,
) -> None:
    """Write the ``record`` column to WARC files in the new directory ``path``.

    A compressed file is a single gzip stream, so it does not support seeking to a record offset.
    """
    # The text writer copies bytes unchanged, and its line separator supplies the record terminator.
    unterminated = F.substring("record", 1, F.octet_length("record") - len(BLANK_LINE))
    lines_df = records_df.filter("record is not null").select(
        unterminated.cast("string")
    )
    writer = lines_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip" if compressed else "none", lineSep=BLANK_LINE)
