"""Predefined queries that run each corpus operator over a full table with default settings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.llm import warc
from varvelake.llm.byte_pairs import encode_texts
from varvelake.llm.chat_format import format_chats, parse_chats
from varvelake.llm.chat_layouts import normalize_chat_records
from varvelake.llm.embedding_dedup import embedding_components
from varvelake.llm.licenses import scan_licenses
from varvelake.llm.packing import build_packing_manifest
from varvelake.llm.passages import remove_duplicate_passages
from varvelake.llm.pseudonyms import pseudonymize, get_session_key
from varvelake.llm.quality_rules import apply_rules, calibrate_cutoffs
from varvelake.llm.tables import read_corpus_table, read_repartitioned_texts
from varvelake.llm.tasks import stored
from varvelake.llm.weighted_minhash import cluster_near_duplicates
from varvelake.sources.scratch import create_work_folder

_CHAT_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, layout string"
)
_DIGESTS_PER_BATCH = 10_000


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    return encode_texts(
        read_repartitioned_texts(spark, data_dir), decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, using cutoffs calibrated per language."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    cutoffs = calibrate_cutoffs(documents, read_corpus_table(spark, data_dir, "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_rules(documents, cutoffs)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest with the sequence and offset of each document chunk."""
    return build_packing_manifest(read_repartitioned_texts(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and report what was removed."""
    return remove_duplicate_passages(_read_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records, and extract metadata from the record bytes."""
    path = create_work_folder(spark)
    warc.archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    record = F.col("record")

    def extract_page_id(field: str) -> Column:
        page_id = F.regexp_extract(
            warc.header_field(record, field), rf"{warc.PAGE_URN}(-?\d+)", 1
        )
        return page_id.cast("bigint")

    payload = F.coalesce("revisited_payload", warc.split_record(record)[1])
    return (
        warc.read_archive(spark, path)
        .withColumn("payload", payload)
        .select(
            extract_page_id("WARC-Record-ID").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            warc.base32_sha1(F.col("payload")).alias("payload_digest"),
            warc.header_field(record, "WARC-Type").alias("record_type"),
            extract_page_id("WARC-Refers-To").alias("refers_to"),
        )
    )


def _digest_conversation(conv_id: int, segments: Iterable[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    turn_count = 0
    loss_chars = 0
    formatted_chars = 0
    for segment in segments:
        for turn in segment["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(segment["loss_text"].encode())
        turn_count += len(segment["turns"])
        loss_chars += len(segment["loss_text"])
        formatted_chars += segment["formatted_chars"]
    digest_fields = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, turn_count, *digest_fields, formatted_chars, segment["layout"]


def _digest_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally by segment, since a digest cannot be parallelized."""
    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        _digest_conversation(*group)
        for group in groupby(segments, itemgetter("conv_id"))
    )
    column_names = [column.split()[0] for column in _CHAT_DIGEST_SCHEMA.split(", ")]
    while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), column_names)


def chat_digests(records: DataFrame) -> DataFrame:
    """Format and materialize conversations, then read them back and hash the turns and loss text.

    ``records`` must have a non-null ``conv_id``, a ``segment`` sort key and the JSON ``record``.
    Records that match no known layout are dropped.
    """
    formatted = format_chats(
        normalize_chat_records(records).filter("layout is not null")
    )
    materialized = stored(
        formatted.select("conv_id", "segment", "layout", "formatted", "loss_spans")
    )
    return (
        parse_chats(materialized)
        .withColumn("formatted_chars", F.length("formatted"))
        .drop("formatted", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("segment"))
        .drop("segment")
        .mapInArrow(_digest_in_order, _CHAT_DIGEST_SCHEMA)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license statements found in each document."""
    return scan_licenses(read_repartitioned_texts(spark, data_dir)).drop("text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label near duplicates, and its connected component."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each text with the session key, and report the replacement positions."""
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), get_session_key(spark))
    return pseudonymized.withColumn("n_pseudonyms", F.size("pseudonyms").cast("bigint"))
