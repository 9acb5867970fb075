"""Corpus table schemas and readers. Each table is stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varvelake.sources.feeds import feed_path
from varvelake.sources.storage import Folder

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_TYPICAL_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all document IDs and texts for expensive transformations that do not shuffle.

    A single small file has one row group and would run as one task, so it is first repartitioned
    across all cores.
    """
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_small = (
        Folder(spark, feed_path(data_dir, "documents")).size_bytes()
        < _TYPICAL_ROW_GROUP_BYTES
    )
    if is_small and len(texts.inputFiles()) == 1:
        return texts.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return texts
