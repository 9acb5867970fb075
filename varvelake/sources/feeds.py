"""Source feeds and their schemas. Each is stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varvelake.sources.folders import PACKED_SCHEMA
from varvelake.sources.tables import stream_table

# Sort columns that define the ingestion order of loaded rows.
LOAD_ORDER = ("loaded_at", "row_id")

FEED_SCHEMAS = {
    "raw_records": (
        "row_id bigint, loaded_at timestamp_ntz, id bigint, valor double, data string, "
        "origem string, observacao string"
    ),
    "raw_orders": (
        "row_id bigint, loaded_at timestamp_ntz, id_pedido string, ano int, mes int, "
        "categoria string, regiao string, valor double, id_produto bigint, observacao string"
    ),
    "loose_orders": (
        "row_id bigint, id_pedido string, ano double, mes string, categoria string, "
        "regiao string, valor string"
    ),
    "raw_products": "id_produto bigint, nome string, descricao string, atualizado_em timestamp_ntz",
    "trusted_series": "record_id bigint, id bigint, valor double, data string",
    "record_files": PACKED_SCHEMA,
    "order_files": PACKED_SCHEMA,
    "csv_files": PACKED_SCHEMA,
}


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed as a stream, processing newly added Parquet files in micro-batches."""
    return stream_table(
        spark, feed_path(data_dir, name), FEED_SCHEMAS[name], max_files_per_batch
    )
