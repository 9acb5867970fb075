"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.packing import build_packing_manifest
from varvelake.llm.passages import remove_duplicate_passages
from varvelake.llm.pseudonyms import pseudonymize, get_session_key
from varvelake.llm.quality_rules import apply_rules, calibrate_cutoffs
from varvelake.llm.tables import read_corpus_table
from varvelake.llm.tasks import freeing_shuffle_files
from varvelake.llm.weighted_minhash import keep_one_per_class, cluster_near_duplicates
from varvelake.sources.scratch import create_work_folder, work_scope
from varvelake.sources.tables import write_table


def _to_working_df(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that keeps operators from overwriting the input."""
    row_without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    return wrap_row(docs).select(
        *[f"row.{name}" for name in columns], row_without_text.alias("row")
    )


def _restore_document_columns(df: DataFrame, recount: bool = False) -> DataFrame:
    """Restore the original columns with the updated text, optionally recomputing ``n_chars``."""
    has_n_chars = "n_chars" in df.schema["row"].dataType.fieldNames()
    overrides = (
        {"n_chars": F.length("text").cast("bigint")} if recount and has_n_chars else {}
    )
    return unwrap_row(df, "text", **overrides)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules calibrated per language on ``labels``. Null texts are dropped."""
    cutoffs = calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _restore_document_columns(
        apply_rules(_to_working_df(docs, "text", "lang"), cutoffs).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster. Null ids and blank texts are retained."""
    return keep_one_per_class(docs, cluster_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document. Drop a document only if this empties it."""
    deduped_df = remove_duplicate_passages(_to_working_df(docs, "doc_id", "text"))
    return _restore_document_columns(
        deduped_df.filter("n_removed_words = 0 or text != ''"), recount=True
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII with the session key. No rows are dropped, and null texts stay null."""
    pseudonymized_df = pseudonymize(
        _to_working_df(docs, "text"), get_session_key(spark)
    )
    return _restore_document_columns(pseudonymized_df, recount=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence and offset. Null text yields only the EOS id."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each reads the previous stage's Parquet output.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = create_work_folder(spark)
    for name, stage in STAGES:
        with work_scope(spark), freeing_shuffle_files(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
