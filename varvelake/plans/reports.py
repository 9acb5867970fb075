"""Names of the report tables written by jobs, and helpers to render them as Markdown."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from varvelake.errors import MissingInput
from varvelake.sources.storage import Folder
from varvelake.sources.tables import read_table

REJECTS = "rejects"
FAILURE_CASES = "failure_cases"
QUALITY_SUMMARY = "quality_summary"
QUALITY_DISCARDS = "quality_discards"
DATA_DICTIONARY = "data_dictionary"
DASHBOARD_HEADLINE = "dashboard_headline"
DASHBOARD_SERIES = "dashboard_series"
DAILY_SUMS = "daily_sums"
STATISTICS = "statistics"
RECONCILIATION = "reconciliation"
RETRACTIONS = "retractions"

# Subfolder holding the quality reports of each full pipeline run.
PAST_RUNS = "runs"

# Source tables and sort columns for each document. Each table has one row per run, step or
# column, so its size is independent of data volume.
_DOCUMENTS = {
    "quality_report": {
        QUALITY_SUMMARY: ["gerado_em"],
        QUALITY_DISCARDS: ["step_number"],
    },
    "data_dictionary": {DATA_DICTIONARY: ["table_name", "column_position"]},
    "report": {STATISTICS: ["column_name"]},
}


def _markdown_line(cells: Iterable[object]) -> str:
    texts = ("" if cell is None else " ".join(str(cell).split()) for cell in cells)
    return "| " + " | ".join(text.replace("|", "\\|") for text in texts) + " |"


def _markdown_table(df: DataFrame) -> str:
    rows = [df.columns, ["---"] * len(df.columns), *df.collect()]
    return "\n".join(map(_markdown_line, rows))


def write_documents(spark: SparkSession, report_dir: str) -> list[str]:
    """Write each document whose source tables exist to ``report_dir``; return the file names."""
    folder, file_names = Folder(spark, report_dir), []
    for document, tables in _DOCUMENTS.items():
        if not all(map(folder.exists, tables)):
            continue
        blocks = ["# " + document.replace("_", " ").capitalize()]
        for name, sort_columns in tables.items():
            blocks.append(
                _markdown_table(
                    read_table(spark, f"{report_dir}/{name}").orderBy(sort_columns)
                )
            )
        file_names.append(f"{document}.md")
        folder.write_text(file_names[-1], "\n\n".join(blocks) + "\n")
    if not file_names:
        raise MissingInput(
            f"{report_dir} holds no report; run a stage that writes one first"
        )
    return file_names
