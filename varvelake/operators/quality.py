"""Data quality metrics from a cleaning audit, and enforcement of the discard limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from varvelake.errors import DiscardLimitExceededError
from varvelake.functions.numbers import percentage
from varvelake.operators.cleaning import Audit
from varvelake.sources.scratch import create_small_df

# Maximum percentage of rows that cleaning may discard, and the two quality check statuses.
DEFAULT_LIMIT_PCT = 30
APPROVED, REJECTED = "APROVADO", "REPROVADO"
# Statuses for input that is malformed or violates its data contract, and for a failed run.
CONTRACT_BROKEN, FAILED = "CONTRATO", "FALHOU"


def quality_status(discarded_pct: Column, limit_pct: float) -> Column:
    """Approve if the rounded percentage is at most the limit. Empty input is rejected."""
    return F.when(discarded_pct <= limit_pct, APPROVED).otherwise(REJECTED)


def materialize_audit(audit: Audit) -> Audit:
    """Materialize an ungrouped audit's single row of counts so reports do not recompute it."""
    counts_df = audit.counts
    row = counts_df.first().asDict()
    return replace(
        audit, counts=create_small_df(counts_df.sparkSession, [row], counts_df.schema)
    )


def step_row_counts(audit: Audit) -> DataFrame:
    """Return the input, output and dropped row counts for each filtering step."""
    group_cols = audit.counts.drop("remaining").columns
    step_number = F.col("_index") + 1
    before = F.get("remaining", "_index")
    after = F.get("remaining", step_number)
    steps = F.posexplode(F.lit(list(audit.reasons)).cast("array<string>"))
    return audit.counts.select("*", steps.alias("_index", "step_name")).select(
        *group_cols,
        step_number.alias("step_number"),
        "step_name",
        before.alias("rows_before"),
        after.alias("rows_after"),
        (before - after).alias("rows_dropped"),
        percentage(before - after, F.get("remaining", 0)).alias("dropped_pct"),
    )


def discard_log(audit: Audit) -> DataFrame:
    """Return the steps that dropped rows, with the count and percentage of initial rows dropped."""
    column_mapping = {
        "step_name": "motivo",
        "rows_dropped": "registros_descartados",
        "dropped_pct": "percentual",
    }
    discard_steps_df = step_row_counts(audit).filter("rows_dropped > 0")
    return discard_steps_df.drop("rows_before", "rows_after").withColumnsRenamed(
        column_mapping
    )


def quality_summary(
    audit: Audit, limit_pct: float = DEFAULT_LIMIT_PCT, step_columns: Sequence[str] = ()
) -> DataFrame:
    """Return initial, final and discarded row counts, the discard percentage, limit and status.

    ``step_columns`` names an additional column for each step's discarded row count.
    """
    remaining = [F.get("remaining", index) for index in range(len(audit.reasons) + 1)]
    discarded = remaining[0] - remaining[-1]
    metrics = {
        "total_inicial": remaining[0],
        **{
            name: remaining[i] - remaining[i + 1] for i, name in enumerate(step_columns)
        },
        "total_final": remaining[-1],
        "total_descartado": discarded,
        "pct_descartado": percentage(discarded, remaining[0]),
        "limite_pct": F.lit(limit_pct),
    }
    return (
        audit.counts.withColumns(metrics)
        .withColumn("veredicto", quality_status(F.col("pct_descartado"), limit_pct))
        .drop("remaining")
    )


def enforce_discard_limit(summary: Row) -> None:
    """Raise ``DiscardLimitExceededError`` unless the ``quality_summary`` row is approved."""
    if summary.veredicto != APPROVED:
        raise DiscardLimitExceededError(summary.pct_descartado, summary.limite_pct)
