"""Data cleaning as a pipeline of named steps, with an audit of the rows each step discards.

Steps run in order, each on the output of the previous one. The same list of steps produces the
cleaned rows, the row counts after each step, and a reason for every discarded row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.operators.dedup import DedupRule, flag_retained_rows, deduplicate
from varvelake.sources.scratch import cached


@dataclass(frozen=True)
class Deduplicate:
    """Deduplicate rows according to ``rule``."""

    reason: str
    rule: DedupRule


@dataclass(frozen=True)
class Discard:
    """Discard rows where ``when`` is true. Rows where it is null are retained."""

    reason: str
    when: Column


@dataclass(frozen=True)
class Rewrite:
    """Add or replace columns on the remaining rows. Existing columns must keep their type."""

    columns: Mapping[str, Column]


Step = Deduplicate | Discard | Rewrite


@dataclass(frozen=True)
class Audit:
    """Cleaned rows and per-step row counts.

    ``counts`` has one row, or one per group, with the array ``remaining``: the input row count,
    followed by the count after each discarding step listed in ``reasons``.
    """

    rows: DataFrame
    counts: DataFrame
    reasons: Sequence[str]


def apply_cleaning_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order and return the cleaned rows."""
    for step in steps:
        if isinstance(step, Deduplicate):
            df = deduplicate(df, step.rule)
        elif isinstance(step, Discard):
            df = df.filter(~step.when.eqNullSafe(True))
        else:
            df = df.withColumns(dict(step.columns))
    return df


def label_discards(df: DataFrame, steps: Sequence[Step], reason_col: str) -> DataFrame:
    """Return all rows with their discard reason in ``reason_col`` (null for retained rows).

    A discarded row keeps the values it had at the step that discarded it.
    """
    df = df.withColumn(reason_col, F.lit(None).cast("string"))
    is_retained = F.col(reason_col).isNull()

    def resolve_reason(step: Deduplicate | Discard, condition: Column) -> Column:
        return F.coalesce(reason_col, F.when(condition, step.reason))

    for step in steps:
        if isinstance(step, Deduplicate):
            flagged_df = flag_retained_rows(df, step.rule, is_retained, "_survives")
            df = flagged_df.withColumn(
                reason_col, resolve_reason(step, ~F.col("_survives"))
            ).drop("_survives")
        elif isinstance(step, Discard):
            df = df.withColumn(reason_col, resolve_reason(step, step.when))
        else:
            existing_cols = {
                name: quoted_col(name) for name in step.columns if name in df.columns
            }
            df = df.withColumns(
                {
                    name: F.when(is_retained, value).otherwise(existing_cols.get(name))
                    for name, value in step.columns.items()
                }
            )
    return df


def _split_at_deduplication(
    steps: Sequence[Step],
) -> list[tuple[Deduplicate | None, list[Step]]]:
    """Split the steps into segments: an optional deduplication followed by row-level steps."""
    segments = [(None, [])]
    for step in steps:
        if isinstance(step, Deduplicate):
            segments.append((step, []))
        else:
            segments[-1][1].append(step)
    return segments


def _remaining_counts(row_steps: Sequence[Step], reason_col: str) -> list[Column]:
    """Build aggregates over labeled rows: the total count and the count after each discard."""
    counts = [F.count("*")]
    for step in row_steps:
        if isinstance(step, Discard):
            counts.append(counts[-1] - F.count_if(F.col(reason_col) == step.reason))
    return counts


def clean_with_audit(
    df: DataFrame,
    steps: Sequence[Step],
    group_by: Sequence[str] = (),
    reuse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Audit:
    """Clean the rows and count those remaining after each step in a single aggregation.

    ``group_by`` breaks the counts down by group; deduplication still runs across groups. ``reuse``
    is applied to each deduplicated DataFrame, which feeds both the counts and the cleaned rows.
    """
    reasons = [step.reason for step in steps if not isinstance(step, Rewrite)]
    if len(set(reasons)) < len(reasons):
        raise ValueError("every discarding step needs a reason of its own")
    count_dfs, count_cols, group_cols, segments = (
        [],
        [],
        quoted_cols(group_by),
        _split_at_deduplication(steps),
    )
    # A leading deduplication also counts the input rows, which avoids a separate scan.
    dedup_counts_input = not group_by and len(segments) > 1 and not segments[0][1]
    for dedup_step, row_steps in segments[dedup_counts_input:]:
        count_exprs = _remaining_counts(row_steps, "_reason")
        if dedup_counts_input and not count_dfs:
            df = reuse(deduplicate(df, dedup_step.rule, "_copies"))
            count_exprs.insert(0, F.sum("_copies"))
        elif dedup_step:
            df = reuse(deduplicate(df, dedup_step.rule))
        counts = {
            f"_count_{i}": count for i, count in enumerate(count_exprs, len(count_cols))
        }
        grouped = label_discards(df, row_steps, "_reason").groupBy(*group_cols)
        count_dfs.append(grouped.agg(*[counts[name].alias(name) for name in counts]))
        count_cols += counts
        df = apply_cleaning_steps(df.drop("_copies"), row_steps)
    counts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    totals = F.array(*[F.coalesce(F.sum(name), F.lit(0)) for name in count_cols])
    return Audit(
        df, counts_df.groupBy(*group_cols).agg(totals.alias("remaining")), reasons
    )


@contextmanager
def cached_audit(
    df: DataFrame, steps: Sequence[Step], group_by: Sequence[str] = ()
) -> Iterator[Audit]:
    """Run ``clean_with_audit`` with caching, so using both counts and rows deduplicates once."""
    with ExitStack() as stack:
        yield clean_with_audit(
            df,
            steps,
            group_by,
            reuse=lambda deduped_df: stack.enter_context(cached(deduped_df)),
        )
