"""Data contracts: the columns, types and checks that a dataset must satisfy.

A contract is declarative and compiles to column expressions, so all rules are checked in one
scan. A value that cannot be cast is reported as a failure instead of crashing the task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.errors import ContractViolationError
from varvelake.functions.names import quoted_cols, quoted_col, quoted
from varvelake.functions.numbers import convert, is_missing
from varvelake.operators.joins import lookup_join
from varvelake.sources.scratch import materialize
from varvelake.sources.tables import table_exists, write_table

logger = logging.getLogger(__name__)

_FAILURE_CASE_TYPE = (
    "struct<column_name string, check_name string, failure_case string>"
)


@dataclass(frozen=True)
class Check:
    """A condition on a column's non-missing values, evaluated after type coercion.

    ``name`` appears in failure cases; ``label`` is appended to the column name in the rule summary.
    """

    name: str
    label: str
    holds: Callable[[Column], Column]


def greater_than(bound: float) -> Check:
    label = "positive" if bound == 0 else f"above_{bound}"
    return Check("greater_than", label, lambda value: value > bound)


def greater_than_or_equal_to(bound: float) -> Check:
    label = "not_negative" if bound == 0 else f"at_least_{bound}"
    return Check("greater_than_or_equal_to", label, lambda value: value >= bound)


def isin(domain: Iterable[object]) -> Check:
    """Check against a short list of values. For a lookup table, see ``find_domain_violations``."""
    allowed = list(domain)
    return Check("isin", "in_domain", lambda value: value.isin(allowed))


@dataclass(frozen=True)
class TableCheck:
    """A table-level condition on the coerced data, written as a SQL aggregate expression."""

    name: str
    holds: str


NOT_EMPTY = TableCheck("table_not_empty", "count(*) > 0")


@dataclass(frozen=True)
class Field:
    """A required column. Null and NaN count as missing values."""

    name: str
    dtype: str
    checks: Sequence[Check] = ()
    nullable: bool = False


class _Rule(NamedTuple):
    column: str
    check_name: str
    label: str
    broken: Column


@dataclass(frozen=True)
class Contract:
    """A dataset's fields and table checks. Undeclared columns pass through unchanged.

    Two options support manually entered data: ``round_fractions`` allows rounding to an integer,
    and ``nan_text_is_missing`` treats the string 'NaN' as missing rather than a coercion failure.
    """

    fields: Sequence[Field]
    table_checks: Sequence[TableCheck] = ()
    round_fractions: bool = False
    nan_text_is_missing: bool = False

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def column_types(self) -> dict[str, str]:
        return {field.name: field.dtype for field in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{quoted(field.name)} {field.dtype}" for field in self.fields)

    def _source_types(self, df: DataFrame) -> dict[str, str]:
        types = dict(df.dtypes)
        missing_cols = [name for name in self.column_names if name not in types]
        if missing_cols:
            raise ContractViolationError(
                {f"{name}_present": 1 for name in missing_cols}
            )
        return types

    def _converted(self, field: Field, source: str) -> Column:
        return convert(
            quoted_col(field.name), source, field.dtype, self.round_fractions
        )

    def coerce(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types; values that cannot be cast become null."""
        types = self._source_types(df)
        return df.withColumns(
            {
                field.name: self._converted(field, types[field.name])
                for field in self.fields
            }
        )

    def _compile(self, df: DataFrame) -> tuple[DataFrame, list[_Rule]]:
        """Return the coerced rows, with their raw values in ``_given``, and the compiled rules."""
        types = self._source_types(df)
        rules = []
        for field in self.fields:
            source_type = types[field.name]
            raw_value = F.col("_given")[field.name]
            value = quoted_col(field.name)
            missing = is_missing(raw_value, source_type)
            if (
                self.nan_text_is_missing
                and source_type == "string"
                and field.dtype != "string"
            ):
                missing = missing | (raw_value == "NaN")
            if not field.nullable:
                rules.append(_Rule(field.name, "not_nullable", "not_null", missing))
            if source_type != field.dtype:
                cast_failed = ~missing & value.isNull()
                rules.append(_Rule(field.name, "coerce", "convertible", cast_failed))
            for check in field.checks:
                check_failed = ~is_missing(value, field.dtype) & ~check.holds(
                    value
                ).eqNullSafe(True)
                rules.append(_Rule(field.name, check.name, check.label, check_failed))
        raw_struct = F.struct(*quoted_cols(self.column_names))
        return self.coerce(df.withColumn("_given", raw_struct)), rules

    def failure_cases(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return one row per input row and violated rule: the ``id_cols``, ``column_name``,
        ``check_name``, and the offending input value as a string in ``failure_case``.
        """
        coerced_df, rules = self._compile(df)

        def build_case(rule: _Rule) -> Column:
            raw_value = F.col("_given")[rule.column].cast("string")
            case_struct = F.struct(
                F.lit(rule.column), F.lit(rule.check_name), raw_value
            )
            return F.when(rule.broken, case_struct.cast(_FAILURE_CASE_TYPE))

        exploded_cases = F.explode(
            F.array(*map(build_case, rules)).cast(f"array<{_FAILURE_CASE_TYPE}>")
        )
        return (
            coerced_df.select(*quoted_cols(id_cols), exploded_cases.alias("_case"))
            .filter(F.col("_case").isNotNull())
            .select(*quoted_cols(id_cols), "_case.*")
        )

    def failure_counts(self, df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        """Count ``checked_rows``, failing rows per column (``bad_<column>``) and ``failed_rows``
        for each group. A row with several violations counts once. Supports streaming DataFrames.
        """
        coerced_df, rules = self._compile(df)

        def count_failed_rows(rule_subset: Iterable[_Rule]) -> Column:
            return F.count_if(
                reduce(or_, (rule.broken for rule in rule_subset), F.lit(False))
            )

        return coerced_df.groupBy(*quoted_cols(group_by)).agg(
            F.count("*").alias("checked_rows"),
            *[
                count_failed_rows(rule for rule in rules if rule.column == name).alias(
                    f"bad_{name}"
                )
                for name in self.column_names
            ],
            count_failed_rows(rules).alias("failed_rows"),
        )

    def rule_summary(self, df: DataFrame) -> DataFrame:
        """Return one row per rule, in declaration order, with its number of ``violations``.

        ``stops_run`` marks the first violated rule, where fail-fast validation stops.
        """
        coerced_df, rules = self._compile(df)
        rule_names = [f"{rule.column}_{rule.label}" for rule in rules]
        counts = [F.count_if(rule.broken) for rule in rules]
        for check in self.table_checks:
            rule_names.append(check.name)
            counts.append(F.when(F.expr(check.holds), 0).otherwise(1).cast("bigint"))
        first_failed_rule = F.array_position(
            F.transform("counts", lambda count: count > 0), True
        )
        rule_number = F.col("index") + 1
        return (
            coerced_df.agg(
                F.count("*").alias("checked_rows"), F.array(*counts).alias("counts")
            )
            .select("*", F.posexplode("counts").alias("index", "violations"))
            .select(
                rule_number.alias("rule_number"),
                F.element_at(F.lit(rule_names), rule_number).alias("rule_name"),
                "checked_rows",
                "violations",
                (rule_number == first_failed_rule).alias("stops_run"),
            )
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return the coerced rows, or raise an error for the first violated rule."""
        failed_rule = self.rule_summary(df).filter("stops_run").first()
        if failed_rule:
            raise ContractViolationError(
                {failed_rule.rule_name: failed_rule.violations}
            )
        return self.coerce(df)

    def enforce_all(
        self, df: DataFrame, id_cols: Sequence[str], cases_path: str
    ) -> DataFrame:
        """Return the coerced rows, or write all failure cases to ``cases_path`` and raise."""
        summary = self.rule_summary(df).collect()
        failed_rules = [rule for rule in summary if rule.violations]
        if summary:
            logger.info(
                "%d rows checked, %d rules broken",
                summary[0].checked_rows,
                len(failed_rules),
            )
        if failed_rules:
            write_table(self.failure_cases(df, id_cols), cases_path)
            violations = {rule.rule_name: rule.violations for rule in failed_rules}
            raise ContractViolationError(violations, cases_path)
        if table_exists(df.sparkSession, cases_path):
            # Clear stale failure cases so they are not attributed to this run.
            write_table(self.failure_cases(df, id_cols).limit(0), cases_path)
        return self.coerce(df)


def find_domain_violations(
    df: DataFrame, domain_df: DataFrame, column: str
) -> DataFrame:
    """Return rows whose non-null ``column`` value is absent from that column in ``domain_df``.

    Distinct values are compared first to avoid skew. Rows are then joined against only the
    unmatched values, which are usually few regardless of the domain's size.
    """
    distinct_df = df.select(quoted_col(column)).dropna().distinct()
    unmatched_df = materialize(
        distinct_df.join(
            domain_df.select(quoted_col(column)).distinct(), column, "left_anti"
        )
    )
    return lookup_join(df, unmatched_df, column, "left_semi")
