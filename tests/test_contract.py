from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_rows_equal
from varvelake.errors import ContractViolationError
from varvelake.operators.contract import (
    NOT_EMPTY,
    Check,
    Contract,
    Field,
    TableCheck,
    greater_than,
    greater_than_or_equal_to,
    isin,
    find_domain_violations,
)

CONTRACT = Contract(
    [
        Field("id", "int", [greater_than(0)]),
        Field(
            "kind",
            "string",
            [isin("ab"), Check("short", "short", lambda x: F.length(x) < 2)],
        ),
        Field("valor", "double", [greater_than_or_equal_to(0)], nullable=True),
    ],
    [NOT_EMPTY, TableCheck("id_unique", "count(DISTINCT id) = count(id)")],
)


@pytest.fixture
def table(spark):
    schema = "n int, id string, kind string, valor double"
    return lambda *rows: spark.createDataFrame(list(rows), schema)


def test_enforce_casts_valid_rows_and_preserves_extra_columns(table):
    valid_df = CONTRACT.enforce(table((1, "07", "a", None), (2, "8", "b", NAN)))
    assert_rows_equal(valid_df, [(1, 7, "a", None), (2, 8, "b", NAN)])


def test_failure_cases_lists_all_violations_per_row(table):
    df = table(
        (1, "0", None, -1.0),
        (2, "x", "zz", 0.0),
        (3, "NaN", "a", 1.0),
        (4, "4", "a", 1.0),
    )
    assert_rows_equal(
        CONTRACT.failure_cases(df, ["n"]),
        [
            (1, "id", "greater_than", "0"),
            (1, "kind", "not_nullable", None),
            (1, "valor", "greater_than_or_equal_to", "-1.0"),
            (2, "id", "coerce", "x"),
            (2, "kind", "isin", "zz"),
            (2, "kind", "short", "zz"),
            (3, "id", "coerce", "NaN"),
        ],
    )
    nan_as_null_failures_df = replace(CONTRACT, nan_text_is_missing=True).failure_cases(
        df, ["n"]
    )
    assert_rows_equal(
        nan_as_null_failures_df.filter("n = 3"), [(3, "id", "not_nullable", "NaN")]
    )
    assert_rows_equal(CONTRACT.failure_counts(df, []), [(4, 3, 2, 1, 3)])


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([(1, "1", "a", -1.0), (2, "2", None, -1.0)], {"kind_not_null": 1}),
        ([(1, "1", "a", 1.0), (2, "01", "a", 1.0)], {"id_unique": 1}),
        ([], {"table_not_empty": 1}),
    ],
)
def test_fail_fast_validation_reports_first_violated_rule(table, rows, violations):
    with pytest.raises(ContractViolationError) as exc_info:
        CONTRACT.enforce(table(*rows))
    assert exc_info.value.violations == violations


def test_full_validation_writes_all_failure_cases_before_raising(spark, table, lake):
    with pytest.raises(ContractViolationError, match=lake.reports) as exc_info:
        CONTRACT.enforce_all(
            table((1, "1", "a", -1.0), (2, "2", None, -1.0)), ["n"], lake.reports
        )
    assert exc_info.value.violations == {"kind_not_null": 1, "valor_not_negative": 2}
    assert spark.read.parquet(lake.reports).count() == 3
    CONTRACT.enforce_all(table((1, "1", "a", 1.0)), ["n"], lake.reports)
    assert spark.read.parquet(lake.reports).isEmpty()


def test_contract_without_rules_accepts_all_rows(table, lake):
    lenient_contract = Contract([Field("kind", "string", nullable=True)])
    df = table((1, "x", None, -1.0))
    assert_rows_equal(lenient_contract.enforce(df), df)
    assert_rows_equal(lenient_contract.enforce_all(df, ["n"], lake.reports), df)
    assert lenient_contract.failure_cases(df, ["n"]).isEmpty()


def test_missing_required_column_raises(table):
    with pytest.raises(ContractViolationError, match="valor_present"):
        CONTRACT.enforce(table((1, "1", "a", 1.0)).drop("valor"))


def test_empty_domain_flags_all_non_null_values(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "product int")
    assert_rows_equal(
        find_domain_violations(df, df.filter("product IS NULL"), "product"),
        [(1,), (1,)],
    )
