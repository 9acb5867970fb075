"""Data contract, cleaning steps and name standardization for the order dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.numbers import is_valid_amount
from varvelake.functions.text import strip, title_case
from varvelake.operators.cleaning import (
    Audit,
    Deduplicate,
    Discard,
    Rewrite,
    Step,
    clean_with_audit,
    apply_cleaning_steps,
)
from varvelake.operators.contract import (
    NOT_EMPTY,
    Contract,
    Field,
    greater_than_or_equal_to,
    isin,
)
from varvelake.operators.dedup import keep_first
from varvelake.sources.feeds import LOAD_ORDER

# Business year range, partition columns of the trusted table and placeholder for null regions.
FIRST_YEAR, LAST_YEAR = 2020, 2025
ORDER_PARTITIONS = ("ano", "mes")
UNKNOWN_REGION = "Não informada"

# Discard reasons, as they appear in the quality report.
DUPLICATE = "duplicata por id_pedido"
NO_CATEGORY = "categoria nula"
INVALID_AMOUNT = "valor negativo (corrompido)"
INVALID_YEAR = "ano invalido"
INVALID_MONTH = "mes invalido"
NO_KEY = "id_pedido nulo"

ORDER_CONTRACT = Contract(
    [
        Field("id_pedido", "string"),
        Field("ano", "int", [isin(range(FIRST_YEAR, LAST_YEAR + 1))]),
        Field("mes", "int", [isin(range(1, 13))]),
        Field("categoria", "string"),
        Field("regiao", "string", nullable=True),
        Field("valor", "double", [greater_than_or_equal_to(0)], nullable=True),
    ],
    [NOT_EMPTY],
)
MANUAL_ENTRY_ORDER_CONTRACT = replace(
    ORDER_CONTRACT, round_fractions=True, nan_text_is_missing=True
)
ORDER_FIELDS = ORDER_CONTRACT.column_types
ORDER_CONTENT = [name for name in ORDER_FIELDS if name != "id_pedido"]

ORDER_DEDUP_RULE = keep_first(["id_pedido"], LOAD_ORDER)


def is_business_year() -> Column:
    """Return whether an order's year is in the business year range, before any rounding."""
    return F.col("ano").between(FIRST_YEAR, LAST_YEAR)


def filter_business_years(orders: DataFrame) -> DataFrame:
    return orders.filter(is_business_year())


def month_start() -> Column:
    """Return the first day of an order's month, used as the join key to the time dimension."""
    return F.make_date("ano", "mes", F.lit(1)).alias("data")


def standardized_name_columns() -> dict[str, Column]:
    """Return trimmed title-case category and upper-case region columns. Blank names stay empty."""
    return {
        "categoria": title_case(strip(F.col("categoria"))),
        "regiao": F.upper(strip(F.coalesce("regiao", F.lit(UNKNOWN_REGION)))),
    }


def content_steps() -> list[Step]:
    """Return steps that discard orders without a category or a valid, non-negative amount."""
    return [
        Discard(NO_CATEGORY, F.col("categoria").isNull()),
        Discard(INVALID_AMOUNT, ~is_valid_amount(F.col("valor"))),
    ]


def audit_steps(
    arrival: Sequence[str] = LOAD_ORDER, key: Sequence[str] = ("id_pedido",)
) -> list[Step]:
    """Return the steps tracked in the quality report. The contract validates keys and months."""
    return [
        Deduplicate(DUPLICATE, keep_first(key, arrival)),
        *content_steps(),
        Rewrite(standardized_name_columns()),
    ]


def count_discards(orders: DataFrame, by: Sequence[str] = ()) -> Audit:
    """Count the rows discarded by ``audit_steps``, shuffling only the columns they check."""
    projected = orders.select(*by, *ORDER_DEDUP_RULE.identity, "categoria", "valor")
    return clean_with_audit(
        projected, [step for step in audit_steps() if not isinstance(step, Rewrite)], by
    )


def _is_null_or_out_of_range(column: str, min_value: int, max_value: int) -> Column:
    return F.col(column).isNull() | ~F.col(column).between(min_value, max_value)


def pre_dedup_steps() -> list[Step]:
    """Return the checks a row must pass before deduplication."""
    return [
        Discard(INVALID_YEAR, _is_null_or_out_of_range("ano", FIRST_YEAR, LAST_YEAR)),
        Discard(NO_KEY, F.col("id_pedido").isNull()),
    ]


def post_dedup_steps() -> list[Step]:
    """Return the checks run after deduplication. A later duplicate never replaces a failed row."""
    return [
        Discard(INVALID_MONTH, _is_null_or_out_of_range("mes", 1, 12)),
        *content_steps(),
    ]


def tolerant_steps() -> list[Step]:
    """Return steps that discard rows violating the contract instead of failing the run."""
    return [
        *pre_dedup_steps(),
        Deduplicate(DUPLICATE, ORDER_DEDUP_RULE),
        *post_dedup_steps(),
    ]


def clean_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first occurrence of each order if it is valid, without standardizing names."""
    columns = [*ORDER_FIELDS, *extra_columns]
    return apply_cleaning_steps(
        orders.select(*columns, *LOAD_ORDER), tolerant_steps()
    ).select(columns)


def trusted_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``clean_orders`` and standardize category and region names."""
    return clean_orders(orders, *extra_columns).withColumns(standardized_name_columns())


def order_totals(orders: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return orders.groupBy(*by).agg(
        F.count("*").alias("pedidos"), F.sum("valor").alias("valor")
    )
