"""Numeric casts that return null on invalid input, and missing-value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOATING_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal forms.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def is_missing(value: Column, dtype: str = "double") -> Column:
    """Return true for null and, in floating-point columns, for NaN."""
    return (
        value.isNull() | F.isnan(value) if dtype in FLOATING_TYPES else value.isNull()
    )


def nan_to_null(value: Column, dtype: str = "double") -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value) if dtype in FLOATING_TYPES else value


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_valid_amount(value: Column) -> Column:
    """Check that the amount is present and non-negative. The result is never null."""
    return ~is_missing(value) & (value >= 0)


def sum_or_zero(value: Column) -> Column:
    """Sum the non-null, non-NaN values, returning 0 if there are none."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; return null otherwise."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_integral(text: Column, dtype: str) -> Column:
    """Parse an integer such as ``03``, ``3.0`` or ``1e2``; null if fractional or out of range.

    The value is never cast to a double, so 64-bit keys do not lose precision.
    """
    decimal_value = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype)).when(
        text.rlike(_DECIMAL_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast(dtype),
    )


def convert(
    value: Column, source: str, target: str, round_fractions: bool = False
) -> Column:
    """Cast ``value`` from type ``source`` to type ``target``, returning null on failure.

    Fractional values are cast to integers only with ``round_fractions``. Binary floats then round
    half to even, and decimal strings round half away from zero, as SQL casts usually do.
    """
    if source == target:
        return value
    if source == "string" and target in FLOATING_TYPES:
        return parse_double(value).try_cast(target)
    if source == "string" and target in INTEGER_TYPES:
        if round_fractions:
            return F.round(parse_double(value)).try_cast(target)
        return parse_integral(value, target)
    if source.startswith((*FLOATING_TYPES, "decimal")) and target in INTEGER_TYPES:
        rounded = F.rint(value) if source in FLOATING_TYPES else F.round(value)
        return (
            rounded if round_fractions else F.when(rounded == value, value)
        ).try_cast(target)
    return value.try_cast(target)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, to two decimals; null if ``total`` is 0.

    Both inputs are counts. Integer arithmetic keeps half-to-even rounding exact at any
    table size.
    """
    scaled = count.cast("bigint") * 10_000
    basis_points = F.call_function("div", scaled, total)
    should_round_up = (scaled % total) * 2 + basis_points % 2 > total
    return F.when(total > 0, (basis_points + should_round_up.cast("int")) / 100)
