"""Quoting for column names that come from the data and may contain dots or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def quoted_cols(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]
