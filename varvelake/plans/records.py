"""Contracts and cleaning for the record dataset: amounts (``valor``) by ``id`` and date (``data``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.functions.dates import day_of
from varvelake.functions.numbers import is_valid_amount
from varvelake.operators.cleaning import Deduplicate, Discard, Step
from varvelake.operators.contract import (
    Contract,
    Field,
    greater_than,
    greater_than_or_equal_to,
)
from varvelake.operators.dedup import DedupRule, keep_latest, deduplicate
from varvelake.sources.feeds import LOAD_ORDER

# Name prefix for record snapshots.
RECORD_SNAPSHOTS = "dataset"

_ID = Field("id", "bigint", [greater_than(0)])
_AMOUNT = Field("valor", "double", [greater_than_or_equal_to(0)])

RECORD_CONTRACT = Contract([_ID, _AMOUNT, Field("data", "string")])
# The same contract, for records whose date string has been parsed.
DATED_RECORD_CONTRACT = Contract([_ID, _AMOUNT, Field("data", "date")])
RECORD_FIELDS = RECORD_CONTRACT.column_types


def latest_record_rule(arrival: Sequence[str] = LOAD_ORDER) -> DedupRule:
    """Return a rule keeping the latest record per id, ordered by date string and then arrival."""
    return keep_latest(["id"], ["data", *arrival])


def latest_record_steps(arrival: Sequence[str] = LOAD_ORDER) -> list[Step]:
    """Return steps that keep the latest record per id and drop the id if that record is invalid."""
    amount = F.col("valor")
    return [
        Deduplicate("latest_per_id", latest_record_rule(arrival)),
        Discard("id_not_null", F.col("id").isNull()),
        Discard("valor_not_negative", amount.isNull() | (amount < 0)),
        Discard("valor_not_missing", F.isnan(amount)),
    ]


def latest_valid_record_steps(arrival: Sequence[str] = LOAD_ORDER) -> list[Step]:
    """Return steps that validate first, so a corrupt latest record does not drop its id."""
    return [
        Discard("id_positive", F.coalesce("id", F.lit(0)) <= 0),
        Discard("data_readable", day_of(F.col("data")).isNull()),
        Discard("valor_valid", ~is_valid_amount(F.col("valor"))),
        Deduplicate("latest_per_id", latest_record_rule(arrival)),
    ]


def parse_record_dates(
    records: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep records with a positive id and parse ``data`` as a date (null if unparseable).

    Selects the contract columns, ``extra_columns`` and the load order columns.
    """
    columns = dict.fromkeys([*RECORD_FIELDS, *extra_columns, *LOAD_ORDER])
    return (
        records.filter("id > 0")
        .select(*columns)
        .withColumn("data", day_of(F.col("data")))
    )


def deduplicate_dated_records(
    parsed_records: DataFrame, record_key: Sequence[str]
) -> DataFrame:
    """Keep the last-loaded record per ``record_key`` if its amount is valid.

    Expects the output of ``parse_record_dates``. Records with a null date are dropped first.
    """
    latest = deduplicate(
        parsed_records.dropna(subset="data"), keep_latest(record_key, LOAD_ORDER)
    )
    return latest.filter(is_valid_amount(F.col("valor"))).drop("loaded_at")


def build_record_history(
    records: DataFrame,
    record_key: Sequence[str] = ("id", "data"),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the history of each id across all dates; ``row_id`` identifies the source row."""
    return deduplicate_dated_records(
        parse_record_dates(records, [*record_key, *extra_columns]), record_key
    )
