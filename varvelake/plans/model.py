"""Build the star schema, feature table and data dictionary from the trusted layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import MissingInput
from varvelake.functions.dates import day_of
from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.operators import features
from varvelake.operators.dictionary import column_types, data_dictionary
from varvelake.operators.dimensions import time_dimension
from varvelake.operators.ranking import Ranking
from varvelake.plans.reports import DATA_DICTIONARY
from varvelake.sources.tables import rebalance, register_table, read_table, write_table

logger = logging.getLogger(__name__)

# Names of the data model's tables and of the rank feature column.
TRUSTED = "trusted"
FACT = "fato_principal"
TIME_DIMENSION = "dim_tempo"
VALUE_RANK = "rank_valor"


@dataclass(frozen=True)
class SeriesLayout:
    """Column roles for a trusted time series table.

    ``record_key`` identifies a row and ``entity`` identifies a series. If they are the same, each
    series has a single row and the feature table is empty. ``attributes`` are additional columns
    kept in the fact table for dashboard filters.
    """

    record_key: Sequence[str] = ("record_id",)
    entity: Sequence[str] = ("id",)
    value: str = "valor"
    date: str = "data"
    attributes: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        """The distinct record key and entity columns, excluding the date column."""
        names = dict.fromkeys([*self.record_key, *self.entity])
        return [name for name in names if name != self.date]

    def day(self, trusted: DataFrame) -> Column:
        return day_of(quoted_col(self.date), dict(trusted.dtypes)[self.date])


DEFAULT_LAYOUT = SeriesLayout()


class Mart(NamedTuple):
    """The fact table and its time dimension."""

    fact: DataFrame
    time: DataFrame


def build_fact_rows(
    trusted: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build one fact per trusted row. Its date, null if unparseable, is the time dimension key."""
    attributes = [name for name in layout.attributes if name not in layout.keys]
    date_key = layout.day(trusted).alias(layout.date)
    return trusted.select(
        *quoted_cols([*layout.keys, layout.value]), date_key, *quoted_cols(attributes)
    )


def write_fact(
    trusted: DataFrame, mart_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite the fact table, clustering by year so date filters can skip most files."""
    facts = build_fact_rows(trusted, layout).withColumn(
        "_year", F.year(quoted_col(layout.date))
    )
    return write_table(rebalance(facts, ["_year"]).drop("_year"), f"{mart_dir}/{FACT}")


def write_time_dimension(
    fact: DataFrame, mart_dir: str, date_col: str = "data"
) -> DataFrame:
    return write_table(time_dimension(fact, date_col), f"{mart_dir}/{TIME_DIMENSION}")


def write_mart(
    trusted: DataFrame, mart_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT
) -> Mart:
    fact = write_fact(trusted, mart_dir, layout)
    return Mart(fact, write_time_dimension(fact, mart_dir, layout.date))


def read_mart(spark: SparkSession, mart_dir: str) -> Mart:
    return Mart(
        *(read_table(spark, f"{mart_dir}/{name}") for name in (FACT, TIME_DIMENSION))
    )


def build_star_schema(
    spark: SparkSession,
    trusted_path: str,
    mart_dir: str,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    database: str | None = None,
) -> Mart:
    """Overwrite the fact table and time dimension; register them and the trusted table for SQL."""
    trusted = read_table(spark, trusted_path)
    mart = write_mart(trusted, mart_dir, layout)
    register_table(trusted, trusted_path, TRUSTED, database)
    for name, table_df in zip((FACT, TIME_DIMENSION), mart):
        register_table(table_df, f"{mart_dir}/{name}", name, database)
    return mart


def build_feature_rows(
    trusted: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute the moving average, global rank and lags for rows with a valid previous value.

    Features are computed over all rows before filtering, so the remaining ranks may have gaps.
    """
    entity_cols = layout.entity
    value_col = layout.value
    date_col = layout.date
    keys = quoted_cols(layout.keys)
    dated_df = trusted.select(
        *keys,
        quoted_col(value_col),
        quoted_col(date_col),
        layout.day(trusted).alias("_day"),
    )
    tiebreakers = [name for name in layout.keys if name not in entity_cols]
    ranking = Ranking.of(trusted, value_col)
    if not tiebreakers and dict(trusted.dtypes)[date_col] == "date":
        features_df = features.with_periodic_features(
            dated_df, entity_cols, date_col, value_col
        )
    else:
        # Valid dates sort chronologically, whether stored as strings or timestamps.
        order_by = [F.col("_day").isNull(), *quoted_cols([date_col, *tiebreakers])]
        features_df = features.with_temporal_features(
            dated_df, entity_cols, order_by, value_col, ranking.row_count
        )
    valid_df = features.filter_known_lag(features_df)
    return ranking.add_to(valid_df, VALUE_RANK).select(
        *keys,
        F.col("_day").alias(date_col),
        quoted_col(value_col),
        features.MOVING_AVERAGE,
        VALUE_RANK,
        features.SHORT_LAG,
        features.LONG_LAG,
    )


def build_feature_store(
    trusted: DataFrame, feature_path: str, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite the feature table by running ``build_feature_rows`` on a persisted trusted table."""
    observation = Observation()
    observed_df = build_feature_rows(trusted, layout).observe(
        observation, F.count("*").alias("rows")
    )
    features_df = write_table(observed_df, feature_path)
    logger.info("wrote %d feature rows to %s", observation.get["rows"], feature_path)
    return features_df


def write_dictionary(
    spark: SparkSession, paths: Mapping[str, str], report_dir: str
) -> DataFrame:
    """Store the columns, types and sizes of the named tables, skipping any that does not exist."""
    tables = {}
    for name, path in paths.items():
        try:
            tables[name] = read_table(spark, path)
        except MissingInput:
            logger.warning(
                "table %s does not exist and is left out of the dictionary", name
            )
    if not tables:
        raise MissingInput(f"none of the tables {', '.join(paths)} exists")
    return write_table(
        data_dictionary(tables, column_types), f"{report_dir}/{DATA_DICTIONARY}"
    )


def run_model(
    spark: SparkSession,
    trusted_path: str,
    mart_dir: str,
    feature_path: str,
    report_dir: str,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    database: str | None = None,
) -> DataFrame:
    """Build the star schema and feature table, then write and return the data dictionary."""
    build_star_schema(spark, trusted_path, mart_dir, layout, database)
    build_feature_store(read_table(spark, trusted_path), feature_path, layout)
    mart_paths = {name: f"{mart_dir}/{name}" for name in (FACT, TIME_DIMENSION)}
    return write_dictionary(spark, {TRUSTED: trusted_path, **mart_paths}, report_dir)
