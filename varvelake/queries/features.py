"""Feature engineering, forecasting and regression queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.operators import features
from varvelake.operators.ranking import with_approximate_rank, with_global_rank
from varvelake.operators.regression import MODEL_SCHEMA
from varvelake.plans import learning, model
from varvelake.plans.history import HISTORY_LAYOUT, publish_history
from varvelake.plans.lake import Lake
from varvelake.plans.order_mart import build_segment_features
from varvelake.plans.orders import clean_orders
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import LOAD_ORDER, read_feed
from varvelake.sources.scratch import create_small_df

logger = logging.getLogger(__name__)

HOLDOUT_START = "2025-01-01"


def model_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table: moving average, global value rank and two lags per record."""
    trusted_df = read_feed(spark, data_dir, "trusted_series")
    return model.build_feature_store(trusted_df, Lake.temporary(spark).features)


FEATURE_TABLE_SQL = f"""
SELECT record_id, id, day AS data, valor, {sql.MOVING_AVERAGE},
    rank() OVER (ORDER BY valor DESC) AS rank_valor, {sql.LAGS}
FROM ({sql.SERIES_WITH_DAY}) AS trusted
WINDOW series AS (PARTITION BY id ORDER BY day NULLS LAST, trusted.data, record_id)
QUALIFY NOT isnan(lag_1d)
"""


def _raw_series_features(
    spark: SparkSession, data_dir: str, *feature_cols: str
) -> DataFrame:
    raw_df = read_feed(spark, data_dir, "raw_records")
    order_by = [*features.nulls_last(F.col("data")), *LOAD_ORDER]
    features_df = features.with_temporal_features(raw_df, ["id"], order_by, "valor")
    return features_df.select("row_id", "id", "data", "valor", *feature_cols)


def moving_average_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-row moving average of raw amounts per id, current row included."""
    return _raw_series_features(spark, data_dir, features.MOVING_AVERAGE)


RAW_MOVING_AVERAGE_SQL = f"""
SELECT row_id, id, data, valor, {sql.MOVING_AVERAGE} FROM raw_records
WINDOW series AS (PARTITION BY id ORDER BY data NULLS LAST, loaded_at, row_id)
"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-row and 7-row lags of raw amounts per id."""
    return _raw_series_features(spark, data_dir, features.SHORT_LAG, features.LONG_LAG)


RAW_LAGS_SQL = f"""
SELECT row_id, id, data, valor, {sql.LAGS} FROM raw_records
WINDOW series AS (
    PARTITION BY id, if(id IS NULL, row_id, 0) ORDER BY data NULLS LAST, loaded_at, row_id)
"""


def global_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact global rank of each raw record by amount."""
    raw_df = read_feed(spark, data_dir, "raw_records").select("row_id", "id", "valor")
    return with_global_rank(raw_df, "valor", model.VALUE_RANK)


VALUE_RANK_SQL = """
SELECT row_id, id, valor, rank() OVER (ORDER BY valor DESC NULLS LAST) AS rank_valor
FROM raw_records
"""


def value_rank_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's rank by amount, to within 0.2% of the row count."""
    trusted_df = read_feed(spark, data_dir, "trusted_series").drop("data")
    return with_approximate_rank(trusted_df, "valor", "rank_estimate")


EXACT_RANKS_SQL = (
    "SELECT record_id, rank() OVER (ORDER BY valor DESC) FROM trusted_series"
)


def raw_to_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each id's daily history from the raw loads and build the feature table from it."""
    lake = Lake.temporary(spark)
    trusted_df = publish_history(
        read_feed(spark, data_dir, "raw_records"), lake, HISTORY_LAYOUT
    )
    return model.build_feature_store(trusted_df, lake.features, HISTORY_LAYOUT)


HISTORY_FEATURES_SQL = f"""
SELECT *, {sql.MOVING_AVERAGE}, rank() OVER (ORDER BY valor DESC) AS rank_valor, {sql.LAGS}
FROM ({sql.HISTORY})
WINDOW series AS (PARTITION BY id ORDER BY data) QUALIFY lag_1d IS NOT NULL
"""


def features_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and lags of monthly order totals per category and region."""
    cleaned_df = clean_orders(read_feed(spark, data_dir, "raw_orders"))
    return build_segment_features(cleaned_df, Lake.temporary(spark).features)


SEGMENT_FEATURES_SQL = f"""
SELECT *, {sql.MOVING_AVERAGE}, {sql.LAGS}
FROM (
    SELECT categoria, regiao, make_date(ano, mes, 1) AS data, sum(valor) AS valor
    FROM ({sql.TRUSTED_ORDERS}) GROUP BY ALL
)
WINDOW series AS (PARTITION BY categoria, regiao ORDER BY data) QUALIFY lag_1d IS NOT NULL
"""


def features_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per id, with moving average and lags over calendar days, not rows."""
    fact_df = model.build_fact_rows(read_feed(spark, data_dir, "trusted_series"))
    valid_df = fact_df.dropna(subset=["data", "valor"])
    return features.calendar_features(valid_df, ["id"], "data", "valor")


CALENDAR_FEATURES_SQL = f"""
WITH daily AS (
    SELECT id, data, sum(valor) AS valor FROM ({sql.FACTS})
    WHERE data IS NOT NULL AND NOT isnan(valor) GROUP BY ALL
)
SELECT today.*, avg(past.valor) AS media_movel_7d, count(*)::INT AS days_present,
    any_value(yesterday.valor) AS lag_1d, any_value(last_week.valor) AS lag_7d
FROM daily AS today
JOIN daily AS past ON past.id = today.id AND today.data - past.data BETWEEN 0 AND 6
LEFT JOIN daily AS yesterday ON yesterday.id = today.id AND yesterday.data = today.data - 1
LEFT JOIN daily AS last_week ON last_week.id = today.id AND last_week.data = today.data - 7
GROUP BY ALL
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate dates per id, to show whether row lags equal day lags."""
    fact_df = model.build_fact_rows(read_feed(spark, data_dir, "trusted_series"))
    return features.calendar_coverage(fact_df.dropna(subset="data"), ["id"], "data")


CALENDAR_COVERAGE_SQL = f"""
SELECT id, min(data) AS first_day, max(data) AS last_day, count(DISTINCT data) AS days_present,
    last_day - first_day + 1 - days_present AS days_missing,
    greatest(max(step) - 1, 0)::INT AS longest_gap,
    count(DISTINCT data) FILTER (step = 0) AS crowded_days
FROM (
    SELECT id, data, data - lag(data) OVER (PARTITION BY id ORDER BY data) AS step
    FROM ({sql.FACTS}) WHERE data IS NOT NULL
) GROUP BY id
"""


def outlier_discard_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run iterative 3-sigma clipping per id and return each outlier with its discard round."""
    trusted_df = read_feed(spark, data_dir, "trusted_series").drop("data")
    return learning.write_outliers(trusted_df, Lake.temporary(spark).quarantine)


CLIPPED_OUTLIERS_SQL = """
WITH RECURSIVE clipping AS (
    SELECT record_id, id, valor, 0 AS discard_round, false AS discarded
    FROM trusted_series WHERE isfinite(valor)
    UNION ALL
    SELECT record_id, id, valor, discard_round + 1, min(valor) OVER entity < max(valor) OVER entity
        AND abs(valor - avg(valor) OVER entity) > 3 * stddev_samp(valor) OVER entity
    FROM clipping WHERE NOT discarded AND discard_round < 10
    WINDOW entity AS (PARTITION BY id)
)
SELECT record_id, id, valor, discard_round FROM clipping WHERE discarded
"""


def forecast_feature_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a recursive 7-day moving average forecast for each id."""
    return learning.moving_average_forecast(
        read_feed(spark, data_dir, "trusted_series")
    )


RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE rollout AS (
    SELECT id, 0 AS horizon, max(day) AS data, list(valor ORDER BY data, record_id)[-7:] AS recent
    FROM ({sql.SERIES_WITH_DAY}) WHERE day IS NOT NULL AND isfinite(valor) GROUP BY id
    UNION ALL
    SELECT id, horizon + 1, data + 1, list_append(recent, list_avg(recent))[-7:]
    FROM rollout WHERE horizon < 7
)
SELECT id, horizon, data, recent[-1] AS forecast FROM rollout WHERE horizon > 0
"""


def feature_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the amount on its lags and save the model; return no rows without a unique fit."""
    fitted_model = learning.fit_feature_regression(
        read_feed(spark, data_dir, "trusted_series")
    )
    if fitted_model is None:
        logger.warning("the predictors do not determine a unique fit")
        return create_small_df(spark, [], MODEL_SCHEMA)
    return fitted_model.save(
        spark, f"{Lake.temporary(spark).models}/feature_regression"
    )


LAGGED_EXAMPLES_SQL = f"""
SELECT record_id, id, day, valor, {sql.LAGS},
    avg(valor) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS media_anterior
FROM ({sql.SERIES_WITH_DAY}) WHERE day IS NOT NULL AND isfinite(valor)
WINDOW series AS (PARTITION BY id ORDER BY data, record_id)
"""
REGRESSION_EXAMPLES_SQL = f"{LAGGED_EXAMPLES_SQL} QUALIFY lag_7d IS NOT NULL"


def feature_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on data before 2025 and return one-step-ahead predictions for the holdout set."""
    lake = Lake.temporary(spark)
    trusted_df = read_feed(spark, data_dir, "trusted_series")
    return learning.score_holdout(
        trusted_df,
        HOLDOUT_START,
        f"{lake.models}/weekday_model",
        f"{lake.reports}/holdout_scores",
    )


HOLDOUT_EXAMPLES_SQL = f"""
{LAGGED_EXAMPLES_SQL} QUALIFY lag_1d IS NOT NULL AND day >= '{HOLDOUT_START}'
"""
