"""Jobs built on time series features: outlier clipping, forecasting and model training."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from varvelake.functions.dates import day_of
from varvelake.functions.numbers import is_finite
from varvelake.operators.dedup import keep_latest, deduplicate
from varvelake.operators.features import (
    LONG_LAG,
    SHORT_LAG,
    MOVING_AVERAGE_WINDOW,
    collect_tails,
    with_trailing_window,
)
from varvelake.operators.forecast import (
    WeekdayModel,
    forecast_recursively,
    with_model_inputs,
)
from varvelake.operators.outliers import DISCARD_ROUND, find_outliers
from varvelake.operators.regression import LinearModel, fit_least_squares
from varvelake.sources.scratch import cached
from varvelake.sources.tables import write_table

logger = logging.getLogger(__name__)

SERIES_ORDER = ("data", "record_id")
PREVIOUS_MEAN = "media_anterior"


def _valid_observations(trusted: DataFrame) -> DataFrame:
    """Return the rows with a valid date and a finite amount."""
    return trusted.filter(day_of(F.col("data")).isNotNull() & is_finite(F.col("valor")))


def write_outliers(trusted: DataFrame, path: str) -> DataFrame:
    """Write the outliers for each id and log the number discarded in each clipping round."""
    outliers_df = write_table(find_outliers(trusted, "id", "valor"), path)
    for round_number, discarded_count in sorted(
        outliers_df.groupBy(DISCARD_ROUND).count().collect()
    ):
        logger.info(
            "clipping round %d discarded %d rows", round_number, discarded_count
        )
    return outliers_df


def moving_average_forecast(
    trusted: DataFrame, horizon: int = MOVING_AVERAGE_WINDOW
) -> DataFrame:
    """Return a baseline forecast for the ``horizon`` days after each id's last observation."""
    recent_df = deduplicate(
        _valid_observations(trusted),
        keep_latest(["id"], SERIES_ORDER, MOVING_AVERAGE_WINDOW),
    )
    forecasts = forecast_recursively(
        collect_tails(recent_df, ["id"], SERIES_ORDER, "valor"), horizon
    )
    forecast_date = F.date_add(day_of(F.col("data")), "horizon")
    return forecasts.select("id", "horizon", forecast_date.alias("data"), "forecast")


def fit_feature_regression(trusted: DataFrame) -> LinearModel | None:
    """Regress the amount on its two lags and the mean of the previous seven amounts.

    The feature table's moving average includes the current row and would cause target leakage.
    """

    def build_predictors(window: WindowSpec) -> dict[str, Column]:
        return {
            SHORT_LAG: F.lag("valor", 1).over(window),
            LONG_LAG: F.lag("valor", MOVING_AVERAGE_WINDOW).over(window),
            PREVIOUS_MEAN: F.avg("valor").over(
                window.rowsBetween(-MOVING_AVERAGE_WINDOW, -1)
            ),
        }

    examples = with_trailing_window(
        _valid_observations(trusted), ["id"], SERIES_ORDER, build_predictors
    )
    return fit_least_squares(examples, "valor", [SHORT_LAG, LONG_LAG, PREVIOUS_MEAN])


def _forecast_examples(trusted: DataFrame) -> DataFrame:
    """Build an example for each observation after an id's first, with inputs from prior rows only."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_lags": F.array(
                *[
                    F.lag("valor", n + 1).over(window)
                    for n in range(MOVING_AVERAGE_WINDOW)
                ]
            ),
            "same_day": F.lag("data")
            .over(window)
            .startswith(F.substring("data", 1, 10)),
        }

    lagged_df = with_trailing_window(
        _valid_observations(trusted), ["id"], SERIES_ORDER, build_lag_columns
    )
    examples = lagged_df.select(
        "record_id",
        "id",
        day_of(F.col("data")).alias("data"),
        "valor",
        F.get("_lags", 0).alias(SHORT_LAG),
        F.array_compact("_lags").alias("previous"),
        "same_day",
    ).dropna(subset=SHORT_LAG)
    return with_model_inputs(examples, "data", "previous", F.col("same_day")).drop(
        "same_day"
    )


def score_holdout(
    trusted: DataFrame, holdout_start: str, model_path: str, scores_path: str
) -> DataFrame:
    """Train on dates before ``holdout_start`` and predict the holdout set one step ahead.

    The model is saved and reloaded before scoring. Its mean absolute error is logged alongside
    that of a naive baseline that repeats the previous amount. Returns the saved predictions.
    """
    spark = trusted.sparkSession
    is_holdout = F.col("data") >= F.lit(holdout_start).cast("date")
    with cached(_forecast_examples(trusted)) as examples:
        WeekdayModel.fit(examples.filter(~is_holdout), "valor").save(spark, model_path)
        prediction = WeekdayModel.load(spark, model_path).prediction()
        predictions_df = examples.filter(is_holdout).withColumn(
            "prediction", prediction
        )
        scores = write_table(predictions_df.drop("levels", "situation"), scores_path)
    mae_exprs = [
        F.avg(F.abs(F.col("valor") - F.col(name))) for name in ("prediction", SHORT_LAG)
    ]
    logger.info(
        "mean absolute error: model %s, baseline %s", *scores.agg(*mae_exprs).first()
    )
    return scores
