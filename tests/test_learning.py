"""Test the regression against NumPy and the forecast model on holdout data."""

from __future__ import annotations

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, run_sql, to_tuples
from varvelake.operators.regression import LinearModel, fit_least_squares
from varvelake.plans import learning
from varvelake.queries import features
from varvelake.sources.feeds import FEED_SCHEMAS, read_feed


def series(spark, values, day="2024-01-01"):
    rows = [(record_id, 1, float(value), day) for record_id, value in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMAS["trusted_series"])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.usefixtures("as_if_huge")
def test_regression_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training_pdf = run_sql(features.REGRESSION_EXAMPLES_SQL, data_dir).to_pandas()
    design_matrix = training_pdf.assign(intercept=1.0)[
        ["intercept", "lag_1d", "lag_7d", "media_anterior"]
    ]
    coefficients, squared_error, *_ = np.linalg.lstsq(design_matrix, training_pdf.valor)
    fit_stats = len(training_pdf), np.sqrt(squared_error[0] / len(training_pdf))
    expected = [
        (term, coefficient, *fit_stats)
        for term, coefficient in zip(design_matrix, coefficients)
    ]
    assert_rows_equal(features.feature_regression_fit(spark, data_dir), expected)


@pytest.mark.parametrize(
    "values", [[], [9.9] * 50, range(50), [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]]
)
def test_regression_returns_none_without_unique_solution(spark, values):
    assert learning.fit_feature_regression(series(spark, values)) is None


def test_perfect_fit_has_zero_rmse_and_round_trips_through_save_and_load(spark, lake):
    df = spark.range(100).selectExpr(
        "id * 1e4 AS x", "id % 7 AS z", "3 + 0.1 * x - 2 * z AS y"
    )
    model = fit_least_squares(df, "y", ["x", "z"])
    assert model.coefficients == pytest.approx({"intercept": 3, "x": 0.1, "z": -2})
    assert model.rmse < 1e-9
    model.save(spark, lake.models)
    assert LinearModel.load(spark, lake.models) == model
    assert_rows_equal(df.select(model.prediction()), df.select("y"))


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_model_scores_all_holdout_rows_and_beats_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_df = features.feature_forecast_holdout(spark, data_dir)
    holdout = run_sql(features.HOLDOUT_EXAMPLES_SQL, data_dir)
    assert_rows_equal(
        scores_df.drop("prediction"), [row[:5] for row in to_tuples(holdout)]
    )
    scores_pdf = scores_df.toPandas()
    assert (
        np.isfinite(scores_pdf.prediction).all() and (scores_pdf.prediction >= 0).all()
    )
    baseline_mae = (scores_pdf.lag_1d - scores_pdf.valor).abs().mean()
    assert (scores_pdf.prediction - scores_pdf.valor).abs().mean() < 0.9 * baseline_mae


def test_model_beats_baseline_with_consecutive_repeated_values(
    spark, larger_sample_dir, lake
):
    copy_index = F.expr("explode(sequence(0, if(id % 2 = 0, 4, 0)))")
    repeated_df = read_feed(spark, larger_sample_dir, "trusted_series").withColumn(
        "copy", copy_index
    )
    trusted_df = repeated_df.withColumn(
        "record_id", F.expr("record_id * 5 + copy")
    ).drop("copy")
    scores_pdf = learning.score_holdout(
        trusted_df, "2025-01-01", lake.models, lake.reports
    ).toPandas()
    baseline_mae = (scores_pdf.lag_1d - scores_pdf.valor).abs().mean()
    assert (scores_pdf.prediction - scores_pdf.valor).abs().mean() < 0.97 * baseline_mae


def test_predictions_have_no_leakage_from_same_day_or_future_values(
    spark, sample_dir, lake
):
    trusted_df = read_feed(spark, sample_dir, "trusted_series")
    daily_df = trusted_df.groupBy("id", F.substring("data", 1, 10).alias("data")).agg(
        F.min("record_id").alias("record_id"), F.min("valor").alias("valor")
    )
    cutoff_df = daily_df.where("data BETWEEN '2025-06' AND '2025-12'").agg(
        F.min("data")
    )
    cutoff = cutoff_df.first()[0]

    def get_predictions(df):
        scores_df = learning.score_holdout(df, "2025-01-01", lake.models, lake.reports)
        return sorted(
            to_tuples(
                scores_df.where(F.col("data") <= cutoff).select(
                    "record_id", "prediction"
                )
            )
        )

    perturbed_df = daily_df.withColumn(
        "valor", F.expr(f"if(data >= '{cutoff}', valor * 9 + 1, valor)")
    )
    assert get_predictions(perturbed_df) == get_predictions(daily_df) != []


def test_model_falls_back_to_recent_median_without_training_rows(spark, lake):
    df = series(spark, [-4, 2, 6, 1], day="2025-03-01")
    scores_df = learning.score_holdout(df, "2025-01-01", lake.models, lake.reports)
    assert_rows_equal(
        scores_df.select("record_id", "prediction"), [(1, 0.0), (2, 0.0), (3, 2.0)]
    )


def test_model_learns_strong_weekly_seasonality(spark, lake):
    df = spark.range(400).selectExpr(
        "id AS record_id",
        "1L AS id",
        "if(id % 7 = 0, 50D, 1D) AS valor",
        "string(date_add('2024-01-01', int(id))) AS data",
    )
    scores = learning.score_holdout(
        df, "2025-01-01", lake.models, lake.reports
    ).collect()
    expected = [50 if row.data.weekday() == 0 else 1 for row in scores]
    assert (
        [row.prediction for row in scores] == pytest.approx(expected, rel=0.001) != []
    )


def test_constant_series_is_forecast_exactly(spark):
    forecasts = learning.moving_average_forecast(series(spark, [0.1] * 9)).collect()
    assert [row.forecast for row in forecasts] == [0.1] * 7


def test_outlier_clipping_logs_discard_count_per_round(spark, lake, caplog):
    with caplog.at_level(logging.INFO, learning.__name__):
        learning.write_outliers(
            series(spark, [1] * 30 + [50, 9_000, 9_001]), lake.quarantine
        )
    assert [
        message
        for name, _, message in caplog.record_tuples
        if name == learning.__name__
    ] == [
        "clipping round 1 discarded 2 rows",
        "clipping round 2 discarded 1 rows",
    ]
