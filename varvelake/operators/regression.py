"""Ordinary least squares from one aggregation of means and covariances."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.sources.scratch import create_small_df
from varvelake.sources.tables import read_table, write_table

INTERCEPT = "intercept"
MODEL_SCHEMA = "term string, coefficient double, training_rows bigint, rmse double"

# Relative magnitudes below this are rounding error and indicate a constant or collinear predictor.
_NOISE_TOLERANCE = 1e-11
# Residual variance below this fraction of the target variance suffers catastrophic cancellation.
_NEAR_PERFECT_FIT_THRESHOLD = 1e-6


def _linear_combination(coefficients: Mapping[str, float]) -> Column:
    products = [
        F.col(term) * coef for term, coef in coefficients.items() if term != INTERCEPT
    ]
    return sum(products, F.lit(coefficients[INTERCEPT]))


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: intercept, predictor coefficients, training row count and RMSE."""

    coefficients: Mapping[str, float]
    training_rows: int
    rmse: float

    def prediction(self) -> Column:
        return _linear_combination(self.coefficients)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the model as a table with one row per term, and return that table."""
        metrics = {"training_rows": self.training_rows, "rmse": self.rmse}
        terms = [
            {"term": t, "coefficient": c, **metrics}
            for t, c in self.coefficients.items()
        ]
        return write_table(create_small_df(spark, terms, MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = read_table(spark, path, MODEL_SCHEMA).collect()
        coefficients = {row.term: row.coefficient for row in terms}
        return cls(coefficients, terms[0].training_rows, terms[0].rmse)


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> LinearModel | None:
    """Fit ``target`` on rows with no missing values; return None if the solution is not unique.

    Spark ML's ``LinearRegression`` would fall back to an iterative solver in that case, and
    silently return one of the many solutions.
    """
    columns = [*predictors, target]
    df = df.dropna(subset=columns)
    upper_indices = np.triu_indices(len(columns))
    row_count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices)]),
    ).first()
    if row_count <= len(predictors):
        return None
    cov_matrix = np.empty((len(columns), len(columns)))
    cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]

    std_x = np.sqrt(np.diag(cov_xx))
    if (
        not np.isfinite(cov_matrix).all()
        or (std_x <= _NOISE_TOLERANCE * np.abs(means[:-1])).any()
    ):
        return None
    correlation = cov_xx / np.outer(std_x, std_x)
    if np.linalg.eigvalsh(correlation)[0] <= _NOISE_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, cov_xy / std_x) / std_x
    coefficients = {
        INTERCEPT: float(means[-1] - slopes @ means[:-1]),
        **dict(zip(predictors, slopes.tolist())),
    }

    residual_variance = cov_matrix[-1, -1] - slopes @ cov_xy
    if residual_variance <= _NEAR_PERFECT_FIT_THRESHOLD * cov_matrix[-1, -1]:
        residual = F.col(target) - _linear_combination(coefficients)
        residual_variance = df.agg(F.avg(residual * residual)).first()[0]
    return LinearModel(coefficients, row_count, math.sqrt(residual_variance))
