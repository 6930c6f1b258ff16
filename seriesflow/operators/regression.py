"""Ordinary or weighted least squares regression for many groups at once.

MLlib fits one model per job. Here, a single aggregation computes the means and covariances of every
group, regardless of its size, and a column expression solves each group's normal equations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is dropped as collinear if the others explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-10


def _mean(value: Column, weight: str | None) -> Column:
    return (
        F.try_divide(F.sum(value * F.col(weight)), F.sum(weight))
        if weight
        else F.avg(value)
    )


def _covariance(left_col: str, right_col: str, weight: str | None) -> Column:
    """Return the covariance, sorting the operands so Spark computes symmetric entries only once."""
    left, right = map(F.col, sorted((left_col, right_col)))
    if weight is None:
        return F.covar_pop(left, right)
    return _mean(left * right, weight) - _mean(left, weight) * _mean(right, weight)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def _gauss_jordan_step(matrix: Column, step: Column) -> Column:
    """Apply one Gauss-Jordan step. A collinear feature's row and coefficient are set to zero."""
    pivot_row = matrix[step]
    is_valid_pivot = (
        pivot_row[step] > COLLINEARITY_TOLERANCE * F.col("covariances")[step][step]
    )

    def reduce_row(row: Column, index: Column) -> Column:
        def reduce_cell(cell: Column, pivot_row_cell: Column) -> Column:
            scaled = F.when(is_valid_pivot, pivot_row_cell / pivot_row[step]).otherwise(
                0.0
            )
            return F.when(index == step, scaled).otherwise(cell - row[step] * scaled)

        return F.zip_with(row, pivot_row, reduce_cell)

    return F.transform(matrix, reduce_row)


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: str | None = None,
) -> DataFrame:
    """Regress `target` on `features` with an intercept, per group. Inputs must be non-null.

    Returns `n_rows`, `intercept`, the `coefficients` array and `residual_sd` for each group. Rows
    are weighted equally unless `weight` names a column of positive weights.
    """
    n_features = len(features)
    columns = [*features, target]
    covariances = F.array(
        [F.array([_covariance(a, b, weight) for b in columns]) for a in columns]
    )
    solved = F.aggregate(
        F.lit(list(range(n_features))), F.col("covariances"), _gauss_jordan_step
    )
    coefficients = F.transform(
        F.slice("solved", 1, n_features), lambda row: row[n_features]
    )
    intercept = F.col("means")[n_features] - _dot(
        F.col("coefficients"), F.slice("means", 1, n_features)
    )
    rss = F.greatest(F.col("solved")[n_features][n_features], F.lit(0.0)) * F.col(
        "n_rows"
    )
    degrees_of_freedom = F.when(
        F.col("n_rows") > n_features + 1, F.col("n_rows") - n_features - 1
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.array([_mean(F.col(name), weight) for name in columns]).alias("means"),
            covariances.alias("covariances"),
        )
        .filter(F.col("n_rows") > 0)
        .withColumn("solved", solved)
        .withColumn("coefficients", coefficients)
        .select(
            *keys,
            "n_rows",
            intercept.alias("intercept"),
            "coefficients",
            F.sqrt(rss / degrees_of_freedom).alias("residual_sd"),
        )
    )


def predict(features: Sequence[str]) -> Column:
    """Return the fitted value. Rows must have their model's `intercept` and `coefficients`."""
    terms = (
        F.col("coefficients")[index] * F.col(name)
        for index, name in enumerate(features)
    )
    return sum(terms, F.col("intercept"))
