"""Per-group ridge regression for a small number of features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Sequence[str],
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per group and return its ``rows``, ``intercept``, ``slopes`` array and ``rmse``.

    The fit minimizes the sum of squared errors plus ``penalty`` times the sum of squared slopes, ignoring rows
    that contain nulls. It needs only means and covariances, so the data is aggregated once and a group's rows are
    never collected in one place. ``penalty`` must be positive, which makes the solution unique even for one row.
    """
    column_names = [*features, target]
    value_cols = [F.col(name).cast("double") for name in column_names]
    row_count = F.count("*")
    moments_df = (
        df.dropna(subset=[*by, *column_names])
        .groupBy(*by)
        .agg(
            row_count.alias("rows"),
            F.array(*map(F.avg, value_cols)).alias("means"),
            *(
                (F.covar_pop(value_cols[i], value_cols[j]) * row_count).alias(
                    f"scatter_{i}_{j}"
                )
                for i in range(len(column_names))
                for j in range(i, len(column_names))
            ),
        )
    )

    def scatter(i: int, j: int) -> Column:
        return F.col(f"scatter_{min(i, j)}_{max(i, j)}")

    target_index = len(features)
    feature_indices = range(len(features))
    matrix = [
        [scatter(i, j) + penalty if i == j else scatter(i, j) for j in feature_indices]
        for i in feature_indices
    ]
    slopes, means = F.col("slopes"), F.col("means")
    explained_sum_squares = sum(
        slopes[i] * (scatter(i, target_index) + penalty * slopes[i])
        for i in feature_indices
    )
    return moments_df.withColumn(
        "slopes",
        F.array(
            *_solve_linear_system(
                matrix, [scatter(i, target_index) for i in feature_indices]
            )
        ),
    ).select(
        *by,
        "rows",
        (
            means[target_index] - sum(slopes[i] * means[i] for i in feature_indices)
        ).alias("intercept"),
        "slopes",
        F.sqrt(
            F.greatest(
                scatter(target_index, target_index) - explained_sum_squares, F.lit(0.0)
            )
            / F.col("rows")
        ).alias("rmse"),
    )


def _solve_linear_system(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve by Gaussian elimination on column expressions. The matrix is positive definite, so no pivot is zero."""
    if not rhs:
        return []
    (pivot, *pivot_row), *remaining_rows = matrix
    partial_solution = _solve_linear_system(
        [
            [
                coef - row[0] * pivot_coef / pivot
                for coef, pivot_coef in zip(row[1:], pivot_row)
            ]
            for row in remaining_rows
        ],
        [
            value - row[0] * rhs[0] / pivot
            for value, row in zip(rhs[1:], remaining_rows)
        ],
    )
    return [
        (
            rhs[0]
            - sum(pivot_coef * x for pivot_coef, x in zip(pivot_row, partial_solution))
        )
        / pivot,
        *partial_solution,
    ]
