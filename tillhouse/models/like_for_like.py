"""Measure monthly store performance, adjusted for store size and seasonality.

Expected purchases are a store factor times a month factor. Only months in which the store had sales
are fitted, so openings and closures bias neither factor. Given the month factors, each store factor
has a closed-form solution. That leaves at most 600 unknowns, one per month in the calendar, which
Newton's method solves for in a few passes over the stores.
"""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.sizing import single_partition_if_tiny
from tillhouse.plans.mart import read_star_sales
from tillhouse.sources.scratch import pin

# Convergence tolerance: the maximum relative error in any month's expected purchases.
TOLERANCE = 1e-11
_MAX_ITERATIONS = 200
# Maximum step in log space, so no month factor changes by more than a factor of e^2 per iteration.
_MAX_STEP = 2.0


def like_for_like_store_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual purchases, expected purchases and their ratio for each store and month."""
    sales = (
        read_star_sales(spark, folder)
        .selectExpr("nds_branch_id AS branch_id", "first_day_of_month")
        .dropna()
    )
    store_months = single_partition_if_tiny(
        pin(sales.groupBy(*sales.columns).agg(expr("count(*) AS purchases")))
    )
    monthly_totals = sorted(
        store_months.groupBy("first_day_of_month").agg(F.sum("purchases")).collect()
    )
    month_literals = ", ".join(f"DATE '{month}'" for month, _ in monthly_totals)
    store_months = store_months.selectExpr(
        "*",
        f"int(array_position(array({month_literals}), first_day_of_month)) - 1 AS month_no",
    )

    factors = _fit_month_factors(
        store_months,
        np.array([purchases for _, purchases in monthly_totals], dtype=float),
    )
    month_factor = expr(f"{_to_sql_array(factors)}[month_no]")
    store_window = Window.partitionBy("branch_id")
    expected = (
        month_factor
        * F.sum("purchases").over(store_window)
        / F.sum(month_factor).over(store_window)
    )
    fitted = store_months.select(
        "branch_id",
        "first_day_of_month",
        "purchases",
        expected.alias("expected_purchases"),
    )
    return fitted.selectExpr("*", "purchases / expected_purchases AS performance")


def _fit_month_factors(store_months: DataFrame, actual: np.ndarray) -> np.ndarray:
    if not len(actual):
        return np.ones(1)
    # Stores that were open in the same months can be aggregated without changing the fit.
    stores = store_months.groupBy("branch_id").agg(
        expr("sort_array(collect_list(month_no)) AS months"),
        expr("sum(purchases) AS purchases"),
    )
    is_open = f"transform(sequence(0, {len(actual) - 1}), month -> array_contains(months, month)) AS is_open"
    store_groups = pin(
        stores.groupBy("months").agg(expr("sum(purchases) AS purchases"), expr(is_open))
    )

    def compute_co_occurrence(factors: np.ndarray) -> np.ndarray:
        """For each pair of months, sum purchases times both months' expected shares over all store groups."""
        weights = f"zip_with(is_open, {_to_sql_array(factors)}, (open, factor) -> if(open, factor, 0D))"
        scaled = store_groups.selectExpr(
            f"{weights} AS weights", "sqrt(purchases) AS size"
        ).selectExpr(
            "weights",
            "size / aggregate(weights, 0D, (total, weight) -> total + weight) AS scale",
        )
        vectors = scaled.select(
            array_to_vector(expr("transform(weights, weight -> weight * scale)")).alias(
                "row"
            )
        )
        row_matrix = RowMatrix(
            MLUtils.convertVectorColumnsFromML(vectors), numCols=len(actual)
        )
        return row_matrix.computeGramianMatrix().toArray()

    return _solve_newton(compute_co_occurrence, actual)


def _solve_newton(
    compute_co_occurrence: Callable[[np.ndarray], np.ndarray], actual: np.ndarray
) -> np.ndarray:
    """Solve for the factors that make expected monthly purchases (the matrix row sums) equal `actual`."""
    factors = actual / actual.max()
    step = np.zeros_like(actual)
    error = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_factors = factors * np.exp(step)
        matrix = compute_co_occurrence(trial_factors)
        expected = matrix.sum(axis=1)
        residuals = (expected - actual) / actual
        if np.abs(residuals).max() < TOLERANCE:
            return trial_factors
        if np.linalg.norm(residuals) >= error:
            step /= 2
            continue
        factors = trial_factors
        error = np.linalg.norm(residuals)
        # The system is singular because the fit is invariant to scaling all factors; any solution is valid.
        step = np.linalg.lstsq(
            (np.diag(expected) - matrix) / actual[:, None], -residuals, rcond=1e-12
        )[0]
        step /= max(1.0, np.abs(step).max() / _MAX_STEP)
    raise ArithmeticError(
        f"The month factors did not converge in {_MAX_ITERATIONS} passes."
    )


def _to_sql_array(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"
