"""Least-squares regression for the hourly change in AQI.

A fit needs only the sums of products of the three features and the target. These sufficient
statistics are ordinary aggregates, are additive across days, and give a 3x3 linear system with a
closed-form solution. Any number of groups can therefore be fitted in one pass, inside the JVM.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when

from aqcast.settings import Coefficients

TERMS = ("traffic", "rain", "wind")
_PRODUCTS = [
    *combinations_with_replacement(TERMS, 2),
    *((term, "change") for term in TERMS),
]

# Features are treated as collinear when their correlation matrix has a determinant below this.
_SINGULAR = 1e-12


def with_regression_terms(facts_df: DataFrame) -> DataFrame:
    """Add the model's three features and its target, ``change``, to the hourly facts."""
    return facts_df.withColumns(
        {
            "traffic": col("traffic_level"),
            "rain": col("precip") * col("precip_prob"),
            "change": col("next_aqi").cast("double") - col("aqi"),
        }
    )


def _sum_column_name(left: str, right: str) -> str:
    return f"{left}_{right}" if (left, right) in _PRODUCTS else f"{right}_{left}"


def product_sum_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_rows`` and the sums of products needed for a fit."""
    sums = [F.sum(col(a) * col(b)).alias(_sum_column_name(a, b)) for a, b in _PRODUCTS]
    return [count("*").alias("n_rows"), *sums]


def pooled_sum_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up ``product_sum_aggregates`` across groups."""
    column_names = ["n_rows", *(_sum_column_name(*product) for product in _PRODUCTS)]
    return [F.sum(name).alias(name) for name in column_names]


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def solve_least_squares(prior: Coefficients | None = None) -> Column:
    """Solve the normal equations for a row of sums; return a coefficient struct, or null if singular.

    A ``prior`` adds an L2 (ridge) penalty on the distance from it, which makes the solution unique.
    """
    gram_matrix = [[col(_sum_column_name(a, b)) for b in TERMS] for a in TERMS]
    rhs = [col(_sum_column_name(term, "change")) for term in TERMS]
    if prior:
        for i, term in enumerate(TERMS):
            gram_matrix[i][i] += 1
            rhs[i] += getattr(prior, term)
    determinant = _determinant(gram_matrix)

    def solve_by_cramers_rule(i: int) -> Column:
        return try_divide(
            _determinant([*gram_matrix[:i], rhs, *gram_matrix[i + 1 :]]), determinant
        )

    coefficients = struct(
        *[solve_by_cramers_rule(i).alias(term) for i, term in enumerate(TERMS)]
    )
    if prior:
        return coefficients
    return when(
        determinant
        > _SINGULAR * gram_matrix[0][0] * gram_matrix[1][1] * gram_matrix[2][2],
        coefficients,
    )


def change_residual(coefficients: Coefficients | Column) -> Column:
    """Return predicted minus observed change, given fixed coefficients or a struct column of them."""
    return sum(col(term) * getattr(coefficients, term) for term in TERMS) - col(
        "change"
    )


def beta_columns(coefficients: Coefficients | Column) -> list[Column]:
    """Return the coefficients as the columns ``beta_traffic``, ``beta_rain`` and ``beta_wind``."""
    return [
        lit(getattr(coefficients, term)).cast("double").alias(f"beta_{term}")
        for term in TERMS
    ]
