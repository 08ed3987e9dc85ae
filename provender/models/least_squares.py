"""Weighted non-negative least squares (NNLS) regression."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total

# Floating-point sums depend on row order, so coefficients are rounded to keep fits deterministic.
_SIGNIFICANT_DIGITS = 7


def fit_non_negative(
    df: DataFrame, features: Mapping[str, Column], label: Column, weight: Column
) -> dict[str, float]:
    """Fit non-negative coefficients for a small set of features; all are 0 for empty input.

    MLlib's linear regression doesn't support bounds. A single aggregation computes the normal
    equations, which are small enough to solve for every feature subset and keep the best feasible
    solution.
    """
    num_features = len(features)
    vectors_df = df.select(
        F.array(*features.values(), label).alias("v"), weight.alias("w")
    )
    product_sums = [
        total(F.expr(f"w * v[{i}] * v[{j}]"))
        for i in range(num_features)
        for j in range(num_features + 1)
    ]
    moments = np.array(vectors_df.agg(*product_sums).first(), dtype=float).reshape(
        num_features, num_features + 1
    )
    gram = moments[:, :num_features]
    rhs = moments[:, num_features]

    def solve(subset: tuple[int, ...]) -> np.ndarray:
        solution = np.zeros(num_features)
        indices = list(subset)
        solution[indices] = np.linalg.lstsq(
            gram[np.ix_(indices, indices)], rhs[indices]
        )[0]
        return solution

    subsets = (
        subset
        for k in range(num_features)
        for subset in combinations(range(num_features), k + 1)
    )
    feasible = [
        np.zeros(num_features),
        *(coefs for coefs in map(solve, subsets) if (coefs >= 0).all()),
    ]
    best = max(feasible, key=lambda coefs: _round_significant(coefs @ rhs, digits=10))
    return {
        name: _round_significant(value, _SIGNIFICANT_DIGITS)
        for name, value in zip(features, best)
    }


def predict_linear(
    features: Mapping[str, Column], coefficients: Mapping[str, float]
) -> Column:
    """Return the linear prediction: the dot product of the features and their coefficients."""
    return sum(feature * coefficients[name] for name, feature in features.items())


def _round_significant(value: float, digits: int) -> float:
    return float(f"{value:.{digits}g}")
