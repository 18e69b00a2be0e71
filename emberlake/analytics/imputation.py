"""Imputation of missing emission totals from population, GDP and energy use.

Emissions are modelled as a product of powers of these features, i.e. a log-log regression. Any feature may be missing,
so one regression is fitted per feature subset. A single aggregation sums the cross products for all subsets, leaving
a few linear systems with at most five unknowns. A ridge penalty keeps them solvable on very small samples, and its
effect shrinks as the row count grows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import finite_amount, measure
from emberlake.sources.scratch import materialize

FEATURES = ("energy_use", "gdp", "population")

_BASE_TERMS = ("intercept", "time")
_TERMS = (*_BASE_TERMS, *FEATURES, "actual_co2")

FeatureSet = frozenset[str]


def impute_co2(
    snapshot: DataFrame, test_every: int = 5, ridge: float = 0.01
) -> DataFrame:
    """Predict ``estimated_co2`` for country-years with a missing total and for the held-out test set.

    Years divisible by ``test_every`` are held out. ``role`` labels each row as 'missing' or 'test'. All other totals
    are used for training, including zeros, since the regression target is ``log1p`` of the total.
    """
    country_years = materialize(
        snapshot.filter(F.col("iso_code").isNotNull())
        .groupBy("iso_code", "year")
        .agg(
            F.sum(measure("co2")).alias("actual_co2"),
            F.sum(measure("energy_use")).alias("energy_use"),
            F.avg(measure("gdp")).alias("gdp"),
            F.avg(measure("population")).alias("population"),
        )
    )
    role = F.when(F.col("actual_co2").isNull(), "missing").when(
        F.col("year") % test_every == 0, "test"
    )
    moments = _cross_products(
        country_years.filter(role.isNull() & (_log_term("actual_co2") < float("inf")))
    )
    estimate = finite_amount(
        F.expm1(
            F.coalesce(
                *(
                    _prediction(subset, moments, ridge)
                    for subset in _feature_subsets_largest_first()
                )
            )
        )
    )
    return country_years.filter(role.isNotNull()).select(
        "iso_code",
        "year",
        role.alias("role"),
        "actual_co2",
        estimate.alias("estimated_co2"),
    )


def _cross_products(training: DataFrame) -> dict[FeatureSet, np.ndarray]:
    """Compute the Gram matrix of the terms for each combination of available features (at most eight)."""
    terms = [_log_term(name) for name in _TERMS]
    matrix = F.array(
        *(F.array(*(F.sum(left * right) for right in terms)) for left in terms)
    )
    rows = (
        training.groupBy(*(_is_positive_finite(name).alias(name) for name in FEATURES))
        .agg(matrix.alias("matrix"))
        .collect()
    )
    return {
        frozenset(name for name in FEATURES if row[name]): np.array(row.matrix)
        for row in rows
    }


def _prediction(
    features: tuple[str, ...], moments: dict[FeatureSet, np.ndarray], ridge: float
) -> Column:
    """Predict on the log scale from ``features``; null if the row lacks one or no training row has them all."""
    gram_matrix = sum(
        (
            matrix
            for available, matrix in moments.items()
            if available.issuperset(features)
        ),
        start=np.zeros((len(_TERMS), len(_TERMS))),
    )
    if not gram_matrix.any():
        return F.lit(None).cast("double")
    names = (*_BASE_TERMS, *features)
    indices = [_TERMS.index(name) for name in names]
    penalty = np.diag([ridge * (name != "intercept") for name in names])
    weights, *_ = np.linalg.lstsq(
        gram_matrix[np.ix_(indices, indices)] + penalty,
        gram_matrix[indices, -1],
        rcond=1e-12,
    )
    prediction = sum(
        float(weight) * _log_term(name) for weight, name in zip(weights, names)
    )
    for name in features:
        prediction = F.when(_is_positive_finite(name), prediction)
    return prediction


def _feature_subsets_largest_first() -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(FEATURES), -1, -1)
        for subset in combinations(FEATURES, size)
    ]


def _log_term(name: str) -> Column:
    if name == "intercept":
        return F.lit(1.0)
    if name == "time":
        return (F.col("year") - 2000) / 100
    if name == "actual_co2":
        return F.log1p(name)
    return F.when(_is_positive_finite(name), F.log(name)).otherwise(0.0)


def _is_positive_finite(name: str) -> Column:
    return F.coalesce((F.col(name) > 0) & (F.col(name) < float("inf")), F.lit(False))
