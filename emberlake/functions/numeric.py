"""Numeric expressions for measures, where both NaN and null represent missing values."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.names import column, quoted


def measure(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.nanvl(column(name).cast("double"), F.lit(None))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half to even, and scale back.

    Published values use this binary rounding. Spark's built-ins round the decimal representation and can differ: at
    two decimals, ``round`` maps 0.125 to 0.13 instead of 0.12, and ``bround`` maps 1.015 to 1.02 instead of 1.01.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def finite_amount(estimate: Column) -> Column:
    """Clamp an estimate to a finite, non-negative value for publishing. Null and NaN become 0."""
    return F.least(
        F.greatest(F.nanvl(estimate, F.lit(0.0)), F.lit(0.0)), F.lit(sys.float_info.max)
    )


def differs(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether exactly one value is null or the absolute difference exceeds ``tolerance``."""
    return F.coalesce(
        (left != right) & (F.abs(left - right) > tolerance),
        left.isNull() != right.isNull(),
    )


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls, or null if empty. Averages the middle pair for even lengths."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def weighted_median(values: Column, weight_fn: Callable[[Column], Column]) -> Column:
    """Return the smallest array value whose cumulative weight reaches half the total weight, ignoring nulls.

    ``weight_fn`` maps an array index to its weight.
    """

    def attach_weight(value: Column, index: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(value.alias("value"), weight_fn(index).alias("weight")),
        )

    def merge(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            entry["value"].alias("value"),
            (acc["weight"] - entry["weight"]).alias("weight"),
        )
        return F.when(acc["weight"] > 0, updated).otherwise(acc)

    entries = F.array_compact(F.transform(values, attach_weight))
    half_weight = (
        F.aggregate(entries, F.lit(0.0), lambda acc, entry: acc + entry["weight"]) / 2
    )
    initial_state = F.struct(
        F.lit(None).cast("double").alias("value"), half_weight.alias("weight")
    )
    return F.aggregate(F.sort_array(entries), initial_state, merge)["value"]
