"""Helpers to prevent repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use the result in a single ``withColumn`` or ``select``.

    Predicate pushdown inlines a column's expression into every filter that references it, which repeats expensive
    parsing. The optimizer does not inline generator output.
    """
    return F.explode(F.array(expr))
