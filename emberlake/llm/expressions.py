"""Array expressions that scale to arrays with many thousands of elements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def chunks(values: Column) -> Column:
    """Split an array into chunks of about sqrt(n) elements. Bind ``values`` with ``let``, as it is read repeatedly."""
    chunk_size = F.sqrt(F.size(values)).cast("int") + 16
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), chunk_size)
    return F.transform(starts, lambda start: F.slice(values, start, chunk_size))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array of non-negative integers, with a leading 0.

    Each append copies the accumulator, so chunks are scanned separately from the previous total and concatenated.
    """

    def scan(elements: Column, initial: Column) -> Column:
        return F.aggregate(
            elements,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(last(acc), x)),
        )

    def append_chunk(acc: Column, chunk: Column) -> Column:
        return F.concat(acc, F.slice(scan(chunk, last(acc)), 2, F.size(chunk)))

    return F.aggregate(let(values, chunks), F.array(F.lit(0)), append_chunk)


def last(values: Column) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(values, F.lit(-1))
