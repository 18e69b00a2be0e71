"""Expressions for parsing snapshot partition labels from object paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlake.model import SNAPSHOT


def first_segment(path: Column) -> Column:
    """Return the path segment before the first slash, which is the dataset or table name."""
    return F.substring_index(path, "/", 1)


def snapshot_labels(path: Column, skip_first_segment: bool = True) -> Column:
    """The distinct texts that follow ``snapshot_date=`` at the start of a segment, whether dates or not."""
    segment_start = "/" if skip_first_segment else "(?:^|/)"
    return F.array_distinct(
        F.regexp_extract_all(path, F.lit(f"{segment_start}{SNAPSHOT}=([^/]*)"))
    )


def label_date(label: Column) -> Column:
    """Parse a label as a strict YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(
        label.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), label.try_cast("date")
    )
