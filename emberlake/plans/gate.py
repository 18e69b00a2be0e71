"""The Silver quality gate: validation rules shared by batch jobs, streaming jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions import cells
from emberlake.model import FIRST_YEAR, last_valid_year
from emberlake.operators.cleaning import with_optional_text
from emberlake.operators.quality import (
    Rule,
    in_range,
    no_rows_matching,
    non_negative,
    not_empty,
    not_null,
)

PUBLISHED = "published"

CHECKED_COLUMNS = ("country", "year", "co2")
# Normalized column names never contain a space, so this name cannot collide with one.
_RAW_CELLS_COLUMN = "raw cells"


def parse_checked_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the columns to validate: ``country`` as a string, ``year`` and ``co2`` as doubles.

    ``co2`` is optional, and null if missing. The predicates and rules in this module apply to the result.
    """
    raw_df = with_optional_text(raw_df, "co2")
    return raw_df.withColumns(
        {
            _RAW_CELLS_COLUMN: F.struct(
                *(F.col(name).cast("string").alias(name) for name in CHECKED_COLUMNS)
            ),
            "country": cells.text(F.col("country").cast("string")),
            "year": cells.as_number(raw_df, "year"),
            "co2": cells.as_number(raw_df, "co2"),
        }
    )


def restore_raw(parsed_df: DataFrame) -> DataFrame:
    """Restore the raw string values of the columns parsed by :func:`parse_checked_columns`."""
    return parsed_df.withColumns(
        {name: F.col(_RAW_CELLS_COLUMN)[name] for name in CHECKED_COLUMNS}
    ).drop(_RAW_CELLS_COLUMN)


def has_required_fields() -> Column:
    """Return whether a row has both a country and a year. Cleaning drops rows that do not."""
    return F.col("country").isNotNull() & F.col("year").isNotNull()


def raw_rules(current_year: int | None = None) -> list[Rule]:
    """Return the rules for raw records, in evaluation order.

    Rows that cleaning drops are only checked for fractional years.
    """
    is_complete = has_required_fields()
    return [
        no_rows_matching(
            "fractional_year",
            _has_fractional_year(),
            "year has values that are not whole",
        ),
        not_empty(is_complete).named("empty"),
        in_range("year", FIRST_YEAR, last_valid_year(current_year), is_complete),
        no_rows_matching(
            "text_co2",
            _is_unparseable("co2"),
            "co2 has values that are not numbers",
            is_complete,
        ),
        non_negative("co2", is_complete).named("negative_co2"),
    ]


def table_rules(
    current_year: int | None = None, where: Column | None = None
) -> list[Rule]:
    """Return the rules that every typed Silver table must satisfy, in evaluation order."""
    return [
        not_empty(where),
        not_null("country", where),
        not_null("year", where),
        in_range("year", FIRST_YEAR, last_valid_year(current_year), where),
        non_negative("co2", where),
    ]


def rejection_reason(current_year: int | None = None) -> Column:
    """Return the first reason a record would be dropped by cleaning or fail validation, or null if it is valid."""
    return (
        F.when(_has_fractional_year(), "fractional_year")
        .when(F.col("country").isNull(), "missing_country")
        .when(_is_unparseable("year"), "text_year")
        .when(F.col("year").isNull(), "missing_year")
        .when(
            ~F.col("year").between(FIRST_YEAR, last_valid_year(current_year)),
            "year_range",
        )
        .when(_is_unparseable("co2"), "text_co2")
        .when(F.col("co2") < 0, "negative_co2")
    )


def _has_fractional_year() -> Column:
    return F.col("year") != F.rint("year")


def _is_unparseable(name: str) -> Column:
    return F.col(name).isNull() & cells.text(F.col(_RAW_CELLS_COLUMN)[name]).isNotNull()
