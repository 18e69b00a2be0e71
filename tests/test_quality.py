"""Tests for data quality rules and individual cleaning steps."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberlake.operators import cleaning, quality
from emberlake.plans import gate
from tests.builders import create_df
from tests.comparison import assert_rows_equal

SCHEMA = "country string, year bigint, co2 double"


@pytest.mark.parametrize(
    ("rows", "rule"),
    [
        ([], "not_empty"),
        ([(None, None, -1.0)], "country_not_null"),
        ([("Aland", None, -1.0)], "year_not_null"),
        ([("Aland", 2020, -1.0), ("Aland", 1749, 1.0)], "year_range"),
        ([("Aland", 2026, 1.0)], "year_range"),
        ([("Aland", 2020, -0.001)], "co2_non_negative"),
    ],
)
def test_enforce_rules_raises_for_first_failed_rule(spark, rows, rule):
    with pytest.raises(quality.QualityError) as exc_info:
        quality.enforce_rules(
            create_df(spark, SCHEMA, rows), gate.table_rules(current_year=2025)
        )
    assert exc_info.value.rule == rule


def test_enforce_rules_accepts_boundary_zero_and_missing_values(spark):
    df = create_df(
        spark,
        SCHEMA,
        [("Aland", 1750, 0.0), ("Aland", 2025, None), ("Aland", 2025, float("nan"))],
    )
    rules = [*gate.table_rules(current_year=2025), quality.in_range("co2", None, 1)]
    assert tuple(quality.enforce_rules(df, rules, also=[F.max("year")])) == (2025,)


def test_quality_report_counts_violations_per_rule(spark):
    df = create_df(spark, SCHEMA, [("Aland", 1, float("nan")), ("Aland", 2, -1.0)])
    rules = [
        quality.has_columns(df, "Year", "co2", "gdp"),
        quality.not_null("co2"),
        quality.not_null("year"),
    ]
    expected = [
        (1, "required_columns", 2, False),
        (2, "co2_not_null", 1, False),
        (3, "year_not_null", 0, True),
    ]
    assert_rows_equal(quality.quality_report(df, rules), expected)


def test_years_are_coerced_to_integers(spark):
    years_df = create_df(
        spark, "year string", [("2020.0",), ("2.02e3",), ("abc",), ("2020d",), (None,)]
    )
    assert [
        row.year for row in cleaning.coerce_integer(years_df, "year").collect()
    ] == [2020, 2020, None, None, None]


@pytest.mark.parametrize("year", ["2020.5", "1e30"])
def test_non_integer_year_raises_only_in_strict_mode(spark, year):
    years_df = create_df(spark, "year string", [(year,)])
    assert cleaning.coerce_integer(years_df, "year", strict=False).first().year is None
    with pytest.raises(PySparkException, match="year is not a whole number"):
        cleaning.coerce_integer(years_df, "year").collect()


def test_drop_incomplete_removes_rows_with_null_or_nan(spark):
    df = create_df(
        spark, "`a.b` double, other int", [(1.0, None), (None, 1), (float("nan"), 2)]
    )
    assert_rows_equal(cleaning.drop_incomplete(df, ["a.b"]), [(1.0, None)])
