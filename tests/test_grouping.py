"""Tests for jobs that shuffle regular rows once and pre-aggregate hot keys. All test data is synthetic."""

from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from emberlake.analytics import audits
from emberlake.operators import grouping
from emberlake.plans.slowly_changing import VALUE_HISTORY, publish_value_history
from emberlake.sources.dates import NoSnapshotError
from tests.builders import FEBRUARY, JANUARY, MARCH, shuffled_rows, create_df
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

PANEL_ROWS = 80_000
GRAIN = ["snapshot_date", "country", "year"]
EMISSIONS_SCHEMA = "snapshot_date date, iso_code string, year bigint, co2 double"


@pytest.fixture
def panel(spark):
    """Return one row per combination of 4 snapshots, 1000 countries and 20 years."""
    return spark.range(PANEL_ROWS, numPartitions=4).selectExpr(
        f"date_add(DATE '{JANUARY}', int(id div 20000)) AS snapshot_date",
        "string(id div 20 % 1000) AS country",
        "2000 + id % 20 AS year",
        "string(id div 20 % 1000) AS iso_code",
        "5d AS population",
        "double(id) AS co2",
    )


@pytest.fixture
def hot_rows(panel):
    """Return half as many rows as the panel, all with the same country-year key."""
    overrides = {
        "snapshot_date": JANUARY,
        "country": "Hot",
        "year": 2020,
        "iso_code": "HOT",
        "co2": 1.0,
    }
    return panel.filter(F.col("year") < 2010).withColumns(
        {name: F.lit(value) for name, value in overrides.items()}
    )


@pytest.fixture(
    params=[0, grouping.CROWDED, inf],
    ids=["all crowded", "as estimated", "none crowded"],
)
def any_split(request, monkeypatch):
    monkeypatch.setattr(grouping, "CROWDED", request.param)


@pytest.mark.parametrize("name", ["Hot", None])
def test_split_hot_keys_isolates_hot_key_without_losing_rows(panel, hot_rows, name):
    df = panel.unionByName(hot_rows.replace("Hot", name, subset=["country"]))
    regular_df, hot_df = grouping.split_hot_keys(df, ["country"], GRAIN)
    assert (
        regular_df.filter("iso_code = 'HOT'").isEmpty()
        and regular_df.count() > 0.98 * PANEL_ROWS
    )
    assert regular_df.count() + hot_df.count() == df.count()


def test_all_keys_are_hot_when_every_group_has_several_rows(panel):
    regular_df, _ = grouping.split_hot_keys(
        panel.withColumn("year", F.col("year") % 4), ["country"], GRAIN
    )
    assert regular_df.isEmpty()


def test_grain_check_shuffles_unique_rows_once_and_preaggregates_hot_keys(
    panel, hot_rows
):
    duplicates_df = audits.find_grain_duplicates(
        panel.unionByName(hot_rows).unionByName(panel.filter("co2 = 21"))
    )
    assert PANEL_ROWS * 0.99 < shuffled_rows(duplicates_df) < PANEL_ROWS * 1.05
    assert_rows_equal(
        duplicates_df,
        [
            (JANUARY, "Hot", 2020, 40_000, 1, 39_999.0, False),
            (JANUARY, "1", 2001, 2, 1, 21.0, False),
        ],
    )


@pytest.mark.usefixtures("any_split")
def test_grain_check_handles_edge_cases(spark):
    schema = "snapshot_date date, country string, year bigint, population double, co2 double, `a.b` int, _keep int"
    rows = [
        (JANUARY, "Single", 2020, 5.0, 1.0, 1, 1),
        (JANUARY, "Single", 2021, 5.0, 1.0, 1, 1),
        (JANUARY, "single", 2020, 5.0, 1.0, 1, 1),
        (FEBRUARY, "Single", 2020, 5.0, 1.0, 1, 1),
        *[
            (JANUARY, "Mixed", 2020, 5.0, 2.0, 1, 1),
            (JANUARY, "Mixed", 2020, 6.0, 0.5, 1, 1),
        ]
        * 3,
        (JANUARY, "Mixed", 2020, None, 9.0, 1, 1),
        (JANUARY, "Missing", 2020, nan, None, None, None),
        (JANUARY, "Missing", 2020, None, nan, None, None),
        (JANUARY, "Shifted", 2020, 5.0, 1.0, 1, None),
        (JANUARY, "Shifted", 2020, 5.0, 1.0, None, 1),
        (JANUARY, "", 2020, 0.0, 4.0, 1, 1),
        (JANUARY, "", 2020, -0.0, 7.0, 1, 1),
        (JANUARY, "", 2020, -0.0, 4.0, 1, 1),
        *[(None, None, None, None, 3.0, None, None)] * 2,
    ]
    expected = [
        (JANUARY, "Mixed", 2020, 7, 3, 5.0, True),
        (JANUARY, "Missing", 2020, 2, 1, 0.0, False),
        (JANUARY, "Shifted", 2020, 2, 2, 0.0, False),
        (JANUARY, "", 2020, 3, 2, 4.0, False),
        (None, None, None, 2, 1, 3.0, False),
    ]
    assert_rows_equal(
        audits.find_grain_duplicates(create_df(spark, schema, rows)), expected
    )
    assert audits.find_grain_duplicates(create_df(spark, schema, [])).isEmpty()


def test_value_history_shuffles_unique_rows_once_and_preaggregates_hot_keys(
    lake, panel, hot_rows, monkeypatch
):
    written_tables = {}
    monkeypatch.setattr(
        lake.gold, "write", lambda name, df, day: written_tables.update({name: df})
    )
    publish_value_history(lake, panel.unionByName(hot_rows))
    history_df = written_tables[VALUE_HISTORY]
    assert PANEL_ROWS * 0.99 < shuffled_rows(history_df) < PANEL_ROWS * 1.05
    assert_rows_equal(
        history_df.filter("iso_code = 'HOT'"),
        [("HOT", 2020, JANUARY, JANUARY.replace(day=2), 40_000.0)],
    )


@pytest.mark.usefixtures("any_split")
def test_value_history_handles_edge_cases(spark, lake):
    rows = [
        *[(JANUARY, "A", 2020, 1.5)] * 2,
        *[(FEBRUARY, "A", 2020, co2) for co2 in (nan, 1.0, None, 2.0)],
        (JANUARY, "", None, nan),
        (JANUARY, "", None, None),
        (FEBRUARY, "", None, 0.0),
        (MARCH, None, 2020, 9.0),
        (None, "A", 2020, 9.0),
    ]
    publish_value_history(lake, create_df(spark, EMISSIONS_SCHEMA, rows))
    expected = [
        ("A", 2020, JANUARY, MARCH, 3.0),
        ("", None, JANUARY, FEBRUARY, None),
        ("", None, FEBRUARY, MARCH, 0.0),
    ]
    assert_rows_equal(
        lake.gold.read(VALUE_HISTORY, MARCH).drop("snapshot_date"), expected
    )


def test_value_history_is_empty_for_null_codes_and_raises_on_empty_input(spark, lake):
    publish_value_history(
        lake, create_df(spark, EMISSIONS_SCHEMA, [(JANUARY, None, 2020, 1.0)])
    )
    assert lake.gold.read(VALUE_HISTORY).isEmpty()
    with pytest.raises(NoSnapshotError):
        publish_value_history(lake, create_df(spark, EMISSIONS_SCHEMA, []))
