"""Test reports against hand-calculated results on small tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from emberlake.analytics import (
    audits,
    checks,
    inventory,
    rankings,
    revisions,
    rollups,
    series,
)
from emberlake.model import GOLD_TABLES
from emberlake.plans.slowly_changing import get_country_attributes
from emberlake.queries import history, reports
from tests.awkward_tables import write_table
from tests.builders import FEBRUARY, JANUARY, MARCH, SILVER_SCHEMA, create_df
from tests.comparison import assert_rows_equal

EMISSIONS_SCHEMA = "iso_code string, year bigint, population double, gdp double, energy_use double, co2 double"
LAKE_OBJECTS_SCHEMA = "lake_id bigint, container string, object_path string, size_bytes bigint, modified_at timestamp_ntz"


def test_decomposition_attributes_change_to_changed_factor(spark):
    rows = [
        ("ALA", 2000, 10.0, 100.0, 50.0, 8.0),
        ("ALA", 2001, 20.0, 200.0, 100.0, 16.0),
        ("ALA", 2002, 20.0, 200.0, 100.0, 4.0),
        ("ALA", 2003, 20.0, 200.0, 100.0, 4.0),
        ("ALA", 2004, 20.0, None, 100.0, 9.0),
        ("ALA", 2005, 20.0, 200.0, 100.0, 9.0),
    ]
    expected = [
        ("ALA", 2001, 8.0, 8.0, 0, 0, 0),
        ("ALA", 2002, -12.0, 0, 0, 0, -12.0),
        ("ALA", 2003, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        series.decompose_change(create_df(spark, EMISSIONS_SCHEMA, rows)), expected
    )


def test_decomposition_effects_sum_to_total_change(spark, awkward_dir):
    rows = reports.emissions_decomposition(spark, awkward_dir).collect()
    assert rows and [sum(row[3:]) for row in rows] == pytest.approx(
        [row.change_co2 for row in rows], abs=1e-9
    )


def test_retention_keeps_latest_month_end_and_pending_snapshots(spark):
    decisions = {
        date(2025, 1, 10): "expire",
        date(2025, 1, 20): "month_end",
        date(2025, 1, 30): "pending",
        date(2025, 2, 1): "expire",
        date(2025, 2, 2): "latest",
        date(2025, 2, 3): "pending",
    }
    output_tables = [("silver", "emissions"), *(("gold", name) for name in GOLD_TABLES)]
    modified_at, objects = datetime(2025, 3, 1), []
    for day, decision in decisions.items():
        objects.append(
            (1, "bronze", f"emissions/snapshot_date={day}/a.csv", 100, modified_at)
        )
        if decision != "pending":
            objects += [
                (1, layer, f"{name}/snapshot_date={day}/_SUCCESS", 0, modified_at)
                for layer, name in output_tables
            ]
    plan = inventory.plan_retention(
        create_df(spark, LAKE_OBJECTS_SCHEMA, objects), keep_latest=1
    )
    assert_rows_equal(
        plan, [(1, day, 100, decision) for day, decision in decisions.items()]
    )


def test_latest_snapshot_report_is_empty_for_empty_table(spark, tmp_path):
    write_table(tmp_path, "emissions_panel", [])
    assert reports.emissions_growth(spark, str(tmp_path)).isEmpty()


def test_country_reports_accept_missing_continent_column(spark):
    rows = [
        (JANUARY, "Aland", 2020, "ALA", 1.0, 2.0),
        (JANUARY, "Alund", 2021, "ALA", 1.0, 3.0),
    ]
    silver_df = create_df(spark, f"snapshot_date date, {SILVER_SCHEMA}", rows)
    assert_rows_equal(
        audits.code_conflicts(silver_df),
        [(JANUARY, "ALA", 2, "Aland", "Alund", 2, 2, 5.0)],
    )
    assert_rows_equal(
        checks.reconcile_layers(silver_df), [(JANUARY, 2, 2, 0, 4, 5.0, 5.0, 10.0)]
    )
    assert_rows_equal(
        get_country_attributes(silver_df), [(JANUARY, "ALA", "Alund", None)]
    )
    assert revisions.detect_key_drift(silver_df).isEmpty()


def create_time_series_df(spark, **series_by_code):
    rows = [
        (code, year, code, None, co2)
        for code, totals in series_by_code.items()
        for year, co2 in totals.items()
    ]
    return create_df(spark, SILVER_SCHEMA, rows)


def test_interpolates_gaps_linearly_without_extrapolating(spark):
    filled_df = series.interpolate_gaps(
        create_time_series_df(
            spark, A={1999: None, 2000: 3.0, 2001: None, 2003: 0.0, 2004: None}
        )
    )
    assert_rows_equal(
        filled_df,
        [
            ("A", 2000, 3.0, 0),
            ("A", 2001, 2.0, 2),
            ("A", 2002, 1.0, 2),
            ("A", 2003, 0.0, 0),
        ],
    )


def test_spike_requires_three_neighbours_and_over_threefold_deviation_from_median(
    spark,
):
    snapshot_df = create_time_series_df(
        spark,
        HIGH={2000: 10.0, 2001: 12.0, 2002: 40.0, 2003: 14.0, 2004: 16.0},
        LOW={2000: 9.0, 2001: 9.0, 2002: 9.0, 2003: 2.0},
        EXACT={2000: 1.0, 2001: 1.0, 2002: 1.0, 2003: 3.0},
        FEW={2000: 1.0, 2003: 1.0, 2004: 90.0, 2005: 1.0},
    )
    assert_rows_equal(
        series.detect_spikes(snapshot_df),
        [("HIGH", 2002, 40.0, 13.0, "high"), ("LOW", 2003, 2.0, 9.0, "low")],
    )


def test_rank_streak_ends_on_low_rank_or_missing_year(spark):
    other_series = {
        f"R{i}": dict.fromkeys(range(2000, 2006), 10.0 + i) for i in range(10)
    }
    target_series = {2000: 19.0, 2001: 10.0, 2002: 9.0, 2003: 15.0, 2005: 50.0}
    streaks_df = rankings.top_rank_streaks(
        create_time_series_df(spark, A=target_series, **other_series)
    )
    expected = [
        ("A", 2000, 2001, 1, 29.0),
        ("A", 2003, 2003, 5, 15.0),
        ("A", 2005, 2005, 1, 50.0),
    ]
    assert_rows_equal(
        streaks_df.filter("iso_code IN ('A', 'R0')"),
        [*expected, ("R0", 2000, 2004, 10, 50.0)],
    )


def test_group_totals_deduplicate_codes_across_membership_paths(spark):
    members = [
        ("World", "East", None),
        ("World", "West", "A"),
        ("East", "West", "A"),
        ("West", "East", "B"),
    ]
    members += [("World", None, "C"), ("Isles", None, "C"), ("Empty", "Nowhere", None)]
    snapshot_df = create_time_series_df(
        spark, A={2020: 1.0}, B={2020: 2.0}, C={2020: None}
    )
    snapshot_df = snapshot_df.union(
        create_df(spark, SILVER_SCHEMA, [("West", 2020, None, None, 3.5)])
    )
    memberships_df = create_df(
        spark, "group_name string, member_group string, member_code string", members
    )
    totals_df = rollups.group_totals(snapshot_df, memberships_df)
    expected = [
        ("World", 3, 3.0, None),
        ("East", 2, 3.0, None),
        ("West", 2, 3.0, 3.5),
        ("Isles", 1, 0.0, None),
    ]
    assert_rows_equal(totals_df.drop("year"), expected)


def test_requests_resolve_to_snapshots_available_at_request_time(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    mtimes = {
        "e/snapshot_date=a/f": early,
        "e/snapshot_date=b/f": late,
        "e/x/snapshot_date=0/f": early,
    }
    cases = [
        ("e", None, early, "a", "latest"),
        ("e", "", late, "b", "latest"),
        ("e", "b", early, "b", "not_found"),
        ("e", "b", late, "b", "requested"),
        ("e/x", None, late, "0", "latest"),
        ("e" + "/" * 3000, "a", late, None, "no_snapshots"),
    ]
    schema = "request_id bigint, lake_id bigint, dataset string, requested_date string, requested_at timestamp_ntz"
    resolved_df = inventory.resolve_requests(
        create_df(
            spark,
            schema,
            [(request_id, 1, *case[:3]) for request_id, case in enumerate(cases)],
        ),
        create_df(
            spark,
            LAKE_OBJECTS_SCHEMA,
            [(1, "bronze", path, 0, mtime) for path, mtime in mtimes.items()],
        ),
    )
    assert_rows_equal(
        resolved_df, [(request_id, *case[3:]) for request_id, case in enumerate(cases)]
    )


@pytest.fixture
def revised_dir(tmp_path):
    """Write an emissions panel where A is renamed and then revised, and B is absent in February."""
    rows = [
        (JANUARY, "Aland", "A", 1.0),
        (FEBRUARY, "New Aland", "A", 1.0004),
        (MARCH, "New Aland", "A", 2.0),
        (JANUARY, "Borea", "B", 5.0),
        (MARCH, "Borea", "B", 5.0),
    ]
    panel = [
        (day, name, 2020, code, *[None] * 4, co2, *[None] * 6)
        for day, name, code, co2 in rows
    ]
    write_table(tmp_path, "emissions_panel", panel)
    return str(tmp_path)


def test_snapshot_diff_ignores_renames_and_changes_within_tolerance(spark, revised_dir):
    expected = [(FEBRUARY, "B", "removed", 5.0, None), (MARCH, "B", "added", None, 5.0)]
    expected += [(MARCH, "A", "revised", 1.0004, 2.0)]
    assert_rows_equal(
        history.snapshot_diff(spark, revised_dir).drop(
            "year", "old_population", "new_population"
        ),
        expected,
    )


def test_value_history_closes_version_on_revision_or_removal(spark, revised_dir):
    expected = [("A", JANUARY, MARCH, 1.0), ("A", MARCH, None, 2.0)]
    expected += [("B", JANUARY, FEBRUARY, 5.0), ("B", MARCH, None, 5.0)]
    assert_rows_equal(
        history.emissions_value_history(spark, revised_dir).drop("year"), expected
    )


def test_country_history_closes_version_on_rename_or_removal(spark, revised_dir):
    expected = [
        ("A", 1, "Aland", JANUARY, FEBRUARY),
        ("A", 2, "New Aland", FEBRUARY, None),
        ("B", 1, "Borea", JANUARY, FEBRUARY),
        ("B", 2, "Borea", MARCH, None),
    ]
    assert_rows_equal(
        history.dim_country_history(spark, revised_dir).drop("continent"), expected
    )
