"""Tests for merging corrections in batches."""

from __future__ import annotations

from datetime import datetime

import pytest

from emberlake import QualityError
from emberlake.plans import slowly_changing
from emberlake.plans.corrections import REJECTED_CORRECTIONS, publish_corrected_snapshot
from emberlake.plans.refresh import YearlyTotalsStore
from emberlake.queries import history_sql, inputs
from emberlake.sources.dates import get_latest_snapshot
from emberlake.sources.folder import Folder
from emberlake.sources.tables import STREAM_SCHEMAS
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    SILVER_SCHEMA,
    get_file_mtimes,
    create_df,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

ROWS = [
    ("Aland", 2020, "ALA", 9.0, 1.0),
    ("Aland", 2020, "ALA", 9.0, 2.0),
    ("Aland", 2021, "ALA", 9.0, 4.0),
]


def corrections(spark, *rows):
    """Build a corrections DataFrame for Aland from (id, issue day, kind, year, co2) tuples."""
    received_at = datetime(2025, 6, 1)
    records = [
        (
            correction_id,
            datetime(2025, 5, day),
            received_at,
            kind,
            "Aland",
            year,
            "ALA",
            None,
            co2,
        )
        for correction_id, day, kind, year, co2 in rows
    ]
    return create_df(spark, STREAM_SCHEMAS["emission_corrections"], records)


def test_corrections_publish_new_snapshot_and_merge_idempotently(spark, lake):
    snapshot_df = create_df(
        spark, f"{SILVER_SCHEMA}, continent string", [(*row, "North") for row in ROWS]
    )
    lake.silver.write("emissions", snapshot_df, JANUARY)
    mtimes_before = get_file_mtimes(lake.silver.root)
    corrections_df = corrections(
        spark,
        (1, 1, "upsert", 2020, 7.0),
        (2, 2, "upsert", 2020, -1.0),
        (2, 2, "upsert", 2020, -1.0),
    )
    expected = [
        ("Aland", 2020, "ALA", None, 7.0, "North", 1),
        (*ROWS[2], "North", None),
    ]
    for snapshot_date in (FEBRUARY, MARCH):
        publish_corrected_snapshot(
            lake, lake.silver.read("emissions"), corrections_df, snapshot_date
        )
        assert_rows_equal(
            lake.silver.read("emissions", snapshot_date).drop("snapshot_date"), expected
        )
    assert_rows_equal(
        lake.silver.read(REJECTED_CORRECTIONS).select("correction_id"), [(2,)]
    )
    assert get_file_mtimes(lake.silver.root).items() >= mtimes_before.items()


def test_corrected_value_is_not_truncated_to_inferred_type(spark, lake):
    schema = SILVER_SCHEMA.replace("population double", "population bigint")
    snapshot_df = create_df(spark, schema, [("Aland", 2020, "ALA", 7, 1.0)])
    corrections_df = corrections(spark, (1, 9, "upsert", 2020, 5.0)).na.fill(
        7.5, ["population"]
    )
    publish_corrected_snapshot(lake, snapshot_df, corrections_df, FEBRUARY)
    assert_rows_equal(
        lake.silver.read("emissions").select("population", "co2"), [(7.5, 5.0)]
    )


def test_corrections_that_delete_all_rows_are_rejected(spark, lake):
    corrections_df = corrections(
        spark, (1, 1, "delete", 2020, None), (2, 1, "delete", 2021, None)
    )
    with pytest.raises(QualityError):
        publish_corrected_snapshot(
            lake, create_df(spark, SILVER_SCHEMA, ROWS), corrections_df, FEBRUARY
        )
    assert not get_file_mtimes(lake.root)


def test_refresh_rewrites_only_changed_years_and_ignores_stale_corrections(
    spark, tmp_path
):
    store = YearlyTotalsStore(Folder(spark, tmp_path))
    store.load(create_df(spark, SILVER_SCHEMA, ROWS))
    store.merge(1, corrections(spark, (1, 9, "delete", 2020, None)))
    assert_rows_equal(store.totals.read(), [(2021, 4.0, 1)])

    stale_and_new_df = corrections(
        spark, (2, 8, "upsert", 2020, 5.0), (3, 8, "upsert", 2022, None)
    )
    for _ in range(2):
        store.merge(2, stale_and_new_df)
        assert_rows_equal(store.totals.read(), [(2021, 4.0, 1), (2022, 0.0, 1)])
    assert {path.name for path in tmp_path.glob("rows/batch=[12]*/year=*")} == {
        "year=2022"
    }


def test_stable_dimension_supports_incremental_merges(spark, lake, awkward_dir):
    silver_df = inputs.silver(spark, awkward_dir)
    for batch_df in (
        silver_df.filter(silver_df.snapshot_date <= FEBRUARY),
        silver_df,
        get_latest_snapshot(silver_df),
    ):
        slowly_changing.update_stable_dimension(lake, batch_df)
    dimension_df = lake.gold.read(slowly_changing.STABLE_DIMENSION).drop(
        "snapshot_date"
    )
    assert_matches_sql(dimension_df, history_sql.DIM_COUNTRY_STABLE_KEYS, awkward_dir)


def test_snapshot_without_iso_codes_marks_all_codes_inactive(spark, lake):
    schema = "snapshot_date date, country string, year bigint, iso_code string, continent string"
    silver_df = create_df(
        spark,
        schema,
        [(JANUARY, "Aland", 2020, "ALA", None), (FEBRUARY, "World", 2020, None, None)],
    )
    slowly_changing.update_stable_dimension(lake, silver_df)
    dimension_df = lake.gold.read(slowly_changing.STABLE_DIMENSION)
    assert_rows_equal(
        dimension_df, [(FEBRUARY, 1, "ALA", "Aland", None, JANUARY, JANUARY, False)]
    )


def test_corrected_snapshot_cannot_overwrite_base_snapshot(spark, lake):
    lake.silver.write("emissions", create_df(spark, SILVER_SCHEMA, ROWS), JANUARY)
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(QualityError, match="new_date"):
        publish_corrected_snapshot(
            lake, lake.silver.read("emissions"), corrections(spark), JANUARY
        )
    assert get_file_mtimes(lake.root) == mtimes_before
