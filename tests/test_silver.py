"""Test the Silver jobs. The invalid input files are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from emberlake import (
    NoSnapshotError,
    QualityError,
    backfill_gold,
    backfill_silver,
    run_silver,
    to_silver,
)
from emberlake.model import FACT_EMISSIONS
from emberlake.plans.silver import publish_with_quarantine, quarantine_table_name
from emberlake.sources.tables import STREAM_SCHEMAS, read_table
from emberlake.streaming.files import FilesToSilver
from tests.builders import (
    FEBRUARY,
    JANUARY,
    get_file_mtimes,
    write_bronze_snapshot,
    create_df,
)
from tests.comparison import assert_rows_equal

RAW_SCHEMA = "snapshot_date date, country string, year string, co2 string"


def test_preserves_all_source_columns_and_types(lake):
    header = "Country,Year,ISO Code,Sites,Gas.CO2,Final,Snapshot Date,Release\n"
    write_bronze_snapshot(lake, JANUARY, "country,year\nOld,2019\n")
    write_bronze_snapshot(
        lake, FEBRUARY, header + " Aland ,2020.0,004,3,1.5,TRUE,yesterday,7\n"
    )
    assert run_silver(lake) == FEBRUARY
    assert lake.silver.dates("emissions") == [FEBRUARY]
    assert lake.silver.read("emissions").first().asDict() == {
        "snapshot_date": FEBRUARY,
        "country": " Aland ",
        "year": 2020,
        "iso_code": "004",
        "sites": 3,
        "gas.co2": 1.5,
        "final": True,
        "source_snapshot_date": "yesterday",
        "source_release": 7,
    }


@pytest.mark.parametrize(
    ("text", "rule"),
    [
        ("country,period\nAland,2020\n", "required_columns"),
        ("country,year,Year\nAland,2020,2020\n", "distinct_columns"),
        ("country,year\nAland,2020.5,\n", "long_record"),
        ("country,year\nAland,2020\n,2020.5\n", "fractional_year"),
        ("country,year\n", "empty"),
        ("country,year\nAland,soon\nNA,2020\n", "empty"),
        ("country,year,co2\nAland,2020,-1\nAland,2026,1\n", "year_range"),
        ("country,year,co2\nAland,2020,-1\nAland,2020,lots\n", "text_co2"),
        ("country,year,co2\nAland,2020,True\n", "text_co2"),
        ("country,year,co2\nAland,2020,-0.001\n", "negative_co2"),
    ],
)
def test_failed_quality_check_writes_no_output(lake, text, rule):
    write_bronze_snapshot(lake, JANUARY, text)
    with pytest.raises(QualityError) as exc_info:
        run_silver(lake, current_year=2025)
    assert exc_info.value.rule == rule
    assert not get_file_mtimes(lake.silver.root)


def test_silver_requires_bronze_snapshot(lake):
    with pytest.raises(NoSnapshotError):
        run_silver(lake)


def test_to_silver_cleans_typed_input(spark):
    rows = [
        ("Aland", 2020.0, 1, [1]),
        ("Aland", float("nan"), -1, []),
        (None, 2020.0, -1, None),
    ]
    cleaned_df = to_silver(
        create_df(
            spark, "Country string, Year double, CO2 int, `Site Ids` array<int>", rows
        )
    )
    assert cleaned_df.dtypes == [
        ("country", "string"),
        ("year", "bigint"),
        ("co2", "int"),
        ("site_ids", "array<int>"),
    ]
    assert_rows_equal(cleaned_df, [("Aland", 2020, 1, [1])])


def test_backfill_preserves_previous_output_for_failed_snapshot(spark, lake):
    backfill_silver(
        lake,
        create_df(
            spark,
            RAW_SCHEMA,
            [(JANUARY, "Aland", "2020", "1"), (FEBRUARY, "Aland", "2020", "2")],
        ),
    )
    rerun_df = create_df(
        spark,
        RAW_SCHEMA,
        [(JANUARY, "Aland", "2020", "-1"), (FEBRUARY, "Aland", "2020", "3")],
    )
    assert_rows_equal(
        backfill_silver(lake, rerun_df),
        [(JANUARY, "negative_co2", 1), (FEBRUARY, "published", 1)],
    )
    assert_rows_equal(
        lake.silver.history("emissions"),
        [(JANUARY, "Aland", 2020, 1.0), (FEBRUARY, "Aland", 2020, 3.0)],
    )


def test_every_input_record_is_either_accepted_or_quarantined(spark, lake, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_emissions")
    publish_with_quarantine(lake, raw_df, current_year=2025)
    accepted_df = lake.silver.history("emissions")
    quarantined_df = lake.silver.history(quarantine_table_name())
    assert (
        dict(accepted_df.dtypes).items()
        >= {"year": "bigint", "co2": "double", "note": "string"}.items()
    )
    assert accepted_df.count() + quarantined_df.count() == raw_df.count()
    unmatched_df = raw_df.join(accepted_df, "record_id", "left_anti")
    assert_rows_equal(
        quarantined_df.drop("reason"), [tuple(row) for row in unmatched_df.collect()]
    )


@pytest.mark.parametrize("job", ["build", "backfill", "quarantine", "stream"])
def test_extra_columns_propagate_to_fact_table_regardless_of_name(spark, lake, job):
    text_columns = [
        "source",
        "reason",
        "_index",
        "_cell",
        "_raw_cells",
        "_record_fit",
        "_salt",
        "_fault",
        "cells",
        "path",
    ]
    extra_fields = dict.fromkeys(text_columns, "national inventory") | {
        "gdp": 1.5,
        "sites": 3,
    }
    record = {"country": "Aland", "year": "2020", "iso_code": "ALA", "co2": "1"}
    record |= {name: str(value) for name, value in extra_fields.items()}
    csv_text = f"{','.join(record)}\n{','.join(record.values())}\n"
    silver_df = None
    raw_df = create_df(
        spark,
        f"snapshot_date date, {' string, '.join(record)} string",
        [(JANUARY, *record.values())],
    )
    if job == "build":
        write_bronze_snapshot(lake, JANUARY, csv_text)
        run_silver(lake)
    elif job == "stream":
        stream = FilesToSilver(lake.root / "stream")
        download = (1, "emissions", "a.csv", datetime(2025, 1, 1), 200, csv_text)
        stream.apply(
            stream.prepare(
                create_df(spark, STREAM_SCHEMAS["source_files"], [download])
            ),
            0,
        )
        silver_df = stream.snapshots()
    else:
        {"backfill": backfill_silver, "quarantine": publish_with_quarantine}[job](
            lake, raw_df
        )
    backfill_gold(lake, silver_df, tables=[FACT_EMISSIONS])
    assert (
        lake.gold.read(FACT_EMISSIONS).first().asDict().items() >= extra_fields.items()
    )


def test_backfill_infers_types_per_snapshot_unless_specified(spark, lake):
    rows = [
        (JANUARY, "Aland", "2020", "1", "2", "x"),
        (FEBRUARY, "Aland", "2020", "1", "two", "3"),
    ]
    backfill_silver(
        lake,
        create_df(spark, f"{RAW_SCHEMA}, sites string, gdp string", rows),
        types={"gdp": "double"},
    )
    stored_rows = [
        lake.silver.read("emissions", day).select("sites", "gdp").first()
        for day in (JANUARY, FEBRUARY)
    ]
    assert stored_rows == [(2, None), ("two", 3.0)]
