"""End-to-end tests across the medallion layers, using the CLI and the Python API."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from emberlake import Lake, NoSnapshotError, catch_up, run_silver
from emberlake.cli import main
from emberlake.model import (
    DIM_COUNTRY,
    FACT_EMISSIONS,
    GLOBAL_BY_YEAR,
    GOLD_TABLES,
    PER_CAPITA,
    TOP_EMITTERS,
)
from emberlake.plans.medallion import (
    get_pending_gold_dates,
    process_snapshots,
    resume_backfill,
)
from emberlake.plans.slowly_changing import STABLE_DIMENSION
from emberlake.queries import audits_sql, catalog, streams
from emberlake.sources.tables import STREAM_SCHEMAS
from tests.awkward_tables import write_table
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    get_file_mtimes,
    count_spark_jobs,
    write_bronze_snapshot,
    create_df,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

# Synthetic data with hand-calculated expected Gold tables. The last three records are dropped during cleaning.
EXAMPLE_CSV = """\
 Country ,Year,ISO Code,Population,CO2,Coal CO2
Aland,2020,ALA,1000,10.125,1.5
Aland,2021,ALA,1000,12,
"Borea, Rep.",2020,BOR,7000,10.125,NA
"Borea, Rep.",2021.0,BOR,0,8,2
Cimbria,2020,CIM,500,,
Cimbria,2021,CIM,,3,
Dorne,2020,DOR,100,1,
Dorne,2020,DOR,300,2,
World,2020,,8700,23.375,
World,1750,,,,
,2020,ZZZ,1,-1,
Elbia,unknown,ELB,1,1,
NA,2020,NAM,1,1,
"""

EXPECTED_GOLD = {
    DIM_COUNTRY: [
        ("ALA", "Aland", 1),
        ("BOR", "Borea, Rep.", 2),
        ("CIM", "Cimbria", 3),
        ("DOR", "Dorne", 4),
    ],
    FACT_EMISSIONS: [
        (1, 2020, 1000.0, 10.125, 1.5),
        (1, 2021, 1000.0, 12.0, None),
        (2, 2020, 7000.0, 10.125, None),
        (2, 2021, 0.0, 8.0, 2.0),
        (3, 2020, 500.0, None, None),
        (3, 2021, None, 3.0, None),
        (4, 2020, 100.0, 1.0, None),
        (4, 2020, 300.0, 2.0, None),
        (None, 2020, 8700.0, 23.375, None),
        (None, 1750, None, None, None),
    ],
    GLOBAL_BY_YEAR: [
        (1750, 0.0, None, 0),
        (2020, 46.62, 9.325, 4),
        (2021, 23.0, 7.6667, 3),
    ],
    TOP_EMITTERS: [
        (2020, 1, 10.125, 1),
        (2020, 2, 10.125, 1),
        (2020, 4, 3.0, 2),
        (2020, 3, 0.0, 3),
        (2021, 1, 12.0, 1),
        (2021, 2, 8.0, 2),
        (2021, 3, 3.0, 3),
    ],
    PER_CAPITA: [
        (2020, 1, 0.010125),
        (2020, 2, 0.001446),
        (2020, 3, 0.0),
        (2020, 4, 0.015),
        (2021, 1, 0.012),
    ],
}


def emberlake(lake, *args):
    return main(["--lake", lake.root.uri, *map(str, args)])


@pytest.mark.parametrize("in_one_run", [False, True])
def test_pipeline_builds_expected_gold_tables(lake, tmp_path, in_one_run):
    source = tmp_path / "export.csv"
    source.write_text(EXAMPLE_CSV)
    date_args = ("--snapshot-date", JANUARY)
    commands = (
        [("run", source, *date_args)]
        if in_one_run
        else [("bronze", source, *date_args), ("silver",), ("gold", *date_args)]
    )
    assert [emberlake(lake, *command) for command in commands] == [0] * len(commands)
    assert lake.silver.read("emissions").columns[1:] == [
        "country",
        "year",
        "iso_code",
        "population",
        "co2",
        "coal_co2",
    ]
    for name, expected in EXPECTED_GOLD.items():
        assert_rows_equal(lake.gold.read(name, JANUARY).drop("snapshot_date"), expected)


def test_gold_built_from_custom_dataset_or_plain_parquet_is_queryable_in_sql(
    spark, lake, tmp_path
):
    (tmp_path / "export.csv").write_text(EXAMPLE_CSV)
    options = ("--dataset", "national", "--snapshot-date", JANUARY)
    for command in [("bronze", tmp_path / "export.csv"), ("silver",), ("gold",)]:
        assert emberlake(lake, *command, *options) == 0
    lake.silver.read("national").drop("snapshot_date").write.parquet(
        f"{tmp_path}/plain/snapshot_date={FEBRUARY}"
    )
    assert (
        emberlake(
            lake, "gold", "--snapshot-date", FEBRUARY, "--silver", tmp_path / "plain"
        )
        == 0
    )

    lake.gold.view().register()
    top_emitters_sql = f"""
        SELECT snapshot_date, country FROM {TOP_EMITTERS} JOIN {DIM_COUNTRY} USING (snapshot_date, country_sk)
        WHERE year = 2021 AND rank = 1
    """
    assert_rows_equal(
        spark.sql(top_emitters_sql), [(JANUARY, "Aland"), (FEBRUARY, "Aland")]
    )


def test_cli_reports_failures(lake, tmp_path, capsys):
    (tmp_path / "export.csv").write_text("country,year\nAland,1500\n")
    assert emberlake(lake, "silver") == 1
    assert "no snapshot" in capsys.readouterr().err
    assert emberlake(lake, "run", tmp_path / "export.csv") == 1
    assert "stays in bronze. Check 'year_range' failed" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        emberlake(lake, "gold")


def test_gold_reflects_correction_and_rollback(spark, lake, tmp_path, capsys):
    def catch_up_and_get_top_co2():
        assert emberlake(lake, "catch-up") == 0
        return (
            lake.gold.read(TOP_EMITTERS, FEBRUARY)
            .filter("year = 2021 AND rank = 1")
            .first()
            .total_co2
        )

    write_bronze_snapshot(lake, JANUARY, EXAMPLE_CSV)
    assert emberlake(lake, "silver") == 0
    assert "10 rows, 6 columns" in capsys.readouterr().out
    issued_at = datetime(2025, 1, 20)
    write_table(
        tmp_path,
        "emission_corrections",
        [(1, issued_at, issued_at, "upsert", "Cimbria", 2021, "CIM", 500.0, 99.0)],
    )
    assert (
        emberlake(
            lake,
            "correct",
            tmp_path / "emission_corrections.parquet",
            "--snapshot-date",
            FEBRUARY,
        )
        == 0
    )
    assert catch_up_and_get_top_co2() == 99.0

    assert emberlake(lake, "roll-back", "--snapshot-date", MARCH, "--to", JANUARY) == 1
    assert (
        emberlake(lake, "roll-back", "--snapshot-date", FEBRUARY, "--to", JANUARY) == 0
    )
    assert catch_up_and_get_top_co2() == 12.0

    assert emberlake(lake, "status") == 0
    layer, name, day, location = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert (layer, name, day, spark.read.parquet(location).count()) == (
        "gold",
        FACT_EMISSIONS,
        str(FEBRUARY),
        10,
    )


def test_cli_backfills_raw_records_and_builds_history(spark, lake, tmp_path, capsys):
    schema = (
        "snapshot_date date, country string, year string, iso_code string, co2 string"
    )
    rows = [
        (JANUARY, "Borea", "2020", "BOR", "1"),
        *((FEBRUARY, "Aland", "2020", "ALA", co2) for co2 in ("2", "-2")),
    ]
    create_df(spark, schema, rows).write.parquet(str(tmp_path / "raw"))
    assert emberlake(lake, "backfill-silver", tmp_path / "raw") == 1
    assert f"{FEBRUARY} negative_co2" in capsys.readouterr().out
    assert [
        emberlake(lake, "quarantine", tmp_path / "raw"),
        emberlake(lake, "history"),
    ] == [0, 0]
    dimension_df = lake.gold.read(STABLE_DIMENSION).select(
        "country_sk", "country_id", "is_active"
    )
    assert_rows_equal(dimension_df, [(1, "BOR", False), (2, "ALA", True)])


def test_resumed_stream_keeps_original_surrogate_keys(spark, lake, tmp_path):
    def write_batch(correction_id, *codes):
        issued_at = datetime(2025, 2, correction_id)
        correction = (
            correction_id,
            issued_at,
            issued_at,
            "delete",
            None,
            2020,
            "BOR",
            None,
            None,
        )
        corrections_df = create_df(
            spark, STREAM_SCHEMAS["emission_corrections"], [correction]
        )
        corrections_df.write.mode("append").parquet(
            str(tmp_path / "emission_corrections.parquet")
        )
        write_table(
            tmp_path,
            "emissions_panel",
            [(JANUARY, code, 2020, code, *[None] * 11) for code in codes],
        )

    write_batch(1, "BOR")
    assert emberlake(lake, "stream", "stream_fact_lookup", "--data", tmp_path) == 0
    write_batch(2, "ALA", "BOR")
    changes_df = streams.stream_fact_lookup(
        spark, str(tmp_path), lake.root / "streams/stream_fact_lookup"
    )
    assert_rows_equal(
        changes_df.select("correction_id", "country_sk"), [(1, 1), (2, 1)]
    )


def test_cli_lists_catalog_queries_and_runs_them_by_name(
    spark, awkward_dir, tmp_path, capsys
):
    assert main(["queries"]) == 0
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert query_names == list(catalog.all_queries())
    output_path = str(tmp_path / "conflicts")
    assert (
        main(
            ["query", "code_conflicts", "--data", awkward_dir, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), audits_sql.CODE_CONFLICTS, awkward_dir
    )


def test_failed_snapshot_does_not_block_others(lake):
    write_bronze_snapshot(lake, JANUARY, "country,year\nAland,1500\n")
    write_bronze_snapshot(lake, FEBRUARY, "country,year\nAland,2020\n")
    write_bronze_snapshot(lake, MARCH, EXAMPLE_CSV)
    results = process_snapshots(lake, [JANUARY, FEBRUARY, MARCH])
    assert [(layer, failure and failure.rule) for _, layer, failure in results] == [
        ("bronze", "year_range"),
        ("silver", "required_columns"),
        ("gold", None),
    ]
    assert lake.gold.dates(FACT_EMISSIONS) == [MARCH]


def test_missing_snapshot_error_is_reported_with_other_results(lake):
    write_bronze_snapshot(lake, JANUARY, EXAMPLE_CSV)
    ingested, missing = process_snapshots(lake, [JANUARY, FEBRUARY])
    assert (ingested.reached, missing.reached) == ("gold", "bronze") and str(
        FEBRUARY
    ) in str(missing.failure)


def test_job_count_does_not_grow_with_snapshot_count(spark):
    def count_pipeline_jobs(num_snapshots):
        lake = Lake.fresh(spark)
        dates = [JANUARY + timedelta(day) for day in range(num_snapshots)]
        for day in dates:
            write_bronze_snapshot(lake, day, EXAMPLE_CSV)
        job_count = count_spark_jobs(spark, lambda: process_snapshots(lake, dates))
        assert lake.gold.dates(TOP_EMITTERS) == dates
        return job_count

    assert 10 < count_pipeline_jobs(30) <= count_pipeline_jobs(3) + 3


def test_catch_up_reprocesses_only_stale_snapshots(lake):
    for day in (JANUARY, FEBRUARY, MARCH):
        write_bronze_snapshot(lake, day, EXAMPLE_CSV)
    assert [result.reached for result in catch_up(lake)] == ["gold"] * 3
    assert catch_up(lake) == []

    write_bronze_snapshot(lake, JANUARY, EXAMPLE_CSV + "Aaland,2020,AAA,1,1,\n")
    run_silver(lake, MARCH)
    march_release_id = lake.silver.view().release_id("emissions", MARCH)
    assert get_pending_gold_dates(lake) == [MARCH]
    assert [result.snapshot_date for result in catch_up(lake)] == [JANUARY, MARCH]
    assert lake.gold.read(DIM_COUNTRY, JANUARY).count() == 5
    assert lake.silver.view().release_id("emissions", MARCH) == march_release_id


def test_interrupted_backfill_resumes_without_rewriting_completed_snapshots(
    spark, lake
):
    schema = "snapshot_date date, country string, year string, iso_code string, population string, co2 string"
    co2_by_date = {JANUARY: "1", FEBRUARY: "2", MARCH: "-3"}
    raw_df = create_df(
        spark,
        schema,
        [(day, "Aland", "2020", "ALA", "10", co2) for day, co2 in co2_by_date.items()],
    )

    def interrupt_in_february(name, dates):
        if name == FACT_EMISSIONS and dates == [FEBRUARY]:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        resume_backfill(lake, raw_df, progress=interrupt_in_february)
    for name in GOLD_TABLES:
        with pytest.raises(NoSnapshotError):
            lake.gold.read(name, FEBRUARY)
    assert_rows_equal(
        spark.read.parquet(f"{lake.gold.root}/{DIM_COUNTRY}"),
        [("ALA", "Aland", 1, JANUARY)],
    )
    january_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if str(JANUARY) in str(path)
    }
    silver_mtimes = get_file_mtimes(lake.silver.root)

    assert resume_backfill(lake, raw_df) == [FEBRUARY]
    assert get_file_mtimes(lake.root).items() >= january_mtimes.items()
    assert_rows_equal(
        spark.read.parquet(lake.gold.location(DIM_COUNTRY, FEBRUARY)),
        [("ALA", "Aland", 1)],
    )
    assert get_file_mtimes(lake.silver.root) == silver_mtimes
    assert_rows_equal(
        lake.gold.history(FACT_EMISSIONS),
        [(JANUARY, 1, 2020, 10.0, 1.0), (FEBRUARY, 1, 2020, 10.0, 2.0)],
    )
    assert resume_backfill(lake, raw_df) == []
