"""Test writing, overwriting and reading snapshots."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from emberlake import Lake, NoSnapshotError
from emberlake.analytics.inventory import plan_retention
from emberlake.session import run_concurrently
from emberlake.sources.folder import Folder
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    get_file_mtimes,
    local,
    write_bronze_snapshot,
    create_df,
)
from tests.comparison import assert_rows_equal

SCHEMA = "key bigint, year bigint, co2 double"
SNAPSHOT_SCHEMA = f"snapshot_date date, {SCHEMA}"


def test_rerun_fully_overwrites_only_target_snapshot(spark, lake):
    rows = [(day, 1, year, 1.0) for day in (JANUARY, FEBRUARY) for year in (2020, 2021)]
    with lake.gold.release([JANUARY, FEBRUARY]) as release:
        release.write(
            "fact", create_df(spark, SNAPSHOT_SCHEMA, rows), partition_by=["year"]
        )
    january_dir = local(lake.gold.root) / "fact" / f"snapshot_date={JANUARY}"
    january_mtimes = get_file_mtimes(january_dir)
    old_release_id = lake.gold.view().release_id("fact", FEBRUARY)

    lake.gold.write(
        "fact",
        create_df(spark, SCHEMA, [(2, 2021, 5.0)]),
        FEBRUARY,
        partition_by=["year"],
    )
    assert_rows_equal(lake.gold.history("fact"), [*rows[:2], (FEBRUARY, 2, 2021, 5.0)])
    assert get_file_mtimes(january_dir) == january_mtimes
    assert_rows_equal(
        spark.read.parquet(f"{lake.root}/gold/fact/snapshot_date={FEBRUARY}"),
        [(2, 5.0, 2021)],
    )
    assert spark.read.parquet(f"{lake.root}/gold/fact").count() == 3
    unreferenced = lake.gold.unreferenced()
    assert len(unreferenced) == 2 and all(
        f"{FEBRUARY}/release={old_release_id}" in folder for folder in unreferenced
    )


@pytest.mark.parametrize("rows", [[], [(JANUARY, 1, 2020, 1.0)]])
@pytest.mark.parametrize("dates", [[JANUARY], [JANUARY, FEBRUARY]])
def test_partitioned_snapshots_preserve_column_order_and_types(
    spark, lake, dates, rows
):
    input_df = create_df(spark, SNAPSHOT_SCHEMA, rows)
    with lake.gold.release(dates) as release:
        release.write("fact", input_df, partition_by=["year"])
    assert lake.gold.dates("fact") == dates
    assert (
        lake.gold.read("fact").dtypes
        == lake.gold.history("fact").dtypes
        == input_df.dtypes
    )
    assert_rows_equal(lake.gold.history("fact"), rows)
    assert sum(
        spark.read.parquet(lake.gold.location("fact", day)).select("year").count()
        for day in dates
    ) == len(rows)


def test_published_snapshot_is_plain_parquet(spark, lake):
    lake.gold.write(
        "fact",
        create_df(spark, SCHEMA, [(1, 2020, 1.0)]),
        JANUARY,
        partition_by=["year"],
    )
    location = lake.gold.location("fact", JANUARY)
    assert [path.name for path in local(location).glob("year=*")] == ["year=2020"]
    assert_rows_equal(spark.read.parquet(location), [(1, 1.0, 2020)])


def test_failed_release_leaves_snapshots_unchanged(spark, lake):
    lake.gold.write("fact", create_df(spark, SCHEMA, [(1, 2020, 1.0)]), JANUARY)
    with pytest.raises(ZeroDivisionError), lake.gold.release(
        [JANUARY, FEBRUARY]
    ) as release:
        release.write(
            "fact",
            create_df(
                spark,
                SNAPSHOT_SCHEMA,
                [(JANUARY, 2, 2020, 2.0), (FEBRUARY, 2, 2020, 2.0)],
            ),
        )
        raise ZeroDivisionError
    assert_rows_equal(lake.gold.history("fact"), [(JANUARY, 1, 2020, 1.0)])
    with pytest.raises(NoSnapshotError):
        lake.gold.read("fact", FEBRUARY)


def test_concurrent_writers_leave_one_complete_release_per_date(spark, lake):
    def publish(run_id):
        df = create_df(
            spark,
            SNAPSHOT_SCHEMA,
            [
                (day, run_id, year, 1.0)
                for day in (JANUARY, FEBRUARY)
                for year in (2020, 2021)
            ],
        )
        with lake.gold.release([JANUARY, FEBRUARY]) as release:
            release.write_all({"one": df, "other": df})

    run_concurrently(spark, publish, range(4))
    view = lake.gold.view()
    union_df = view.read("one").union(view.read("other"))
    counts_df = union_df.groupBy("snapshot_date").agg(
        F.count("*"), F.count_distinct("key")
    )
    assert_rows_equal(counts_df, [(JANUARY, 4, 1), (FEBRUARY, 4, 1)])
    assert (
        spark.read.parquet(f"{lake.gold.root}/one")
        .select(union_df.columns)
        .exceptAll(view.read("other"))
        .isEmpty()
    )


def test_history_merges_schemas_across_snapshots(spark, lake):
    lake.silver.write(
        "t", create_df(spark, "whole bigint, odd double", [(1, 1.5)]), JANUARY
    )
    lake.silver.write(
        "t", create_df(spark, "odd string, whole double", [("many", 2.5)]), FEBRUARY
    )
    lake.silver.write("t", create_df(spark, "odd boolean, new int", [(True, 3)]), MARCH)
    expected = [
        (JANUARY, 1.0, "1.5", None),
        (FEBRUARY, 2.5, "many", None),
        (MARCH, None, "true", 3),
    ]
    assert_rows_equal(lake.silver.history("t"), expected)


def test_root_path_allows_glob_characters(spark, tmp_path):
    lake = Lake(spark, tmp_path / "my lake [é]{1}%20")
    lake.gold.write(
        "fact",
        create_df(spark, SCHEMA, [(1, 2020, 1.0)]),
        JANUARY,
        partition_by=["year"],
    )
    assert_rows_equal(lake.gold.read("fact"), [(JANUARY, 1, 2020, 1.0)])


@pytest.mark.parametrize(
    ("name", "day"),
    [("../fact", "2025-01-01"), ("fact", "../2025"), ("fact", "2025-02-30")],
)
def test_write_rejects_invalid_table_names_and_dates(spark, lake, name, day):
    with pytest.raises(ValueError):
        lake.gold.write(name, create_df(spark, SCHEMA, []), day)
    assert not get_file_mtimes(lake.root)


def test_pinned_view_reads_superseded_snapshot_until_expiry(spark, lake):
    lake.silver.write("t", spark.range(1), JANUARY)
    pinned_view = lake.silver.view()
    lake.silver.write("t", spark.range(2), JANUARY)
    assert (pinned_view.read("t").count(), lake.silver.read("t").count()) == (1, 2)
    lake.silver.expire(timedelta(0))
    with pytest.raises(NoSnapshotError, match="expired"):
        pinned_view.read("t")


def test_expire_respects_grace_period_and_deletes_only_own_unreferenced_output(
    spark, lake
):
    Lake(spark, lake.root).silver.write("t", spark.range(1), JANUARY)
    lake.silver.write("t", spark.range(2), JANUARY)
    other_writer_dirs = lake.silver.unreferenced()
    lake.silver.write("t", spark.range(3), JANUARY)
    assert lake.silver.expire(timedelta(hours=1)) == []
    assert len(lake.silver.expire(timedelta(0))) == 1
    assert (
        lake.silver.unreferenced() == other_writer_dirs
        and lake.silver.read("t").count() == 3
    )


def test_recovers_from_crash_between_commit_and_move(spark, lake):
    lake.silver.write("t", spark.range(1), JANUARY)
    with patch.object(Folder, "move_to", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        lake.silver.write("t", spark.range(2), JANUARY)
    location = lake.silver.location("t", JANUARY)
    assert (lake.silver.read("t").count(), spark.read.parquet(location).count()) == (
        2,
        1,
    )
    lake.finish_moves()
    assert spark.read.parquet(location).count() == 2


def test_view_reads_one_manifest_per_date_regardless_of_run_count(spark, lake):
    for name in ("a", "b", "a", "c"):
        lake.silver.write(name, spark.range(1), JANUARY)
    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as read_text_spy:
        assert lake.silver.view().tables() == ["a", "b", "c"]
    assert read_text_spy.call_count == 1


def test_object_listing_accounts_for_all_stored_bytes(spark, lake):
    write_bronze_snapshot(lake, JANUARY, "a\n")
    for store, name in [
        (lake.silver, "emissions"),
        (lake.silver, "emissions"),
        (lake.gold, "fact_emissions"),
    ]:
        store.write(name, spark.range(5), JANUARY)
    stored_bytes = sum(
        path.stat().st_size
        for path in get_file_mtimes(lake.root)
        if path.suffix in (".csv", ".parquet")
    )
    assert plan_retention(lake.objects()).first().total_bytes == stored_bytes
