"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from emberlake import backfill_gold
from emberlake.analytics.rollups import totals_between_years
from emberlake.model import FACT_EMISSIONS
from emberlake.operators.joins import join_skewed, with_group_aggregates
from emberlake.operators.metrics import entity_totals, rank_entities
from emberlake.operators.star import build_dimension, build_fact
from emberlake.plans.corrections import apply_corrections
from emberlake.plans.silver import to_silver
from emberlake.queries import inputs, reports, silver
from emberlake.session import default_settings
from emberlake.sources import csv_table
from emberlake.sources.scratch import CHECKPOINT_SETTING, scratch_folder, stage, staged
from tests.builders import (
    JANUARY,
    get_executed_plan,
    local,
    write_bronze_snapshot,
    create_df,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which two thirds of the rows share one ISO code and year."""
    is_hot = F.col("id") % 3 > 0
    code = F.when(is_hot, "HOT").otherwise((F.col("id") % 3000).cast("string"))
    year = F.when(is_hot, 2020).otherwise(2000 + F.col("id") % 20)
    return spark.range(90_000, numPartitions=8).select(
        code.alias("country"),
        year.alias("year"),
        code.alias("iso_code"),
        F.sqrt("id").alias("co2"),
    )


@pytest.fixture
def unaided(spark):
    """Disable AQE skew join optimization."""
    with default_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield


def assert_balanced_partitions(df, expected_count):
    sizes = df.select(F.spark_partition_id().alias("task")).toPandas().value_counts()
    assert sizes.sum() == expected_count and sizes.max() < 0.4 * expected_count


def test_year_range_query_prunes_partitions_and_columns(spark, lake, awkward_dir):
    backfill_gold(lake, inputs.silver(spark, awkward_dir), tables=[FACT_EMISSIONS])
    plan = get_executed_plan(totals_between_years(lake.gold.view(), 2000, 2020))
    assert re.search(
        r"PartitionFilters: \[.*year#\d+L >= 2000.*year#\d+L <= 2020", plan
    )
    assert "ReadSchema: struct<country_sk:bigint,co2:double>" in plan


def test_latest_snapshot_filter_is_pushed_down(spark, awkward_dir):
    plan = get_executed_plan(reports.emissions_growth(spark, awkward_dir))
    assert "EqualTo(snapshot_date,2025-05-01)" in plan
    assert (
        "ReadSchema: struct<snapshot_date:date,year:bigint,iso_code:string,co2:double>"
        in plan
    )


def get_cleaning_plan(lake, repeats):
    write_bronze_snapshot(
        lake,
        JANUARY,
        "country,year,co2\n" + '"Aland",2020,1\n' * repeats + '"Two\nlines",2020,1\n',
    )
    return get_executed_plan(
        to_silver(
            csv_table.parse_raw_cells(
                lake.bronze.read("emissions"), ["country", "year", "co2"]
            )
        )
    )


@pytest.mark.parametrize("repeats", [1, 350_000])
def test_csv_cleaning_avoids_shuffles_and_python_udfs(lake, repeats):
    assert not re.search(
        r"\bExchange|Shuffle|Python|Arrow", get_cleaning_plan(lake, repeats)
    )


def test_small_files_are_packed_into_few_partitions(spark, lake):
    write_bronze_snapshot(lake, JANUARY, *["country,year\nAland,2020\n"] * 900)
    partition_ids = (
        lake.bronze.read("emissions")
        .where("NOT is_header")
        .select(F.spark_partition_id())
        .collect()
    )
    assert (
        len(partition_ids) == 900
        and len(set(partition_ids)) <= spark.sparkContext.defaultParallelism
    )


def test_quality_report_evaluates_all_rules_in_one_scan(spark, awkward_dir):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet",
                get_executed_plan(silver.quality_report(spark, awkward_dir)),
                re.M,
            )
        )
        == 1
    )


def test_small_dimension_is_broadcast(hot_rows):
    plan = get_executed_plan(build_fact(hot_rows, stage(build_dimension(hot_rows))))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


@pytest.mark.usefixtures("as_if_large", "unaided")
@pytest.mark.parametrize("hot_code", ["HOT", None])
def test_hot_key_is_split_when_dimension_is_too_large_to_broadcast(hot_rows, hot_code):
    df = hot_rows.replace("HOT", hot_code, subset=["iso_code"])
    fact_df = build_fact(df, stage(build_dimension(df)))
    assert "Broadcast" not in get_executed_plan(fact_df)
    assert_balanced_partitions(fact_df, 90_000)


@pytest.mark.usefixtures("as_if_large")
def test_group_aggregates_use_skew_join_for_hot_key(hot_rows):
    assert "skew=true" in get_executed_plan(
        with_group_aggregates(stage(hot_rows), ["iso_code"], least=F.min("co2"))
    )


@pytest.mark.usefixtures("as_if_large", "unaided")
def test_apply_corrections_splits_hot_key_across_partitions(hot_rows):
    corrections_df = stage(
        hot_rows.select(
            "iso_code", "year", F.lit("delete").alias("change_kind")
        ).distinct()
    )
    assert apply_corrections(hot_rows, corrections_df).isEmpty()
    assert_balanced_partitions(
        apply_corrections(hot_rows, corrections_df.where(F.col("iso_code") != "HOT")),
        60_000,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, hot_rows, how):
    df = hot_rows.replace("3", None, subset=["iso_code"])
    join_keys = ["iso_code", "year"]
    labels = [
        ("HOT", 2020, "a"),
        ("HOT", 2020, "b"),
        ("6", 2006, "c"),
        (None, 2003, "d"),
        ("NONE", 2020, "e"),
    ]
    labels_df = stage(
        create_df(spark, "iso_code string, year int, label string", labels)
    )
    assert_rows_equal(
        join_skewed(df, labels_df, join_keys, how),
        list(map(tuple, df.join(labels_df, join_keys, how).collect())),
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_year_partition_is_written_by_multiple_tasks(lake, hot_rows):
    lake.silver.write("emissions", hot_rows, JANUARY, partition_by=["year"])
    assert (
        len(
            list(
                local(lake.silver.location("emissions", JANUARY)).glob(
                    "year=2020/*.parquet"
                )
            )
        )
        > 4
    )


def test_small_table_is_written_in_parallel_with_one_file_per_year(lake, hot_rows):
    lake.silver.write("emissions", stage(hot_rows), JANUARY, partition_by=["year"])
    files = list(
        local(lake.silver.location("emissions", JANUARY)).glob("year=*/*.parquet")
    )
    assert len(files) == 21 and len({path.name for path in files}) > 1


@pytest.mark.usefixtures("as_if_large")
def test_partitioning_is_deterministic_after_shuffle_output_loss(spark, hot_rows):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    fact_df = build_fact(hot_rows, stage(build_dimension(hot_rows)))
    for result_df in (fact_df, rank_entities(entity_totals(fact_df))):
        tagged_df = result_df.withColumn("task", F.spark_partition_id())
        first_attempt = list(map(tuple, tagged_df.collect()))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_rows_equal(tagged_df, first_attempt)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert local(scratch_folder(spark, "test")).parent == local(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_staged_context_removes_only_its_own_directory(spark):
    retained_df = stage(spark.range(3))
    checkpoint_dir = local(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.iterdir())
    with staged(retained_df) as staged_df:
        assert (
            staged_df.count() == 3
            and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and retained_df.count() == 3


def test_default_settings_preserves_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_filter_does_not_reparse_records(lake):
    # The split appears once in the initial AQE plan and once in the final plan.
    assert get_cleaning_plan(lake, 1).count("split(record#") == 2
