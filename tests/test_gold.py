"""Tests for the star schema, its aggregates and the Gold jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberlake import NoSnapshotError, QualityError, backfill_gold, run_gold
from emberlake.model import (
    DIM_COUNTRY,
    FACT_EMISSIONS,
    GLOBAL_BY_YEAR,
    PER_CAPITA,
    TOP_EMITTERS,
)
from emberlake.operators import metrics
from emberlake.operators.star import build_dimension, build_fact
from emberlake.queries import inputs
from emberlake.plans.medallion import get_pending_gold_dates
from tests.builders import (
    FEBRUARY,
    JANUARY,
    SILVER_SCHEMA,
    get_file_mtimes,
    local,
    create_df,
)
from tests.comparison import assert_rows_equal

BOREA = ("Borea", 2020, "BOR", 10.0, 2.0)
ALAND = ("Aland", 2020, "ALA", 10.0, 1.0)


def get_emissions_by_code(gold):
    joined_df = gold.read(FACT_EMISSIONS).join(
        gold.read(DIM_COUNTRY), "country_sk", "left"
    )
    return dict(joined_df.groupBy("country_id").agg(F.sum("co2")).collect())


def test_iso_code_with_two_names_fans_out_fact_rows(spark):
    silver_df = create_df(
        spark,
        SILVER_SCHEMA,
        [ALAND, ("Åland", 2021, "ALA", 1.0, 3.0), ("World", 2020, None, 1.0, 9.0)],
    )
    dimension_df = build_dimension(silver_df)
    assert_rows_equal(dimension_df, [("ALA", "Aland", 1), ("ALA", "Åland", 2)])
    expected = [
        (1, 2020, 1.0),
        (2, 2020, 1.0),
        (1, 2021, 3.0),
        (2, 2021, 3.0),
        (None, 2020, 9.0),
    ]
    assert_rows_equal(build_fact(silver_df, dimension_df).drop("population"), expected)


def test_extra_columns_pass_through_to_fact_table(spark):
    schema = f"`a.b` string, {SILVER_SCHEMA}, continent string, sites array<int>"
    silver_df = create_df(spark, schema, [("x", *ALAND, "N", [1])])
    fact_df = build_fact(silver_df, build_dimension(silver_df))
    assert fact_df.columns == [
        "country_sk",
        "year",
        "a.b",
        "population",
        "co2",
        "sites",
    ]
    assert_rows_equal(fact_df, [(1, 2020, "x", 10.0, 1.0, [1])])


def test_aggregating_before_key_lookup_matches_aggregating_fact_table(
    spark, awkward_dir
):
    silver_df = inputs.read_latest_silver(spark, awkward_dir)
    dimension_df = build_dimension(silver_df)
    preaggregated_df = build_fact(metrics.entity_totals(silver_df), dimension_df)
    fact_totals_df = metrics.entity_totals(build_fact(silver_df, dimension_df)).select(
        *preaggregated_df.columns
    )
    assert_rows_equal(
        preaggregated_df, [tuple(row) for row in fact_totals_df.collect()]
    )


def test_top_ten_includes_ties(spark):
    rows = [(13, 2020, 3.0), *((k, 2020, k) for k in range(1, 13))]
    fact_df = create_df(spark, "country_sk bigint, year bigint, co2 double", rows)
    ranks = [
        row["rank"]
        for row in metrics.top_entities(metrics.entity_totals(fact_df)).collect()
    ]
    assert sorted(ranks) == [*range(1, 11), 10]


def test_units_can_be_converted_before_rounding(spark):
    fact_df = create_df(
        spark,
        "country_sk bigint, year bigint, population bigint, co2 double",
        [(1, 2020, 10**7, 4.0)],
    )
    assert (
        metrics.per_capita(metrics.entity_totals(fact_df)).first().co2_per_capita == 0
    )
    assert (
        metrics.per_capita(metrics.entity_totals(fact_df), scale=1000)
        .first()
        .co2_per_capita
        == 0.0004
    )


def test_missing_columns_are_reported_before_any_write(spark, lake):
    lake.silver.write(
        "emissions",
        create_df(spark, "country string, year bigint", [("Aland", 2020)]),
        JANUARY,
    )
    with pytest.raises(QualityError, match="co2, iso_code, population"):
        run_gold(lake, JANUARY)
    assert not get_file_mtimes(lake.gold.root)


def test_run_gold_raises_on_missing_snapshot(spark, lake):
    lake.silver.write("emissions", create_df(spark, SILVER_SCHEMA, [ALAND]), JANUARY)
    with pytest.raises(NoSnapshotError):
        run_gold(lake, FEBRUARY)
    with pytest.raises(NoSnapshotError):
        run_gold(lake, FEBRUARY, silver=lake.silver.history("emissions"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("whole_history", [False, True])
def test_gold_tables_are_written_in_sorted_order(
    spark, lake, awkward_dir, whole_history
):
    silver_df = inputs.silver(spark, awkward_dir)
    if whole_history:
        backfill_gold(lake, silver_df)
    else:
        run_gold(lake, FEBRUARY, silver_df)
    sort_keys_by_table = {
        DIM_COUNTRY: ["country_sk"],
        GLOBAL_BY_YEAR: ["year"],
        TOP_EMITTERS: ["year", "rank"],
        PER_CAPITA: ["year", "country_sk"],
    }
    for table_name, sort_keys in sort_keys_by_table.items():
        files = sorted(
            local(lake.gold.location(table_name, FEBRUARY)).glob("*.parquet")
        )
        key_values = [
            [row[c] for c in sort_keys]
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(key_values) > 10 and key_values == sorted(key_values), table_name


def test_backfill_uses_per_snapshot_schema_and_surrogate_keys(spark, lake):
    lake.silver.write("emissions", create_df(spark, SILVER_SCHEMA, [BOREA]), JANUARY)
    with_continent_df = create_df(
        spark, f"{SILVER_SCHEMA}, continent string", [(*ALAND, "North"), (*BOREA, None)]
    )
    lake.silver.write("emissions", with_continent_df, FEBRUARY)
    backfill_gold(lake, tables=[DIM_COUNTRY])
    assert_rows_equal(
        lake.gold.read(DIM_COUNTRY, JANUARY), [(JANUARY, "BOR", "Borea", 1)]
    )
    expected = [
        (FEBRUARY, "ALA", "Aland", "North", 1),
        (FEBRUARY, "BOR", "Borea", None, 2),
    ]
    assert_rows_equal(lake.gold.read(DIM_COUNTRY), expected)


def test_partial_rebuild_leaves_no_stale_surrogate_keys(spark, lake):
    lake.silver.write("emissions", create_df(spark, SILVER_SCHEMA, [BOREA]), JANUARY)
    run_gold(lake, JANUARY, tables=[FACT_EMISSIONS])
    lake.silver.write(
        "emissions", create_df(spark, SILVER_SCHEMA, [ALAND, BOREA]), JANUARY
    )
    run_gold(lake, JANUARY, tables=[GLOBAL_BY_YEAR])
    assert get_emissions_by_code(lake.gold.view()) == {"ALA": 1.0, "BOR": 2.0}


def test_readers_have_snapshot_isolation_while_rerun_reassigns_keys(spark, lake):
    old_totals = {"BOR": 2.0}
    new_totals = {"ALA": 1.0, "BOR": 2.0}
    lake.silver.write("emissions", create_df(spark, SILVER_SCHEMA, [BOREA]), JANUARY)
    run_gold(lake, JANUARY)
    view_before_rerun = lake.gold.view()
    lake.silver.write(
        "emissions", create_df(spark, SILVER_SCHEMA, [ALAND, BOREA]), JANUARY
    )

    observed_totals = []
    with ThreadPoolExecutor(1) as pool:
        rerun = pool.submit(run_gold, lake, JANUARY)
        while not rerun.done():
            observed_totals.append(get_emissions_by_code(lake.gold.view()))
        rerun.result()
    assert observed_totals[0] == old_totals and all(
        totals in (old_totals, new_totals) for totals in observed_totals
    )
    assert get_emissions_by_code(lake.gold.view()) == new_totals
    assert get_emissions_by_code(view_before_rerun) == old_totals


def test_full_run_during_partial_run_does_not_mix_releases(spark, lake):
    def simulate_concurrent_run(table_name, dates):
        if table_name == TOP_EMITTERS:
            updated_df = create_df(
                spark, SILVER_SCHEMA, [("Aaland", 2020, "AAA", 1.0, 1.0), ALAND]
            )
            lake.silver.write("emissions", updated_df, JANUARY)
            run_gold(lake, JANUARY)

    lake.silver.write("emissions", create_df(spark, SILVER_SCHEMA, [ALAND]), JANUARY)
    run_gold(lake, JANUARY, tables=[TOP_EMITTERS], progress=simulate_concurrent_run)
    gold = lake.gold.view()
    assert (
        len({gold.release_id(table_name, JANUARY) for table_name in gold.tables()}) == 1
    )
    assert get_pending_gold_dates(lake) == [JANUARY]
