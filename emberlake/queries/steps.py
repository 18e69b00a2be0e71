"""Individual pipeline steps, run in isolation to inspect their effect on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.analytics.series import yearly_totals
from emberlake.functions import numeric
from emberlake.model import (
    DATASET,
    EMISSIONS_BY_SNAPSHOT,
    FIRST_YEAR,
    REQUIRED_COLUMNS,
    SNAPSHOT,
)
from emberlake.operators import cleaning, ordering, quality
from emberlake.operators.star import build_dimension, lookup_surrogate_key
from emberlake.plans import gate
from emberlake.plans.silver import KNOWN_TYPES, clean, validate_snapshots
from emberlake.queries import inputs
from emberlake.queries.inputs import CURRENT_YEAR, MEASURE_TYPES
from emberlake.sources.csv_table import read_csv
from emberlake.sources.dates import get_latest_date, filter_snapshot, list_table_dates
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import stage


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main columns of the latest Bronze snapshot, typed but not yet cleaned."""
    bronze = inputs.create_lake_with_emission_files(spark, data_dir).bronze
    raw_df = read_csv(bronze.read(DATASET, [bronze.resolve(DATASET)]), KNOWN_TYPES)
    return cleaning.conform_to_schema(
        raw_df,
        "country string, year double, iso_code string, population double, co2 double",
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw snapshot."""
    return cleaning.shape(
        inputs.read_raw_records(spark, data_dir).drop("record_id"), by=[SNAPSHOT]
    )


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and parsed year. The parsed year is null unless it is a whole number."""
    years_df = inputs.read_raw_records(spark, data_dir).select(
        "record_id", F.col("year").alias("year_text"), "year"
    )
    return cleaning.coerce_integer(years_df, "year", strict=False)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records that are missing a country or year."""
    parsed_df = gate.parse_checked_columns(inputs.read_raw_records(spark, data_dir))
    return cleaning.drop_incomplete(parsed_df, REQUIRED_COLUMNS).select(
        "record_id", SNAPSHOT, *REQUIRED_COLUMNS
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw snapshot has at least one row after cleaning."""
    return _run_checks(spark, data_dir, quality.not_empty(gate.has_required_fields()))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null countries and null years in each raw snapshot."""
    return _run_checks(spark, data_dir, *map(quality.not_null, REQUIRED_COLUMNS))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows with an out-of-range year in each raw snapshot."""
    return _run_checks(
        spark,
        data_dir,
        quality.in_range("year", FIRST_YEAR, CURRENT_YEAR, gate.has_required_fields()),
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows with negative emissions in each raw snapshot."""
    return _run_checks(
        spark, data_dir, quality.non_negative("co2", gate.has_required_fields())
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate and return the outcome for each raw snapshot without writing anything."""
    return validate_snapshots(inputs.read_raw_records(spark, data_dir), CURRENT_YEAR)


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed rows of the raw snapshots that pass the quality gate."""
    passing_dates = list_table_dates(
        quality_gate(spark, data_dir).filter(F.col("outcome") == gate.PUBLISHED)
    )
    return clean(
        inputs.read_raw_records(spark, data_dir).filter(
            F.col(SNAPSHOT).isin(passing_dates)
        ),
        MEASURE_TYPES,
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all Silver snapshots and read back only the latest."""
    store = Lake.fresh(spark).silver
    silver_df = numeric.nan_to_null(inputs.silver(spark, data_dir))
    with store.release(list_table_dates(silver_df)) as release:
        release.write(DATASET, silver_df)
    return store.read(DATASET)


def parquet_sink(
    spark: SparkSession, data_dir: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write the latest Silver snapshot as Parquet and read it back."""
    store = Lake.fresh(spark).silver
    silver_df = numeric.nan_to_null(inputs.silver(spark, data_dir))
    latest_date = get_latest_date(silver_df)
    store.write(
        DATASET, filter_snapshot(silver_df, latest_date), latest_date, partition_by
    )
    return store.read(DATASET, latest_date)


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest Silver snapshot partitioned by year and read it back in its original column order."""
    return parquet_sink(spark, data_dir, partition_by=("year",))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, assigning surrogate keys independently within each Silver snapshot."""
    return build_dimension(inputs.silver(spark, data_dir), EMISSIONS_BY_SNAPSHOT)


def surrogate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Silver row's country and year with every surrogate key for its ISO code in the same snapshot."""
    silver_df = inputs.silver(spark, data_dir).select(
        SNAPSHOT, "iso_code", "country", "year"
    )
    return lookup_surrogate_key(
        silver_df, stage(surrogate_key(spark, data_dir)), EMISSIONS_BY_SNAPSHOT
    )


def dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ISO codes that report emissions within each year of the latest snapshot."""
    totals_df = yearly_totals(inputs.read_latest_silver(spark, data_dir))
    return ordering.add_dense_rank(
        totals_df, ["year"], "total_co2", spread_by=["iso_code"]
    )


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the years with the ``n`` highest totals for each ISO code."""
    return ordering.top_n_per_group(
        yearly_totals(inputs.read_latest_silver(spark, data_dir)),
        ["iso_code"],
        "total_co2",
        n,
    )


def round_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ISO code's yearly total, both unrounded and rounded to two decimal places for publication."""
    totals_df = yearly_totals(inputs.read_latest_silver(spark, data_dir))
    return totals_df.withColumn(
        "published_co2", numeric.round_scaled(F.col("total_co2"), 2)
    )


def _run_checks(spark: SparkSession, data_dir: str, *rules: quality.Rule) -> DataFrame:
    return quality.quality_report(
        gate.parse_checked_columns(inputs.read_raw_records(spark, data_dir)),
        rules,
        by=[SNAPSHOT],
    )
