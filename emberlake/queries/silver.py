"""Queries that clean and validate raw records and update stored Silver snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.analytics import checks
from emberlake.functions.numeric import measure, total
from emberlake.model import DATASET, SNAPSHOT
from emberlake.operators.cleaning import conform_to_schema
from emberlake.plans.corrections import publish_corrected_snapshot
from emberlake.plans.refresh import YearlyTotalsStore, refresh_monthly
from emberlake.plans.silver import (
    backfill_silver,
    publish_with_quarantine,
    quarantine_table_name,
    roll_back,
    run_silver,
)
from emberlake.queries import inputs
from emberlake.queries.inputs import CURRENT_YEAR, MEASURE_TYPES
from emberlake.sources.dates import (
    resolve_snapshot_date,
    get_latest_date,
    filter_snapshot,
    list_table_dates,
)
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import scratch_folder
from emberlake.sources.tables import read_table

_MAIN_COLUMNS = (
    "snapshot_date date, country string, year bigint, iso_code string, continent string, "
    "population double, gdp double, co2 double, coal_co2 double, note string"
)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest Bronze emissions snapshot to Silver, and return its main columns."""
    lake = inputs.create_lake_with_emission_files(spark, data_dir)
    day = run_silver(lake, current_year=CURRENT_YEAR)
    return conform_to_schema(lake.silver.read(DATASET, day), _MAIN_COLUMNS)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw snapshots that pass the quality gate, and report each snapshot's outcome and written totals."""
    lake = Lake.fresh(spark)
    outcomes = backfill_silver(
        lake,
        inputs.read_raw_records(spark, data_dir),
        DATASET,
        CURRENT_YEAR,
        MEASURE_TYPES,
    )
    silver = lake.silver.view().read(DATASET, or_empty=_MAIN_COLUMNS)
    write_stats = silver.groupBy(SNAPSHOT).agg(
        F.count("*").alias("rows_written"), F.sum("co2").alias("total_co2")
    )
    return outcomes.join(write_stats, SNAPSHOT, "left").na.fill(0)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid raw records, and return the quarantined records with their rejection reasons."""
    lake = Lake.fresh(spark)
    publish_with_quarantine(
        lake,
        inputs.read_raw_records(spark, data_dir),
        DATASET,
        CURRENT_YEAR,
        MEASURE_TYPES,
    )
    return lake.silver.history(quarantine_table_name()).select(
        "record_id", SNAPSHOT, "reason", "country", "year", "co2"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each quality check in each raw snapshot, before and after cleaning."""
    return checks.quality_gate_report(
        inputs.read_raw_records(spark, data_dir), CURRENT_YEAR
    )


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each configured quality rule against each Silver snapshot."""
    return checks.configured_rules_report(
        inputs.silver(spark, data_dir), read_table(spark, data_dir, "quality_rules")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows and emissions that each raw snapshot loses in cleaning and gains from key lookup fan-out."""
    return checks.reconcile_layers(inputs.read_raw_records(spark, data_dir))


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all Silver snapshots partitioned by year, roll the latest back to the previous one, and return totals."""
    lake = Lake.fresh(spark)
    silver = inputs.silver(spark, data_dir)
    dates = list_table_dates(silver)
    with lake.silver.release(dates) as release:
        release.write(DATASET, silver, partition_by=["year"])
    latest_date = resolve_snapshot_date(dates, None, DATASET)
    roll_back(
        lake, latest_date, max(dates[:-1], default=latest_date), partition_by=["year"]
    )
    grouped_by_year = lake.silver.history(DATASET).groupBy(SNAPSHOT, "year")
    return grouped_by_year.agg(
        F.count("*").alias("row_count"), total(measure("co2")).alias("total_co2")
    )


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the latest Silver snapshot, and publish the result as the next day's snapshot."""
    lake = Lake.fresh(spark)
    silver = inputs.silver(spark, data_dir)
    day = get_latest_date(silver)
    corrections = inputs.corrections(spark, data_dir)
    publish_corrected_snapshot(
        lake,
        filter_snapshot(silver, day),
        corrections,
        day + timedelta(days=1),
        CURRENT_YEAR,
    )
    return lake.silver.read(DATASET).select(
        "country", "year", "iso_code", "population", "co2", "correction_id"
    )


def yearly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored yearly totals of the latest Silver snapshot after each monthly batch of corrections."""
    store = YearlyTotalsStore(scratch_folder(spark, "yearly-totals"), CURRENT_YEAR)
    return refresh_monthly(
        store,
        inputs.read_latest_silver(spark, data_dir),
        inputs.corrections(spark, data_dir),
    )
