"""Input tables for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.model import DATASET
from emberlake.plans.bronze import ingest_downloads
from emberlake.sources.dates import get_latest_snapshot
from emberlake.sources.lake import Lake
from emberlake.sources.tables import read_table

# Fixed reference year for validation, so that query results do not depend on the run date.
CURRENT_YEAR = 2025
# Raw measure columns that are always typed as numeric, even if some cells contain non-numeric text.
MEASURE_TYPES = dict.fromkeys(("population", "gdp", "coal_co2"), "double")


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all download attempts for the publisher's CSV files."""
    return read_table(spark, data_dir, "source_files")


def create_lake_with_emission_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a new lake and ingest the current files of the emissions dataset into Bronze."""
    lake = Lake.fresh(spark)
    ingest_downloads(
        lake, read_downloads(spark, data_dir).filter(F.col("dataset") == DATASET)
    )
    return lake


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of several Bronze snapshots, split into columns but not cleaned."""
    return read_table(spark, data_dir, "raw_emissions")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all typed Silver snapshots."""
    return read_table(spark, data_dir, "emissions_panel")


def read_latest_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest Silver snapshot."""
    return get_latest_snapshot(silver(spark, data_dir))


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections feed of country-year upserts and deletes."""
    return read_table(spark, data_dir, "emission_corrections")
