"""Queries that ingest downloads and inspect a lake's CSV exports and object listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import exports, inventory
from emberlake.model import DATASET
from emberlake.plans.bronze import current_files, ingest_downloads
from emberlake.queries import inputs
from emberlake.sources.lake import Lake
from emberlake.sources.tables import read_table

OVERLONG_RECORDS = "overlong_records"

_SCANNED_COLUMNS = {
    "country": "string",
    "year": "string",
    "iso_code": "string",
    "continent": "string",
    "population": "double",
    "co2": "double",
}


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all current downloads into Bronze and return metadata for the stored files."""
    return ingest_downloads(Lake.fresh(spark), inputs.read_downloads(spark, data_dir))


def csv_scan_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Bronze emissions snapshots as one table, writing records with too many fields to a separate table."""
    lake = inputs.create_lake_with_emission_files(spark, data_dir)
    files_df = lake.bronze.read(DATASET)
    with lake.silver.release(lake.bronze.dates(DATASET)) as release:
        release.write(OVERLONG_RECORDS, exports.overlong_records(files_df))
    return exports.align_records(files_df, _SCANNED_COLUMNS).drop("dataset")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export from all of its records."""
    return exports.infer_export_types(
        current_files(inputs.read_downloads(spark, data_dir))
    )


def csv_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and ragged records in each export."""
    return exports.profile_export_shapes(
        current_files(inputs.read_downloads(spark, data_dir))
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its Silver column name and flag name collisions."""
    return exports.column_mapping(
        exports.export_headers(inputs.read_downloads(spark, data_dir))
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for the columns required by the Silver and Gold tables."""
    return exports.check_stage_readiness(
        exports.export_headers(inputs.read_downloads(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or moved between consecutive exports of each dataset."""
    return exports.detect_header_drift(
        exports.export_headers(inputs.read_downloads(spark, data_dir))
    )


def snapshot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots in an object listing with their sizes, and flag the latest."""
    return inventory.list_snapshots(read_table(spark, data_dir, "lake_objects"))


def snapshot_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each Silver run request to the Bronze snapshot it used, or to a failure reason."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return inventory.resolve_requests(
        requests_df, read_table(spark, data_dir, "lake_objects")
    )


def lake_pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next job to run for each ingested snapshot."""
    return inventory.find_pending_jobs(read_table(spark, data_dir, "lake_objects"))


def snapshot_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots each lake could expire and how much storage that would free."""
    return inventory.plan_retention(read_table(spark, data_dir, "lake_objects"))
