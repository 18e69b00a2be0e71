"""Readers for the input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.sources.folder import escape_glob

# Streamed tables need explicit schemas, since a schema cannot be inferred before any files arrive.
STREAM_SCHEMAS = {
    "source_files": (
        "file_id bigint, dataset string, file_name string, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "raw_emissions": (
        "record_id bigint, snapshot_date date, country string, year string, iso_code string, continent string, "
        "population string, gdp string, co2 string, coal_co2 string, note string"
    ),
    "emissions_panel": (
        "snapshot_date date, country string, year bigint, iso_code string, continent string, population double, "
        "gdp double, energy_use double, co2 double, coal_co2 double, oil_co2 double, gas_co2 double, "
        "cement_co2 double, land_use_co2 double, methane double"
    ),
    "emission_corrections": (
        "correction_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, change_kind string, "
        "country string, year bigint, iso_code string, population double, co2 double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table, inferring its schema from the Parquet files."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
