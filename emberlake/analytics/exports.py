"""Profiling and schema checks for the publisher's raw CSV exports.

An export is the set of current files for one dataset and snapshot date, which share a header. ``files`` has one row
per file with its ``body``, as returned by ``current_files``; ``bronze_records`` is the output of ``BronzeStore.read``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.cells import kind, narrowest_type, text
from emberlake.model import (
    EMISSIONS,
    GLOBAL_BY_YEAR,
    PER_CAPITA,
    REQUIRED_COLUMNS,
    SNAPSHOT,
)
from emberlake.operators.cleaning import apply_types
from emberlake.operators.history import (
    pair_consecutive_snapshots,
    presence_change,
    snapshot_calendar,
)
from emberlake.plans.bronze import FILE_KEY, download_sort_key, successful_downloads
from emberlake.plans.gold import REQUIRED_MEASURES
from emberlake.sources import csv_text
from emberlake.sources.bronze import BronzeStore
from emberlake.sources.parquet import create_empty_df
from emberlake.sources.scratch import materialize

EXPORT = ("dataset", SNAPSHOT)

_STAR_COLUMNS = (*REQUIRED_COLUMNS, EMISSIONS.natural_key)
STAGE_COLUMNS = {
    "silver": REQUIRED_COLUMNS,
    "star": _STAR_COLUMNS,
    "aggregates": (*_STAR_COLUMNS, *REQUIRED_MEASURES[GLOBAL_BY_YEAR]),
    "per_capita": (*_STAR_COLUMNS, *REQUIRED_MEASURES[PER_CAPITA]),
}


def export_headers(downloads: DataFrame) -> DataFrame:
    """Return the ``header`` and normalized ``names`` from each export's latest successful download."""
    with_headers = csv_text.with_header(successful_downloads(downloads))
    latest = with_headers.groupBy(*EXPORT).agg(
        F.max_by(F.struct("header", "names"), download_sort_key()).alias("last")
    )
    return latest.select(*EXPORT, "last.*")


def column_mapping(headers: DataFrame) -> DataFrame:
    """Return each header field's ``position``, ``raw_name`` and ``column_name``, and whether that name ``collides``."""
    name_count = F.count("*").over(Window.partitionBy(*EXPORT, "column_name"))
    return _explode_headers(headers).withColumn("collides", name_count > 1)


def check_stage_readiness(headers: DataFrame) -> DataFrame:
    """Report the required columns missing from each export's header, per pipeline stage."""
    stages = [
        F.struct(F.lit(stage).alias("stage"), F.lit(list(names)).alias("needed"))
        for stage, names in STAGE_COLUMNS.items()
    ]
    missing = F.sort_array(F.array_except("needed", "names"))
    return headers.select("*", F.inline(F.array(*stages))).select(
        *EXPORT,
        "stage",
        F.array_join(missing, ",").alias("missing_columns"),
        (F.size(missing) == 0).alias("passed"),
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Detect columns that were 'added', 'removed' or 'moved' between consecutive exports of a dataset."""
    header_fields = _explode_headers(headers)
    columns = materialize(
        header_fields.groupBy(*EXPORT, "column_name").agg(
            F.min("position").alias("position")
        )
    )
    calendar = snapshot_calendar(columns, within=["dataset"])
    pairs = pair_consecutive_snapshots(
        columns, calendar, ["dataset", "column_name"], ["position"]
    )
    change = presence_change().when(
        F.col("old.position") != F.col("new.position"), "moved"
    )
    return pairs.filter(change.isNotNull()).select(
        *EXPORT,
        "previous_date",
        "column_name",
        change.alias("change"),
        F.col("old.position").alias("old_position"),
        F.col("new.position").alias("new_position"),
    )


def profile_export_shapes(files: DataFrame) -> DataFrame:
    """Count each export's files, columns, records, and records with too few or too many cells."""
    records = csv_text.records(csv_text.with_header(files), keep_empty_files=True)
    extra_cells = csv_text.extra_cell_count()
    return records.groupBy(*EXPORT).agg(
        F.count_distinct("file_name").alias("file_count"),
        F.max("width").cast("bigint").alias("column_count"),
        F.count(extra_cells).alias("row_count"),
        F.count_if(extra_cells < 0).alias("short_rows"),
        F.count_if(extra_cells > 0).alias("long_rows"),
    )


def infer_export_types(files: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and ``null_count`` of each column per export, based on all its records."""
    records = csv_text.records(csv_text.with_header(files), keep_empty_files=True)
    by_column = records.select(
        *EXPORT, "cells", F.posexplode("header").alias("index", "raw_name")
    )
    cell = F.get("cells", "index")
    position = (F.col("index") + 1).cast("bigint")
    return by_column.groupBy(*EXPORT, position.alias("position"), "raw_name").agg(
        narrowest_type(F.bit_or(F.when(F.col("cells").isNotNull(), kind(cell)))).alias(
            "inferred_type"
        ),
        (F.count("cells") - F.count(text(cell))).alias("null_count"),
    )


def align_records(bronze_records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Align records from files with different headers to the schema given by ``types``.

    Columns are matched by normalized name. Records with more cells than their header are dropped.
    """
    records = csv_text.parse_stored_records(bronze_records, list(types))
    return apply_types(
        records.filter(csv_text.extra_cell_count() <= 0).select(*FILE_KEY, *types),
        types,
    )


def overlong_records(bronze_records: DataFrame) -> DataFrame:
    """Return the records that :func:`align_records` drops, with their ``cells`` and their file's ``header``."""
    return (
        csv_text.parse_stored_records(bronze_records)
        .filter(csv_text.extra_cell_count() > 0)
        .select(*FILE_KEY, "header", "cells")
    )


def list_bronze_files(bronze: BronzeStore) -> DataFrame:
    """List every Bronze file with its ``sha256`` and its ``record_count``, excluding the header."""
    files = create_empty_df(
        bronze.root.spark,
        "dataset string, snapshot_date date, file_name string, sha256 string, record_count bigint",
    )
    for dataset in bronze.datasets():
        counts = (
            bronze.read(dataset)
            .groupBy(*FILE_KEY)
            .agg(F.count_if(~F.col("is_header")).alias("record_count"))
        )
        files = files.unionByName(
            bronze.fingerprints(dataset)
            .drop("size_bytes")
            .join(counts, list(FILE_KEY), "left")
        )
    return files.na.fill(0)


def _explode_headers(headers: DataFrame) -> DataFrame:
    return headers.select(
        "*", F.posexplode("header").alias("index", "raw_name")
    ).select(
        *EXPORT,
        (F.col("index") + 1).cast("bigint").alias("position"),
        "raw_name",
        F.get("names", "index").alias("column_name"),
    )
