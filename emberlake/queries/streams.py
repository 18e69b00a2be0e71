"""Streaming jobs, each run until it has processed all available data in its source table.

Pass the ``folder`` of a previous run to resume from it and process only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.model import DIM_COUNTRY
from emberlake.plans.gold import run_gold
from emberlake.queries import inputs
from emberlake.queries.inputs import CURRENT_YEAR
from emberlake.sources.dates import get_latest_date
from emberlake.sources.folder import Folder
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import scratch_folder
from emberlake.sources.tables import stream_table
from emberlake.streaming.corrections import (
    LatestCorrectedMeasures,
    DailyCorrectionCounts,
    KeyedChangeLog,
)
from emberlake.streaming.files import FilesToSilver
from emberlake.streaming.monitors import QualityMonitor, YearlyTotals
from emberlake.streaming.ranking import TopEmitters

# Maximum files per micro-batch, so an interruption while processing a backlog loses only the in-flight batch.
FILES_PER_BATCH = 1000


def stream_files_to_silver(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and validate downloaded files as they arrive, and return the outcome for each current file."""
    job = FilesToSilver(
        folder or scratch_folder(spark, "files-to-silver"), CURRENT_YEAR
    )
    return job.catch_up(stream_table(spark, data_dir, "source_files", files_per_batch))


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain data quality counters per snapshot as raw records arrive."""
    job = QualityMonitor(
        folder or scratch_folder(spark, "quality-monitor"), CURRENT_YEAR
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_emissions", files_per_batch))


def stream_yearly_totals(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each snapshot's yearly total, mean and distinct ISO code count as Silver rows arrive."""
    job = YearlyTotals(folder or scratch_folder(spark, "yearly-totals"))
    return job.catch_up(
        stream_table(spark, data_dir, "emissions_panel", files_per_batch)
    )


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert corrections and return the latest corrected measures for each country and year."""
    job = LatestCorrectedMeasures(
        folder or scratch_folder(spark, "corrected-figures"), CURRENT_YEAR
    )
    return job.catch_up(
        stream_table(spark, data_dir, "emission_corrections", files_per_batch)
    )


def stream_top_emitters(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the top ten emitters per year as corrections update the latest snapshot's totals."""
    job = TopEmitters(folder or scratch_folder(spark, "top-emitters"), CURRENT_YEAR)
    job.begin_with(inputs.read_latest_silver(spark, data_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "emission_corrections", files_per_batch)
    )


def stream_correction_windows(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count corrections by issue date, reporting late arrivals separately."""
    job = DailyCorrectionCounts(folder or scratch_folder(spark, "correction-counts"))
    return job.catch_up(
        stream_table(spark, data_dir, "emission_corrections", files_per_batch)
    )


def stream_fact_lookup(
    spark: SparkSession,
    data_dir: str,
    folder: Folder | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Look up each correction's surrogate keys in the dimension published when the job first ran."""
    lake = Lake(spark, folder or scratch_folder(spark, "change-log"))
    if not lake.gold.dates(DIM_COUNTRY):
        silver_df = inputs.silver(spark, data_dir)
        run_gold(lake, get_latest_date(silver_df), silver_df, tables=[DIM_COUNTRY])
    job = KeyedChangeLog(lake.root, lake.gold.read(DIM_COUNTRY))
    return job.catch_up(
        stream_table(spark, data_dir, "emission_corrections", files_per_batch)
    )
