"""Jobs that orchestrate snapshot processing across multiple medallion layers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.analytics.inventory import find_pending_jobs
from emberlake.model import DATASET, GOLD_TABLES, SNAPSHOT
from emberlake.plans.bronze import ingest, ingest_downloads
from emberlake.plans.gold import ProgressCallback, publish_from_silver, run_gold
from emberlake.plans.silver import ColumnTypes, backfill_silver, publish_from_bronze
from emberlake.sources.dates import DateLike, list_table_dates
from emberlake.sources.lake import Lake

log = logging.getLogger(__name__)

Failures = Mapping[date, Exception]


class SnapshotOutcome(NamedTuple):
    """The last layer a snapshot reached, and the failed check or error that stopped it there, if any."""

    snapshot_date: date
    reached: str
    failure: Exception | None = None


def run_downloads(
    lake: Lake, downloads: DataFrame, current_year: int | None = None
) -> list[SnapshotOutcome]:
    """Ingest the downloads of the emissions dataset, and process each of their snapshots through Silver and Gold."""
    ingested_files = ingest_downloads(
        lake, downloads.filter(F.col("dataset") == DATASET)
    )
    return process_snapshots(lake, list_table_dates(ingested_files), current_year)


def run_files(
    lake: Lake,
    source: str,
    snapshot_date: DateLike | None = None,
    current_year: int | None = None,
) -> list[SnapshotOutcome]:
    """Ingest a CSV source as the snapshot for a date (default: today), and process it through Silver and Gold."""
    return process_snapshots(
        lake,
        list_table_dates(ingest(lake, source, DATASET, snapshot_date)),
        current_year,
    )


def process_snapshots(
    lake: Lake, dates: Iterable[date], current_year: int | None = None
) -> list[SnapshotOutcome]:
    """Process Bronze snapshots through Silver and Gold. Any failure is reported without blocking other snapshots."""
    return _run_stages(lake, dict.fromkeys(dates, "silver"), current_year)


def catch_up(lake: Lake, current_year: int | None = None) -> list[SnapshotOutcome]:
    """Run only the jobs whose output is missing or older than their input.

    This includes Gold for Silver snapshots that have no Bronze source, such as corrected snapshots.
    """
    lake.finish_moves()
    jobs = dict.fromkeys(get_pending_gold_dates(lake), "gold")
    if lake.bronze.dates(DATASET):
        pending_jobs = find_pending_jobs(lake.objects(table_files=False)).filter(
            F.col("next_job") != "none"
        )
        jobs.update(pending_jobs.select(SNAPSHOT, "next_job").collect())
    return _run_stages(lake, dict(sorted(jobs.items())), current_year)


def resume_backfill(
    lake: Lake,
    raw_df: DataFrame,
    current_year: int | None = None,
    progress: ProgressCallback | None = None,
    types: ColumnTypes | None = None,
) -> list[date]:
    """Backfill Silver and Gold from a table of raw records, oldest snapshot first, skipping completed work.

    Pending work is determined from the lake, so the same call starts a backfill or resumes an interrupted one.
    Snapshots that fail the quality gate are skipped. Returns the dates whose Gold tables were built.
    """
    lake.finish_moves()
    unprocessed_df = raw_df.filter(~F.col(SNAPSHOT).isin(lake.silver.dates(DATASET)))
    backfill_silver(lake, unprocessed_df, current_year=current_year, types=types)
    pending_dates = get_pending_gold_dates(lake)
    for day in pending_dates:
        run_gold(lake, day, progress=progress)
    return pending_dates


def get_pending_gold_dates(lake: Lake) -> list[date]:
    """Return the Silver dates for which a Gold table is unpublished or was built from another release, oldest first."""
    silver_view = lake.silver.view()
    gold_view = lake.gold.view()
    return [
        day
        for day in silver_view.dates(DATASET)
        if any(
            gold_view.built_from(table, day) != silver_view.release_id(DATASET, day)
            for table in GOLD_TABLES
        )
    ]


def _run_stages(
    lake: Lake, start_stages: Mapping[date, str], current_year: int | None
) -> list[SnapshotOutcome]:
    pending_silver_dates = [
        day for day, stage in start_stages.items() if stage == "silver"
    ]
    silver_failures = _run_with_failure_isolation(
        lambda dates: publish_from_bronze(lake, dates, current_year=current_year),
        pending_silver_dates,
    )
    pending_gold_dates = [day for day in start_stages if day not in silver_failures]
    gold_failures = _run_with_failure_isolation(
        lambda dates: publish_from_silver(lake, dates), pending_gold_dates
    )
    outcomes = {day: SnapshotOutcome(day, "gold") for day in start_stages}
    for reached_layer, failures in {
        "bronze": silver_failures,
        "silver": gold_failures,
    }.items():
        for day, failure in failures.items():
            log.warning("Snapshot %s stays in %s. %s", day, reached_layer, failure)
            outcomes[day] = SnapshotOutcome(day, reached_layer, failure)
    return list(outcomes.values())


def _run_with_failure_isolation(
    job: Callable[[Sequence[date]], Failures], dates: Sequence[date]
) -> Failures:
    """Run a job on all dates as one batch. If it raises, bisect and retry until each error is isolated to one date."""
    try:
        return job(dates) if dates else {}
    except Exception as error:
        if len(dates) == 1:
            return {dates[0]: error}
    middle = len(dates) // 2
    return {
        **_run_with_failure_isolation(job, dates[:middle]),
        **_run_with_failure_isolation(job, dates[middle:]),
    }
