"""Parse, list and resolve snapshot dates."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.model import SNAPSHOT
from emberlake.sources.folder import Folder

DateLike = date | str


class NoSnapshotError(RuntimeError):
    """Raised when the requested snapshot does not exist or no snapshots are available."""


def as_date(value: DateLike) -> date:
    """Convert a value to a date. Strings must be exactly YYYY-MM-DD because they are used in paths."""
    with suppress(ValueError):
        parsed_date = date.fromisoformat(str(value))
        if parsed_date.isoformat() == str(value):
            return parsed_date
    raise ValueError(f"A snapshot date must be written YYYY-MM-DD, not {value!r}")


def resolve_snapshot_date(
    available: Sequence[date], requested: DateLike | None, source: str
) -> date:
    """Return the requested date if it is available, or the latest date if none is requested."""
    if not available:
        raise NoSnapshotError(f"There is no snapshot of {source}")
    snapshot_date = as_date(requested) if requested else max(available)
    if snapshot_date not in available:
        raise NoSnapshotError(f"There is no snapshot of {source} for {snapshot_date}")
    return snapshot_date


def list_folder_dates(folder: Folder) -> list[date]:
    """List the dates of a folder's snapshot partitions, oldest first. Invalid partition values are ignored."""
    dates = []
    for name in folder.glob(f"{SNAPSHOT}=*"):
        with suppress(ValueError):
            dates.append(as_date(name.partition("=")[2]))
    return dates


def list_table_dates(history_df: DataFrame) -> list[date]:
    """List a table's distinct snapshot dates, oldest first. Collects at most one row per calendar day."""
    return sorted(row[0] for row in history_df.select(SNAPSHOT).distinct().collect())


def get_latest_date(history_df: DataFrame) -> date:
    """Return a table's latest snapshot date. Raises ``NoSnapshotError`` if the table is empty."""
    latest_date = history_df.agg(F.max(SNAPSHOT)).first()[0]
    if latest_date is None:
        raise NoSnapshotError("The table holds no snapshot")
    return latest_date


def filter_snapshot(history_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Filter to one snapshot date. Comparing against a literal enables partition pruning."""
    return history_df.filter(F.col(SNAPSHOT) == F.lit(snapshot_date))


def get_latest_snapshot(history_df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot. An empty table is returned unchanged."""
    try:
        return filter_snapshot(history_df, get_latest_date(history_df))
    except NoSnapshotError:
        return history_df
