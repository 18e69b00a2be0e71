"""Date-partitioned Parquet snapshot storage for the Silver and Gold layers.

::

    <table>/snapshot_date=<date>/[year=<year>/]part-*.parquet   serving path: current data, for any Parquet reader
    _releases/<table>/snapshot_date=<date>/release=<id>/        uncommitted, superseded and retained output
    _commits/snapshot_date=<date>/<number>.json

A job writes its tables to new release folders and then appends one commit per date, which atomically makes them all
visible to new views. Each table is then moved to its serving path, and the previous version is moved back to its
release folder. Readers never see a partially written table, and a job interrupted before its commit changes nothing.

A query on a serving path fails if the data is replaced mid-read. A store with ``live_readers`` therefore serves a copy
from that path, while its views read the release folders, which never move.
"""

from __future__ import annotations

import logging
import threading
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from emberlake.functions.names import column, quoted
from emberlake.model import SNAPSHOT
from emberlake.session import JOB_SETTINGS, default_settings, run_concurrently
from emberlake.sources import parquet
from emberlake.sources.dates import (
    DateLike,
    NoSnapshotError,
    as_date,
    resolve_snapshot_date,
    list_folder_dates,
)
from emberlake.sources.folder import (
    CommitLog,
    Folder,
    validate_path_segment,
    generate_run_id,
)

log = logging.getLogger(__name__)

RELEASE, RELEASES = "release", "_releases"

# Prefix of the empty marker file that records which release folder a serving path's data came from.
_ORIGIN_PREFIX = "_origin-"
_COPY_SUFFIX = "-copy"
_MOVE_LOCK = threading.Lock()


class _StoredTable(NamedTuple):
    release: str
    schema: dict[str, Any]
    built_from: str | None
    # ID of the release folder that is moved to the serving path: either the release itself or its copy.
    served: str


class SnapshotView:
    """A point-in-time view of the tables for a set of snapshot dates, unaffected by later releases."""

    def __init__(self, root: Folder, snapshots: dict[tuple[str, date], _StoredTable]):
        self._root = root
        self._snapshots = snapshots

    def tables(self) -> list[str]:
        """Return the names of the tables that have a snapshot."""
        return sorted({table for table, _ in list(self._snapshots)})

    def dates(self, table: str) -> list[date]:
        """Return the table's snapshot dates, oldest first."""
        return sorted(day for name, day in list(self._snapshots) if name == table)

    def release_id(self, table: str, snapshot_date: date) -> str | None:
        """Return the ID of the release that contains this snapshot, if any."""
        metadata = self._snapshots.get((table, snapshot_date))
        return metadata.release if metadata else None

    def built_from(self, table: str, snapshot_date: date) -> str | None:
        """Return the ID of the upstream release this snapshot was built from, if known."""
        metadata = self._snapshots.get((table, snapshot_date))
        return metadata.built_from if metadata else None

    def read(self, table: str, or_empty: str | None = None) -> DataFrame:
        """Read all snapshots of the table, including ``snapshot_date``. Columns missing from a snapshot are null.

        Conflicting column types are widened if all are numeric, and cast to string otherwise. If there are no
        snapshots, returns an empty DataFrame with the ``or_empty`` schema if given, or raises ``NoSnapshotError``.
        """
        dfs = [df for _, df in self.read_by_schema(table)]
        if dfs:
            return reduce(_union_with_schema_drift, dfs)
        if or_empty is None:
            raise NoSnapshotError(f"No published snapshot of {self._root}/{table}")
        return parquet.create_empty_df(self._root.spark, or_empty)

    def register(self) -> None:
        """Register each table as a temporary view of the same name for SQL queries in this session."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(quoted(table))

    def read_by_schema(self, table: str) -> list[tuple[list[date], DataFrame]]:
        """Group snapshots by schema and base path, and return the dates and DataFrame of each group."""
        folder_groups: dict[tuple[StructType, str], dict[date, str]] = defaultdict(dict)
        for day in self.dates(table):
            metadata = self._snapshots[table, day]
            base, folder = f"{RELEASES}/{table}", _release_folder(day, metadata.release)
            if not (self._root / f"{base}/{folder}").exists():
                base, folder = table, f"{SNAPSHOT}={day}"
                if (
                    _read_origin_marker(self._root / f"{base}/{folder}")
                    != metadata.served
                ):
                    raise NoSnapshotError(
                        f"Release {metadata.release} of {self._root}/{table} has expired"
                    )
            folder_groups[StructType.fromJson(metadata.schema), base][day] = folder
        return [
            (
                list(folders),
                parquet.read_folders(
                    self._root.spark, self._root / base, list(folders.values()), schema
                ),
            )
            for (schema, base), folders in folder_groups.items()
        ]


class Release(SnapshotView):
    """Tables being written for a set of dates. They are visible only through this object until published."""

    def __init__(
        self,
        root: Folder,
        dates: Sequence[date],
        sources: Mapping[date, str],
        with_copy: bool,
    ):
        super().__init__(root, {})
        self._dates, self._sources = dates, sources
        self.id = generate_run_id()
        self._served = self.id + _COPY_SUFFIX if with_copy else self.id
        self.folders: list[tuple[date, Folder]] = []

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write the table for all dates of the release in one job; a date without rows gets an empty snapshot.

        ``df`` must include ``snapshot_date``. Row order is preserved unless ``partition_by`` is set.
        """
        release_df = df.filter(F.col(SNAPSHOT).isin(list(self._dates)))
        if partition_by:
            release_df = parquet.rebalance_by(release_df, [SNAPSHOT, *partition_by])
        self._save(release_df, validate_path_segment(table), self.id, partition_by)
        schema = df.schema.toNullable().jsonValue()
        for day in self._dates:
            self._snapshots[table, day] = _StoredTable(
                self.id, schema, self._sources.get(day), self._served
            )
        if self._dates and self._served != self.id:
            serving_df = (
                self.read(table)
                if partition_by
                else parquet.sort_by_file_order(self.read(table))
            )
            self._save(serving_df, table, self._served, partition_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self._root.spark, lambda table: self.write(table, tables[table]), tables
        )

    def publish(self, replaces: Iterable[str] = ()) -> None:
        """Commit the written tables as the current snapshots, and unpublish any other tables in ``replaces``."""
        for day in self._dates:
            changes = dict.fromkeys(replaces) | {
                table: self._snapshots[table, day] for table in self.tables()
            }
            commits = _commit_log(self._root, day)
            commits.add(
                {
                    "changes": changes,
                    "follows": len(commits),
                    "earlier": _resolve_table_state(commits),
                    "time": time.time(),
                }
            )
            _sync_serving_paths(self._root, day)
            log.info(
                "Published %s for %s in %s as release %s",
                ", ".join(self.tables()),
                day,
                self._root,
                self.id,
            )

    def _save(
        self, df: DataFrame, table: str, release_id: str, partition_by: Sequence[str]
    ) -> None:
        base = self._root / f"{RELEASES}/{table}"
        folders = [
            (day, base / _release_folder(day, release_id)) for day in self._dates
        ]
        self.folders += folders
        if len(folders) == 1:
            df.drop(SNAPSHOT).write.partitionBy(*partition_by).parquet(
                folders[0][1].uri
            )
        elif folders:
            # All these partitions are new. Dynamic mode is used because it gives each job its own staging folder.
            writer = df.withColumn(RELEASE, F.lit(release_id)).write.partitionBy(
                SNAPSHOT, RELEASE, *partition_by
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(base.uri)
        for _, folder in folders:
            if next(folder.glob_backwards("[!_.]*"), None) is None:
                parquet.write_schema_file(df.drop(SNAPSHOT), folder, partition_by)


class SnapshotStore:
    """One layer of the lake, storing tables as dated snapshots that are each overwritten in full."""

    def __init__(self, root: Folder, live_readers: bool = False):
        self.root = root
        self._live_readers = live_readers
        # Release folders written by this instance, as (snapshot date, folder, job end time).
        self._own: list[tuple[date, Folder, float]] = []

    @contextmanager
    def release(
        self,
        dates: Iterable[DateLike],
        sources: Mapping[date, str] | None = None,
        replaces: Iterable[str] = (),
    ) -> Iterator[Release]:
        """Open a release whose tables are published together on exit. Nothing is published if the block raises.

        ``sources`` maps each date to the upstream release the tables are built from. ``replaces`` names tables
        that are only valid together: any that the block does not write are unpublished for these dates.
        """
        release = Release(
            self.root,
            sorted({as_date(day) for day in dates}),
            sources or {},
            self._live_readers,
        )
        try:
            with default_settings(self.root.spark, JOB_SETTINGS):
                yield release
            release.publish(replaces)
        finally:
            self._own += [(day, folder, time.time()) for day, folder in release.folders]

    def write(
        self,
        table: str,
        df: DataFrame,
        snapshot_date: DateLike,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Publish the DataFrame as the table's snapshot for this date, replacing any existing one."""
        day = as_date(snapshot_date)
        with self.release([day]) as release:
            release.write(
                table,
                df.drop(SNAPSHOT).select(F.lit(day).alias(SNAPSHOT), "*"),
                partition_by,
            )

    def view(self, dates: Iterable[DateLike] | None = None) -> SnapshotView:
        """Pin the published state of these dates (default: all). Use one view for consistent reads across tables."""
        return SnapshotView(self.root, self._published(dates))

    def dates(self, table: str) -> list[date]:
        """Return the table's published snapshot dates, oldest first."""
        return self.view().dates(table)

    def location(self, table: str, snapshot_date: DateLike) -> str:
        """Return a snapshot's serving path: a plain Parquet folder containing exactly its current rows."""
        return f"{self.root}/{validate_path_segment(table)}/{SNAPSHOT}={as_date(snapshot_date)}"

    def read(self, table: str, snapshot_date: DateLike | None = None) -> DataFrame:
        """Read one snapshot of the table, defaulting to the latest."""
        day = snapshot_date or resolve_snapshot_date(
            self.dates(table), None, f"{self.root}/{table}"
        )
        return self.view([day]).read(table)

    def history(self, table: str) -> DataFrame:
        """Read all snapshots of the table. Each is a full copy, so group by ``snapshot_date`` when aggregating."""
        return self.view().read(table)

    def finish_moves(self) -> None:
        """Sync serving paths left stale by a job that was interrupted between its commit and its folder moves."""
        for day in list_folder_dates(self.root / "_commits"):
            _sync_serving_paths(self.root, day)

    def unreferenced(self) -> list[str]:
        """List unreferenced release folders: superseded releases and the output of interrupted or running jobs.

        A retention policy may expire them once they are older than the longest-running job or query.
        """
        referenced_folders = {
            f"{RELEASES}/{table}/{_release_folder(day, release_id)}"
            for (table, day), metadata in self._published().items()
            for release_id in (metadata.release, metadata.served)
        }
        release_folders = self.root.glob(f"{RELEASES}/*/{SNAPSHOT}=*/{RELEASE}=*")
        return [
            f"{self.root}/{folder}"
            for folder in release_folders
            if folder not in referenced_folders
        ]

    def expire(self, grace_period: timedelta) -> list[str]:
        """Delete expired, unreferenced folders written by this instance and return their URIs.

        A folder expires once ``grace_period`` has passed since both the end of its job and its date's last commit.
        Output of other runs is never deleted here and remains listed by :meth:`unreferenced`.
        """
        unreferenced = set(self.unreferenced())
        cutoff = time.time() - grace_period.total_seconds()
        removed = []
        for day, folder, end_time in self._own:
            if folder.uri in unreferenced:
                last_commit_time = next(
                    _commit_log(self.root, day).newest_first(), {"time": end_time}
                )["time"]
                if max(end_time, last_commit_time) <= cutoff:
                    folder.remove()
                    removed.append(folder.uri)
        return removed

    def _published(
        self, dates: Iterable[DateLike] | None = None
    ) -> dict[tuple[str, date], _StoredTable]:
        snapshot_dates = (
            list_folder_dates(self.root / "_commits")
            if dates is None
            else map(as_date, dates)
        )
        states = (
            (day, _resolve_table_state(_commit_log(self.root, day)))
            for day in snapshot_dates
        )
        return {
            (table, day): metadata
            for day, state in states
            for table, metadata in state.items()
            if metadata
        }


def _resolve_table_state(commits: CommitLog) -> dict[str, _StoredTable | None]:
    """Resolve each table's current metadata from a date's commit log; unpublished tables map to None.

    The latest commit holds the full state, so older commits are read only after concurrent writes.
    """
    tables: dict[str, list | None] = {}
    for commit, index in commits.numbered_backwards():
        tables = commit["changes"] | tables
        if commit["follows"] == index:
            tables = commit["earlier"] | tables
            break
    return {
        table: metadata and _StoredTable(*metadata)
        for table, metadata in tables.items()
    }


def _sync_serving_paths(root: Folder, snapshot_date: date) -> None:
    """Sync a date's serving paths with its commit log. Idempotent and safe to interrupt at any point."""
    with _MOVE_LOCK:
        for table, metadata in _resolve_table_state(
            _commit_log(root, snapshot_date)
        ).items():
            serving_folder, releases_root = (
                root / f"{table}/{SNAPSHOT}={snapshot_date}",
                root / f"{RELEASES}/{table}",
            )
            current_id, target_id = (
                _read_origin_marker(serving_folder),
                metadata and metadata.served,
            )
            if current_id and current_id != target_id:
                serving_folder.move_to(
                    releases_root / _release_folder(snapshot_date, current_id)
                )
            if target_id and current_id != target_id:
                incoming_folder = releases_root / _release_folder(
                    snapshot_date, target_id
                )
                incoming_folder.touch(_ORIGIN_PREFIX + target_id)
                incoming_folder.touch("_SUCCESS")
                incoming_folder.move_to(serving_folder)


def _read_origin_marker(serving_folder: Folder) -> str | None:
    return next(
        (
            name.removeprefix(_ORIGIN_PREFIX)
            for name in serving_folder.glob(f"{_ORIGIN_PREFIX}*")
        ),
        None,
    )


def _union_with_schema_drift(left: DataFrame, right: DataFrame) -> DataFrame:
    def needs_string_cast(name: str) -> bool:
        types = {left.schema[name].dataType, right.schema[name].dataType}
        return len(types) > 1 and not all(
            isinstance(data_type, NumericType) for data_type in types
        )

    casts = {
        name: column(name).cast("string")
        for name in left.columns
        if name in right.columns and needs_string_cast(name)
    }
    return left.withColumns(casts).unionByName(
        right.withColumns(casts), allowMissingColumns=True
    )


def _release_folder(snapshot_date: date, release_id: str) -> str:
    return f"{SNAPSHOT}={snapshot_date}/{RELEASE}={release_id}"


def _commit_log(root: Folder, snapshot_date: date) -> CommitLog:
    return CommitLog(root / f"_commits/{SNAPSHOT}={snapshot_date}")
