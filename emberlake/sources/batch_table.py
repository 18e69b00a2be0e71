"""A single-writer Parquet table updated in numbered batches, such as streaming micro-batches."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from emberlake.sources import parquet
from emberlake.sources.folder import CommitLog, Folder

# Partition column values, as strings.
Partition = tuple[str, ...]

# Retention period for replaced files, which running queries may still be reading.
GRACE_PERIOD = timedelta(hours=6)
# Compaction intervals, in batches. The last append in each interval merges in the rows of the earlier ones.
_COMPACTION_SPANS = (256, 16, 1)


class BatchTable:
    """A table in which each batch writes new folders and then commits the full list of active folders.

    Writes are idempotent: a batch always builds on the state left by earlier batches, so replaying it after an
    interruption neither loses nor duplicates rows. Each batch may modify a table only once.
    """

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._log = CommitLog(folder / "_commits")
        # Folders and commit files written by this instance, mapped to the time a commit last referenced them.
        self._own: dict[str, float] = {}
        self._needed: set[str] = set()

    def read(
        self, before: int | None = None, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a given batch, optionally limited to ``partitions``."""
        folders = [
            name
            for name in self._folders(before)
            if partitions is None or _parse_partition(name) in partitions
        ]
        return self._read_folders(folders)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return next(self._log.newest_first(), None) is not None

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {
            tuple(map(str, row))
            for row in df.select(*self._partition_by).distinct().collect()
        }

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append rows, periodically compacting recent appends to limit small files in long-running streams."""
        compaction_span = next(
            span for span in _COMPACTION_SPANS if (batch_id + 1) % span == 0
        )
        base_folders = self._folders(batch_id)
        recent_folders = [
            name
            for name in base_folders
            if _parse_batch_id(name) > batch_id - compaction_span
        ]
        if recent_folders:
            df = self._read_folders(recent_folders).union(df.select(*self.schema.names))
        self._commit(
            batch_id,
            base_folders,
            _exclude_folders(base_folders, recent_folders) + self._write(batch_id, df),
        )

    def replace(
        self,
        batch_id: int,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default."""
        base_folders = self._folders(batch_id)
        retained = (
            []
            if partitions is None
            else [
                name
                for name in base_folders
                if _parse_partition(name) not in partitions
            ]
        )
        self._commit(batch_id, base_folders, retained + self._write(batch_id, df))

    def compact(self, prune: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact the files from all batches before the latest. Call this between batches.

        ``prune`` may drop rows that no reader of the table needs.
        """
        commit = next(self._log.newest_first(), None)
        candidates = (
            sorted(set(commit["base"]).intersection(commit["folders"]))
            if commit
            else []
        )
        if len({_parse_batch_folder(name) for name in candidates}) > 1:
            df = self._read_folders(candidates)
            compacted = self._write(
                min(map(_parse_batch_id, candidates)),
                (prune(df) if prune else df).hint("rebalance"),
            )
            self._commit(
                commit["batch"],
                *(
                    compacted + _exclude_folders(commit[key], candidates)
                    for key in ("base", "folders")
                ),
            )

    def expire(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Delete this instance's folders and commit files that have been unreferenced for ``grace_period``.

        Runs on every commit. Output from other runs is never deleted here; :meth:`unreferenced` still lists it.
        """
        cutoff = time.monotonic() - grace_period.total_seconds()
        expired = [
            name
            for name, last_used in self._own.items()
            if name not in self._needed and last_used <= cutoff
        ]
        for name in expired:
            (self.folder / name).remove()
            del self._own[name]
        for empty_folder in set(map(_parse_batch_folder, expired)) - set(
            map(_parse_batch_folder, self._own)
        ):
            (self.folder / empty_folder).remove()

    def unreferenced(self) -> list[str]:
        """List batch folders unused by the table or a replay of its latest batch; a retention policy may delete old ones."""
        commit = next(self._log.newest_first(), {"base": [], "folders": []})
        referenced = set(map(_parse_batch_folder, commit["base"] + commit["folders"]))
        return [
            f"{self.folder}/{name}"
            for name in self.folder.glob("batch=*")
            if name not in referenced
        ]

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return parquet.read_folders(
            self.folder.spark, self.folder, folders, self.schema
        )

    def _commit(
        self, batch_id: int, base_folders: list[str], folders: list[str]
    ) -> None:
        commit_path = "_commits/" + self._log.add(
            {"batch": batch_id, "base": base_folders, "folders": folders}
        )
        self._needed = {commit_path, *base_folders, *folders}
        self._own |= dict.fromkeys(
            [commit_path, *self._needed.intersection(self._own)], time.monotonic()
        )
        self.expire()

    def _write(self, batch_id: int, df: DataFrame) -> list[str]:
        batch_folder = f"batch={batch_id}_{uuid.uuid4().hex[:8]}"
        df = df.select(*self.schema.names).to(self.schema)
        if self._partition_by:
            df = parquet.rebalance_by(df, self._partition_by)
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self.folder}/{batch_folder}"
        )
        written_folders = self.folder.glob(
            "/".join([batch_folder, *(f"{column}=*" for column in self._partition_by)])
        )
        self._own |= dict.fromkeys(written_folders or [batch_folder], time.monotonic())
        return written_folders

    def _folders(self, before: int | None) -> list[str]:
        for commit in self._log.newest_first():
            if before is None or commit["batch"] <= before:
                return commit["base" if commit["batch"] == before else "folders"]
        return []


def _exclude_folders(folders: list[str], excluded: Collection[str]) -> list[str]:
    excluded_set = set(excluded)
    return [name for name in folders if name not in excluded_set]


def _parse_batch_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_batch_id(folder: str) -> int:
    return int(folder.removeprefix("batch=").partition("_")[0])


def _parse_partition(folder: str) -> Partition:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
