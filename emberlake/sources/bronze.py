"""Bronze: source files, byte for byte, at ``bronze/<dataset>/snapshot_date=<date>/<file_name>``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.model import SNAPSHOT
from emberlake.sources import csv_files, raw_bytes
from emberlake.sources.dates import (
    DateLike,
    NoSnapshotError,
    resolve_snapshot_date,
    list_folder_dates,
)
from emberlake.sources.folder import (
    Folder,
    escape_glob,
    validate_path_segment,
    generate_run_id,
)
from emberlake.sources.scratch import materialize, scratch_folder
from emberlake.sources.storage import resolve_arrow_location

_MANIFEST_SCHEMA = "dataset string, snapshot_date date, file_name string, object_path string, size_bytes bigint, sha256 string"


class BronzeStore:
    """The raw layer of the lake at ``lake_root``."""

    def __init__(self, lake_root: Folder):
        self.root = lake_root / "bronze"

    def datasets(self) -> list[str]:
        """List the datasets that have at least one snapshot."""
        return sorted(
            {
                folder.partition("/")[0]
                for folder in self.root.glob(f"*/{SNAPSHOT}=????-??-??")
            }
        )

    def dates(self, dataset: str) -> list[date]:
        """List the dataset's snapshot dates, oldest first."""
        return list_folder_dates(self.root / validate_path_segment(dataset))

    def resolve(self, dataset: str, snapshot_date: DateLike | None = None) -> date:
        """Resolve the snapshot date, defaulting to the latest. Raises if the snapshot does not exist."""
        return resolve_snapshot_date(
            self.dates(dataset), snapshot_date, f"{self.root}/{dataset}"
        )

    def land(
        self,
        files: DataFrame,
        read: raw_bytes.Reader,
        overwrite_snapshots: bool = False,
    ) -> DataFrame:
        """Eagerly write files on the executors and return a manifest with the path, size and SHA-256 of each.

        Each input row has a ``dataset``, ``snapshot_date``, ``file_name`` and the ``origin`` that ``read`` fetches.
        It overwrites any file of the same name in that snapshot. With ``overwrite_snapshots``, the affected snapshots
        are replaced entirely, but only after every file has been written. The previous files are archived under
        ``_replaced``, which readers ignore.
        """
        if not overwrite_snapshots:
            return _write_files(files, read, self.root)
        run_id = generate_run_id()
        staging_folder = self.root / f"_incoming/{run_id}"
        manifest_df = _write_files(files, read, staging_folder)
        for dataset, snapshot_date in (
            manifest_df.select("dataset", SNAPSHOT).distinct().collect()
        ):
            snapshot_path = f"{dataset}/{SNAPSHOT}={snapshot_date}"
            if (self.root / snapshot_path).exists():
                (self.root / snapshot_path).move_to(
                    self.root / f"_replaced/{run_id}/{dataset}/{snapshot_date}"
                )
            (staging_folder / snapshot_path).move_to(self.root / snapshot_path)
        staging_folder.remove()
        return manifest_df

    def read(self, dataset: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the CSV records for ``dates`` (all by default), as described in :meth:`csv_files.CsvFiles.records`.

        Each record also includes its ``dataset``, ``snapshot_date`` and ``file_name``.
        """
        return self.reader(dataset, dates)(None)

    def reader(
        self, dataset: str, dates: Sequence[date] | None
    ) -> Callable[[Sequence[date] | None], DataFrame]:
        """Return a function like :meth:`read` for any subset of ``dates``, sharing a single first pass over the files."""
        folders = self._folders(dataset, dates)
        alias_folder = scratch_folder(self.root.spark, "aliases")
        input_folders = (
            [*folders, alias_folder]
            if self._copy_unreadable(dataset, folders, alias_folder)
            else folders
        )
        files = csv_files.CsvFiles(
            self.root.spark, [escape_glob(folder) for folder in input_folders]
        )
        # Escape "+" so that URL decoding does not turn it into a space.
        name = F.url_decode(
            F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
        )
        file_name = F.when(
            F.col("path").contains(f"/{alias_folder.name}/"), _decode_alias(name)
        ).otherwise(name)

        def read_snapshots(subset: Sequence[date] | None) -> DataFrame:
            path_filter = (
                None
                if subset is None or len(subset) == len(folders)
                else _extract_snapshot_date().isin(list(subset))
            )
            source_cols = (
                F.lit(dataset).alias("dataset"),
                _extract_snapshot_date().alias(SNAPSHOT),
                file_name.alias("file_name"),
            )
            return files.records(path_filter).select(*source_cols, "*")

        return read_snapshots

    def listing(self, dataset: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of the dataset's non-empty files."""
        folders = self._folders(dataset, dates=None)
        reader = self.root.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        readable_df = reader.load([escape_glob(folder) for folder in folders]).filter(
            csv_files.has_readable_name()
        )
        return self._unreadable(folders).unionByName(readable_df.drop("content"))

    def fingerprints(self, dataset: str) -> DataFrame:
        """Compute the ``size_bytes`` and ``sha256`` of each non-empty file by rereading it on the executors."""
        filesystem, locations_df = self._located(dataset, self.listing(dataset))
        schema = "dataset string, snapshot_date date, file_name string, size_bytes bigint, sha256 string"
        return locations_df.mapInArrow(
            partial(raw_bytes.fingerprint_files, files=filesystem), schema
        )

    def unreferenced(self) -> list[str]:
        """List paths that readers ignore: replaced snapshots and staging data from failed or in-progress loads."""
        return [
            f"{self.root}/{name}" for name in self.root.glob("{_incoming,_replaced}/*")
        ]

    def _folders(self, dataset: str, dates: Sequence[date] | None) -> list[Folder]:
        dates = self.dates(dataset) if dates is None else dates
        if not dates:
            raise NoSnapshotError(f"There is no snapshot of {self.root}/{dataset}")
        return [
            self.root / f"{validate_path_segment(dataset)}/{SNAPSHOT}={snapshot_date}"
            for snapshot_date in dates
        ]

    def _unreadable(self, folders: Sequence[Folder]) -> DataFrame:
        return Folder.files_named(folders, csv_files.UNREADABLE_NAME_GLOB).filter(
            F.col("length") > 0
        )

    def _copy_unreadable(
        self, dataset: str, folders: Sequence[Folder], alias_folder: Folder
    ) -> bool:
        """Copy files whose names Spark cannot handle to readable aliases, and return whether any were copied."""
        if not any(
            folder.has_file_named(csv_files.UNREADABLE_NAME_GLOB) for folder in folders
        ):
            return False
        filesystem, originals_df = self._located(dataset, self._unreadable(folders))
        aliased_df = originals_df.withColumn(
            "file_name", _encode_alias(F.col("file_name"))
        )
        return not _write_files(
            aliased_df, partial(raw_bytes.copy_from, filesystem), alias_folder
        ).isEmpty()

    def _located(
        self, dataset: str, listing_df: DataFrame
    ) -> tuple[fs.FileSystem, DataFrame]:
        filesystem, root = resolve_arrow_location(self.root)
        return filesystem, listing_df.select(
            F.lit(dataset).alias("dataset"),
            _extract_snapshot_date().alias(SNAPSHOT),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.concat(
                F.lit(root), F.substr("path", F.lit(len(self.root.uri) + 1))
            ).alias("origin"),
        )


def _write_files(files: DataFrame, read: raw_bytes.Reader, target: Folder) -> DataFrame:
    filesystem, root = resolve_arrow_location(target)
    folder = F.concat(F.lit(f"{SNAPSHOT}="), F.col(SNAPSHOT).cast("string"))
    object_path = F.concat_ws(
        "/",
        _validate_path_segment("dataset"),
        folder,
        _validate_path_segment("file_name"),
    )
    pending_df = files.select(
        "dataset", SNAPSHOT, "file_name", object_path.alias("object_path"), "origin"
    )
    write_partition = partial(
        raw_bytes.store_files,
        read=read,
        files=filesystem,
        root=root,
        drafts=f"{root}/_incoming",
    )
    manifest_df = materialize(pending_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    return manifest_df.withColumn(
        "object_path", F.concat(F.lit("bronze/"), "object_path")
    )


def _extract_snapshot_date() -> Column:
    return F.regexp_extract("path", f"(?s)^.*/{SNAPSHOT}=([0-9-]{{10}})/", 1).cast(
        "date"
    )


def _encode_alias(name: Column) -> Column:
    return F.concat(F.lit("("), F.url_encode(name), F.lit(")"))


def _decode_alias(alias: Column) -> Column:
    return F.url_decode(F.btrim(alias, F.lit("()")))


def _validate_path_segment(column_name: str) -> Column:
    """Return the column's value, failing the job if it could allow path traversal."""
    value = F.col(column_name)
    is_safe = ~value.isin("", ".", "..") & ~value.contains("/")
    return F.when(is_safe, value).otherwise(
        F.raise_error(F.concat_ws(" ", F.lit("Not a plain path segment:"), value))
    )
