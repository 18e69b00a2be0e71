"""Bronze jobs: ingest source files unchanged into dated snapshots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.model import DATASET, SNAPSHOT
from emberlake.operators.joins import join_skewed
from emberlake.sources import raw_bytes, storage
from emberlake.sources.dates import DateLike, as_date
from emberlake.sources.folder import Folder
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import stage

FILE_KEY = ("dataset", SNAPSHOT, "file_name")


def ingest_downloads(
    lake: Lake, downloads: DataFrame, overwrite_snapshots: bool = False
) -> DataFrame:
    """Ingest the latest successful download of each file, and return each file's path, size and SHA-256.

    Failed downloads are ignored. A file overwrites only the file with the same name, unless ``overwrite_snapshots``
    is set, in which case each affected snapshot is replaced in full.
    """
    files = current_files(downloads).select(
        *FILE_KEY, F.col("body").cast("binary").alias("origin")
    )
    return lake.bronze.land(files, raw_bytes.content, overwrite_snapshots)


def ingest(
    lake: Lake,
    source: str,
    dataset: str = DATASET,
    snapshot_date: DateLike | None = None,
    add: bool = False,
) -> DataFrame:
    """Ingest a source with :func:`ingest_urls` if it is an HTTP(S) URL, and otherwise with :func:`ingest_files`."""
    if source.startswith(("http://", "https://")):
        return ingest_urls(lake, [source], dataset, snapshot_date, add)
    return ingest_files(lake, source, dataset, snapshot_date, add)


def ingest_files(
    lake: Lake,
    source: str,
    dataset: str = DATASET,
    snapshot_date: DateLike | None = None,
    add: bool = False,
) -> DataFrame:
    """Recursively ingest the files at a path or glob pattern as the snapshot for a date (default: today).

    With ``add``, existing files with other names stay in the snapshot. Files are streamed by the executors, so they
    can be any size. Returns each file's path, size and SHA-256.
    """
    uris = Folder(lake.spark, source).matching_files()
    if not uris:
        raise FileNotFoundError(f"There is no file at {source}")
    filesystem, paths = storage.resolve_arrow_paths(lake.spark, uris)
    source_files = [(path.rpartition("/")[2], path) for path in paths]
    return _land_snapshot(
        lake,
        source_files,
        partial(raw_bytes.copy_from, filesystem),
        dataset,
        snapshot_date,
        add,
    )


def ingest_urls(
    lake: Lake,
    urls: Sequence[str],
    dataset: str = DATASET,
    snapshot_date: DateLike | None = None,
    add: bool = False,
) -> DataFrame:
    """Like :func:`ingest_files`, but for URLs, which the executors stream directly into the lake.

    Each file is named after the last segment of its URL path. A failed or truncated download fails the job without
    overwriting anything.
    """
    source_files = [
        (unquote(urlsplit(url).path.rpartition("/")[2]), url) for url in urls
    ]
    return _land_snapshot(
        lake, source_files, raw_bytes.download, dataset, snapshot_date, add
    )


def successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the successful downloads that have a body, adding the fetch date as ``snapshot_date``."""
    is_successful = (F.col("http_status") < 400) & F.col("body").isNotNull()
    return downloads.filter(is_successful).withColumn(
        SNAPSHOT, F.col("fetched_at").cast("date")
    )


def download_sort_key() -> Column:
    """Return the sort key for deduplicating downloads of the same file. The highest value is the latest."""
    return F.struct("fetched_at", "file_id")


def current_files(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download for each dataset, snapshot and file name.

    Only keys and timestamps are shuffled to find duplicate downloads. As long as there are few duplicates,
    the file bodies are not shuffled.
    """
    successful_df = successful_downloads(downloads)
    download_stats = successful_df.groupBy(*FILE_KEY).agg(
        F.max(download_sort_key()).alias("last"), F.count("*").alias("count")
    )
    duplicate_keys = stage(
        download_stats.filter(F.col("count") > 1).select(
            *FILE_KEY, F.col("last.file_id").alias("last_id")
        )
    )
    joined_df = join_skewed(successful_df, duplicate_keys, FILE_KEY, "left")
    return joined_df.filter(
        F.coalesce("last_id", "file_id") == F.col("file_id")
    ).select(*successful_df.columns)


def _land_snapshot(
    lake: Lake,
    source_files: Sequence[tuple[str, str]],
    read: raw_bytes.Reader,
    dataset: str,
    snapshot_date: DateLike | None,
    add: bool,
) -> DataFrame:
    day = as_date(snapshot_date or date.today())
    for name, count in Counter(name for name, _ in source_files).items():
        if count > 1:
            raise ValueError(f"More than one source file is named {name}")
    files = lake.spark.createDataFrame(source_files, "file_name string, origin string")
    return lake.bronze.land(
        files.withColumns({"dataset": F.lit(dataset), SNAPSHOT: F.lit(day)}),
        read,
        not add,
    )
