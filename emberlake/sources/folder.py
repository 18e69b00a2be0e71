"""Folder operations on any file system configured for Spark. Intended for listings and small metadata files only."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from copy import copy
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder addressed by path or URI; ``folder / "name"`` returns a subfolder."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> Folder:
        subfolder = copy(self)
        subfolder.uri = f"{self.uri.removesuffix('/')}/{name}"
        return subfolder

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def physical_uri(self) -> str:
        """Resolve the URI through Hadoop's mount tables. The folder does not need to exist."""
        ancestor = self._path
        while not self._files.exists(ancestor):
            ancestor = ancestor.getParent()
        return self._files.resolvePath(ancestor).toString() + self.uri.removeprefix(
            ancestor.toString()
        )

    def matching_files(self) -> list[str]:
        """Recursively list the physical URIs of files at this path, treating it as a glob if it does not exist."""
        matches = (
            [self._files.getFileStatus(self._path)]
            if self.exists()
            else self._files.globStatus(self._path)
        )
        pending, file_uris = list(matches or []), []
        while pending:
            status = pending.pop()
            if status.isFile():
                file_uris.append(self._files.resolvePath(status.getPath()).toString())
            else:
                pending += self._files.listStatus(status.getPath())
        return sorted(file_uris)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this folder."""
        return sorted(self.glob_backwards(pattern))

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Yield matching relative paths in reverse order, fetching each lazily from the JVM."""
        for status in reversed(self._matches(pattern)):
            yield status.getPath().toString()[len(self.uri) + 1 :]

    def hidden_files(self, pattern: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of a small set of files, including hidden ones.

        Spark's file sources ignore names that start with an underscore or a dot.
        """
        return _file_statuses_to_df(self.spark, self._matches(pattern))

    def data_files(self, pattern: str) -> DataFrame:
        """Recursively list metadata for the files visible to Spark in matching folders. Scales to large listings."""
        if not self._matches(pattern):
            return _file_statuses_to_df(self.spark, [])
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{escape_glob(self)}/{pattern}").select(
            "path", "length", "modificationTime"
        )

    def has_file_named(self, pattern: str) -> bool:
        """Return whether a direct child's name matches. Unlike with :meth:`glob`, names may contain any character."""
        return len(self._named(pattern)) > 0

    @staticmethod
    def files_named(folders: Sequence[Folder], pattern: str) -> DataFrame:
        """Like :meth:`hidden_files`, but across several folders and matching names as :meth:`has_file_named` does."""
        return _file_statuses_to_df(
            folders[0].spark,
            [status for folder in folders for status in folder._named(pattern)],
        )

    def move_to(self, target: Folder) -> None:
        """Rename the folder. The target must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in this run."""
        self._files.delete(self._path, True)

    def touch(self, name: str) -> None:
        """Write an empty marker file with the current time as its modification time."""
        self._files.create(self._child(name)).close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, content: str) -> None:
        """Atomically create a small UTF-8 text file using :meth:`add_bytes`."""
        self.add_bytes(name, content.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, so readers never see a partial write."""
        temp_path = self._child(f"{name}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.uri}/{name}")

    def _matches(self, pattern: str) -> Sequence[Any]:
        """Return the matching file statuses, which Hadoop sorts by path."""
        return (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.uri}/{name}")

    def _named(self, pattern: str) -> Sequence[Any]:
        return self._files.listStatus(
            self._path,
            getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern),
        )

    @property
    def _path(self) -> Any:
        return self._hadoop_path(self.uri)


class CommitLog:
    """A log of numbered JSON commit files. Appending one is the single atomic step that makes written data visible."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def __len__(self) -> int:
        return len(self._folder._matches("*.json"))

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Lazily read commits from newest to oldest."""
        return (commit for commit, _ in self.numbered_backwards())

    def numbered_backwards(self) -> Iterator[tuple[dict[str, Any], int]]:
        """Lazily yield each commit with its zero-based position in the log, newest first."""
        commit_files = self._folder._matches("*.json")
        for index in reversed(range(len(commit_files))):
            yield json.loads(
                self._folder.read_text(commit_files[index].getPath().getName())
            ), index

    def add(self, commit: dict[str, Any]) -> str:
        """Append a commit and return its file name. Concurrent writers all succeed, in no guaranteed order."""
        latest_name = next(self._folder.glob_backwards("*.json"), "0")
        name = f"{int(latest_name.partition('-')[0]) + 1:010d}-{uuid.uuid4().hex}.json"
        self._folder.add_text(name, json.dumps(commit))
        return name


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def escape_glob(location: object) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def validate_path_segment(name: str) -> str:
    """Return the name if it is safe to use as a single path segment; otherwise raise ``ValueError``."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"Not a plain path segment: {name!r}")
    return name


def _file_statuses_to_df(spark: SparkSession, statuses: Sequence[Any]) -> DataFrame:
    files = [status for status in statuses if status.isFile()]
    listing = {
        "path": pa.array(
            [status.getPath().toString() for status in files], pa.string()
        ),
        "length": pa.array([status.getLen() for status in files], pa.int64()),
        "modificationTime": pa.array(
            [status.getModificationTime() for status in files],
            pa.timestamp("ms", "UTC"),
        ),
    }
    return spark.createDataFrame(pa.table(listing))
