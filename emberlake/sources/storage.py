"""Resolve PyArrow file systems for Python tasks from the Spark session's storage configuration.

Only needed for landing raw files: no Spark sink can write a file unchanged under its original name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyarrow import fs
from pyspark.sql import SparkSession

from emberlake.sources.folder import Folder

Settings = Callable[[str], str | None]

_STORE_AND_PATH = re.compile(
    r"(?P<store>([^:]+):(?://([^/]*))?)(?P<path>.*)", re.DOTALL
)


class UnsupportedStorageError(ValueError):
    """Raised when files cannot be landed on, or copied from, the given storage."""


def resolve_arrow_location(folder: Folder) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path of a folder, after resolving Hadoop mount tables."""
    filesystem, (path,) = resolve_arrow_paths(folder.spark, [folder.physical_uri()])
    return filesystem, path


def resolve_arrow_paths(
    spark: SparkSession, uris: Sequence[str]
) -> tuple[fs.FileSystem, list[str]]:
    """Return the Arrow file system and paths for URIs, which must share a scheme and authority."""
    filesystem, path = resolve_filesystem(uris[0], spark._jsc.hadoopConfiguration().get)
    store, first_path = _STORE_AND_PATH.fullmatch(uris[0]).group("store", "path")
    if not all(uri.startswith(f"{store}/") for uri in uris):
        raise UnsupportedStorageError(f"The files are not all on {store}")
    return filesystem, [
        path.removesuffix(first_path) + uri.removeprefix(store) for uri in uris
    ]


def resolve_filesystem(location: str, get_conf: Settings) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI (with a scheme, not percent-encoded)."""
    _, scheme, authority, path = _STORE_AND_PATH.fullmatch(location).groups("")
    match scheme:
        case "file":
            return fs.LocalFileSystem(), path
        case "hdfs":
            return fs.HadoopFileSystem.from_uri(f"hdfs://{authority}"), path
        case "s3" | "s3a":
            return _create_s3_filesystem(authority, get_conf), authority + path
        case "gs":
            return (
                fs.GcsFileSystem(project_id=get_conf("fs.gs.project.id")),
                authority + path,
            )
        case "abfs" | "abfss" | "wasb" | "wasbs":
            container, _, host = authority.partition("@")
            account_key = get_conf(f"fs.azure.account.key.{host}")
            return (
                fs.AzureFileSystem(host.partition(".")[0], account_key=account_key),
                container + path,
            )
    raise UnsupportedStorageError(
        f"Cannot land or copy files at {location}: use local, HDFS, S3, GCS or Azure storage"
    )


def _create_s3_filesystem(bucket: str, get_conf: Settings) -> fs.FileSystem:
    def get_s3a_conf(name: str) -> str | None:
        return (
            get_conf(f"fs.s3a.bucket.{bucket}.{name}")
            or get_conf(f"fs.s3a.{name}")
            or None
        )

    return fs.S3FileSystem(
        access_key=get_s3a_conf("access.key"),
        secret_key=get_s3a_conf("secret.key"),
        session_token=get_s3a_conf("session.token"),
        endpoint_override=get_s3a_conf("endpoint"),
        region=get_s3a_conf("endpoint.region"),
    )
