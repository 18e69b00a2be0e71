"""Write raw files from executors, preserving their names and content. Tasks are safe to retry."""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]
# Returns the bytes that an ``origin`` value contains or references.
Reader = Callable[[pa.Scalar], Iterable[bytes]]

_DOWNLOAD_TIMEOUT_SECONDS = 60
_BLOCK_BYTES = 1 << 20


def store_files(
    batches: Batches, read: Reader, files: fs.FileSystem, root: str, drafts: str
) -> Batches:
    """Write the bytes of each row's ``origin`` to its ``object_path`` under the root.

    Files are staged in ``drafts`` and then moved into place, so a lost executor leaves no partial file at the target.
    Output rows replace ``origin`` with the ``size_bytes`` and ``sha256`` of the stored file.
    """
    for batch in batches:
        paths = batch["object_path"].to_pylist()
        for folder in {
            drafts,
            *(f"{root}/{path}".rpartition("/")[0] for path in paths),
        }:
            files.create_dir(folder)
        fingerprints = []
        for origin, path in zip(batch["origin"], paths):
            try:
                fingerprints.append(
                    _write_file(
                        read(origin),
                        files,
                        f"{drafts}/{uuid.uuid4().hex}",
                        f"{root}/{path}",
                    )
                )
            except OSError as error:
                raise OSError(f"Could not land {path}: {error!r}") from error
        yield _append_fingerprints(batch, fingerprints)


def fingerprint_files(batches: Batches, files: fs.FileSystem) -> Batches:
    """Replace each row's ``origin`` path with the ``size_bytes`` and ``sha256`` of that file."""
    for batch in batches:
        yield _append_fingerprints(
            batch,
            [_compute_fingerprint(files, path) for path in batch["origin"].to_pylist()],
        )


def content(origin: pa.Scalar) -> Iterable[bytes]:
    """Read bytes stored inline in ``origin``."""
    if not origin.is_valid:
        raise OSError("The file has no content")
    return [origin.as_buffer()]


def copy_from(files: fs.FileSystem, origin: pa.Scalar) -> Iterator[bytes]:
    """Stream bytes from the file system path in ``origin``."""
    return _blocks(files, origin.as_py())


def download(origin: pa.Scalar) -> Iterator[bytes]:
    """Stream bytes from the URL in ``origin``. Raises on an HTTP error or a body shorter than ``Content-Length``."""
    with urlopen(origin.as_py(), timeout=_DOWNLOAD_TIMEOUT_SECONDS) as response:
        remaining_bytes = int(response.headers.get("Content-Length", 0))
        while block := response.read(_BLOCK_BYTES):
            remaining_bytes -= len(block)
            yield block
    if remaining_bytes > 0:
        raise OSError(f"The download of {origin} ended {remaining_bytes} bytes early")


def _write_file(
    blocks: Iterable[bytes], files: fs.FileSystem, temp_path: str, target: str
) -> tuple[int, str]:
    with files.open_output_stream(temp_path, compression=None) as output:
        for block in blocks:
            output.write(block)
    fingerprint = _compute_fingerprint(files, temp_path)
    files.move(temp_path, target)
    return fingerprint


def _compute_fingerprint(files: fs.FileSystem, path: str) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for block in _blocks(files, path):
        size += len(block)
        digest.update(block)
    return size, digest.hexdigest()


def _append_fingerprints(
    batch: pa.RecordBatch, fingerprints: list[tuple[int, str]]
) -> pa.RecordBatch:
    sizes = pa.array([size for size, _ in fingerprints], pa.int64())
    digests = pa.array([digest for _, digest in fingerprints], pa.string())
    return (
        batch.drop_columns(["origin"])
        .append_column("size_bytes", sizes)
        .append_column("sha256", digests)
    )


def _blocks(files: fs.FileSystem, path: str) -> Iterator[bytes]:
    with files.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block
