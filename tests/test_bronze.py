"""Tests for file ingestion into the Bronze layer."""

from __future__ import annotations

import hashlib
import io
from datetime import date, datetime
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from emberlake import (
    Lake,
    NoSnapshotError,
    ingest_downloads,
    ingest_files,
    ingest_urls,
    run_silver,
)
from emberlake.sources import raw_bytes, storage
from emberlake.sources.tables import STREAM_SCHEMAS
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    get_file_mtimes,
    local,
    write_bronze_snapshot,
    create_df,
)


def create_downloads_df(spark, *rows):
    return create_df(
        spark,
        STREAM_SCHEMAS["source_files"],
        [(file_id, *row) for file_id, row in enumerate(rows)],
    )


def test_files_are_copied_byte_for_byte_to_todays_partition(lake, tmp_path):
    content = b"\xef\xbb\xbfa , b\r\n 1 ,\xff\x00\r\n" * 200_000
    (tmp_path / "export 1.csv").write_bytes(content)
    file_metadata = ingest_files(lake, str(tmp_path / "*.csv")).first()
    assert (
        file_metadata.object_path
        == f"bronze/emissions/snapshot_date={date.today()}/export 1.csv"
    )
    assert (local(lake.root) / file_metadata.object_path).read_bytes() == content
    assert (file_metadata.size_bytes, file_metadata.sha256) == (
        len(content),
        hashlib.sha256(content).hexdigest(),
    )


def test_duplicate_source_file_names_are_rejected(lake, tmp_path):
    for subdir in ("north", "south"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "export.csv").write_text("a\n")
    with pytest.raises(ValueError, match="export.csv"):
        ingest_files(lake, str(tmp_path / "*" / "*.csv"))


def test_url_ingestion_preserves_file_names(lake, tmp_path):
    source_path = tmp_path / "export 1.csv"
    source_path.write_bytes(b"a\r\n1\r\n")
    bronze_path = (
        local(lake.root)
        / ingest_urls(lake, [source_path.as_uri()], snapshot_date=JANUARY)
        .first()
        .object_path
    )
    assert (bronze_path.name, bronze_path.read_bytes()) == (
        source_path.name,
        source_path.read_bytes(),
    )

    with pytest.raises(PySparkException, match="URLError"):
        ingest_urls(
            lake,
            [(tmp_path / "absent" / source_path.name).as_uri()],
            snapshot_date=JANUARY,
        )
    assert bronze_path.read_bytes() == source_path.read_bytes()


def test_truncated_download_is_not_ingested(lake, monkeypatch):
    # Fake response whose body is shorter than its Content-Length.
    response = addinfourl(
        io.BytesIO(b"a\n"), {"Content-Length": "5"}, "https://example.invalid/a.csv"
    )
    monkeypatch.setattr(raw_bytes, "urlopen", lambda url, timeout: response)
    request_batch = pa.record_batch(
        {"object_path": ["emissions/a.csv"], "origin": [response.url]}
    )
    filesystem, root = storage.resolve_arrow_location(lake.bronze.root)
    with pytest.raises(OSError, match="3 bytes early"):
        list(
            raw_bytes.store_files(
                [request_batch],
                raw_bytes.download,
                filesystem,
                root,
                f"{root}/_incoming",
            )
        )
    assert not get_file_mtimes(lake.bronze.root / "emissions")


def test_rerun_overwrites_only_successfully_downloaded_files(spark, lake):
    january = datetime(2025, 1, 1, 23, 59)
    february = datetime(2025, 2, 1)
    initial_rows = [
        ("emissions", name, timestamp, 200, "old")
        for name in ("a.csv", "b.csv")
        for timestamp in (january, february)
    ]
    ingest_downloads(lake, create_downloads_df(spark, *initial_rows))
    dataset_dir = local(lake.bronze.root) / "emissions"
    january_mtimes = get_file_mtimes(dataset_dir / f"snapshot_date={JANUARY}")

    rerun_rows = [
        ("emissions", "a.csv", february, 200, "néw\r\n"),
        ("emissions", "b.csv", february, 503, "Try later"),
    ]
    ingest_downloads(lake, create_downloads_df(spark, *rerun_rows))
    contents_by_name = {
        path.name: path.read_bytes()
        for path in (dataset_dir / f"snapshot_date={FEBRUARY}").iterdir()
    }
    assert contents_by_name == {"a.csv": "néw\r\n".encode(), "b.csv": b"old"}
    assert get_file_mtimes(dataset_dir / f"snapshot_date={JANUARY}") == january_mtimes


@pytest.mark.parametrize(
    ("dataset", "file_name"), [("..", "a.csv"), ("emissions", "../a.csv")]
)
def test_path_traversal_is_rejected(spark, lake, dataset, file_name):
    with pytest.raises(PySparkException, match="Not a plain path segment"):
        ingest_downloads(
            lake,
            create_downloads_df(
                spark, (dataset, file_name, datetime(2025, 1, 1), 200, "a\n")
            ),
        )
    assert not get_file_mtimes(lake.root)


def test_resolve_defaults_to_latest_snapshot(lake):
    with pytest.raises(NoSnapshotError):
        lake.bronze.resolve("emissions", JANUARY)
    for label in (JANUARY, FEBRUARY, "latest", "20250301"):
        write_bronze_snapshot(lake, label, "a\n")
    assert (
        lake.bronze.resolve("emissions")
        == lake.bronze.resolve("emissions", "")
        == FEBRUARY
    )
    assert lake.bronze.resolve("emissions", "2025-01-01") == JANUARY
    with pytest.raises(NoSnapshotError):
        lake.bronze.resolve("emissions", MARCH)
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        lake.bronze.resolve("emissions", "2025-1-1")


def test_hidden_and_nested_source_files_are_ingested(lake, tmp_path):
    (tmp_path / "export/sub").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", "sub/c.csv", "d-10:00.csv"):
        (tmp_path / "export" / name).write_text("a\n")
    ingested_files = ingest_files(lake, str(tmp_path / "export")).collect()
    assert sorted(row.file_name for row in ingested_files) == [
        "_b.csv",
        "a.csv",
        "c.csv",
        "d-10:00.csv",
    ]
    with pytest.raises(FileNotFoundError):
        ingest_files(lake, str(tmp_path / "absent"))


def test_reingesting_renamed_export_replaces_entire_snapshot(lake, tmp_path):
    def ingest_and_list_files(name, snapshot_date, **options):
        (tmp_path / name).write_text("country,year\nAland,2020\n")
        ingest_files(lake, str(tmp_path / name), snapshot_date=snapshot_date, **options)
        return sorted(
            path.name for path in get_file_mtimes(lake.bronze.root / "emissions")
        )

    ingest_and_list_files("january.csv", JANUARY)
    ingest_and_list_files("one.csv", FEBRUARY)
    assert ingest_and_list_files("two.csv", FEBRUARY, add=True) == [
        "january.csv",
        "one.csv",
        "two.csv",
    ]
    assert ingest_and_list_files("renamed.csv", FEBRUARY) == [
        "january.csv",
        "renamed.csv",
    ]
    assert lake.silver.read("emissions", run_silver(lake)).count() == 1
    (replaced_dir,) = lake.bronze.unreferenced()
    assert sorted(path.name for path in get_file_mtimes(replaced_dir)) == [
        "one.csv",
        "two.csv",
    ]


def test_failed_ingestion_reports_file_and_leaves_snapshot_unchanged(lake, tmp_path):
    write_bronze_snapshot(lake, JANUARY, "old\n")
    (tmp_path / "0.csv").write_text("new\n")
    mtimes_before = get_file_mtimes(lake.bronze.root / "emissions")
    with pytest.raises(PySparkException, match="Could not land .*absent.csv"):
        ingest_urls(
            lake,
            [(tmp_path / name).as_uri() for name in ("0.csv", "absent.csv")],
            snapshot_date=JANUARY,
        )
    assert get_file_mtimes(lake.bronze.root / "emissions") == mtimes_before


def test_large_file_loads_into_silver_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri()
    )
    (tmp_path / "export.csv").write_text(
        "country,year,note\n" + f'Aland,2020,{"x" * 900}\nBorea,2020,"a\nb"\n' * 6000
    )
    lake = Lake(spark, "viewfs://mounted/data/lake")
    ingest_files(lake, "viewfs://mounted/data/export.csv")
    note_counts_df = (
        lake.silver.read("emissions", run_silver(lake)).groupBy("note").count()
    )
    assert dict(note_counts_df.collect()) == {"x" * 900: 6000, "a\nb": 6000}


def test_task_filesystem_uses_session_storage_settings():
    # Dummy credentials.
    settings = {
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.secret.key": "secret",
    }
    filesystem, path = storage.resolve_filesystem(
        "s3a://lake/a b", {**settings, "fs.s3a.endpoint.region": "eu-west-1"}.get
    )
    _, (options,) = filesystem.__reduce__()
    assert (options["access_key"], options["secret_key"], filesystem.region) == (
        "own",
        "secret",
        "eu-west-1",
    )
    assert path == "lake/a b"
    with pytest.raises(storage.UnsupportedStorageError, match="ftp://host/lake"):
        storage.resolve_filesystem("ftp://host/lake", settings.get)
