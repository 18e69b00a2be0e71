"""Tests for CSV parsing, validated against Python's csv module. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from emberlake import QualityError, ingest_files
from emberlake.analytics import exports
from emberlake.session import default_settings
from emberlake.sources import csv_text
from emberlake.sources.csv_table import read_csv
from tests.builders import FEBRUARY, JANUARY, local, write_bronze_snapshot, create_df
from tests.comparison import assert_rows_equal


def files(spark, *bodies):
    return create_df(spark, "id int, body string", list(enumerate(bodies)))


def write_and_read_bronze(lake, *bodies, block_bytes=1 << 20):
    write_bronze_snapshot(lake, JANUARY, *bodies)
    with default_settings(
        lake.spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        return lake.bronze.read("emissions")


def random_csv(rng, num_records):
    def random_cell():
        return "".join(
            rng.choices(
                ["a", "é", "𐌰", " ", ",", '"', "\\", "\n", "\r\n", "#"],
                k=rng.randrange(5),
            )
        )

    rows = [
        [random_cell() for _ in range(rng.randrange(1, 5))]
        for _ in range(num_records + 1)
    ]
    buffer = io.StringIO()
    for row in rows:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
        ).writerow(row)
    return rng.choice(["", "\ufeff", "\ufeff\r\n"]) + buffer.getvalue(), rows


def test_records_round_trip(spark):
    rng = random.Random(1)
    bodies, rows_by_file = zip(
        *(random_csv(rng, rng.randrange(1, 8)) for _ in range(300))
    )
    records_df = csv_text.records(csv_text.with_header(files(spark, *bodies))).select(
        "id", "header", "cells"
    )
    assert_rows_equal(
        records_df,
        [
            (file_id, rows[0], row)
            for file_id, rows in enumerate(rows_by_file)
            for row in rows[1:]
        ],
    )


def test_stray_quotes_are_parsed_as_literals(spark):
    body = 'a,b\n5" pipe,x\n"quoted"tail, "padded"\n \ny"",z'
    expected = [(row,) for row in csv.reader(io.StringIO(body))][1:]
    assert_rows_equal(csv_text.records(files(spark, body)).select("cells"), expected)


def test_bare_carriage_return_does_not_terminate_record(spark):
    assert_rows_equal(
        csv_text.records(files(spark, "a\nx\ry\r\n")).select("cells"), [(["x\ry"],)]
    )


def test_very_long_cells_are_not_truncated(spark):
    cell = 'word "quoted",\n' * 100_000
    body = 'a,b\n1,"' + cell.replace('"', '""') + '"\n'
    assert csv_text.records(files(spark, body)).first().cells == ["1", cell]


def test_schema_is_inferred_across_all_files(lake):
    header = "Whole,Gappy,Flag,Empty,Day,Odd,Code\n"
    first_record = "1,1,True,,2025-01-01,1,004\n"
    second_record = " +2 ,NA,FALSE,,2025-01-02,x\n"
    df = read_csv(
        write_and_read_bronze(
            lake, header + first_record, header, header + second_record
        ),
        types={"code": "string"},
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "double",
        "string",
        "string",
        "string",
    ]
    assert_rows_equal(
        df,
        [
            (1, 1.0, True, None, "2025-01-01", "1", "004"),
            (2, None, False, None, "2025-01-02", "x", None),
        ],
    )


@pytest.mark.parametrize(
    ("bodies", "rule"),
    [
        (["a,b\n1,2\n1,2,\n"], "long_record"),
        (["a,b\n1,2\n", "b,a\n1,2\n"], "mixed_headers"),
        (["A B,a_b\n1,2\n"], "distinct_columns"),
        ([], "empty"),
        (["", "\n"], "empty"),
    ],
)
def test_invalid_exports_are_rejected(lake, bodies, rule):
    with pytest.raises(QualityError) as exc_info:
        read_csv(write_and_read_bronze(lake, *bodies))
    assert exc_info.value.rule == rule


@pytest.mark.parametrize("block_bytes", [1, 7, 500])
def test_large_files_are_split_on_record_boundaries(lake, block_bytes):
    rng = random.Random(block_bytes)
    bodies, rows_by_file = zip(
        *(random_csv(rng, num_records) for num_records in (0, 3, 150))
    )
    bronze_df = write_and_read_bronze(
        lake,
        *bodies[:2],
        bodies[2].removesuffix("\n").removesuffix("\r"),
        block_bytes=block_bytes,
    )
    records_df = csv_text.parse_stored_records(bronze_df).select(
        "file_name", "header", "cells"
    )
    assert (
        bronze_df.filter("NOT is_header")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    assert_rows_equal(
        records_df,
        [
            (f"{file_id}.csv", rows[0], row)
            for file_id, rows in enumerate(rows_by_file)
            for row in rows[1:]
        ],
    )


def test_small_bronze_files_round_trip(lake):
    rng = random.Random(2)
    bodies, rows_by_file = zip(*(random_csv(rng, rng.randrange(6)) for _ in range(60)))
    records_df = csv_text.parse_stored_records(
        write_and_read_bronze(lake, *bodies)
    ).select("file_name", "header", "cells")
    assert_rows_equal(
        records_df,
        [
            (f"{file_id}.csv", rows[0], row)
            for file_id, rows in enumerate(rows_by_file)
            for row in rows[1:]
        ],
    )


def test_only_first_non_empty_line_is_header(lake):
    bronze_df = write_and_read_bronze(
        lake, "\n" * 9 + "a,b\r\n1,2\n\na,b\n", block_bytes=4
    ).orderBy("position")
    assert bronze_df.select("is_header", "record").collect() == [
        (True, "a,b"),
        (False, "1,2"),
        (False, "a,b"),
    ]


def test_wide_export_types_are_inferred_per_column(lake):
    cases = [
        ("bigint", "7", 7),
        ("double", " 1.5 ", 1.5),
        ("boolean", "TRUE", True),
        ("string", "7f", "7f"),
    ] * 30
    dtypes, raw_values, expected_values = zip(*cases)
    header = ",".join(f"Measure {index}" for index in range(len(cases)))
    df = read_csv(write_and_read_bronze(lake, f"{header}\n{','.join(raw_values)}\n"))
    assert df.dtypes == [
        (f"measure_{index}", dtype) for index, dtype in enumerate(dtypes)
    ]
    assert_rows_equal(df, [expected_values])


def test_header_only_file_columns_default_to_double(lake):
    assert read_csv(write_and_read_bronze(lake, "A,B\n")).dtypes == [
        ("a", "double"),
        ("b", "double"),
    ]


@pytest.mark.parametrize("block_bytes", [7, 200])
def test_stray_quotes_do_not_cause_splits_inside_quoted_cells(lake, block_bytes):
    rng = random.Random(5)
    cells = [
        '5" pipe',
        '"two\nlines"',
        '"ends with,"',
        '"\n"',
        '""',
        '"""\n"""',
        'x""',
        '"quoted"tail"',
        "plain",
    ]
    body = '"a\nb",c\n' + "".join(
        ",".join(rng.choices(cells, k=2)) + "\n" for _ in range(150)
    )
    records_df = csv_text.parse_stored_records(
        write_and_read_bronze(lake, "\ufeff" + body, block_bytes=block_bytes)
    )
    assert_rows_equal(
        records_df.select("cells"),
        [(row,) for row in csv.reader(io.StringIO(body))][1:],
    )


def test_non_utf8_file_is_rejected(lake, tmp_path):
    (tmp_path / "export.csv").write_bytes("country\nÖland\n".encode("latin-1"))
    ingest_files(lake, str(tmp_path / "export.csv"))
    with pytest.raises(QualityError, match="UTF-8"):
        read_csv(lake.bronze.read("emissions"))


def test_each_record_is_read_once_regardless_of_file_name(lake):
    names = [
        "_part=1.csv",
        "export-10:00.csv",
        "_b.csv",
        ".c",
        "d.gz",
        "e._COPYING_",
        "(f) +%20é[1]*.csv",
        "g=h",
    ]
    write_bronze_snapshot(lake, JANUARY)
    for name in names:
        (
            local(lake.bronze.root) / "emissions" / f"snapshot_date={JANUARY}" / name
        ).write_text(f"name\n{name}\n")
    records_df = csv_text.parse_stored_records(lake.bronze.read("emissions")).select(
        "snapshot_date", "file_name", "cells"
    )
    assert_rows_equal(records_df, [(JANUARY, name, [name]) for name in names])
    assert_rows_equal(
        exports.list_bronze_files(lake.bronze).select("file_name", "record_count"),
        [(name, 1) for name in names],
    )


def test_records_with_extra_cells_are_reported_and_excluded(lake):
    bronze_df = write_and_read_bronze(lake, 'a,b\n1,2\n3,"x\ny",\n', "B\n5\n6,7\n")
    expected_overlong = [
        ("0.csv", ["a", "b"], ["3", "x\ny", ""]),
        ("1.csv", ["B"], ["6", "7"]),
    ]
    assert_rows_equal(
        exports.overlong_records(bronze_df).select("file_name", "header", "cells"),
        expected_overlong,
    )
    assert_rows_equal(
        exports.align_records(bronze_df, {"a": "int", "b": "int"}).select("a", "b"),
        [(1, 2), (None, 5)],
    )


def test_reader_scans_only_requested_date_partitions(lake):
    for snapshot_date in (JANUARY, FEBRUARY):
        write_bronze_snapshot(
            lake, snapshot_date, f'day\n{snapshot_date}\n"two\nlines"\n'
        )
    read_snapshots = lake.bronze.reader("emissions", [JANUARY, FEBRUARY])
    (
        local(lake.bronze.root) / "emissions" / f"snapshot_date={JANUARY}" / "0.csv"
    ).unlink()
    assert_rows_equal(
        read_snapshots([FEBRUARY]).select("record"),
        [("day",), (str(FEBRUARY),), ('"two\nlines"',)],
    )
