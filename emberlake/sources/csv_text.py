"""Parse CSV text with Spark's string functions, from whole files in a ``body`` column or from individual records.

Spark's CSV source cannot distinguish an empty trailing cell from a missing one and rewrites line breaks inside quotes.
Both matter here: records with extra cells must be detected, and text must reach Silver unmodified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.evaluation import evaluate_once
from emberlake.functions.names import normalized_name
from emberlake.operators.joins import join_skewed

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted cell only at the start of a cell. A carriage return without a line feed is plain text.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_CELL_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_BYTE_ORDER_MARK = "\ufeff"


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``, normalized column ``names`` and column count (``width``)."""
    first_record = F.regexp_extract(_strip_bom(F.col("body")), _RECORD_PATTERN, 0)
    return _with_header_metadata(files.withColumn("header", first_record))


def records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode each file into one row per data record, replacing ``body`` with the record's ``cells``.

    Empty lines are skipped. With ``keep_empty_files``, a file with no data records produces one row with null cells.
    """
    lines = F.regexp_extract_all(_strip_bom(F.col("body")), F.lit(_RECORD_PATTERN), 0)
    explode = F.explode_outer if keep_empty_files else F.explode
    data_lines = F.slice(lines, 2, F.octet_length("body"))
    records_df = files.withColumn("record", explode(data_lines))
    return records_df.withColumn(
        "cells", evaluate_once(split_record(F.col("record")))
    ).drop("body", "record")


def parse_file_records(
    files: DataFrame, names: Sequence[str], keep_empty_files: bool = False
) -> DataFrame:
    """Apply :func:`records` to the output of :func:`with_header`, adding a raw string column for each requested name.

    Headers may differ between files. Columns are resolved by name, once per file; missing columns are null.
    """
    return _with_named_cells(
        records(_with_column_positions(files, names), keep_empty_files), names
    )


def parse_stored_records(stored_df: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Like :func:`parse_file_records`, but for files stored as rows of ``path``, ``is_header`` and ``record``."""
    headers_df = _with_header_metadata(
        stored_df.filter("is_header").select("path", F.col("record").alias("header"))
    )
    records_df = join_skewed(
        stored_df.filter("NOT is_header"),
        _with_column_positions(headers_df, names),
        ["path"],
        "inner",
    )
    return _with_named_cells(
        records_df.withColumn("cells", evaluate_once(split_record(F.col("record")))),
        names,
    )


def extra_cell_count() -> Column:
    """Return the cell count minus the header width: negative for a short record, null if there is no record."""
    return F.array_size("cells") - F.col("width")


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN)
    )
    return F.when(
        record.contains('"'), F.transform(raw_cells, _unquote_cell)
    ).otherwise(F.split(record, ","))


def _with_header_metadata(files: DataFrame) -> DataFrame:
    parsed_df = files.withColumn("header", split_record(F.col("header")))
    return parsed_df.withColumns(
        {"names": F.transform("header", normalized_name), "width": F.size("header")}
    )


def _with_column_positions(files: DataFrame, names: Sequence[str]) -> DataFrame:
    return files.withColumn(
        "places",
        F.array(*(F.array_position("names", name).cast("int") - 1 for name in names)),
    )


def _with_named_cells(df: DataFrame, names: Sequence[str]) -> DataFrame:
    cells = {
        name: F.get("cells", F.col("places")[index]) for index, name in enumerate(names)
    }
    return df.withColumns(cells).drop("places")


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'^"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _strip_bom(body: Column) -> Column:
    return F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
