"""Read the CSV files of one export, which share a header, into a single DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emberlake.functions.evaluation import evaluate_once
from emberlake.functions.names import quoted
from emberlake.operators.cleaning import (
    ALL_CELLS,
    apply_inferred_types,
    apply_types,
    normalize_header,
    infer_types,
)
from emberlake.operators.quality import QualityError, Rule, no_rows_matching
from emberlake.sources import csv_text

# Per-record validation flags added by :func:`parse_raw_cells`. The space avoids collisions with normalized names.
RECORD_STATUS_COLUMN = "record fit"
HELPER_COLUMNS = (RECORD_STATUS_COLUMN, ALL_CELLS)

_INVALID_UTF8_MESSAGE = "a file is not valid UTF-8"


def read_csv(records: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Parse rows of ``record`` and ``is_header`` into a typed DataFrame with normalized column names.

    Missing-value tokens and absent cells become null. Types not declared in ``types`` are inferred from all values in
    the column. Fails if a record has more cells than the header, if the headers differ, or if a file is not UTF-8.
    """
    names = column_names(headers(records).first())
    raw_df = parse_raw_cells(records, names)
    declared_types = {
        name: data_type for name, data_type in (types or {}).items() if name in names
    }
    inferred_types = infer_types(
        raw_df,
        [name for name in names if name not in declared_types],
        record_integrity_rules(),
    )
    return apply_inferred_types(
        apply_types(raw_df.drop(*HELPER_COLUMNS), declared_types), inferred_types
    )


def headers(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize headers overall or per group: one ``header``, plus ``different`` (mismatch) and ``utf8`` flags."""
    header = csv_text.split_record(F.make_valid_utf8("record"))
    return (
        records.filter("is_header")
        .groupBy(*by)
        .agg(
            F.min(header).alias("header"),
            (F.min(header) != F.max(header)).alias("different"),
            F.bool_and(F.is_valid_utf8("record")).alias("utf8"),
        )
    )


def column_names(summary: Row | None) -> list[str]:
    """Return the normalized column names from a :func:`headers` row. Raises ``QualityError`` if validation fails."""
    if summary is None or summary.header is None:
        raise QualityError("empty", "there is no file to read")
    if not summary.utf8:
        raise QualityError("encoding", _INVALID_UTF8_MESSAGE)
    if summary.different:
        raise QualityError("mixed_headers", "the files do not all have the same header")
    return normalize_header(summary.header)


def parse_raw_cells(
    records: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return a string column per name, the ``keep`` columns, and ``HELPER_COLUMNS`` for checks and type inference."""
    split_df = records.filter("NOT is_header").withColumn(
        "cells", evaluate_once(csv_text.split_record(F.col("record")))
    )
    is_invalid_utf8 = ~F.is_valid_utf8("record")
    has_extra_cells = F.size("cells") > len(names)
    record_status = F.struct(
        is_invalid_utf8.alias("other_encoding"), has_extra_cells.alias("too_long")
    )
    cell_exprs = [f"get(cells, {index})" for index in range(len(names))]
    parsed_df = split_df.withColumn(RECORD_STATUS_COLUMN, record_status).selectExpr(
        *cell_exprs, *map(quoted, keep), quoted(RECORD_STATUS_COLUMN), "cells"
    )
    return parsed_df.toDF(*names, *keep, *HELPER_COLUMNS)


def record_integrity_rules() -> list[Rule]:
    """Return quality rules that reject invalid UTF-8 and extra cells in the output of :func:`parse_raw_cells`."""
    return [
        no_rows_matching(
            "encoding",
            F.col(RECORD_STATUS_COLUMN)["other_encoding"],
            _INVALID_UTF8_MESSAGE,
        ),
        no_rows_matching(
            "long_record",
            F.col(RECORD_STATUS_COLUMN)["too_long"],
            "a record has more cells than the header",
        ),
    ]
