"""The Silver jobs: clean and validate raw records, and publish typed Parquet snapshots."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.evaluation import evaluate_once
from emberlake.functions.names import quoted, unique_column_name
from emberlake.model import DATASET, EMISSIONS, REQUIRED_COLUMNS, SNAPSHOT
from emberlake.operators import cleaning
from emberlake.operators.quality import (
    QualityError,
    Rule,
    first_failure,
    require_columns,
    require_column_names,
)
from emberlake.plans import gate
from emberlake.session import run_concurrently
from emberlake.sources import csv_table
from emberlake.sources.dates import DateLike, resolve_snapshot_date
from emberlake.sources.lake import Lake
from emberlake.sources.snapshots import RELEASE

ColumnTypes = Mapping[str, str]

# Types that are never inferred: a code such as "004" must stay a string. The year is read as double, then made bigint.
KNOWN_TYPES = {
    "country": "string",
    "iso_code": "string",
    "continent": "string",
    "note": "string",
    "year": "double",
    "co2": "double",
}

_RESERVED_NAMES = (SNAPSHOT, RELEASE, EMISSIONS.key_name)


def run_silver(
    lake: Lake,
    snapshot_date: DateLike | None = None,
    dataset: str = DATASET,
    current_year: int | None = None,
    types: ColumnTypes | None = None,
) -> date:
    """Publish one Bronze snapshot (the latest by default) to Silver and return its date.

    Raises ``NoSnapshotError`` if the snapshot is not in Bronze. Raises ``QualityError`` without writing anything if it
    fails validation.
    """
    day = lake.bronze.resolve(dataset, snapshot_date)
    if failures := publish_from_bronze(lake, [day], dataset, current_year, types):
        raise failures[day]
    return day


def publish_from_bronze(
    lake: Lake,
    dates: Sequence[date],
    dataset: str = DATASET,
    current_year: int | None = None,
    types: ColumnTypes | None = None,
) -> dict[date, QualityError]:
    """Publish the given Bronze snapshots that pass the quality gate, and return the failures keyed by date.

    Snapshots with the same columns are validated in one pass, and written in another if their types also match, so the
    number of Spark jobs does not grow with the number of snapshots.
    """
    read_bronze = lake.bronze.reader(dataset, dates)
    headers = {
        row[SNAPSHOT]: row
        for row in csv_table.headers(read_bronze(dates), by=[SNAPSHOT]).collect()
    }
    rules = [*csv_table.record_integrity_rules(), *gate.raw_rules(current_year)]
    failures, dates_by_columns = {}, defaultdict(list)
    for day in dates:
        try:
            columns = csv_table.column_names(headers.get(day))
            require_column_names(columns, *REQUIRED_COLUMNS)
            dates_by_columns[tuple(get_stored_column_names(columns))].append(day)
        except QualityError as failure:
            failures[day] = failure

    def publish_group(columns: tuple[str, ...]) -> None:
        def read_raw(days: Sequence[date]) -> DataFrame:
            return csv_table.parse_raw_cells(
                read_bronze(days), columns, keep=[SNAPSHOT]
            )

        profiles = _profile_snapshots(read_raw(dates_by_columns[columns]), rules, types)
        output_columns = [SNAPSHOT, *map(quoted, columns)]
        _publish_valid_snapshots(
            lake,
            dataset,
            profiles,
            lambda days: read_raw(days).select(output_columns),
            types,
        )
        for day in dates_by_columns[columns]:
            if failure := profiles.get(
                day, cleaning.TableProfile.of_no_rows([], rules)
            ).failure:
                failures[day] = failure

    run_concurrently(lake.spark, publish_group, dates_by_columns)
    return failures


def to_silver(
    raw: DataFrame, current_year: int | None = None, types: ColumnTypes | None = None
) -> DataFrame:
    """Clean one snapshot from any source, or raise ``QualityError`` for the first failed check.

    String columns are treated as raw values. Types that are neither known nor listed in ``types`` are inferred in the
    same pass that runs the checks.
    """
    raw = cleaning.normalize_columns(raw)
    require_columns(raw, *REQUIRED_COLUMNS)
    inferred_types = cleaning.infer_types(
        gate.parse_checked_columns(raw),
        _get_undeclared_columns(raw, types),
        gate.raw_rules(current_year),
    )
    return clean(raw, types, inferred_types)


def clean(
    raw: DataFrame,
    types: ColumnTypes | None = None,
    inferred_types: ColumnTypes | None = None,
) -> DataFrame:
    """Cast the raw columns, drop rows with a missing country or year, and convert the year to bigint.

    A string column's type comes from ``KNOWN_TYPES``, then ``types``, then ``inferred_types``, defaulting to string.
    """
    undeclared_types = {
        name: (inferred_types or {}).get(name, "string")
        for name in _get_undeclared_columns(raw, types)
    }
    complete_df = cleaning.drop_incomplete(
        cleaning.apply_types(raw, _get_declared_types(raw, types)), REQUIRED_COLUMNS
    )
    return cleaning.apply_inferred_types(
        cleaning.coerce_integer(complete_df, "year"), undeclared_types
    )


def cast_columns(raw: DataFrame, types: ColumnTypes | None = None) -> DataFrame:
    """Apply :func:`clean` to rows that have already passed the quality gate, inferring any undeclared types."""
    return clean(
        raw, types, cleaning.infer_types(raw, _get_undeclared_columns(raw, types))
    )


def get_stored_column_names(names: Sequence[str]) -> list[str]:
    """Return the Silver names of source columns, prefixing names reserved by the lake with ``source_``."""
    return _prefix_reserved_names(names, _RESERVED_NAMES)


def backfill_silver(
    lake: Lake,
    raw: DataFrame,
    dataset: str = DATASET,
    current_year: int | None = None,
    types: ColumnTypes | None = None,
) -> DataFrame:
    """Publish every snapshot in ``raw`` that passes the quality gate.

    A single pass validates all snapshots and infers the undeclared types of each. A snapshot that fails keeps its
    previous output. Returns the same summary as :func:`validate_snapshots`.
    """
    raw = _rename_reserved_columns(raw)
    profiles = _profile_snapshots(raw, gate.raw_rules(current_year), types)
    _publish_valid_snapshots(
        lake,
        dataset,
        profiles,
        lambda dates: raw.filter(F.col(SNAPSHOT).isin(dates)),
        types,
    )
    outcomes = [
        profile.failure.rule if profile.failure else gate.PUBLISHED
        for profile in profiles.values()
    ]
    row_counts = [profile.rows for profile in profiles.values()]
    summary = pa.table(
        {SNAPSHOT: list(profiles), "outcome": outcomes, "rows_read": row_counts}
    )
    return lake.spark.createDataFrame(
        summary, f"{SNAPSHOT} date, outcome string, rows_read bigint"
    )


def validate_snapshots(raw: DataFrame, current_year: int | None = None) -> DataFrame:
    """Return each raw snapshot's ``outcome`` ('published' or the first failed rule) and ``rows_read``."""
    outcome = F.coalesce(
        first_failure(gate.raw_rules(current_year)), F.lit(gate.PUBLISHED)
    )
    return (
        gate.parse_checked_columns(raw)
        .groupBy(SNAPSHOT)
        .agg(outcome.alias("outcome"), F.count("*").alias("rows_read"))
    )


def publish_with_quarantine(
    lake: Lake,
    raw: DataFrame,
    dataset: str = DATASET,
    current_year: int | None = None,
    types: ColumnTypes | None = None,
) -> None:
    """Publish the valid records of every snapshot instead of rejecting a whole snapshot for a few invalid ones.

    Rejected records go to the Silver table named by :func:`quarantine_table_name`, with raw values and a ``reason``.
    """
    raw = _rename_reserved_columns(raw)
    reason_col = unique_column_name(raw.columns, "fault")
    checked_df = gate.restore_raw(
        gate.parse_checked_columns(raw).withColumn(
            reason_col, evaluate_once(gate.rejection_reason(current_year))
        )
    )
    valid_df = checked_df.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected_df = checked_df.filter(F.col(reason_col).isNotNull())
    rejected_df = rejected_df.toDF(
        *_prefix_reserved_names(rejected_df.columns, ["reason"])
    ).withColumnRenamed(reason_col, "reason")
    for inferred_types, dates in _group_dates_by_schema(
        _profile_snapshots(raw, [], types)
    ):
        with lake.silver.release(dates) as release:
            release.write_all(
                {
                    dataset: clean(valid_df, types, inferred_types),
                    quarantine_table_name(dataset): rejected_df,
                }
            )


def roll_back(
    lake: Lake,
    snapshot_date: DateLike,
    to_date: DateLike,
    dataset: str = DATASET,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite an entire Silver snapshot with the rows of the ``to_date`` snapshot. Other dates are unaffected.

    This makes Gold stale for that date, so the next catch-up run rebuilds it.
    """
    resolve_snapshot_date(
        lake.silver.dates(dataset), snapshot_date, f"{lake.silver.root}/{dataset}"
    )
    lake.silver.write(
        dataset, lake.silver.read(dataset, to_date), snapshot_date, partition_by
    )


def quarantine_table_name(dataset: str = DATASET) -> str:
    """Return the name of the Silver table that holds a dataset's rejected records."""
    return f"{dataset}_quarantine"


def _profile_snapshots(
    raw: DataFrame, rules: Sequence[Rule], types: ColumnTypes | None
) -> dict[date, cleaning.TableProfile]:
    return cleaning.profile_table(
        gate.parse_checked_columns(raw),
        _get_undeclared_columns(raw, types),
        rules,
        by=F.col(SNAPSHOT),
    )


def _publish_valid_snapshots(
    lake: Lake,
    dataset: str,
    profiles: Mapping[date, cleaning.TableProfile],
    read_raw: Callable[[list[date]], DataFrame],
    types: ColumnTypes | None,
) -> None:
    def write_group(schema_group: tuple[ColumnTypes, list[date]]) -> None:
        inferred_types, dates = schema_group
        with lake.silver.release(dates) as release:
            release.write(dataset, clean(read_raw(dates), types, inferred_types))

    run_concurrently(lake.spark, write_group, _group_dates_by_schema(profiles))


def _group_dates_by_schema(
    profiles: Mapping[date, cleaning.TableProfile],
) -> list[tuple[ColumnTypes, list[date]]]:
    """Group the snapshot dates that passed validation by their inferred types."""
    dates_by_schema = defaultdict(list)
    for day, profile in profiles.items():
        if not profile.failure:
            dates_by_schema[tuple(profile.types.items())].append(day)
    return [
        (dict(inferred_types), dates)
        for inferred_types, dates in dates_by_schema.items()
    ]


def _rename_reserved_columns(raw: DataFrame) -> DataFrame:
    """Normalize column names as for a source file, prefixing all reserved names except the snapshot date."""
    return raw.toDF(
        *_prefix_reserved_names(
            cleaning.normalize_header(raw.columns), _RESERVED_NAMES[1:]
        )
    )


def _prefix_reserved_names(names: Sequence[str], reserved: Sequence[str]) -> list[str]:
    def prefix_until_unique(name: str) -> str:
        return prefix_until_unique(f"source_{name}") if name in names else name

    return [prefix_until_unique(name) if name in reserved else name for name in names]


def _get_declared_types(raw: DataFrame, types: ColumnTypes | None) -> dict[str, str]:
    declared_types = {**(types or {}), **KNOWN_TYPES}
    return {
        name: declared_types[name]
        for name, dtype in raw.dtypes
        if dtype == "string" and name in declared_types
    }


def _get_undeclared_columns(raw: DataFrame, types: ColumnTypes | None) -> list[str]:
    declared_types = _get_declared_types(raw, types)
    return [
        name
        for name, dtype in raw.dtypes
        if dtype == "string" and name not in declared_types
    ]
