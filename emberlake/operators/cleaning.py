"""Cleaning steps for raw tables: column name normalization, type inference and schema enforcement."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emberlake.functions import cells
from emberlake.functions.evaluation import evaluate_once
from emberlake.functions.names import column, normalize_name, quoted
from emberlake.functions.numeric import nan_to_null
from emberlake.operators.quality import (
    QualityError,
    Rule,
    get_first_failure,
    rule_bitmask,
)

# Optional array column holding each parsed record's raw cells, which match the table's leading columns.
ALL_CELLS = "all cells"


class TableProfile(NamedTuple):
    """The inferred column types, first quality failure and row count of a raw table."""

    types: dict[str, str]
    failure: QualityError | None
    rows: int

    @classmethod
    def of_no_rows(cls, columns: Sequence[str], rules: Sequence[Rule]) -> TableProfile:
        return cls(dict.fromkeys(columns, "double"), get_first_failure(rules, 0), 0)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raises ``QualityError`` if the normalized names collide."""
    return df.toDF(*normalize_header(df.columns))


def normalize_header(header: Sequence[str]) -> list[str]:
    """Return the normalized header names. Raises ``QualityError`` on duplicates."""
    names = [normalize_name(name) for name in header]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise QualityError(
            "distinct_columns",
            f"more than one column is named {', '.join(map(repr, duplicates))}",
        )
    return names


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast raw columns to the given Spark types. Missing and unparseable values become null."""
    return df.withColumns(
        {name: cells.cast_cells(name, type_name) for name, type_name in types.items()}
    )


def infer_types(
    df: DataFrame, columns: Sequence[str], rules: Sequence[Rule] = ()
) -> dict[str, str]:
    """Infer the narrowest Spark type for each of the raw ``columns``, enforcing ``rules`` in the same pass."""
    profile = profile_table(df, columns, rules).get(
        None, TableProfile.of_no_rows(columns, rules)
    )
    if profile.failure:
        raise profile.failure
    return profile.types


def profile_table(
    df: DataFrame,
    columns: Sequence[str],
    rules: Sequence[Rule] = (),
    by: Column | None = None,
) -> dict[Any, TableProfile]:
    """Infer column types and evaluate ``rules`` in one pass, grouped by the low-cardinality expression ``by``."""
    # Explode to one row per cell: per-column codegen would take the JVM minutes to compile on a wide table.
    # Rules are evaluated before the explode, once per record.
    if ALL_CELLS in df.columns:
        values, column_order = column(ALL_CELLS), df.columns
    else:
        values, column_order = F.array(
            *map(quoted, columns), F.lit(None).cast("string")
        ), list(columns)
    group_key = F.lit(None).cast("int") if by is None else by
    records_df = nan_to_null(df).select(
        group_key.alias("group"),
        rule_bitmask(rules).alias("marks"),
        values.alias("cells"),
    )
    kind_mask = F.bit_or("kind")
    stats_df = (
        records_df.select(
            "group", "marks", F.posexplode("cells").alias("place", "cell")
        )
        .filter(F.col("place") <= len(column_order))
        .withColumn("kind", evaluate_once(cells.kind(F.col("cell"))))
        .groupBy("group", "place")
        .agg(
            F.bit_or("marks").alias("marks"),
            F.count("*").alias("rows"),
            cells.narrowest_type(kind_mask).alias("type"),
        )
    )
    stats_by_group: dict[Any, dict[int, Row]] = defaultdict(dict)
    for row in stats_df.collect():
        stats_by_group[row.group][row.place] = row

    def build_profile(column_stats: Mapping[int, Row]) -> TableProfile:
        first_column = column_stats[0]
        types = {
            name: _widen_for_missing_cells(
                column_stats.get(column_order.index(name)), first_column.rows
            )
            for name in columns
        }
        return TableProfile(
            types, get_first_failure(rules, first_column.marks), first_column.rows
        )

    return {
        key: build_profile(column_stats) for key, column_stats in stats_by_group.items()
    }


def apply_inferred_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast to the types from :func:`infer_types`, skipping the now redundant validation in :func:`apply_types`."""
    return df.withColumns(
        {name: cells.text(name).cast(type_name) for name, type_name in types.items()}
    )


def coerce_integer(df: DataFrame, name: str, strict: bool = True) -> DataFrame:
    """Cast a column to bigint. Non-numeric values become null.

    Fractional or out-of-range values fail the job if ``strict`` is set, and otherwise become null too.
    """
    value = column(name)
    int_value = value.try_cast("bigint")
    error_message = F.concat(
        F.lit(f"{name} is not a whole number: "), value.cast("string")
    )
    validated = F.when(value.isNull() | (int_value == value), int_value).otherwise(
        F.raise_error(error_message) if strict else None
    )
    return df.withColumn(name, cells.as_number(df, name)).withColumn(name, validated)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns."""
    return df.na.drop(subset=[quoted(name) for name in columns])


def with_optional_text(df: DataFrame, name: str) -> DataFrame:
    """Add an optional string column, filled with nulls, if the source lacks it."""
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast("string"))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns with inferred types to match a DDL schema. Missing columns are filled with nulls."""

    def source_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None)
        return (
            cells.as_number(df, field.name)
            if field.dataType == DoubleType()
            else column(field.name)
        )

    return df.select(
        *(
            source_column(field).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count``, overall or per group, and the ``column_count`` excluding grouping columns."""
    column_count = F.lit(len(df.columns) - len(by)).cast("bigint")
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"), column_count.alias("column_count")
    )


def _widen_for_missing_cells(stats: Row | None, row_count: int) -> str:
    """Return a column's type, treating cells absent from short records as missing values."""
    return (
        "double"
        if stats is None or (stats.type == "bigint" and stats.rows < row_count)
        else stats.type
    )
