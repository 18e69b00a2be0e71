"""Change detection across the snapshots of a keyed table.

The input has one row per ``snapshot_date`` and key. A window partitioned by key thus holds at most one row per date,
and the whole history is compared in a single shuffle, with no self-join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.model import SNAPSHOT


def snapshot_calendar(history_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each ``snapshot_date``, overall or per group, with its ``previous_date`` and ``next_date``."""
    dates_df = history_df.select(*within, SNAPSHOT).distinct()
    sorted_dates_df = dates_df.groupBy(*within).agg(
        F.sort_array(F.collect_list(SNAPSHOT)).alias("dates")
    )
    calendar_df = sorted_dates_df.select(
        "*", F.posexplode("dates").alias("index", SNAPSHOT)
    ).select(
        *within,
        SNAPSHOT,
        F.get("dates", F.col("index") - 1).alias("previous_date"),
        F.get("dates", F.col("index") + 1).alias("next_date"),
    )
    # An ungrouped calendar has at most one row per day, so it is safe to broadcast.
    return calendar_df if within else F.broadcast(calendar_df)


def pair_consecutive_snapshots(
    df: DataFrame,
    calendar_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pair each snapshot after the first with the previous snapshot.

    Returns one row per later ``snapshot_date`` and key present in either snapshot, with the ``previous_date`` and the
    values as the structs ``old`` and ``new``. A struct is null if the key is absent from that snapshot.
    """
    dated_df = _with_calendar(df, calendar_df)
    window = Window.partitionBy(*keys).orderBy(SNAPSHOT)
    current, old_col, removed_next_col = F.struct(*value_cols), *(
        unique_column_name(df.columns, name) for name in ("old", "vanishes")
    )
    compared_df = dated_df.withColumns(
        {
            old_col: F.when(
                F.lag(SNAPSHOT).over(window) == F.col("previous_date"),
                F.lag(current).over(window),
            ),
            removed_next_col: ~F.lead(SNAPSHOT)
            .over(window)
            .eqNullSafe(F.col("next_date")),
        }
    )

    def build_pair(
        date_col: str, previous_date_col: str, old: Column, new: Column
    ) -> Column:
        dates = F.col(date_col).alias(SNAPSHOT), F.col(previous_date_col).alias(
            "previous_date"
        )
        return F.struct(*dates, old.alias("old"), new.alias("new"))

    current_pair = build_pair(SNAPSHOT, "previous_date", F.col(old_col), current)
    removal_pair = F.when(
        F.col(removed_next_col), build_pair("next_date", SNAPSHOT, current, F.lit(None))
    )
    return compared_df.select(
        *keys, F.inline(F.array(current_pair, removal_pair))
    ).filter(F.col("previous_date").isNotNull())


def presence_change() -> Column:
    """Label :func:`pair_consecutive_snapshots` rows as 'added' or 'removed'. Chain ``when`` for other change types."""
    return F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")


def build_scd2_versions(
    df: DataFrame,
    calendar_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    changed: Callable[[Column, Column], Column],
) -> DataFrame:
    """Build SCD Type 2 versions, keeping each key's first row per run of consecutive, unchanged snapshots.

    ``valid_from`` replaces ``snapshot_date``. ``valid_to`` is the first date after the run, null if there is none.
    """
    window = Window.partitionBy(*keys).orderBy(SNAPSHOT)

    def is_version_boundary(
        offset_fn: Callable[[Column | str], Column], expected_date_col: str
    ) -> Column:
        is_adjacent = F.coalesce(
            offset_fn(SNAPSHOT).over(window) == F.col(expected_date_col), F.lit(False)
        )
        return ~is_adjacent | changed(value, offset_fn(value).over(window))

    is_start_col = unique_column_name(df.columns, "opens")
    is_end_col = unique_column_name(df.columns, "closes")
    flagged_df = _with_calendar(df, calendar_df).withColumns(
        {
            is_start_col: is_version_boundary(F.lag, "previous_date"),
            is_end_col: is_version_boundary(F.lead, "next_date"),
        }
    )
    # Once only boundary rows remain, a version ends at either its first row or the next one.
    valid_to = F.when(F.col(is_end_col), F.col("next_date")).otherwise(
        F.lead("next_date").over(window)
    )
    boundaries_df = flagged_df.filter(
        F.col(is_start_col) | F.col(is_end_col)
    ).withColumn("valid_to", valid_to)
    return (
        boundaries_df.filter(is_start_col)
        .select(*df.columns, "valid_to")
        .withColumnRenamed(SNAPSHOT, "valid_from")
    )


def _with_calendar(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    return df.join(
        calendar_df,
        [
            name
            for name in calendar_df.columns
            if name not in ("previous_date", "next_date")
        ],
    )
