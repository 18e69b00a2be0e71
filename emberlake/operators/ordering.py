"""Row numbering, ranking and running aggregates over groups of any size.

A plain window sends each group to one task, and one year may hold a third of a table. These operators instead
range-partition the rows into slices, compute within each slice, and apply an offset from the preceding slices. Only
the per-slice summary passes through a window over the whole group. Data that adaptive query execution coalesces into
a single partition needs no offsets and skips those jobs.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.model import SNAPSHOT
from emberlake.operators.joins import join_null_safe
from emberlake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Rows sampled per slice to choose boundaries, matching the sample size of Spark's range partitioning.
_ROWS_PER_BOUND = 100


def add_surrogate_key(
    df: DataFrame, order_by: SortOrder, name: str, per_snapshot: bool = False
) -> DataFrame:
    """Add a gapless surrogate key starting at 1 in the given order, either globally or per snapshot."""
    scope = [SNAPSHOT] if per_snapshot else []
    slice_col = unique_column_name(df.columns, "slice")
    offset_col = unique_column_name(df.columns, "shift")
    sorted_df = _range_partition(
        df, [*scope, *order_by], slice_col
    ).sortWithinPartitions(*scope, *order_by)
    indexed_df = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    if _is_single_partition(indexed_df):
        row_number = F.row_number().over(
            Window.partitionBy(slice_col, *scope).orderBy(name)
        )
        return indexed_df.withColumn(name, row_number.cast("bigint")).drop(slice_col)
    slice_stats_df = indexed_df.groupBy(slice_col, *scope).agg(
        F.count("*").alias("size"), F.min(name).alias("first_id")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(_preceding_slices_window(scope, slice_col)), F.lit(0)
    )
    offsets_df = slice_stats_df.select(
        slice_col, *scope, (preceding_count + 1 - F.col("first_id")).alias(offset_col)
    )
    # Safe to broadcast: slices are ranges, so there are fewer offsets than shuffle partitions plus snapshot dates.
    joined_df = join_null_safe(indexed_df, F.broadcast(offsets_df), [slice_col, *scope])
    return joined_df.withColumn(name, F.col(name) + F.col(offset_col)).drop(
        slice_col, offset_col
    )


def add_dense_rank(
    df: DataFrame,
    within: Sequence[str],
    measure: str,
    spread_by: SortOrder,
    name: str = "rank",
) -> DataFrame:
    """Add each row's dense rank within its group, ordered by ``measure`` descending.

    ``spread_by`` does not affect ranks. It extends the partitioning key so that a large tie is split across tasks.
    """
    df, measure_desc, slice_col = (
        _materialize_for_slicing(df),
        F.desc(measure),
        unique_column_name([*df.columns, name], "slice"),
    )
    local_rank = (
        F.dense_rank()
        .over(Window.partitionBy(slice_col, *within).orderBy(measure_desc))
        .cast("bigint")
    )
    if _is_single_partition(df):
        return _apply_as_single_slice(df, slice_col, name, local_rank)
    ranked_df = materialize(
        _range_partition(df, [*within, measure_desc, *spread_by], slice_col).withColumn(
            name, local_rank
        )
    )
    slice_stats_df = ranked_df.groupBy(slice_col, *within).agg(
        F.max(name).alias("ranks"),
        F.min_by(measure, name).alias("head"),
        F.max_by(measure, name).alias("tail"),
    )
    slice_window = Window.partitionBy(*within).orderBy(slice_col)
    tie_spans_slices = F.col("tail").eqNullSafe(F.lead("head").over(slice_window))
    adjusted_df = slice_stats_df.withColumn(
        "ranks", F.col("ranks") - tie_spans_slices.cast("bigint")
    )
    offsets_df = adjusted_df.withColumn(
        name, F.sum("ranks").over(_preceding_slices_window(within, slice_col))
    )
    return _apply_slice_offsets(
        ranked_df, offsets_df, [slice_col, *within], name, operator.add
    ).drop(slice_col)


def top_n_per_group(
    df: DataFrame, within: Sequence[str], measure: str, n: int, name: str = "rank"
) -> DataFrame:
    """Return the rows with the top ``n`` distinct ``measure`` values per group, with their dense rank.

    Ties are kept, so a group may return more than ``n`` rows. Rows with a null measure are excluded.
    """

    def filter_top_n(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*group_cols).orderBy(F.desc(measure))
        )
        return input_df.withColumn(name, rank).filter(F.col(name) <= n)

    # Prune each partition before the shuffle. Tied rows stay distributed by their source partition.
    partition_col = unique_column_name([*df.columns, name], "task")
    tagged_df = df.filter(F.col(measure).isNotNull()).withColumn(
        partition_col, F.spark_partition_id()
    )
    candidates_df = materialize(
        filter_top_n(tagged_df, *within, partition_col).drop(partition_col, name)
    )
    if _is_single_partition(candidates_df):
        return filter_top_n(candidates_df, *within).withColumn(
            name, F.col(name).cast("bigint")
        )
    ranks_df = filter_top_n(candidates_df.select(*within, measure).distinct(), *within)
    return join_null_safe(candidates_df, ranks_df, [*within, measure]).withColumn(
        name, F.col(name).cast("bigint")
    )


def add_running_sum(
    df: DataFrame, within: Sequence[str], order_by: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    return _add_running_aggregate(
        df, within, order_by, value, name, F.sum, operator.add
    )


def add_running_max(
    df: DataFrame, within: Sequence[str], order_by: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row."""
    return _add_running_aggregate(df, within, order_by, value, name, F.max, F.greatest)


def _add_running_aggregate(
    df: DataFrame,
    within: Sequence[str],
    order_by: SortOrder,
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    df, slice_col = _materialize_for_slicing(df), unique_column_name(
        [*df.columns, name], "slice"
    )
    running_window = (
        Window.partitionBy(slice_col, *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if _is_single_partition(df):
        return _apply_as_single_slice(
            df, slice_col, name, aggregate(value).over(running_window)
        )
    partitioned_df = _range_partition_for_window(df, [*within, *order_by], slice_col)
    partial_df = materialize(
        partitioned_df.withColumn(name, aggregate(value).over(running_window))
    )
    slice_stats_df = partial_df.groupBy(slice_col, *within).agg(
        aggregate(value).alias(value)
    )
    offsets_df = slice_stats_df.withColumn(
        name, aggregate(value).over(_preceding_slices_window(within, slice_col))
    )
    return _apply_slice_offsets(
        partial_df, offsets_df, [slice_col, *within], name, combine
    ).drop(slice_col)


def _materialize_for_slicing(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that its range partitioning keys are stable across retries.

    A floating-point sum recomputed after executor loss may differ in its last bit. Its row could then cross the
    boundary between a finished slice and an unfinished one, and be dropped or duplicated.
    """
    return materialize(df)


def _is_single_partition(materialized_df: DataFrame) -> bool:
    return materialized_df.rdd.getNumPartitions() <= 1


def _apply_as_single_slice(
    df: DataFrame, label: str, name: str, window_expr: Column
) -> DataFrame:
    return df.withColumn(label, F.lit(0)).withColumn(name, window_expr).drop(label)


def _range_partition(df: DataFrame, order_by: SortOrder, label: str) -> DataFrame:
    """Range-partition rows and add their slice ID. Boundaries are sampled, so materialize the result before reuse."""
    return df.repartitionByRange(*order_by).withColumn(label, F.spark_partition_id())


def _range_partition_for_window(
    materialized_df: DataFrame, order_by: SortOrder, label: str
) -> DataFrame:
    """Like :func:`_range_partition`, but shuffle by slice ID so that a window over slices needs no second shuffle.

    Slice IDs are assigned by comparing rows with the boundaries, which only works for keys with no explicit sort
    direction.
    """
    if any(re.search("(ASC|DESC) NULLS", str(key)) for key in order_by):
        return _range_partition(materialized_df, order_by, label)
    boundaries_df = _slice_boundaries(materialized_df, order_by, label)
    num_slices = max(boundaries_df.select(F.size("starts")).first()[0], 1)
    # Binary search for the last slice that starts at or before the row.
    tagged_df = materialized_df.withColumn(label, F.lit(0))
    for power in reversed(range(num_slices.bit_length())):
        candidate_slice = F.col(label) + 2**power
        is_at_or_after_start = F.get(
            boundaries_df.scalar(), candidate_slice
        ) <= F.struct(*order_by)
        tagged_df = tagged_df.withColumn(
            label, F.when(is_at_or_after_start, candidate_slice).otherwise(F.col(label))
        )
    return tagged_df.repartitionById(num_slices, label)


def _slice_boundaries(
    materialized_df: DataFrame, order_by: SortOrder, label: str
) -> DataFrame:
    """Return one row with the sorted start keys of similarly sized slices, about one per shuffle partition."""
    sample_size = _ROWS_PER_BOUND * int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = materialize(
        materialized_df.sample(sample_size / max(materialized_df.count(), sample_size))
    )
    row_number = F.row_number().over(Window.partitionBy(label).orderBy(*order_by))
    numbered_df = _range_partition(sample_df, order_by, label).select(
        F.struct(*order_by).alias("key"), row_number.alias("place")
    )
    boundaries_df = numbered_df.filter(F.col("place") % _ROWS_PER_BOUND == 1)
    return materialize(
        boundaries_df.agg(F.sort_array(F.collect_list("key")).alias("starts"))
    )


def _preceding_slices_window(within: Sequence[str], label: str) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy(label)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_slice_offsets(
    df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    name: str,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each row's value in column ``name`` with the offset for its slice and group."""
    offset_col = unique_column_name(df.columns, "carry")
    # Only a slice's first group can start in an earlier slice, so at most one offset per shuffle partition remains.
    non_null_offsets_df = offsets_df.filter(F.col(name).isNotNull()).select(
        *keys, F.col(name).alias(offset_col)
    )
    joined_df = join_null_safe(df, F.broadcast(non_null_offsets_df), keys, "left")
    return joined_df.withColumn(
        name, F.coalesce(combine(F.col(name), F.col(offset_col)), name, offset_col)
    ).drop(offset_col)
