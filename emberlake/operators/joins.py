"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.sources.sizes import fits_broadcast

# A key is hot if it holds at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 500


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join unaggregated, possibly skewed rows to a stored table. Supports inner, left, semi and anti joins.

    ``lookup_df`` is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a top-k sketch of
    the join keys detects hot keys, including null. Their rows are salted across all shuffle partitions, and only the
    lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        key_hash.isin(_frequent_values(df, key_hash)), num_partitions
    ).otherwise(1)
    salt_col = unique_column_name([*df.columns, *lookup_df.columns], "salt")
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null matches null as in ``groupBy``. Keeps the left side's key columns.

    Adaptive query execution (AQE) splits a hot key only if both sides come straight from a shuffle, which an aggregate
    on the join keys does not. A null-safe join shuffles on derived keys, so AQE can always split hot keys here.
    """
    existing_cols = [*left_df.columns, *right_df.columns]
    key_aliases = {
        key: unique_column_name(existing_cols, f"group_{i}")
        for i, key in enumerate(keys)
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates of each row's group, as a window would, but without sending a whole group to one task."""
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(df, aggregated_df, keys)


def _frequent_values(df: DataFrame, value: Column) -> list[int]:
    sketch = F.call_function(
        "approx_top_k", value, F.lit(MAX_HOT_KEYS), F.lit(20 * MAX_HOT_KEYS)
    )
    row_count, top_items = df.agg(F.count("*"), sketch).first()
    return [item for item, count in top_items if count * MAX_HOT_KEYS >= row_count]
