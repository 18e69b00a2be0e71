"""Materialized intermediate tables, and Bloom filter joins that avoid shuffling texts when few rows match."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.session import JOB_SETTINGS, default_settings
from emberlake.sources.scratch import staged

_STEP_SETTINGS = {
    **JOB_SETTINGS,
    # A stored step is never recomputed, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let adaptive query execution (AQE) coalesce small partitions and split skewed ones in cached steps too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Bloom filter size in 64-bit words (2 MiB), and the key count above which false positives make it ineffective.
_FILTER_WORDS, _FILTER_KEYS = 1 << 18, 1 << 22


class IntermediateTables:
    """Manages the intermediate tables of one job. They remain readable until the job's context exits."""

    def __init__(self, cleanup: ExitStack):
        self._cleanup = cleanup

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize the DataFrame to the shared checkpoint directory, where it survives executor loss."""
        return self._cleanup.enter_context(staged(df))

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly persist the DataFrame to executor disks, avoiding one file per task in the shared directory.

        Partitions lost with an executor are recomputed, so use this only for deterministic results with a short
        lineage from stored steps. Partitioning is preserved, which prevents AQE from splitting a join on the
        partition key: if that key may be skewed, use ``store`` or salt the join.
        """
        self._cleanup.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
        df.count()
        return df


@contextmanager
def job_steps(spark: SparkSession) -> Iterator[IntermediateTables]:
    """Open a context that deletes its intermediate tables on exit. Use ``stage`` for results that must outlive it."""
    with default_settings(spark, _STEP_SETTINGS), ExitStack() as cleanup:
        yield IntermediateTables(cleanup)


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left or anti join against a materialized lookup table in which most rows have no match.

    A fixed-size Bloom filter identifies rows that cannot match, so they skip the shuffle. If the lookup table is too
    large for the filter, this falls back to a regular join with the same result.
    """
    candidates, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    joined_df = candidates.join(lookup_df, list(keys), how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` and rows that cannot. Join key types must be identical."""
    if lookup_df.count() > _FILTER_KEYS:
        return df, df.limit(0)
    slot_col = unique_column_name(df.columns, "slot")
    word_col = unique_column_name(df.columns, "word")
    word_index = F.pmod(F.xxhash64(*keys), F.lit(_FILTER_WORDS))
    mask = _bloom_mask(F.hash(*keys))
    bloom_filter = lookup_df.groupBy(word_index.alias(slot_col)).agg(
        F.bit_or(mask).alias(word_col)
    )
    probed_df = df.join(
        F.broadcast(bloom_filter), word_index == F.col(slot_col), "left"
    )
    may_match = F.col(word_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).drop(slot_col, word_col), probed_df.filter(
        ~may_match
    ).drop(slot_col, word_col)


def _bloom_mask(key_hash: Column) -> Column:
    # shiftleft uses only the lowest six bits of the shift amount.
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.shiftright(key_hash, 6 * i)
        )
        for i in range(3)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
