"""Tests for Bloom filter joins, step caching and group-aligned batching."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberlake.llm import tables
from emberlake.llm.tasks import map_groups
from emberlake.session import default_settings
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    ("words", "keys"),
    [(4096, 1000), (4, 1000), (4, 10)],
    ids=["roomy", "full", "unused"],
)
def test_bloom_join_matches_regular_join(spark, monkeypatch, words, keys):
    monkeypatch.setattr(tables, "_FILTER_WORDS", words)
    monkeypatch.setattr(tables, "_FILTER_KEYS", keys)
    left_df = spark.range(2000).select(
        F.nullif(F.col("id") % 1000, F.lit(0)).alias("key"), F.col("id").alias("_word")
    )
    right_df = spark.range(0, 1500, 10).select(
        F.col("id").alias("key"), F.lit("partner").alias("label")
    )
    for how in ("inner", "left", "anti"):
        assert_rows_equal(
            tables.bloom_join(left_df, right_df, ["key"], how),
            left_df.join(right_df, "key", how).collect(),
        )


def test_cached_step_is_recomputed_after_block_loss_and_unpersisted_on_exit(spark):
    jsc = spark.sparkContext._jsc
    existing_rdd_ids = set(jsc.getPersistentRDDs())
    with tables.job_steps(spark) as steps:
        counts_df = steps.cache(
            steps.store(spark.range(100)).groupBy(F.col("id") % 4).count()
        )
        [cached_rdd_id] = set(jsc.getPersistentRDDs()) - existing_rdd_ids
        jsc.sc().env().blockManager().master().removeRdd(cached_rdd_id, True)
        assert_rows_equal(counts_df, [(remainder, 25) for remainder in range(4)])
    assert cached_rdd_id not in set(jsc.getPersistentRDDs())


def test_map_groups_never_splits_a_group_across_calls(spark):
    def count_by_key(batch):
        return [pa.RecordBatch.from_struct_array(batch["key"].value_counts())]

    df = spark.range(900).select(F.floor(F.sqrt("id")).alias("key"))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            map_groups(df, "key", count_by_key, "values bigint, counts bigint"),
            [(n, 2 * n + 1) for n in range(30)],
        )
