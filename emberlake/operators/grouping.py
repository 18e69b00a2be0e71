"""Skew handling for tables where most groups have one row but a few may hold a large share of all rows.

An aggregation needs its own shuffle. That pays off for large groups, which partial aggregation reduces before they
reach a single task. When there is little to reduce, it is cheaper to shuffle the rows once for all downstream steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Skew is estimated per hash bucket. There is one bucket per shuffle partition, and at least this many.
MIN_BUCKETS = 512
# A bucket is hot if its rows per group exceed this, so a key in any other bucket fills about half a task at most.
CROWDED = 1.5


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that can be shuffled by ``keys`` directly and hot-key rows to pre-aggregate.

    ``keys`` must be a subset of ``group_cols``, so no group is split across the outputs. One pass over those columns
    estimates the rows per group. The estimate only affects routing; every row appears in exactly one output.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max(num_partitions, MIN_BUCKETS)))
    group_count = F.approx_count_distinct(F.xxhash64(*group_cols), rsd=0.1)
    buckets_df = df.groupBy(bucket.alias("bucket")).agg(
        (F.count("*") > CROWDED * group_count).alias("crowded")
    )
    is_hot = bucket.isin([row.bucket for row in buckets_df.filter("crowded").collect()])
    return df.filter(~is_hot), df.filter(is_hot)
