"""Size-balanced sharding that keeps groups together, using longest-processing-time (LPT) scheduling."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.llm.arrays import sizes_to_offsets
from emberlake.llm.tables import job_steps
from emberlake.llm.tasks import text_digest, text_or_empty
from emberlake.operators.joins import join_skewed
from emberlake.operators.ordering import add_surrogate_key
from emberlake.sources.scratch import stage


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless 0-based position in its shard. Each group is contiguous.

    Groups are assigned largest first to the least loaded shard, so loads differ by at most one group. Ties go to the
    lower shard id, and equal-sized groups are assigned in contiguous key ranges. Null keys form one group, null and
    negative sizes count as 0, and duplicate rows each get their own slot. Every column is shuffled, so drop the text
    first if only the assignment is needed.

    Only the histogram of group sizes is collected. ``n`` distinct sizes sum to at least ``n * (n - 1) / 2`` bytes, so
    its length is bounded by the square root of twice the corpus size. A group of any size is spread across many tasks.
    """
    if num_shards < 1:
        raise ValueError("Need at least one shard")
    key_col, size_col, id_col = (
        unique_column_name(df.columns, name) for name in ("key", "weight", "row")
    )
    temp_cols = {
        key_col: F.struct(group_key.alias("key")),
        size_col: F.greatest(size.cast("bigint"), F.lit(0)),
    }
    with job_steps(df.sparkSession) as steps:
        keyed_df = steps.store(
            df.withColumns({**temp_cols, id_col: F.monotonically_increasing_id()}).drop(
                "shard", "slot"
            )
        )
        groups = steps.store(
            keyed_df.groupBy(F.col(key_col).alias("group")).agg(
                F.sum(size_col).alias("size")
            )
        )
        assignments = steps.store(
            _assign_groups(groups, num_shards).withColumnRenamed("group", key_col)
        )
        sharded_df = steps.store(join_skewed(keyed_df, assignments, [key_col], "inner"))
        row_counts = dict(sharded_df.groupBy("shard").count().collect())
        numbered_df = add_surrogate_key(sharded_df, ["shard", key_col, id_col], "slot")
    offsets = F.lit(
        sizes_to_offsets([row_counts.get(shard, 0) for shard in range(num_shards)])
    )
    return numbered_df.withColumn(
        "slot", F.col("slot") - 1 - F.get(offsets, "shard")
    ).drop(key_col, size_col, id_col)


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents to a new Parquet table partitioned by ``shard``, in slot order, with identical texts together."""
    sharded_df = assign_shards(docs, num_shards, stored_size(), text_digest())
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def plan_shard_allocation(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[Counter[int]]:
    """Yield the number of groups allocated to each shard for every ``(size, count)`` pair, given largest size first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in histogram:
        allocation: Counter[int] = Counter()
        if size == 0:
            allocation[heap[0][1]] = count
        elif count > num_shards:
            allocation = _allocate_in_bulk(heap, size, count)
            heap = sorted(
                (load + size * allocation[shard], shard) for load, shard in heap
            )
        for _ in range(count - allocation.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] += 1
        yield allocation


def _allocate_in_bulk(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Fill shards to the highest load level that ``count`` groups can reach, matching one-by-one heap allocation."""

    def allocate_up_to(level: int) -> Counter[int]:
        return Counter(
            {shard: -((load - level) // size) for load, shard in heap if load < level}
        )

    levels = range(heap[0][0], heap[0][0] + size * count + 1)
    return allocate_up_to(
        levels[
            bisect_right(levels, count, key=lambda level: allocate_up_to(level).total())
            - 1
        ]
    )


def _assign_groups(groups: DataFrame, num_shards: int) -> DataFrame:
    """Map each ``group`` to a ``shard``. For each group size, a shard receives a contiguous range of ranked groups."""
    histogram = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    sizes = histogram["size"].to_pylist()
    counts = histogram["count"].to_pylist()
    shard_ids, run_ends = [], []
    for allocation, offset in zip(
        plan_shard_allocation(zip(sizes, counts), num_shards),
        accumulate(counts, initial=0),
    ):
        shard_ids.append(list(allocation))
        run_ends.append([offset + total for total in accumulate(allocation.values())])
    plan = groups.sparkSession.createDataFrame(
        pa.table([sizes, shard_ids, run_ends], ["size", "takers", "run_ends"]),
        "size bigint, takers array<int>, run_ends array<bigint>",
    )
    ranked_df = add_surrogate_key(groups, [F.desc("size"), "group"], "rank")
    run = F.size(F.filter("run_ends", lambda end: end < F.col("rank")))
    return join_skewed(ranked_df, stage(plan), ["size"], "inner").select(
        "group", F.get("takers", run).alias("shard")
    )
