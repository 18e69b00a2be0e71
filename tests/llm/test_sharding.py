"""Test shard assignment against a sequential longest-processing-time (LPT) reference."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberlake.llm import queries, sharding
from emberlake.llm.tasks import text_digest
from tests.builders import create_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
)


def reference_shard_loads(sizes: list[int], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignment(
    rows: list[tuple[object, int, int, int]], num_shards: int
) -> None:
    """Assert that (group, size, shard, slot) rows have the reference loads, one shard per group and contiguous slots."""
    group_sizes = Counter()
    loads = [0] * num_shards
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in rows:
        group_sizes[group] += size
        loads[shard] += size
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
    assert loads == reference_shard_loads(list(group_sizes.values()), num_shards)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(
    histogram=st.dictionaries(st.integers(0, 500), st.integers(1, 60)),
    shards=st.integers(1, 9),
)
def test_bulk_allocation_matches_reference_loads(histogram, shards):
    size_counts = sorted(histogram.items(), reverse=True)
    plan = list(sharding.plan_shard_allocation(size_counts, shards))
    assert [allocation.total() for allocation in plan] == [
        count for _, count in size_counts
    ]
    loads = [
        sum(
            size * allocation[shard] for (size, _), allocation in zip(size_counts, plan)
        )
        for shard in range(shards)
    ]
    assert loads == reference_shard_loads(list(Counter(histogram).elements()), shards)


def test_assign_shards_handles_skewed_groups_skewed_sizes_and_nulls(spark, as_if_large):
    rng = random.Random(0)
    rows = (
        [(0, 1)] * 400
        + [(n, 9) for n in range(1, 400)]
        + [(n % 300 + 500, rng.randint(1, 90)) for n in range(400)]
    )
    rows += [(None, 5), (None, 6), (900, None), (901, -2)]
    sharded = sharding.assign_shards(
        create_df(spark, "group int, size int", rows), 5, F.col("size"), F.col("group")
    )
    assignments = sharded.collect()
    assert sort_rows(row[:2] for row in assignments) == sort_rows(rows)
    assert_valid_shard_assignment(
        [
            (group, max(size or 0, 0), shard, slot)
            for group, size, shard, slot in assignments
        ],
        5,
    )


def test_write_shards_preserves_edge_case_rows_and_input_columns(spark, tmp_path):
    sharding.write_shards(
        with_conflicting_columns(documents(spark, edge_case_documents())),
        3,
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        edge_case_documents()
    )
    assert {(row.size, row.group, row["_key"], row["_slice"]) for row in rows} == {
        ("own",) * 4
    }
    assert_valid_shard_assignment(
        [
            (row.text or "", len((row.text or "").encode()) + 1, row.shard, row.slot)
            for row in rows
        ],
        3,
    )


def test_empty_input_returns_no_assignments(spark):
    assert (
        sharding.assign_shards(
            documents(spark, []), 8, sharding.stored_size(), text_digest()
        ).collect()
        == []
    )


def test_sample_document_shards_are_balanced(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = {
        doc_id: text.encode() for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
    assert_valid_shard_assignment(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in rows], 8
    )
