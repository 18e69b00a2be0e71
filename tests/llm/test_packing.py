"""Test bucket bounds against an exhaustive search, and check batch packing invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm import bpe, packing, queries
from emberlake.llm.vocabulary import resolve_tokenizer_path
from tests.builders import create_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, max_buckets):
    def count_padded_tokens(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= size)
            for size, count in histogram.items()
        )

    sizes, counts = np.array(sorted(histogram.items())).T
    bounds = packing.optimal_bucket_bounds(sizes, counts, max_buckets)
    assert len(bounds) <= max_buckets
    assert count_padded_tokens(bounds) == min(
        count_padded_tokens([*inner, sizes[-1]])
        for n in range(max_buckets)
        for inner in combinations(sizes, n)
    )


def test_batches_are_filled_within_budget_and_preserve_token_counts(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([40, rng.randint(1, 100), rng.randint(1, 350)]))
        for n in range(600)
    ]
    rows += [
        (None, 7),
        (None, 7),
        (600, None),
        (601, 0),
        (602, -3),
        (603, 200),
        (603, 200),
    ]
    lengths = create_df(spark, LENGTHS_SCHEMA, rows)
    plan = packing.pack(lengths, max_length=100, token_budget=500, buckets=4).collect()

    token_counts = Counter()
    batches = defaultdict(list)
    for sequence in plan:
        token_counts[sequence.doc_id] += sequence.n_tokens
        batches[sequence.batch_id].append(sequence)
    for doc_id, length in rows:
        token_counts[doc_id] -= max(length or 0, 0)
    assert not any(token_counts.values()) and {
        sequence.doc_id for sequence in plan
    } == {doc_id for doc_id, _ in rows}
    assert sorted(batches) == list(range(len(batches)))

    bounds = sorted({sequence.padded_length for sequence in plan})
    assert all(
        s.padded_length == min(bound for bound in bounds if bound >= s.n_tokens)
        for s in plan
    )
    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {sequence.padded_length for sequence in batch}
        assert sorted(sequence.slot for sequence in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= 500
        partial_batch_counts[padded_length] += len(batch) < 500 // padded_length
    assert len(bounds) == 4 and max(partial_batch_counts.values()) <= 1

    repartitioned_plan = packing.pack(
        lengths.repartition(3), max_length=100, token_budget=500, buckets=4
    )
    assert sort_rows(repartitioned_plan.collect()) == sort_rows(plan)


def test_each_edge_case_row_has_one_initial_sequence(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    plan = packing.pack_documents(
        docs, resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ).collect()
    assert Counter(row.doc_id for row in plan if row.token_start == 0) == Counter(
        n for n, _ in edge_case_documents()
    )
    assert (
        max(row.token_start for row in plan)
        >= 8192
        == max(row.n_tokens for row in plan)
    )


def test_padded_batches_contain_every_token_exactly_once(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    token_counts = Counter()
    for batch in packing.padded_batches(
        docs, path, pad_id=-1, max_length=256, token_budget=1024, buckets=3
    ).collect():
        (padded_length,) = {len(ids) for ids in batch.input_ids}
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            assert ids[length:] == [-1] * (padded_length - length)
            token_counts.update((doc_id, token) for token in ids[:length])
    assert token_counts == Counter(
        (row.doc_id, token)
        for row in bpe.encode(docs, path).collect()
        for token in row.token_ids
    )


def test_empty_input_returns_no_batches(spark):
    assert packing.pack(create_df(spark, LENGTHS_SCHEMA, [])).collect() == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token_budget"):
        packing.pack(
            create_df(spark, LENGTHS_SCHEMA, []), max_length=10, token_budget=9
        )
