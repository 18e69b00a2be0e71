"""Test the pruned top-k inner product search against a brute-force search."""

from __future__ import annotations

import math
import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.llm import queries, queries_sql, search
from tests.builders import create_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (n, vector)
        for n, vector in rows
        if n is not None and vector is not None and None not in vector
    ]
    hits = []
    for index, (query_id, query) in enumerate(valid_rows):
        if query_id % 5 == 0:
            candidates = valid_rows[:index] + valid_rows[index + 1 :]
            top_k = sorted(
                (-sum(map(operator.mul, query, vector)), vec_id)
                for vec_id, vector in candidates
            )[:k]
            hits += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]
    return sorted(hits)


def collect_top_k(spark, rows: list[tuple], k: int, **options: int) -> list[tuple]:
    vectors = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    return sorted(
        search.top_inner_products(
            vectors, F.col("vec_id") % 5 == 0, k, **options
        ).collect()
    )


@pytest.mark.parametrize("block_rows", [60, 4096])
def test_top_k_is_exact_with_skewed_norms_and_duplicate_vectors(spark, block_rows):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(900, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(3, 1, (900, 1))
    ).astype(int)
    matrix[rng.choice(900, 300, replace=False)] = 3 * matrix[7]
    rows = list(enumerate(matrix.tolist()))
    assert collect_top_k(spark, rows, 5, block_rows=block_rows) == brute_force_top_k(
        rows, 5
    )


@pytest.mark.parametrize(("k", "block_rows"), [(2, 1), (20, 3)])
def test_handles_edge_case_rows_zero_vectors_and_negative_scores(spark, k, block_rows):
    rows = [
        (0, [0, 0]),
        (5, [1, 2]),
        (5, [1, 2]),
        (10, [-9, -9, -1]),
        (15, []),
        (3, [4]),
        (4, [2**30, 1]),
    ]
    rows += [(20, None), (25, [1, None]), (None, [7, 7]), (-5, [2**30, 2])]
    assert collect_top_k(spark, rows, k, block_rows=block_rows) == brute_force_top_k(
        rows, k
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(1, [1]), (2, [1])]], ids=["empty", "alone", "no query"]
)
def test_returns_no_hits_without_query_candidate_pairs(spark, rows):
    assert collect_top_k(spark, rows, 3) == []


def test_rejects_inner_products_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        collect_top_k(spark, [(0, [2**40]), (1, [2**40])], 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings = create_df(
        spark, "embedding array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert embeddings.select(search.quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    nearest = queries.nearest_by_inner_product(spark, sample_dir)
    assert_matches_sql(nearest, queries_sql.NEAREST_BY_INNER_PRODUCT, sample_dir)
