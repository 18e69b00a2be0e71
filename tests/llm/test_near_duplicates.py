"""Test signatures against sequential SuperMinHash, and clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from emberlake.llm import near_duplicates, queries, queries_sql, superminhash
from emberlake.llm.arrays import sizes_to_offsets, mix64
from emberlake.llm.set_links import SimilarityConfig
from emberlake.llm.superminhash import SLOTS
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_signature(elements: np.ndarray) -> list[int]:
    signature = [2**64 - 1] * SLOTS
    for element in elements:
        permutation = list(range(SLOTS))
        for step, hash_value in enumerate(
            mix64(element + mix64(np.arange(1, SLOTS + 1, dtype=np.uint64))).tolist()
        ):
            swap_index = step + ((hash_value >> 32) * (SLOTS - step) >> 32)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 32 | hash_value % 2**32
            )
    return signature


def brute_force_clusters(texts: list[str], similarity: SimilarityConfig) -> list[tuple]:
    width, shingle_sets = similarity.shingle_words, []
    for words in (split_words(text, lower=True) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= similarity.percent * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), component, n == component)
        for n, component in enumerate(components)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_early_termination_does_not_change_signatures():
    sets = [
        np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64)
        for size in (1, 0, 3, 90, 1500)
    ]
    signatures = superminhash.compute_signatures(
        np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
    )
    assert signatures.tolist() == [reference_signature(elements) for elements in sets]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**63, (600, 60)).astype(np.uint64)
    sides = unions[:, :45], unions[:, 15:]
    left, right = (
        superminhash.compute_signatures(side.ravel(), np.arange(601) * 45)
        for side in sides
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.var() < 0.7 * 0.25 / SLOTS
    )


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (SimilarityConfig(), near_duplicates.BLOCK_SHINGLES),
        (SimilarityConfig(3, 85), 400),
    ],
)
def test_clusters_spanning_many_partitions_match_brute_force(
    spark, as_if_large, similarity, block_shingles
):
    rng = random.Random(0)
    edit_chain = [prose(1, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    large_cluster = [
        apply_random_edits(prose(2, 120), rng.randrange(6), rng) for _ in range(120)
    ]
    edited_copies = [apply_random_edits(text, 1, rng) for text in large_cluster[:30]]
    shared_prefix_texts = [
        prose(3, 70) + prose(100 + n, rng.randrange(4, 40)) for n in range(60)
    ]
    short_texts = [
        "a b",
        "A\tb",
        "a",
        "a b c",
        "É",
        "é",
        "",
        "",
        " ",
        "a a a a a a a a",
        "a a a a a a",
    ]
    texts = [
        *edit_chain,
        *large_cluster,
        *edited_copies,
        *shared_prefix_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    groups = near_duplicates.near_duplicate_groups(
        documents(spark, enumerate(texts)), similarity, block_shingles
    )
    assert sorted(groups.collect()) == brute_force_clusters(texts, similarity)


def test_large_cluster_is_linked_in_one_pass_without_skew(spark, monkeypatch):
    max_group_sizes = []
    map_groups = near_duplicates.map_groups

    def map_groups_spy(df, key, *args):
        max_group_sizes.append(
            max(row["count"] for row in df.groupBy(key).count().collect())
        )
        return map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    monkeypatch.delattr(SimilarityConfig, "shingle_hashes")
    large_cluster = [(n, f"{prose(1, 200)} w{n}") for n in range(600)]
    groups = near_duplicates.near_duplicate_groups(documents(spark, large_cluster))
    assert groups.groupBy("component_id").count().collect() == [(0, 600)]
    assert len(max_group_sizes) == 1 and max_group_sizes[0] < 100


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (102, 87, 102, 86))
    ]
    groups = near_duplicates.near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 85)
    )
    assert [row.component_id for row in sorted(groups.collect())] == [0, 0, 2, 3]


def test_edge_case_rows_are_all_clustered_and_deduplicated(spark):
    rows = [
        *edge_case_documents(),
        (None, prose(1, 80).upper().replace("É", "é").replace("Ü", "ü")),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows)
    assert {(row.doc_id, row.component_id) for row in groups if not row.kept} == {
        (7, 2),
        (None, 1),
    }
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        r for r in rows[1:-1] if r[0] != 7
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir), queries_sql.NEAR_COPIES, sample_dir
    )
