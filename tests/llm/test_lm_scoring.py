"""Test scores against the recursive definition of context-tree weighting, computed with exact fractions."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberlake.llm import lm_scoring, queries
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

Event = tuple[bytes, str]


def get_bit_events(text: str | None, depth: int) -> list[tuple[str, Event]]:
    """Return ``(bit prefix within the byte, (reversed context, bit))`` for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    byte_events = [
        (data[offset - depth : offset][::-1], f"{data[offset]:08b}")
        for offset in range(depth, len(data))
    ]
    return [
        (bits[:i], (context, bits[i]))
        for context, bits in byte_events
        for i in range(8)
    ]


def weighted(events: list[Event]) -> Fraction:
    estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


def reference_score(
    text: str | None, train_texts: list[str | None], depth: int
) -> float:
    trees = defaultdict(list)
    for node, event in (
        bit_event
        for train_text in train_texts
        for bit_event in get_bit_events(train_text, depth)
    ):
        trees[node].append(event)
    return sum(
        math.log10(weighted([*trees[n], event]) / weighted(trees[n]))
        for n, event in get_bit_events(text, depth)
    )


def reference_unigram_scores(
    rows: list[tuple[int | None, bool, str | None]],
) -> list[tuple]:
    doc_tokens = [[*split_words(text, lower=True), None] for _, _, text in rows]
    counts = Counter(
        token
        for (_, held_out, _), tokens in zip(rows, doc_tokens)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    log_probs = {
        token: math.log10((counts[token] + 0.5) / smoothed_total)
        for tokens in doc_tokens
        for token in tokens
    }
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(map(log_probs.get, tokens)),
        )
        for (doc_id, held_out, _), tokens in zip(rows, doc_tokens)
    ]


@pytest.mark.parametrize(("depth", "frequent"), [(2, 1000), (4, 12), (6, 0)])
def test_scores_match_reference_across_broadcast_thresholds(spark, depth, frequent):
    texts = [
        "the cat, the Hat",
        "the thé\0 that the",
        "",
        "THE cat",
        "the hat zoo",
        None,
    ]
    scored = lm_scoring.score_documents(
        documents(spark, enumerate(texts)), F.col("doc_id") >= 4, depth, frequent
    )
    unigram_scores = reference_unigram_scores(
        [(n, n >= 4, text) for n, text in enumerate(texts)]
    )
    expected = [
        (*row, reference_score(text, texts[:4], depth))
        for row, text in zip(unigram_scores, texts)
    ]
    assert_rows_equal(scored.drop("bits_per_byte"), expected)


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark):
    rows = [(0, prose(0, 300)), (1, prose(0, 300)[::-1]), (2, prose(2, 8000))]
    scored = lm_scoring.score_documents(documents(spark, rows), F.col("doc_id") < 2)
    bits_per_byte = dict(scored.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[0] < 2.5 and bits_per_byte[1] > 6


def test_scores_every_edge_case_row(spark, as_if_large):
    scored = lm_scoring.score_documents(
        with_conflicting_columns(documents(spark, edge_case_documents())),
        F.col("doc_id") == 2,
    )
    expected = reference_unigram_scores(
        [(doc_id, doc_id == 2, text) for doc_id, text in edge_case_documents()]
    )
    assert_rows_equal(
        scored.filter("score < 0").drop("score", "bits_per_byte"), expected
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored = lm_scoring.score_documents(
        documents(spark, [(1, "any text")]), F.lit(True)
    )
    assert_rows_equal(
        scored.select("train_tokens", "base_score", "bits_per_byte"), [(0, 0.0, 8.0)]
    )
    assert (
        lm_scoring.score_documents(documents(spark, []), F.lit(False)).collect() == []
    )


def test_sample_document_unigram_scores_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows = [
        (doc["doc_id"], zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1, doc["text"])
        for doc in docs
    ]
    assert_rows_equal(
        queries.context_tree_scores(spark, sample_dir).drop("score", "bits_per_byte"),
        reference_unigram_scores(rows),
    )
