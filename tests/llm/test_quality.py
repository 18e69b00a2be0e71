"""Test quality rule statistics against a Python reference, and the isolation forest against held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm import quality, queries
from emberlake.llm.isolation_forest import IsolationForest
from emberlake.llm.text_statistics import measure
from emberlake.sources.tables import read_table
from tests.builders import create_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.one_of(
            st.text(), st.text("ab #é\n\r\x0b\x1c\xa0", max_size=80), st.text("a \n")
        ),
        max_size=8,
    )
)
def test_statistics_match_reference(texts):
    stats = measure(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values())[:5] for row in stats] == list(
        map(plain_statistics, texts)
    )


def test_isolation_forest_detects_clustered_anomalies():
    rng = np.random.default_rng(0)
    features = np.vstack(
        (rng.normal(0.3, 0.02, (800, 4)), rng.normal(0.7, 0.002, (200, 4)))
    )
    scores = IsolationForest.fit(features, np.arange(1000) < 800).score(features)
    assert scores[:800].max() < scores[800:].min()


def test_model_fit_on_small_sample_predicts_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    model = quality.fit_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), sample_rows=120
    )
    scored = quality.score_quality(docs, model).filter("NOT base_failed")
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    confusion_matrix = Counter(held_out.select("quality", "kept").collect())
    assert confusion_matrix[0, False] >= 10 and confusion_matrix[0, True] == 0
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_filter_handles_edge_case_rows_and_labels(spark):
    # Text deliberately corrupted for the test.
    corrupted = [(200 + n, prose(n, 90).replace(" ", "### ")) for n in range(8)]
    clean = [(100 + n, prose(100 + n, 50 + 5 * n)) for n in range(60)]
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_documents(), *clean, *corrupted])
    )
    labels = (
        [(n, 1) for n, _ in clean]
        + [(n, 0) for n, _ in corrupted[:5]]
        + [(200, 1), (None, 0), (1, None), (999, 0)]
    )
    filtered = quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert filtered.dtypes == docs.dtypes
    valid_edge_cases = [
        row for row in edge_case_documents() if len(split_words(row[1])) >= 50
    ]
    assert filtered.select("doc_id", "text", "kept").collect() == [
        (*row, "own") for row in valid_edge_cases + clean
    ]


def test_only_fixed_rules_apply_without_labels(spark):
    model = quality.fit_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    docs = documents(
        spark, enumerate([prose(0, 50), prose(0, 49), "one two three " * 30, None])
    )
    assert [row.kept for row in quality.score_quality(docs, model).collect()] == [
        True,
        False,
        False,
        False,
    ]
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_sample_document_statistics_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(
        (doc["doc_id"], *plain_statistics(doc["text"])) for doc in docs
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
