"""Tests for prefix token counts, validated by encoding each prefix with the tokenizers library."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberlake.llm import queries, token_counts
from emberlake.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)

# Synthetic fragments that normalization merges, splits or rewrites.
FRAGMENTS = [
    "'",
    "S",
    "re",
    " ",
    "\n",
    "\x85",
    "\x1c",
    "e",
    "́",
    "İ",
    "Σ",
    "1",
    "!",
    "<|",
    "<|endoftext|>",
]
FRAGMENTS += [
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "Å",
    " ",
    "😀",
    "Ɤ",
    "</w>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path) -> token_counts.PrefixCounter:
    return token_counts.PrefixCounter(path)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def prefixes(text: str) -> list[str]:
    return [text[:end] for end in range(len(text) + 1)]


@pytest.mark.parametrize(
    "text",
    [
        prose(1, 120),
        "We're sure they'll say I've  INTERNATIONALIZED 2024's ΟΔΟΣ, İstanbul...!!! 日本語 😀😀\n",
        "a" * 300,
        "".join(random.Random(0).choices("etaoinshr", k=400)),
        "",
    ],
    ids=["prose", "mixed", "one letter", "long word", "empty"],
)
def test_prefix_counts_match_reference_tokenizer(counter, count, text):
    assert counter.count(pa.array([text])).to_pylist() == [count(prefixes(text))]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        max_size=8,
    )
)
def test_full_text_counts_match_reference_tokenizer(counter, count, texts):
    prefix_counts = counter.count(pa.array(texts, pa.string())).to_pylist()
    assert [(len(counts) - 1, counts[-1]) for counts in prefix_counts] == list(
        zip(map(len, texts), count(texts))
    )


def test_prefix_counts_treat_special_tokens_as_atomic(counter):
    assert counter.count(pa.array(["a<|endoftext|>b"])).to_pylist() == [
        [0, 1, *[2] * 13, 3]
    ]


def test_truncation_returns_longest_prefix_within_budget(spark, path, count):
    texts = [prose(seed, 25) for seed in range(5)] + ["international", ""]
    counts_df = token_counts.with_prefix_counts(
        documents(spark, enumerate(texts)), path
    )
    budgets = (0, 1, 17, 1000)
    rows = counts_df.select(
        "text", token_counts.token_count(20), *map(token_counts.truncated, budgets)
    ).collect()
    for text, prefix_token_count, *truncated_texts in rows:
        counts = dict(zip(prefixes(text), count(prefixes(text))))
        assert prefix_token_count == counts[text[:20]]
        assert truncated_texts == [
            max((prefix for prefix in counts if counts[prefix] <= budget), key=len)
            for budget in budgets
        ]


def test_prefix_counts_handle_edge_cases_and_preserve_input_columns(spark, path, count):
    docs_df = with_conflicting_columns(documents(spark, edge_case_documents()))
    rows = (
        token_counts.with_prefix_counts(docs_df, path)
        .select(token_counts.token_count(), "n_tokens")
        .collect()
    )
    assert rows == [
        (n_tokens, "own")
        for n_tokens in count([text or "" for _, text in edge_case_documents()])
    ]
    assert token_counts.with_prefix_counts(docs_df.limit(0), path).collect() == []


def test_sample_document_counts_match_reference_tokenizer(spark, sample_dir, count):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = {
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in zip(
            docs["doc_id"], docs["text"], count(docs["text"])
        )
    }
    assert {
        row[:4] for row in queries.token_budgets(spark, sample_dir).collect()
    } == expected
