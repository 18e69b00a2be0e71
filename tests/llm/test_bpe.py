"""Test the streaming BPE encoder and decoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberlake.llm import bpe, queries
from emberlake.llm.merges import MergeList
from emberlake.llm.vocabulary import resolve_tokenizer_path
from tests.builders import create_df
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns

# Synthetic fragments that combine to cover every kind of pre-tokenization boundary.
FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    "　",
    "\x85",
    "\x1c",
    "é",
    "1",
    "²",
    "!",
    "<|",
    "<|endoftext|>",
]
FRAGMENTS += ["日本", "😀", "the", "\0", "\U00010d50", "\U000323b0"]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path) -> bpe.ByteTokenizer:
    return bpe.ByteTokenizer(path)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_library(library: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=8), window=st.sampled_from([5, 32, 4096]))
def test_encode_matches_library_for_any_text_and_window_size(
    tokenizer, library, texts, window
):
    encoded = tokenizer.encode(pa.array(texts, pa.string()), window)
    assert encoded.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode(encoded, 1).to_pylist() == texts


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "-=", "0123456789", "etaoinshr", "日本語", "'!"]
)
def test_encoder_streams_long_word_in_constant_memory(tokenizer, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=6000))
    encoder, ids = bpe.Encoder(tokenizer), []
    for start in range(0, len(text), 100):
        ids += encoder.feed(
            np.frombuffer(text[start : start + 100].encode(), np.uint8)
        ).tolist()
        assert encoder.held_bytes <= 2 * tokenizer.lookahead + 32
    ids += encoder.feed(np.empty(0, np.uint8), [0]).tolist()
    assert [ids] == encode_with_library(library, [text])


def test_lookahead_covers_cascading_merges():
    # Pairs further right merge first, so appending one symbol changes every pair back to the start.
    symbols = np.arange(9, dtype=np.int32)
    merges = MergeList(symbols[-2::-1], symbols[:0:-1], np.arange(9, 17), 17)
    assert merges.apply_to_one(symbols[:8])[0] != merges.apply_to_one(symbols)[0]
    assert merges.lookahead(np.array([1] * 9 + [2] * 8)) == 8


def test_rejects_merge_that_references_later_token():
    with pytest.raises(ValueError, match="before another merge uses it"):
        MergeList(np.array([2, 0]), np.array([1, 1]), np.array([3, 2]), 4)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="lossless"):
        bpe.ByteTokenizer(resolve_tokenizer_path(queries.WORD_TOKENIZER))


@settings(deadline=None, database=None)
@given(
    ids=st.lists(st.one_of(st.integers(90, 255), st.integers(0, 50_300))),
    window=st.integers(1, 4),
)
def test_decode_matches_library_for_invalid_utf8(tokenizer, library, ids, window):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())), window)
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_round_trip_preserves_edge_case_rows_and_input_columns(spark, path, library):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert [(row.doc_id, row.text) for row in rows] == edge_case_documents()
    assert [row.token_ids for row in rows] == encode_with_library(
        library, [row.text for row in rows]
    )
    assert all(row.decoded == (row.text or "") and row.score == "own" for row in rows)
    assert bpe.encode(docs.limit(0), path).collect() == []


def test_decode_treats_null_arrays_and_null_ids_as_empty(spark, path):
    encoded = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([64, None, -1, 65],)]
    )
    assert [row.decoded for row in bpe.decode(encoded, path).collect()] == [
        "",
        "",
        "ab",
    ]


def test_sample_document_digests_match_library(spark, sample_dir, library):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = {
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            docs["doc_id"], docs["text"], encode_with_library(library, docs["text"])
        )
    }
    assert set(queries.bpe_round_trip(spark, sample_dir).collect()) == expected
