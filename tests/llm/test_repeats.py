"""Test suffix sorting against Python's sort, and duplicate span removal against a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm import anchors, queries, repeats
from emberlake.llm.arrays import flatten_bytes
from emberlake.llm.suffix_sort import sorted_buckets
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_named_runs(texts: list[bytes], length: int) -> list[dict[str, int]]:
    batches = anchors.anchor_runs(*flatten_bytes(pa.array(texts, pa.binary())), length)
    return [run for batch in batches for run in pa.record_batch(batch).to_pylist()]


@pytest.mark.parametrize("length", [32, 33, 100])
def test_identical_windows_share_an_anchor_that_counts_every_occurrence(
    monkeypatch, length
):
    monkeypatch.setattr(anchors, "_SLAB", 257)
    rng = random.Random(length)
    parts = [b"", b"\0" * 70, b"ab" * 40, *(prose(n, 3 * n).encode() for n in range(9))]
    texts = [b"".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(60)] + [
        b"short"
    ] * 200
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    for run in collect_named_runs(texts, length):
        anchor_counts[run["anchor"]] += run["uses"]
        for start in range(run["start"], run["start"] + run["windows"]):
            anchors_by_window[texts[run["text"]][start : start + length]].append(
                run["anchor"]
            )
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    assert {
        window: len(hashes) for window, hashes in anchors_by_window.items()
    } == window_counts
    assert all(
        len(set(hashes)) == 1 and anchor_counts[hashes[0]] >= len(hashes)
        for hashes in anchors_by_window.values()
    )


def test_shared_half_window_phrase_produces_no_duplicate_anchors():
    rng = random.Random(0)
    phrase = rng.randbytes(50)
    runs = collect_named_runs(
        [rng.randbytes(300) + phrase + rng.randbytes(300) for _ in range(50)], 100
    )
    assert (
        len({run["anchor"] for run in runs})
        == len(runs)
        < sum(run["windows"] for run in runs) / 25
    )


@settings(deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a" * 30, b"ab" * 11, b"\0" * 17, b"\xff", b"b", b"\0"]),
        min_size=8,
        max_size=40,
    ),
    depth=st.sampled_from([16, 33, 100]),
    stride=st.integers(1, 3),
)
def test_buckets_contain_suffixes_in_sorted_order(parts, depth, stride):
    data = b"".join(parts).ljust(depth, b"c")
    starts = np.arange(0, len(data) - depth + 1, stride)
    buckets = sorted_buckets(
        np.frombuffer(data, np.uint8), starts, depth, bucket_size=64
    )
    suffixes, is_new_prefix = map(np.concatenate, zip(*buckets))
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_new_prefix) == [
        previous != current for previous, current in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    ("length", "share_bytes"), [(100, repeats.SHARE_BYTES), (100, 700), (32, 300)]
)
def test_spans_match_reference_when_frequent_passage_is_split_across_groups(
    spark, as_if_large, length, share_bytes
):
    rng, passage = random.Random(0), prose(0, 60)
    texts = [
        prose(n, 12)
        + passage[rng.randrange(120) : -rng.randrange(1, 120)]
        + prose(-n, 9)
        for n in range(1, 90)
    ]
    texts += [
        "x" * 100,
        "y" * 101,
        "q" * 99,
        "q" * 99,
        "x" * 100,
        "ab" * 45_000,
        "日本語" * 80,
        prose(7, 40) * 3,
    ]
    texts += [prose(99, 40)[:120], prose(99, 40)[120:], prose(99, 40)[60:180]]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    result = repeats.find_duplicate_spans(
        documents(spark, rows), length, share_bytes=share_bytes
    )
    assert result.orderBy("doc_id").select(
        repeats.SPANS, repeats.bytes_outside_spans()
    ).collect() == reference_remove_repeats(texts, length)


def test_sort_group_size_stays_bounded_when_many_documents_share_a_passage(
    spark, monkeypatch
):
    max_group_sizes = []
    map_groups = repeats.map_groups

    def map_groups_spy(df, key, *args):
        max_group_sizes.append(
            max(row["count"] for row in df.groupBy(key).count().collect())
        )
        return map_groups(df, key, *args)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    texts = [f"{n} {prose(0, 25)}{n}" for n in range(1500)]
    result = repeats.find_duplicate_spans(
        documents(spark, enumerate(texts)), share_bytes=1500
    )
    assert result.orderBy("doc_id").select(
        repeats.SPANS, repeats.bytes_outside_spans()
    ).collect() == reference_remove_repeats(texts, 100)
    assert max(max_group_sizes) < 50


def test_span_removal_expands_to_utf8_character_boundaries(spark):
    passage = prose(0, 30)
    docs = documents(spark, [(1, f"Ā{passage}é"), (2, f"beforeÀ{passage}èafter")])
    assert (
        dict(repeats.remove_duplicate_spans(docs).select("doc_id", "text").collect())[2]
        == "beforeafter"
    )


def test_edge_case_rows_are_unchanged_except_duplicate_text_with_higher_id(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    rows = (
        repeats.remove_duplicate_spans(docs)
        .select("doc_id", "text", "id", "_tag")
        .collect()
    )
    assert sort_rows(rows) == sort_rows(
        (n, "" if n == 7 else text, "own", "own") for n, text in edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_duplicate_spans(documents(spark, [])).collect() == []


def test_sample_document_span_removal_matches_reference(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            docs["doc_id"], docs["text"], reference_remove_repeats(docs["text"], 100)
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected
