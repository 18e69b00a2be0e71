"""Deduplicate long exact substrings across a corpus using partitioned suffix arrays.

A suffix array of the whole corpus would be many times its size. However, suffixes with a common ``min_length``-byte
prefix have the same anchor, so the array splits into independent partitions, and a suffix with a unique anchor cannot
be a duplicate. The remaining suffixes are shuffled by anchor as snippets; each task sorts them and flags every
occurrence but the first. A hot anchor is salted across several partitions, and the first occurrences from each are
merged in further sort rounds, as in a tree reduction, so that group size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.llm.anchors import SHORTEST_WINDOW, anchor_runs
from emberlake.llm.arrays import (
    binary_column,
    changes,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from emberlake.llm.expressions import let
from emberlake.llm.suffix_sort import sorted_buckets
from emberlake.llm.tables import (
    IntermediateTables,
    job_steps,
    bloom_join,
    split_by_bloom_filter,
)
from emberlake.llm.tasks import (
    max_group_load,
    id_sort_key,
    map_blocks,
    map_groups,
    text_digest,
    text_or_empty,
)
from emberlake.operators.joins import join_skewed
from emberlake.sources.scratch import stage

SPANS = "removed_spans"
# An anchor is salted when its snippets exceed the target bytes per task, which is clamped to these bounds.
_LEAST_SHARE_BYTES, SHARE_BYTES = 1 << 14, 1 << 20

# Composite key that identifies and orders documents: the id, plus a text hash to disambiguate duplicate ids.
_DOCUMENT = ["id", "tag"]
_RUN = "id bigint, tag bigint, start int, windows int"


def find_duplicate_spans(
    docs: DataFrame,
    min_length: int = 100,
    spans: str = SPANS,
    share_bytes: int = SHARE_BYTES,
) -> DataFrame:
    """Add a ``spans`` column of the maximal byte ranges (``start``, exclusive ``end``) that duplicate earlier text.

    A UTF-8 byte is in a span if it is covered by a ``min_length``-byte substring that also starts earlier in the
    input: in a document with a smaller id, or at a smaller offset in the same one. Matches may overlap, but never
    cross documents. Null, empty and short texts have no spans. Null ids sort last. Rows with the same id and text
    count as one document and get the same spans; different texts with the same id are ordered by hash.
    ``share_bytes`` controls task size and does not affect the result.
    """
    if min_length < SHORTEST_WINDOW:
        raise ValueError(f"Repeats must have at least {SHORTEST_WINDOW} bytes")
    key_exprs = [id_sort_key("doc_id"), F.xxhash64(text_or_empty())]
    texts = (
        docs.select(*key_exprs, text_or_empty())
        .toDF(*_DOCUMENT, "text")
        .filter(F.octet_length("text") >= min_length)
    )
    with job_steps(docs.sparkSession) as steps:
        exact_duplicates = _exact_duplicate_runs(steps, texts, min_length)
        snippets = _candidate_snippets(
            steps,
            texts,
            bloom_join(texts, exact_duplicates, _DOCUMENT, "anti"),
            min_length,
            share_bytes,
        )
        runs = exact_duplicates.union(
            _find_duplicate_runs(steps, snippets, min_length, share_bytes)
        )
        span = F.struct(
            "start", (F.col("start") + F.col("windows") + min_length - 1).alias("end")
        )
        spans_by_doc = runs.groupBy(*_DOCUMENT).agg(
            F.sort_array(F.collect_list(span)).alias(SPANS)
        )
        merged = stage(spans_by_doc.withColumn(SPANS, _merge_spans(F.col(SPANS))))
    join_keys = [unique_column_name([*docs.columns, spans], name) for name in _DOCUMENT]
    keyed = docs.drop(spans).withColumns(dict(zip(join_keys, key_exprs)))
    joined = bloom_join(keyed, merged.toDF(*join_keys, spans), join_keys, "left")
    return joined.withColumn(spans, F.coalesce(spans, F.array())).drop(*join_keys)


def bytes_outside_spans(spans: str = SPANS) -> Column:
    """Return the bytes of ``text`` outside its spans. Span boundaries may split a multi-byte character."""
    return let(
        text_or_empty().cast("binary"),
        lambda content: _remove_spans(content, F.col(spans)),
    )


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = 100, spans: str = SPANS
) -> DataFrame:
    """Run :func:`find_duplicate_spans` and remove the spans, expanded to whole characters, from ``text``. Null stays null."""

    def strip_spans(content: Column) -> Column:
        def is_continuation_byte(offset: Column) -> Column:
            return F.substring(content, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def align_offset(offset: Column, step: int) -> Column:
            candidates = (offset + step * distance for distance in range(4))
            return F.coalesce(
                *(
                    F.when(~is_continuation_byte(position), position)
                    for position in candidates
                )
            )

        def align_span(span: Column) -> Column:
            return F.struct(
                align_offset(span["start"], -1).alias("start"),
                align_offset(span["end"], 1).alias("end"),
            )

        return let(
            F.transform(spans, align_span),
            lambda aligned: _remove_spans(content, aligned),
        ).cast("string")

    deduplicated = F.when(
        F.size(spans) > 0, let(text_or_empty().cast("binary"), strip_spans)
    ).otherwise(F.col("text"))
    return find_duplicate_spans(docs, min_length, spans).withColumn(
        "text", deduplicated
    )


def _exact_duplicate_runs(
    steps: IntermediateTables, texts: DataFrame, length: int
) -> DataFrame:
    """Return a whole-document run for each copy of a text above its minimum id, so identical texts are sorted only once."""
    windows = (F.octet_length("text") - length + 1).alias("windows")
    fingerprints = steps.store(
        texts.select(
            *_DOCUMENT, F.lit(0).alias("start"), windows, text_digest().alias("digest")
        )
    )
    duplicate_digests = (
        fingerprints.groupBy("digest")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"))
        .filter("least < most")
    )
    duplicates = join_skewed(
        fingerprints, steps.cache(duplicate_digests), ["digest"], "inner"
    ).filter("id > least")
    return steps.cache(duplicates.select(*_DOCUMENT, "start", "windows").distinct())


def _candidate_snippets(
    steps: IntermediateTables,
    texts: DataFrame,
    originals: DataFrame,
    length: int,
    share_bytes: int,
) -> DataFrame:
    """Return window runs with a non-unique anchor, with ``content``, partition key ``cell`` and salt count ``shares``."""

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in anchor_runs(*flatten_bytes(batch["text"]), length):
                row_indices = runs.pop("text")
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in _DOCUMENT} | runs
                )

    # Use a nested scope so the full runs table is released before any text is shuffled.
    with job_steps(texts.sparkSession) as anchor_steps:
        runs = anchor_steps.store(
            map_blocks(
                originals, compute_anchor_runs, f"{_RUN}, anchor bigint, uses int"
            )
        )
        totals = F.sum("uses").alias("uses"), F.sum(F.col("windows") + length).alias(
            "bytes"
        )
        repeated_anchors = anchor_steps.store(
            runs.groupBy("anchor").agg(*totals).filter("uses > 1").drop("uses")
        )
        target_bytes = min(
            max(max_group_load(repeated_anchors, F.col("bytes")), _LEAST_SHARE_BYTES),
            share_bytes,
        )
        num_salts = F.ceil(F.col("bytes") / target_bytes)
        run = F.struct(
            "start",
            "windows",
            _cell(F.col("anchor"), num_salts),
            num_salts.alias("shares"),
        )
        candidate_runs = bloom_join(runs, repeated_anchors, ["anchor"], "inner")
        runs_by_doc = steps.store(
            candidate_runs.groupBy(*_DOCUMENT).agg(F.collect_set(run).alias("runs"))
        )

    candidate_docs = split_by_bloom_filter(texts, runs_by_doc, _DOCUMENT)[0].withColumn(
        "text", F.col("text").cast("binary")
    )
    exploded = (
        candidate_docs.dropDuplicates(_DOCUMENT)
        .join(runs_by_doc, _DOCUMENT)
        .select(*_DOCUMENT, "text", F.inline("runs"))
    )
    content = F.substring("text", F.col("start") + 1, F.col("windows") + length - 1)
    return exploded.select(
        *_DOCUMENT, "start", "cell", "shares", content.alias("content")
    )


def _find_duplicate_runs(
    steps: IntermediateTables, snippets: DataFrame, length: int, share_bytes: int
) -> DataFrame:
    """Find duplicate runs by tree reduction. Each round deduplicates within salted partitions, so the next needs fewer."""
    rounds = [steps.store(_sort_snippets(snippets, length))]
    fan_in = max(share_bytes // length, 2)
    max_salts = rounds[0].agg(F.max("shares")).first()[0] or 1
    while max_salts > 1:
        max_salts = -(-max_salts // fan_in)
        first_occurrences = (
            rounds[-1]
            .filter("NOT repeats")
            .withColumn("shares", F.ceil(F.col("shares") / fan_in))
        )
        flagged = _sort_snippets(_explode_windows(first_occurrences, length), length)
        rounds.append(steps.store(flagged) if max_salts > 1 else flagged)
    return (
        reduce(DataFrame.union, rounds)
        .filter("repeats")
        .select(*_DOCUMENT, "start", "windows")
    )


def _explode_windows(runs: DataFrame, length: int) -> DataFrame:
    """Explode runs into one snippet per window, keyed by a salted hash of the window's full content."""
    windows = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    content = F.substring("content", F.col("step") + 1, length)
    snippets = windows.select(
        *_DOCUMENT,
        F.expr("start + step").alias("start"),
        "shares",
        content.alias("content"),
    )
    return snippets.select("*", _cell(F.col("content"), F.col("shares")))


def _cell(key: Column, shares: Column) -> Column:
    return F.xxhash64(key, F.pmod(F.xxhash64(*_DOCUMENT, "start"), shares)).alias(
        "cell"
    )


def _sort_snippets(snippets: DataFrame, length: int) -> DataFrame:
    schema = f"{_RUN}, shares bigint, repeats boolean, content binary"
    return map_groups(snippets, "cell", partial(_judge, length), schema)


def _judge(length: int, snippets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows and, for salted keys, partition-local first occurrences with their content."""
    snippets = snippets.sort_by([(name, "ascending") for name in (*_DOCUMENT, "start")])
    data, offsets = flatten_bytes(snippets["content"])
    counts = np.diff(offsets) - length + 1
    starts, row_indices = concat_ranges(offsets[:-1], counts), sizes_to_run_ids(counts)
    is_duplicate = np.ones(len(data), bool)
    for suffixes, is_group_start in sorted_buckets(data, starts, length):
        is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = (
            False
        )

    run_offsets = np.flatnonzero(changes(is_duplicate[starts], row_indices))
    windows, starts, row_indices = (
        np.diff(run_offsets, append=len(starts)),
        starts[run_offsets],
        row_indices[run_offsets],
    )
    output_mask = is_duplicate[starts] | (
        snippets["shares"].to_numpy()[row_indices] > 1
    )
    windows, starts, row_indices = (
        windows[output_mask],
        starts[output_mask],
        row_indices[output_mask],
    )
    sizes = np.where(is_duplicate[starts], 0, windows + length - 1)
    yield pa.record_batch(
        {
            **{name: snippets[name].take(row_indices) for name in _DOCUMENT},
            "start": (
                snippets["start"].to_numpy()[row_indices]
                + starts
                - offsets[row_indices]
            ).astype(np.int32),
            "windows": windows.astype(np.int32),
            "shares": snippets["shares"].take(row_indices),
            "repeats": is_duplicate[starts],
            "content": binary_column(
                data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            ).cast(pa.binary()),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes they are sorted and none is nested inside another."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.arrays_zip(starts["start"].alias("start"), ends["end"].alias("end"))


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    # Casting between binary and string preserves the underlying bytes.
    return F.array_join(parts, "").cast("binary")
