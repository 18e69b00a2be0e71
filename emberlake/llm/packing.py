"""Pack documents into token-budgeted batches, using length buckets that minimize padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.arrays import sizes_to_offsets
from emberlake.llm.bpe import encode
from emberlake.llm.tables import job_steps
from emberlake.operators.ordering import add_surrogate_key


def pack_documents(docs: DataFrame, tokenizer_path: str, **options: int) -> DataFrame:
    """Run :func:`pack` on each document's BPE token count. Null or empty text has zero tokens."""
    return pack(
        encode(docs, tokenizer_path).select(
            "doc_id", F.size("token_ids").alias("n_tokens")
        ),
        **options,
    )


def padded_batches(
    docs: DataFrame, tokenizer_path: str, pad_id: int, **options: int
) -> DataFrame:
    """Build the :func:`pack_documents` batches, with ``doc_ids``, ``lengths`` and ``input_ids`` in slot order."""
    encoded = encode(docs, tokenizer_path).withColumn("n_tokens", F.size("token_ids"))
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    row = F.struct(
        "slot", "doc_id", "n_tokens", F.concat("token_ids", padding).alias("ids")
    )
    batches = pack(encoded, with_ids=True, **options).groupBy("batch_id")
    rows = batches.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return rows.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS input_ids",
    )


def pack(
    lengths: DataFrame,
    max_length: int = 8192,
    token_budget: int = 65536,
    buckets: int = 32,
    seed: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Assign rows of ``doc_id`` and ``n_tokens`` to batches. Other columns are dropped.

    Documents longer than ``max_length`` are split into several sequences, not truncated. The result has one row per
    sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, the bucket's ``padded_length``, and ``batch_id``
    and ``slot``, both consecutive from 0. A batch holds at most ``token_budget`` tokens including padding, and only
    the last batch of a bucket can be partial. ``seed`` randomizes the sequence order within each bucket.
    ``with_ids`` also returns each sequence's slice of the document's ``token_ids``.

    A null or non-positive length produces one empty sequence in the first bucket. Duplicate rows and rows with a
    null id are packed like any other. Only the length histogram (at most ``max_length`` rows) is collected to the
    driver, and row numbering stays distributed however large a bucket is.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError("Need 0 < max_length <= token_budget, and at least one bucket")
    doc_length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(doc_length - 1, F.lit(0)), F.lit(max_length)
    )
    token_cols = ["token_ids"] if with_ids else []
    chunked = lengths.select(
        "doc_id", "n_tokens", *token_cols, F.explode(starts).alias("token_start")
    )
    chunked = chunked.withColumns(
        {
            name: F.slice(name, F.col("token_start").cast("int") + 1, max_length)
            for name in token_cols
        }
    )
    chunked = chunked.withColumn(
        "n_tokens", F.least(doc_length - F.col("token_start"), F.lit(max_length))
    )

    with job_steps(lengths.sparkSession) as steps:
        sequences = steps.store(
            chunked.withColumn("row", F.monotonically_increasing_id())
        )
        histogram = sorted(
            sequences.groupBy(F.greatest("n_tokens", F.lit(1))).count().collect()
        ) or [(1, 0)]
        sizes, counts = np.array(histogram, np.int64).T
        bounds = optimal_bucket_bounds(sizes, counts, buckets)
        bucket = F.size(
            F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
        )
        sort_keys = [
            "bucket",
            F.xxhash64("doc_id", "token_start", F.lit(seed)),
            "n_tokens",
            "row",
        ]
        numbered = add_surrogate_key(
            sequences.withColumn("bucket", bucket), sort_keys, "number"
        )

    bucket_offsets = sizes_to_offsets(counts)[
        np.searchsorted(sizes, np.append(0, bounds), "right")
    ]
    batch_sizes = token_budget // bounds
    first_batch_ids = sizes_to_offsets(-(-np.diff(bucket_offsets) // batch_sizes))
    position = F.col("number") - 1 - F.get(F.lit(bucket_offsets), "bucket")
    batch_size = F.get(F.lit(batch_sizes), "bucket")
    return numbered.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        F.get(F.lit(bounds), "bucket").alias("padded_length"),
        (
            F.get(F.lit(first_batch_ids), "bucket")
            + F.call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
        *token_cols,
    )


def optimal_bucket_bounds(
    sizes: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return at most ``buckets`` upper bounds that minimize padding for a histogram sorted by size.

    ``cost[end]`` is the minimum padded total of the first ``end`` sizes with the buckets used so far. The optimal
    start of the last bucket is non-decreasing in its end, so each additional bucket is solved by divide and conquer.
    """
    cumulative_counts = sizes_to_offsets(counts)
    cost = np.append(0, sizes * cumulative_counts[1:])
    backpointers = []
    for _ in range(min(buckets, len(sizes)) - 1):
        next_cost, starts = np.zeros((2, len(cost)), np.int64)
        stack = [(1, len(sizes), 0, len(sizes) - 1)]
        while stack:
            first_end, last_end, low, high = stack.pop()
            if first_end <= last_end:
                end = (first_end + last_end) // 2
                candidates = slice(low, min(high + 1, end))
                totals = cost[candidates] + sizes[end - 1] * (
                    cumulative_counts[end] - cumulative_counts[candidates]
                )
                next_cost[end], starts[end] = totals.min(), low + totals.argmin()
                stack += [
                    (first_end, end - 1, low, starts[end]),
                    (end + 1, last_end, starts[end], high),
                ]
        cost = next_cost
        backpointers.append(starts)
    ends = [len(sizes)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return np.unique([sizes[end - 1] for end in ends if end])
