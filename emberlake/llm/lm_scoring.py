"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models share one table of items and log probabilities, and a text's score is the sum over its items. Non-negative
items are byte n-grams; negative items are 63-bit word hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm import context_tree
from emberlake.llm.arrays import (
    changes,
    flatten_bytes,
    list_column,
    sizes_to_offsets,
    run_sums,
    sliding_view,
    struct_column,
)
from emberlake.llm.tables import job_steps
from emberlake.llm.tasks import (
    BLOCK_BYTES,
    map_blocks,
    map_groups,
    text_or_empty,
    with_computed_fields,
)
from emberlake.llm.words import Words
from emberlake.sources.scratch import stage

# Broadcast up to this many of the most frequent items, so the join for the remaining items has no hot keys.
MAX_FREQUENT_ITEMS = 1 << 19

# This byte never occurs in UTF-8. It pads the context before a text and is scored once as the end-of-text marker.
_BOUNDARY = 0xFF
_END_WORD = np.iinfo(np.int64).min
# Subtrees rooted at this context depth are weighted on executors. The levels above have at most 257 * 255 nodes.
_TOP_TREE_DEPTH = 2
# A task flushes its partial counts once it has buffered about this many.
_MAX_BUFFERED_COUNTS = 1 << 20
_COUNTS_SCHEMA = "item bigint, uses bigint, count bigint"
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class _FrequentItems:
    """Broadcast lookup table of the model's most frequent items."""

    items: np.ndarray
    log10s: np.ndarray
    known: np.ndarray
    depth: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.items)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores over frequent items, along with its unscored rare items."""
        words, word_offsets = _extract_words(texts)
        base_score, n_known, rare_words = self._sums(words, word_offsets)
        score, _, rare_grams = self._sums(*_extract_ngrams(texts, self.depth))
        sums = {
            "n_tokens": np.diff(word_offsets),
            "n_known": n_known,
            "base_score": base_score,
            "score": score,
        }
        return struct_column(**sums, rare_words=rare_words, rare_grams=rare_grams)

    def _sums(
        self, items: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        # Lookup misses return -1, which selects the extra zero at the end of each value array.
        indices = self._index.get_indexer(items)
        rare_positions = np.flatnonzero(indices < 0)
        rare_items = list_column(
            items[rare_positions], np.searchsorted(rare_positions, offsets)
        )
        return (
            run_sums(self.log10s[indices], offsets),
            run_sums(self.known[indices], offsets),
            rare_items,
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    max_broadcast_items: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Train on the documents that are not held out, then return one row of scores for every document.

    ``score`` is the log10 probability of the text's bytes and end marker, using up to ``depth`` bytes of context, and
    ``bits_per_byte`` is the corresponding code length. The unigram baseline uses ASCII-lowercased words plus one end
    token, with add-0.5 smoothing, and reports ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and
    ``base_score``. The result also includes ``doc_id`` and ``held_out``; other columns are dropped.

    Null or empty text is scored as just the end marker. Duplicate rows are counted in training and scored separately.
    A null ``held_out`` is treated as false. With no training rows, each byte costs eight bits and ``base_score`` is 0.
    """
    if not _TOP_TREE_DEPTH <= depth <= 6:
        raise ValueError(f"Contexts have {_TOP_TREE_DEPTH} to 6 bytes")
    texts = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with job_steps(docs.sparkSession) as steps:
        partial_counts = map_blocks(
            texts.drop("doc_id"), partial(_count_items, depth), _COUNTS_SCHEMA
        )
        counts = steps.store(
            partial_counts.groupBy("item").agg(
                F.sum("uses").alias("uses"), F.sum("count").alias("count")
            )
        )
        words = counts.where("item < 0")
        train_tokens, vocab_size = (
            value or 0
            for value in words.agg(
                F.sum("count"), F.count_if(F.col("count") > 0)
            ).first()
        )
        unigrams = words.withColumn(
            "log10",
            F.log10((F.col("count") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))),
        )
        model = steps.store(
            unigrams.union(_score_ngrams(counts.where("item >= 0"), depth))
        )

        is_frequent = _frequency_class() >= _min_broadcast_class(
            model, max_broadcast_items
        )
        items, log_probs, is_known = (
            model.where(is_frequent)
            .select("item", "log10", F.col("count") > 0)
            .toArrow()
            .columns
        )
        lookup = _FrequentItems(
            items.to_numpy(),
            np.append(log_probs, 0.0),
            np.append(is_known, False),
            depth,
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
        schema = "n_tokens bigint, n_known bigint, base_score double, score double, "
        schema += "rare_words array<bigint>, rare_grams array<bigint>"
        partial_scores = with_computed_fields(
            texts,
            lambda block: broadcast_lookup.value.score(block),
            F.col("text"),
            schema,
        )
        with_row_ids = partial_scores.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "symbols": F.octet_length("text") + 1,
            }
        )
        partial_scores = steps.store(with_row_ids.drop("text"))

        scored = partial_scores.join(
            _sum_rare_item_scores(partial_scores, model.where(~is_frequent)),
            "row",
            "left",
        ).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "symbols",
            *(
                (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name)
                for name in _SUM_COLUMNS
            ),
        )
        return stage(scored).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            (-F.col("score") * math.log2(10) / F.col("symbols")).alias("bits_per_byte"),
        )


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    items = np.insert(
        words.hashes().view(np.int64) | _END_WORD, words.offsets[1:], _END_WORD
    )
    return items, sizes_to_offsets(words.counts + 1)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    # Append eight boundary bytes to each text: one end marker, and seven to keep it out of the next text's context.
    padded = np.insert(data, np.repeat(offsets, 8)[1:], _BOUNDARY)
    is_scored = np.repeat(
        np.tile([True, False], len(texts)),
        np.insert(np.diff(offsets) + 1, range(1, len(offsets)), 7),
    )
    return context_tree.truncate_context(sliding_view(padded, ">i8"), depth)[
        is_scored
    ], offsets + np.arange(len(offsets))


def _count_items(
    depth: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each item's occurrences in a partition, both overall (``uses``) and in training rows (``count``)."""
    buffer: list[np.ndarray] = []
    for block in blocks:
        for is_training in (True, False):
            texts = block["text"].filter(pc.not_equal(block["held_out"], is_training))
            for items, _ in (_extract_words(texts), _extract_ngrams(texts, depth)):
                distinct, counts = np.unique(items, return_counts=True)
                buffer.append(np.stack((distinct, counts, counts * is_training)))
        buffer = [_merge_counts(buffer)]
        if buffer[0].shape[1] > _MAX_BUFFERED_COUNTS:
            yield from _to_record_batches(buffer.pop())
    if buffer:
        yield from _to_record_batches(buffer.pop())


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sum partial counts by item. Each array has three rows: sorted items, total counts and training counts."""
    counts = np.hstack(partial_counts)
    order = np.argsort(counts[0], kind="stable")
    run_starts = np.flatnonzero(changes(counts[0, order]))
    return np.stack(
        (
            counts[0, order[run_starts]],
            *(np.add.reduceat(row[order], run_starts) for row in counts[1:]),
        )
    )


def _to_record_batches(counts: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table(list(counts), ["item", "uses", "count"]).to_batches(
        BLOCK_BYTES // counts[:, :1].nbytes
    )


def _score_ngrams(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Add a ``log10`` column: aggregate each subtree, build the top levels on the driver, then score each subtree."""

    def aggregate_subtrees(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        items = block["item"].to_numpy()
        counts = block["count"].to_numpy()
        for bit in context_tree.BITS:
            roots = context_tree.compute_weighted_nodes(
                items, counts, bit, depth, _TOP_TREE_DEPTH
            )[-1]
            parent_keys = context_tree.truncate_context(roots.keys, _TOP_TREE_DEPTH - 1)
            yield pa.record_batch(
                {
                    "node": parent_keys,
                    "zeros": roots.zeros,
                    "ones": roots.ones,
                    "log": roots.log_weighted,
                }
            )

    def score_subtrees(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        log_probs = context_tree.log10_probabilities(
            block["item"].to_numpy(), block["count"].to_numpy(), depth, top_levels
        )
        yield block.drop_columns("subtree").append_column("log10", pa.array(log_probs))

    subtrees = ngram_counts.withColumn(
        "subtree", F.shiftright("item", 8) % (1 << 8 * _TOP_TREE_DEPTH)
    )
    roots = map_groups(
        subtrees,
        "subtree",
        aggregate_subtrees,
        "node bigint, zeros double, ones double, log double",
    )
    node_totals = roots.groupBy("node").sum("zeros", "ones", "log").toArrow()
    depth_one_nodes = context_tree.Nodes.of(
        *(values.to_numpy() for values in node_totals.columns)
    )
    top_levels = [depth_one_nodes, depth_one_nodes.parents(0)]
    return map_groups(
        subtrees, "subtree", score_subtrees, f"{_COUNTS_SCHEMA}, log10 double"
    )


def _frequency_class() -> Column:
    return F.floor(8 * F.log2("uses"))


def _min_broadcast_class(model: DataFrame, capacity: int) -> int:
    """Return the lowest frequency class with at most ``capacity`` items at or above it. Collects up to 512 rows."""
    for frequency_class, n_items in sorted(
        model.groupBy(_frequency_class()).count().collect(), reverse=True
    ):
        capacity -= n_items
        if capacity < 0:
            return frequency_class + 1
    return 0


def _sum_rare_item_scores(partial_scores: DataFrame, model: DataFrame) -> DataFrame:
    rare_items = partial_scores.select(
        "row", F.explode(F.concat("rare_words", "rare_grams")).alias("item")
    )
    is_word = F.col("item") < 0
    return (
        rare_items.join(model, "item")
        .groupBy("row")
        .agg(
            F.count_if(is_word & (F.col("count") > 0)).alias("rare_n_known"),
            F.sum(F.when(is_word, F.col("log10"))).alias("rare_base_score"),
            F.sum(F.when(~is_word, F.col("log10"))).alias("rare_score"),
        )
    )
