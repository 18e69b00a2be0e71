"""Filter low-quality documents with two fixed rules and a threshold-calibrated isolation forest on text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.arrays import struct_column
from emberlake.llm.isolation_forest import IsolationForest
from emberlake.llm.tables import job_steps, split_by_bloom_filter
from emberlake.llm.tasks import (
    text_or_empty,
    with_computed_column,
    with_computed_fields,
)
from emberlake.llm.text_statistics import STATISTICS, measure

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# Model features: ratios from 0 to 1, given as (numerator, denominator) pairs of statistics.
FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_symbol_words", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)
# Number of evenly spaced steps from 0 to 1 in the threshold grid search.
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit a model on the documents that pass the fixed rules and have a label (``doc_id``, ``quality`` 1 or 0).

    The forest is trained on a hash-based sample of at most ``sample_rows`` of them, and the threshold minimizes
    classification errors over all of them. Labels containing a null are ignored, and an id with conflicting labels
    counts as bad. Unless the training data has both good and bad documents, the model rejects nothing.
    """
    with job_steps(docs.sparkSession) as steps:
        doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
        doc_labels = labels.groupBy(doc_id).agg(
            F.min(F.col("quality").cast("boolean")).alias("good")
        )
        doc_labels = steps.store(doc_labels.dropna())
        texts = split_by_bloom_filter(
            docs.select(doc_id, "text"), doc_labels, ["doc_id"]
        )[0]
        doc_stats = with_computed_fields(
            texts, measure, text_or_empty(), _STATISTICS_SCHEMA
        ).filter(~_fails_fixed_rules())
        labelled = steps.store(doc_stats.drop("text").join(doc_labels, "doc_id"))

        # Downsample first so the rows sent to the top-N stay near the sample size, regardless of the task count.
        sample_hash = F.pmod(F.xxhash64(*labelled.columns), F.lit(2**53))
        downsampled = labelled.filter(
            sample_hash < 2.0**54 * sample_rows / max(labelled.count(), 1)
        )
        statistics = F.struct(*STATISTICS).alias("statistics")
        sample = (
            downsampled.orderBy(sample_hash)
            .limit(sample_rows)
            .select(statistics, "good")
            .toArrow()
        )
        forest = IsolationForest.fit(
            _build_features(sample["statistics"].combine_chunks()),
            sample["good"].to_numpy(),
        )

        scored = with_computed_column(
            labelled, "score", partial(_anomaly_scores, forest), statistics, "double"
        )
        histogram = (
            scored.groupBy(F.ceil(F.col("score") * _THRESHOLD_STEPS), "good")
            .count()
            .collect()
        )
    return QualityModel(forest, _least_error_threshold(histogram))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the full-text ``STATISTICS`` columns, ``base_failed`` (fixed rules), ``anomaly_score`` and ``kept``.

    Null or empty text has no words and fails the fixed rules. Each row is scored on its text alone, regardless of its
    id, with no shuffle. The threshold is inclusive.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = measure(texts)
        scores = _anomaly_scores(model.forest, statistics)
        return struct_column(
            **dict(zip(STATISTICS, statistics.flatten())), anomaly_score=scores
        )

    scored = with_computed_fields(
        docs,
        score_batch,
        text_or_empty(),
        f"{_STATISTICS_SCHEMA}, anomaly_score double",
    )
    passes_filter = ~_fails_fixed_rules() & (F.col("anomaly_score") <= model.threshold)
    return scored.withColumns(
        {"base_failed": _fails_fixed_rules(), "kept": passes_filter}
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with exactly the input columns."""
    nested = docs.select(F.struct("*").alias("document"), "text")
    return score_quality(nested, model).filter("kept").select("document.*")


def _fails_fixed_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _build_features(statistics: pa.Array) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in FEATURES
        ]
    )


def _anomaly_scores(forest: IsolationForest, statistics: pa.Array) -> pa.Array:
    return pa.array(forest.score(_build_features(statistics)))


def _least_error_threshold(histogram: list[tuple[int, bool, int]]) -> float:
    """Return the threshold with the fewest errors. On ties, pick the middle one to leave a margin on both sides."""
    counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for score_bin, is_good, count in histogram:
        counts[int(is_good), score_bin] = count
    if not counts.any(axis=1).all():
        return 1.0
    bad_accepted, good_accepted = counts.cumsum(axis=1)
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
