"""Near-duplicate verification within a bounded cell, using exact Jaccard similarity of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from emberlake.llm import superminhash
from emberlake.llm.arrays import (
    changes,
    list_column,
    sizes_to_offsets,
    concat_ranges,
    run_sums,
    struct_column,
)
from emberlake.llm.words import Shingles, Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their ASCII-lowercased shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` bounds the LSH false negative rate for a pair exactly at the threshold; it drops sharply above it.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Need at least one word per shingle, and a percentage above 0"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and LSH band buckets. A text without words has no shingles or buckets."""
        words, shingle_sets = self._sets(texts)
        sizes = np.diff(shingle_sets.offsets)
        signatures = superminhash.compute_signatures(
            shingle_sets.hashes(words.hashes()), shingle_sets.offsets
        )
        keys = superminhash.band_keys(
            signatures, superminhash.band_width(self.percent / 100, self.miss_rate)
        )
        buckets = list_column(
            keys[sizes > 0].ravel(), sizes_to_offsets((sizes > 0) * keys.shape[1])
        )
        return struct_column(n_shingles=sizes, buckets=buckets)

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        words, shingle_sets = self._sets(texts)
        return list_column(
            shingle_sets.hashes(words.hashes()).view(np.int64), shingle_sets.offsets
        )

    def links(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield edges linking each label to its near duplicates, given rows of ``cell``, ``label`` and ``text``.

        A label gets at most one target per cell. Texts that share a label are already connected and are not compared.
        """
        words, shingle_sets = self._sets(batch["text"])
        shingles = shingle_sets.ids(words.ids)
        labels = batch["label"].to_numpy()
        roots = labels.copy()
        cell_starts = np.flatnonzero(changes(batch["cell"].to_numpy()))
        for start, end in zip(cell_starts, [*cell_starts[1:], len(batch)]):
            offsets = shingle_sets.offsets[start : end + 1]
            self._unite(
                roots[start:end],
                shingles[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
        is_relabeled = roots != labels
        yield pa.record_batch(
            {"source": labels[is_relabeled], "target": roots[is_relabeled]}
        )

    def _sets(self, texts: pa.Array) -> tuple[Words, Shingles]:
        words = Words.of(pc.ascii_lower(texts))
        return words, Shingles.of(words, self.shingle_words).distinct(words)

    def _unite(
        self, roots: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run union-find in place, pointing every member directly at the minimum label of its component."""
        sizes, (shingles, unique_shingles) = np.diff(offsets), pd.factorize(shingles)
        # Shingles that occur in only one text of the cell cannot be part of any intersection.
        is_shared = np.bincount(shingles)[shingles] > 1
        num_shared = run_sums(is_shared, offsets)
        shingles = shingles[is_shared]
        starts = sizes_to_offsets(num_shared)
        in_doc = np.zeros(len(unique_shingles), bool)

        def filter_by_jaccard(
            overlap: np.ndarray, doc: int, others: np.ndarray
        ) -> np.ndarray:
            return others[
                100 * overlap >= self.percent * (sizes[doc] + sizes[others] - overlap)
            ]

        candidates = np.flatnonzero(100 * num_shared >= self.percent * sizes)
        for next_index, doc in enumerate(candidates[:-1], 1):
            others = candidates[next_index:][
                roots[candidates[next_index:]] != roots[doc]
            ]
            if not len(
                others := filter_by_jaccard(
                    np.minimum(num_shared[others], num_shared[doc]), doc, others
                )
            ):
                continue
            doc_shingles = shingles[starts[doc] : starts[doc + 1]]
            in_doc[doc_shingles] = True
            overlap = run_sums(
                in_doc[shingles[concat_ranges(starts[others], num_shared[others])]],
                sizes_to_offsets(num_shared[others]),
            )
            in_doc[doc_shingles] = False
            roots_to_merge = np.append(
                roots[filter_by_jaccard(overlap, doc, others)], roots[doc]
            )
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
