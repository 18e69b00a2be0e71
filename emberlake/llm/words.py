"""Integer encodings and hashes of the words and word shingles in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from emberlake.llm.arrays import (
    binary_column,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_sums,
    mix64,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Word ``n`` is ``distinct[ids[n]]``; ``offsets`` marks each text's start."""

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        encoded = binary_column(
            data[is_word_byte], sizes_to_offsets(inclusive_ends + 1 - starts)
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        data, offsets = flatten_bytes(self.distinct)
        positions = concat_ranges(
            np.ones(len(self.distinct), np.int64), np.diff(offsets)
        )
        return mix64(run_sums(mix64((positions << 8 | data).view(np.uint64)), offsets))[
            self.ids
        ]

    def ids_by_text(self) -> np.ndarray:
        """Return word IDs that are never shared between texts, assigned in order of first occurrence."""
        return pd.factorize(sizes_to_run_ids(self.counts) << 32 | self.ids)[0]


@dataclass(frozen=True)
class Shingles:
    """Sliding windows of ``width`` words. A text with fewer words, but at least one, yields one shorter shingle."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, words: Words, width: int) -> Shingles:
        lengths = np.minimum(words.counts, width)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        return cls(
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(lengths, counts),
            sizes_to_offsets(counts),
            width,
        )

    def ids(self, word_ids: np.ndarray) -> np.ndarray:
        """Return shingle IDs, one per distinct sequence of word IDs, assigned in order of first occurrence."""
        ids = np.zeros(len(self.starts), np.int64)
        radix = int(word_ids.max(initial=0)) + 2
        for position in range(self.width):
            if int(ids.max(initial=0)) * radix >= 2**62:
                ids = pd.factorize(ids)[0]
            ids = ids * radix + self._at(word_ids + 1, position)
        return pd.factorize(ids)[0]

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each shingle."""
        hashes = np.zeros(len(self.starts), np.uint64)
        for position in range(self.width):
            hashes = mix64(hashes + self._at(word_hashes, position))
        return hashes

    def distinct(self, words: Words) -> Shingles:
        """Deduplicate shingles within each text, keeping the first occurrence."""
        is_first = first_occurrence_mask(self.ids(words.ids_by_text()))
        return Shingles(
            self.starts[is_first],
            self.lengths[is_first],
            sizes_to_offsets(run_sums(is_first, self.offsets)),
            self.width,
        )

    def _at(self, values: np.ndarray, position: int) -> np.ndarray:
        return values.take(self.starts + position, mode="clip") * (
            self.lengths > position
        )


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each ID's first occurrence. IDs must be assigned in order of first occurrence."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
