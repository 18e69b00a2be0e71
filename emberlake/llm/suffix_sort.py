"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting").

Only a sample of the suffixes is ranked up front. For any two positions, some shift below ``PERIOD`` maps both to
sampled positions, so if their first ``PERIOD`` bytes match, two ranks order them however long their common prefix is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberlake.llm.arrays import changes, sliding_view

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD, COVER = 16, (0, 1, 2, 5, 8)

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_LANDS = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_SHIFTS = (_LANDS[:, None] & _LANDS[None, :]).argmax(axis=2)


def sorted_buckets(
    data: np.ndarray, starts: np.ndarray, depth: int, bucket_size: int = 1 << 15
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array for the given start positions bucket by bucket, sorted on the first ``depth`` bytes.

    Each bucket is paired with a mask of the suffixes that differ from their predecessor within that depth. Every
    suffix must be at least ``depth`` bytes long, and ``depth`` must be at least ``PERIOD``.
    """
    sorter = _SuffixOrder(data, starts, depth)
    prefixes = sorter.words[starts]
    splitters = np.unique(np.sort(prefixes[:: max(1, bucket_size // 64)])[64::64])
    bucket_ids = np.searchsorted(splitters, prefixes).astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters) + 1):
        if len(suffixes := starts[bucket_ids == bucket_id]):
            yield sorter.sort(suffixes)


class _SuffixOrder:
    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self.words = sliding_view(data, ">u8").astype(np.uint64)
        self._depth = depth
        is_near_start = np.zeros(len(data), bool)
        is_near_start[starts] = True
        for step in 1 << np.arange(PERIOD.bit_length() - 1):
            is_near_start[step:] |= is_near_start[:-step]
        sample = np.flatnonzero(
            is_near_start & np.tile(_IN_COVER, len(data) // PERIOD + 1)[: len(data)]
        )
        # Rank on the longest prefix that stays within the depth after the largest shift.
        width = depth - PERIOD + 1
        prefixes = pa.py_buffer(sliding_view(data, f"S{width}")[sample])
        ranks = pc.rank(
            pa.Array.from_buffers(pa.binary(width), len(sample), [None, prefixes]),
            tiebreaker="dense",
        )
        self._ranks = np.zeros(len(data), np.int32)
        self._ranks[sample] = ranks.to_numpy()

    def sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort on the first ``PERIOD`` bytes, then resolve all tied runs at once by randomized three-way quicksort."""
        suffixes = suffixes[
            np.lexsort((self.words[suffixes + 8], self.words[suffixes]))
        ]
        differs = np.append(
            changes(self.words[suffixes], self.words[suffixes + 8]), True
        )
        tied = np.arange(len(suffixes))
        rng = np.random.default_rng(0)
        while len(tied := tied[~(differs[tied] & differs[tied + 1])]):
            members = suffixes[tied]
            run_starts = np.flatnonzero(differs[tied])
            run_ids = np.cumsum(differs[tied]) - 1
            pivots = members[
                rng.integers(run_starts, np.append(run_starts[1:], len(tied)))
            ]
            signs = self._compare(members, pivots[run_ids])
            order = np.argsort(3 * run_ids + signs, kind="stable")
            suffixes[tied], signs = members[order], signs[order]
            differs[tied] |= changes(signs)
            tied = tied[signs != 0]
        return suffixes, differs[:-1]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with equal first periods by sample rank, then by last period. Returns -1, 0 or 1."""
        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        signs = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        for offset in range(self._depth - PERIOD, self._depth, 8):
            left_words = self.words[left + offset]
            right_words = self.words[right + offset]
            signs = np.where(
                signs,
                signs,
                (left_words > right_words).view(np.int8) - (left_words < right_words),
            )
        return signs
