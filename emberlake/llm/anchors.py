"""Key each sliding window of a text by an anchor substring, so that identical windows get the same key.

Anchors are mod-minimizers (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). The anchor offset is the position of
the window's minimum-hash 8-byte word, modulo the number of candidate offsets. An anchor covers more than half of its
window, so chance matches are rare, yet adjacent windows share it almost as often as they would a short anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from emberlake.llm.arrays import (
    changes,
    sizes_to_run_ids,
    concat_ranges,
    mix64,
    sliding_view,
)

SHORTEST_WINDOW = 32

_WORD_BYTES = 8
# Words in a window per candidate anchor offset. Higher values give longer anchors but shorter runs.
_WORDS_PER_PLACE = 2
# Windows are processed in chunks that fit the CPU cache. Runs in periodic text are split at about _LONGEST_RUN.
_SLAB, _LONGEST_RUN = 1 << 16, 1 << 10
_PLACE = np.uint64(0xFFFFFFFF)


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group each text's sliding windows of ``length`` bytes into consecutive runs that share an anchor.

    Each run has a ``text`` index, a ``start`` offset within that text, a window count (``windows``), an ``anchor``
    hash, and the number of anchor occurrences in the run (``uses``).
    """
    num_candidates = (length - _WORD_BYTES + 1) // _WORDS_PER_PLACE
    for chunk_start in range(0, len(data) - length + 1, _SLAB):
        text_starts = np.clip(offsets[:-1], chunk_start, chunk_start + _SLAB)
        counts = np.maximum(
            np.minimum(offsets[1:] - length + 1, chunk_start + _SLAB) - text_starts, 0
        )
        window_starts = concat_ranges(text_starts - chunk_start, counts)
        text_ids = sizes_to_run_ids(counts)
        words = sliding_view(
            data[chunk_start : chunk_start + _SLAB + length - 1], "<u8"
        ).astype(np.uint64)
        min_positions = _sliding_argmin(
            mix64(words), _WORDS_PER_PLACE * num_candidates
        )[window_starts]
        anchor_starts = (
            min_positions
            - (min_positions - window_starts) // num_candidates * num_candidates
        )

        change_idx = np.flatnonzero(changes(anchor_starts))
        hashes = _string_hashes(
            words, anchor_starts[change_idx], length - num_candidates + 1
        )
        boundaries = np.flatnonzero(
            changes(
                hashes, anchor_starts[change_idx] // _LONGEST_RUN, text_ids[change_idx]
            )
        )
        run_starts = change_idx[boundaries]
        yield {
            "text": text_ids[run_starts],
            "start": (
                chunk_start + window_starts[run_starts] - offsets[text_ids[run_starts]]
            ).astype(np.int32),
            "windows": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            "anchor": hashes[boundaries].view(np.int64),
            "uses": np.diff(boundaries, append=len(change_idx)).astype(np.int32),
        }


def _string_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, width, _WORD_BYTES):
        hashes = mix64(hashes + words[starts + min(offset, width - _WORD_BYTES)])
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the upper 32 bits (leftmost on ties)."""
    packed_minima = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        span = span + step
    return (packed_minima & _PLACE).view(np.int64)
