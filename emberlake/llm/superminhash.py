"""SuperMinHash signatures (Ertl, "SuperMinHash - A New Minwise Hashing Algorithm", 2017) and LSH banding."""

from __future__ import annotations

import numpy as np

from emberlake.llm.arrays import sizes_to_run_ids, mix64

SLOTS = 128

_UNSET = np.iinfo(np.uint64).max
_LOW_HALF = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_STEP_SEEDS = mix64(np.arange(1, SLOTS + 1, dtype=np.uint64))


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a signature of ``SLOTS`` values for each set of hashed elements.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element permutes the slots with a
    Fisher-Yates shuffle and generates ``j`` plus a random fraction for its ``j``-th slot, which keeps the minimum.
    One element therefore rarely determines several slots, so estimates have lower variance than plain MinHash.
    Step ``j`` is vectorized over all elements. A set stops once all its slots are filled, as later values are larger.
    """
    signatures = np.full((len(offsets) - 1, SLOTS), _UNSET)
    set_ids = sizes_to_run_ids(np.diff(offsets))
    # Large sets finish in the first step, so permutations are allocated only for elements still active after it.
    permutations = starts = np.empty(0, np.int64)
    for step in range(SLOTS):
        hashes = mix64(elements + _STEP_SEEDS[step])
        swaps = step + ((hashes >> _HALF) * np.uint64(SLOTS - step) >> _HALF).view(
            np.int64
        )
        slots = permutations[starts + swaps] if step else swaps
        np.minimum.at(
            signatures.ravel(),
            set_ids * SLOTS + slots,
            np.uint64(step << 32) | hashes & _LOW_HALF,
        )

        active = np.flatnonzero((signatures == _UNSET).any(axis=1)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        swaps = swaps[active]
        if step:
            starts = starts[active]
        else:
            permutations = np.tile(np.arange(SLOTS, dtype=np.uint8), len(swaps))
            starts = np.arange(len(swaps)) * SLOTS
        permutations[starts + swaps] = permutations[starts + step]
    return signatures


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    widths = [
        width
        for width in range(1, SLOTS + 1)
        if (1 - similarity**width) ** (SLOTS // width) <= miss_rate
    ]
    return max(widths, default=1)


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return each signature's LSH bucket keys, hashed from each band's index and slot values."""
    num_bands = SLOTS // width
    keys = _STEP_SEEDS[:num_bands]
    for offset in range(width):
        keys = mix64(keys + signatures[:, offset : num_bands * width : width])
    return keys.view(np.int64)
