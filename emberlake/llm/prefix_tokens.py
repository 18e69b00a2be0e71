"""Count the BPE tokens of every prefix of a piece using dynamic programming.

Dropping the last token of an encoding leaves the encoding of a shorter prefix, so ``count[end]`` is one more than
``count[end - width of last_tokens[end]]``. The last token is derived from those of shorter prefixes, starting from the
new symbol. Its candidate left neighbours are the preceding token and, recursively, that token's right parts. A pair
merges if its rule ranks before the rule that would consume the neighbour. This repeats until no merge applies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from emberlake.llm.merges import NO_MERGE_RANK, SHORT_PIECE_LENGTH
from emberlake.llm.vocabulary import Vocabulary


def piece_prefix_counts(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the token count of the prefix ending at each byte of each piece."""
    sizes = np.diff(offsets)
    last_tokens, inner_counts, counts = np.zeros((3, len(data)), np.int32)
    pieces = np.flatnonzero(sizes <= SHORT_PIECE_LENGTH)
    prefix_ids = np.zeros(len(pieces), np.int64)
    for length in range(1, sizes[pieces].max(initial=0) + 1):
        long_enough = sizes[pieces] >= length
        pieces = pieces[long_enough]
        positions = offsets[pieces] + length - 1
        # Deduplicate prefixes across pieces so that each distinct prefix is computed only once.
        prefix_ids, unique_prefixes = pd.factorize(
            prefix_ids[long_enough] << 8 | data[positions]
        )
        unique_positions = np.empty(len(unique_prefixes), np.int64)
        unique_positions[prefix_ids] = positions
        for symbols, table in (
            (vocabulary.final_symbols, counts),
            (vocabulary.inner_symbols, inner_counts),
        ):
            tokens = _last_tokens(
                vocabulary,
                last_tokens,
                unique_positions,
                length,
                symbols[data[unique_positions]],
            )
            widths = vocabulary.widths[tokens]
            table[positions] = (
                np.where(widths < length, inner_counts[unique_positions - widths], 0)
                + 1
            )[prefix_ids]
        last_tokens[positions] = tokens[prefix_ids]
    for piece in np.flatnonzero(sizes > SHORT_PIECE_LENGTH):
        span = slice(offsets[piece], offsets[piece + 1])
        counts[span] = _single_piece_prefix_counts(vocabulary, data[span])
    return counts


def _last_tokens(
    vocabulary: Vocabulary,
    last_tokens: np.ndarray,
    positions: np.ndarray,
    length: int,
    tokens: np.ndarray,
) -> np.ndarray:
    """Return the last token of each prefix of the given length by repeatedly merging its trailing symbol leftward."""
    merges = vocabulary.merges
    active = np.arange(len(positions))
    while len(active := active[vocabulary.widths[tokens[active]] < length]):
        right = tokens[active]
        left = last_tokens[positions[active] - vocabulary.widths[right]]
        pending = np.arange(len(active))
        best_ranks, parent_ranks = np.full((2, len(active)), NO_MERGE_RANK, np.int32)
        while len(pending):
            ranks = merges.ranks(left, right[pending])
            eligible = np.flatnonzero(ranks < parent_ranks)
            best_ranks[pending[eligible]] = ranks[eligible]
            compound = np.flatnonzero(merges.made_at[left] >= 0)
            pending, left = pending[compound], left[compound]
            left, parent_ranks = merges.right_part[left], merges.made_at[left]
        mergeable = np.flatnonzero(best_ranks < NO_MERGE_RANK)
        active = active[mergeable]
        tokens[active] = merges.merged[best_ranks[mergeable]]
    return tokens


def _single_piece_prefix_counts(vocabulary: Vocabulary, piece: np.ndarray) -> list[int]:
    """Compute the same recurrence with scalars for one long piece, where vectorization would not help."""
    merges = vocabulary.merges
    rank_of = vocabulary.merges.rank_of
    width = vocabulary.widths.item
    last_tokens, inner_counts, counts = [-1], [0], []

    def merge_left(token: int) -> int:
        while True:
            left = last_tokens[-width(token)]
            parent_rank = NO_MERGE_RANK
            best_rank = NO_MERGE_RANK
            while left >= 0:
                if (rank := rank_of.get((left, token), NO_MERGE_RANK)) < parent_rank:
                    best_rank = rank
                left, parent_rank = merges.right_part.item(left), merges.made_at.item(
                    left
                )
            if best_rank == NO_MERGE_RANK:
                return token
            token = merges.merged.item(best_rank)

    for inner, final in zip(
        vocabulary.inner_symbols[piece].tolist(),
        vocabulary.final_symbols[piece].tolist(),
    ):
        counts.append(inner_counts[-width(merge_left(final))] + 1)
        token = merge_left(inner)
        inner_counts.append(inner_counts[-width(token)] + 1)
        last_tokens.append(token)
    return counts
