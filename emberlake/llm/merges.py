"""Apply byte-pair encoding (BPE) merge rules and bound the lookahead they require."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

# Sentinel rank for pairs with no merge rule.
NO_MERGE_RANK = np.iinfo(np.int32).max
# Pieces up to this many symbols are merged in vectorized batches, longer ones individually. Results are identical.
SHORT_PIECE_LENGTH = 48


class MergeList:
    """Merge rules ``left[rank], right[rank] -> merged[rank]`` over token ids, applied by lowest rank, then leftmost.

    As in any trained merge list, each merged token must be produced by exactly one rule, before any rule uses it.
    """

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
    ):
        self.left = left
        self.right = right
        self.merged = merged
        ranks = np.arange(len(merged), dtype=np.int32)
        # Rank and right operand of the rule that produces each token, or -1 for base symbols.
        self.made_at, self.right_part = np.full((2, vocab_size), -1, np.int32)
        self.made_at[merged], self.right_part[merged] = ranks, right
        operands_defined = np.maximum(self.made_at[left], self.made_at[right]) < ranks
        if not (operands_defined & (self.made_at[merged] == ranks)).all():
            raise ValueError(
                "Each token must be made by one merge, and before another merge uses it"
            )

    def lookahead(self, widths: np.ndarray) -> int:
        """Return how many symbols must follow a token to guarantee that further input cannot change it.

        Tokens after some boundary depend on unseen input. A rule moves that boundary back past its left token if
        its right token can start there, and rules apply in rank order. The longest such chain is a sufficient
        lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
        """
        token_widths = widths.tolist()
        lookaheads = [0] * len(token_widths)
        for left, right, merged in zip(
            self.left.tolist(), self.right.tolist(), self.merged.tolist()
        ):
            lookaheads[left] = lookaheads[merged] = max(
                lookaheads[left], token_widths[left] + lookaheads[right]
            )
        return max(lookaheads)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE_RANK`` if no rule matches."""
        indices = self._pair_index.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (indices.astype(np.int32) & NO_MERGE_RANK).reshape(left.shape)

    @cached_property
    def rank_of(self) -> dict[tuple[int, int], int]:
        """Mapping from each mergeable token pair to its rank."""
        return {
            pair: rank
            for rank, pair in enumerate(zip(self.left.tolist(), self.right.tolist()))
        }

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.left.astype(np.int64) << 32 | self.right)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each piece. Return the tokens, stored at each piece's offset, and per-piece counts."""
        tokens, counts = symbols.copy(), np.diff(offsets)
        self._merge_short(tokens, offsets, counts)
        for piece in np.flatnonzero(counts > SHORT_PIECE_LENGTH):
            merged = self.apply_to_one(symbols[offsets[piece] : offsets[piece + 1]])
            tokens[offsets[piece] : offsets[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        return tokens, counts

    def apply_to_one(self, symbols: np.ndarray) -> np.ndarray:
        """Tokenize a single piece using a min-heap of candidate pairs over a doubly linked list."""
        rank_of = self.rank_of
        tokens = [*symbols.tolist(), -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = [
            (rank_of[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in rank_of
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_of.get((tokens[pos], tokens[next_pos[pos]])) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self.merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if (
                    left_pos >= 0
                    and (pair := (tokens[left_pos], tokens[next_pos[left_pos]]))
                    in rank_of
                ):
                    heapq.heappush(heap, (rank_of[pair], left_pos))
        return np.array([token for token in tokens if token >= 0], np.int32)

    def _merge_short(
        self, tokens: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short pieces in place, batched by length. After one merge, a row joins the next shorter batch."""
        sizes = counts.copy()
        max_width = int(sizes[sizes <= SHORT_PIECE_LENGTH].max(initial=1))
        pieces = np.empty(0, np.int64)
        # ranks[i, j] is the rank of the pair starting at rows[i, j].
        rows, ranks = np.empty((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_pieces = np.flatnonzero(sizes == width)
            new_rows = tokens[offsets[new_pieces, None] + np.arange(width)]
            new_ranks = np.full_like(new_rows, NO_MERGE_RANK)
            new_ranks[:, :-1] = self.ranks(new_rows[:, :-1], new_rows[:, 1:])
            pieces = np.append(pieces, new_pieces)
            rows = np.vstack((rows, new_rows))
            ranks = np.vstack((ranks, new_ranks))

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == NO_MERGE_RANK
            (
                tokens[offsets[pieces[done], None] + np.arange(width)],
                counts[pieces[done]],
            ) = (rows[done], width)

            keep_mask = ~done[:, None] & (np.arange(width) != pos[:, None] + 1)
            pieces = pieces[~done]
            rows = rows[keep_mask]
            ranks = ranks[keep_mask]
            pos = pos[~done]
            flat_pos = np.arange(len(pos)) * (width - 1) + pos
            rows[flat_pos], ranks[flat_pos] = (
                self.merged[min_ranks[~done]],
                NO_MERGE_RANK,
            )
            changed = np.append(flat_pos[pos > 0] - 1, flat_pos[pos < width - 2])
            ranks[changed] = self.ranks(rows[changed], rows[changed + 1])
            rows = rows.reshape(len(pos), width - 1)
            ranks = ranks.reshape(len(pos), width - 1)
