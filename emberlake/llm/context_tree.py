"""Context-tree weighting (CTW) over bytes (Willems, Shtarkov and Tjalkens, 1995).

An n-gram packs a byte and its context into one integer, with the most recent byte in the lowest bits. Each byte is
modeled as eight binary decisions, and a node represents one decision in a given context. Its key holds the context
bytes, then a low byte with a sentinel 1 and the bits already seen. Each node mixes its Krichevsky-Trofimov (KT)
estimate equally with the product of its children, which have one more byte of context. The estimate's posterior
weight in that mixture is its weight in predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

BITS = range(8)


@dataclass(frozen=True)
class Nodes:
    """One tree level sorted by key, with bit counts, log weighted probabilities and KT weights (``trust``)."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> Nodes:
        """Build nodes by summing rows per key. If ``log_children`` is None, the nodes are leaves."""
        keys, node_indices = np.unique(keys, return_inverse=True)
        zeros = np.bincount(node_indices, zeros)
        ones = np.bincount(node_indices, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(keys, zeros, ones, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, np.bincount(node_indices, log_children))
        return cls(
            keys, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def parents(self, depth: int) -> Nodes:
        """Aggregate these nodes into their parents, which have ``depth`` bytes of context."""
        return Nodes.of(
            truncate_context(self.keys, depth), self.zeros, self.ones, self.log_weighted
        )

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the longer-context prediction."""
        node_indices = np.searchsorted(self.keys, keys)
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        kt_weight = self.trust[node_indices]
        return (
            kt_weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - kt_weight) * child_probs
        )


def truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    """Truncate node keys to the most recent ``depth`` bytes of context."""
    return keys & ((1 << 8 * (depth + 1)) - 1)


def bit_decisions(ngrams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and value of one bit of each n-gram's last byte. Bit 0 is the most significant."""
    return (ngrams & ~0xFF) | ((0x100 | ngrams & 0xFF) >> (8 - bit)), (
        ngrams >> (7 - bit)
    ) & 1


def compute_weighted_nodes(
    ngrams: np.ndarray, counts: np.ndarray, bit: int, depth: int, root_depth: int
) -> list[Nodes]:
    """Build the levels for one bit, from the leaves up to ``root_depth``. ``ngrams`` must cover complete subtrees."""
    leaf_keys, bits = bit_decisions(ngrams, bit)
    levels = [Nodes.of(leaf_keys, counts * (1 - bits), counts * bits, None)]
    for parent_depth in range(depth - 1, root_depth - 1, -1):
        levels.append(levels[-1].parents(parent_depth))
    return levels


def log10_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, top_levels: Sequence[Nodes]
) -> np.ndarray:
    """Return log10 P(byte | context) per n-gram. ``ngrams`` must cover complete subtrees below ``top_levels``."""
    total = np.zeros(len(ngrams))
    for bit in BITS:
        leaf_keys, bits = bit_decisions(ngrams, bit)
        probability = np.zeros(len(ngrams))
        for height, nodes in enumerate(
            [
                *compute_weighted_nodes(ngrams, counts, bit, depth, len(top_levels)),
                *top_levels,
            ]
        ):
            probability = nodes.mix(
                truncate_context(leaf_keys, depth - height), bits, probability
            )
        total += np.log10(probability)
    return total


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, distinct = pd.factorize(values)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[codes]
