"""Byte-context trie for prediction by partial matching (PPM), stored as sorted arrays per level.

An n-gram is packed into an integer: the lowest byte is the symbol and the higher bytes are its
context, with the most recent symbol lowest. Dropping the highest byte therefore gives the parent
node, and each level's counts are sums of the counts one level deeper.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from offblock.llm.arrays import find_sorted

SYMBOLS = 256

# PPM escape methods: (count discount, added escape weight) per distinct symbol in a context.
ESCAPES = {"C": (0.0, 1.0), "D": (0.5, 0.5)}


def truncate_context(grams, order: int):
    """Truncate each n-gram's context to the last ``order`` symbols."""
    return grams % SYMBOLS ** (order + 1)


@dataclass(frozen=True)
class Level:
    """The trie nodes for one context length and the symbols observed in them.

    ``parent_weights`` is the total weight of a node's symbols in its parent. This weight is
    excluded after an escape, because the next symbol is then known to be none of them.
    """

    order: int
    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    escape_weights: np.ndarray
    total_weights: np.ndarray
    parent_weights: np.ndarray


def build_levels(
    levels: Sequence[Level],
    grams: np.ndarray,
    counts: np.ndarray,
    order: int,
    escape: str,
) -> list[Level]:
    """Add levels up to ``order`` from n-gram counts, which must be complete for each context."""
    discount, escape_increment = ESCAPES[escape]
    levels = list(levels)
    for depth in range(len(levels), order + 1):
        unique_grams, gram_idx = np.unique(
            truncate_context(grams, depth), return_inverse=True
        )
        weights = np.bincount(gram_idx, counts) - discount
        contexts, context_idx, num_symbols = np.unique(
            unique_grams >> 8, return_inverse=True, return_counts=True
        )
        weights_in_parent = np.zeros(len(unique_grams))
        if levels:
            parent = levels[-1]
            weights_in_parent = parent.weights[
                np.searchsorted(parent.grams, truncate_context(unique_grams, depth - 1))
            ]
        escape_weights = num_symbols * escape_increment
        totals = np.bincount(context_idx, weights) + escape_weights
        excluded = np.bincount(context_idx, weights_in_parent)
        levels.append(
            Level(
                depth, unique_grams, weights, contexts, escape_weights, totals, excluded
            )
        )
    return levels


def log10_probabilities(levels: Sequence[Level], grams: np.ndarray) -> np.ndarray:
    """Score each n-gram's symbol from its longest known context, escaping to shorter ones.

    Unseen symbols share the root's escape probability equally.
    """
    probabilities = np.ones(len(grams))
    excluded = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for level in reversed(levels):
        truncated = truncate_context(grams[pending], level.order)
        has_context, context_idx = find_sorted(level.contexts, truncated >> 8)
        has_gram, gram_idx = find_sorted(level.grams, truncated)
        matched = pending[has_context]
        weights = level.escape_weights[context_idx]
        weights[has_gram[has_context]] = level.weights[gram_idx]
        probabilities[matched] *= weights / (
            level.total_weights[context_idx] - excluded[matched]
        )
        excluded[matched] = level.parent_weights[context_idx]
        pending = pending[~has_gram]
    probabilities[pending] /= SYMBOLS - len(levels[0].grams)
    return np.log10(probabilities)
