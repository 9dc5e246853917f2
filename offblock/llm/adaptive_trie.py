"""Adaptive prediction by partial matching (PPM), with a separate context trie per text.

Each symbol is predicted from the trie state just before that symbol. The trie is never updated
incrementally: a node's count at a position is that position's rank among the node's occurrences, so
two stable sorts per level give the state at all positions at once. N-grams use the encoding from
``context_trie``.
"""

from dataclasses import dataclass

import numpy as np

from offblock.llm.arrays import (
    bounded_slices,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from offblock.llm.context_trie import ESCAPES, SYMBOLS, truncate_context

_EXCLUSIONS_PER_STEP = 2**20


@dataclass(frozen=True)
class _Visits:
    """An index of key occurrences.

    ``positions`` is sorted by key, then by position. For each input position, ``starts`` holds its
    key's start offset in ``positions``, and ``earlier`` counts the prior occurrences of that key.
    """

    positions: np.ndarray
    starts: np.ndarray
    earlier: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "_Visits":
        positions = np.argsort(keys, kind="stable")
        indices = np.arange(len(keys))
        is_first = np.diff(keys[positions], prepend=-1) != 0
        starts = np.empty_like(indices)
        ranks = np.empty_like(indices)
        starts[positions] = np.maximum.accumulate(indices * is_first)
        ranks[positions] = indices
        return cls(positions, starts, ranks - starts)


@dataclass(frozen=True)
class _Level:
    """Per-position trie statistics for one context length.

    ``debuts`` holds the position of each symbol's first occurrence, grouped by context. For each
    position, the distinct symbols already seen in its context are given by the slice of ``debuts``
    with offset ``first_debut`` and length ``symbols``.
    """

    grams: _Visits
    totals: np.ndarray
    debuts: np.ndarray
    first_debut: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "_Level":
        ngrams = _Visits.of(keys)
        contexts = _Visits.of(keys >> 8)
        is_first = ngrams.earlier[contexts.positions] == 0
        distinct_before = np.cumsum(is_first) - is_first
        context_offsets = distinct_before[contexts.starts]
        num_symbols = (
            distinct_before[contexts.starts + contexts.earlier] - context_offsets
        )
        return cls(
            ngrams,
            contexts.earlier,
            contexts.positions[is_first],
            context_offsets,
            num_symbols,
        )

    def excluded_counts(
        self, higher_order: "_Level", escaped: np.ndarray
    ) -> np.ndarray:
        """Sum this level's counts of the symbols seen in each position's higher-order context."""
        stride = len(self.totals)
        sorted_keys = (
            self.grams.starts[self.grams.positions] * stride + self.grams.positions
        )
        counts = np.zeros(len(escaped))
        num_excluded = higher_order.symbols[escaped]
        for batch in bounded_slices(num_excluded, _EXCLUSIONS_PER_STEP):
            first_seen = higher_order.debuts[
                concat_ranges(
                    higher_order.first_debut[escaped[batch]], num_excluded[batch]
                )
            ]
            starts = self.grams.starts[first_seen]
            positions = np.repeat(escaped[batch], num_excluded[batch])
            occurrences = (
                np.searchsorted(sorted_keys, starts * stride + positions) - starts
            )
            counts[batch] = run_sums(occurrences, num_excluded[batch])
        return counts


def log10_probabilities(
    ngrams: np.ndarray, lengths: np.ndarray, order: int, escape: str
) -> np.ndarray:
    """Return each symbol's log10 probability given its own text's prefix (up to 32,768 texts)."""
    discount, escape_weight = ESCAPES[escape]
    text_ids = lengths_to_run_ids(lengths)
    probabilities = np.ones(len(ngrams))
    pending = np.arange(len(ngrams))
    higher_order = None
    for depth in reversed(range(order + 1)):
        level = _Level.of(
            text_ids * SYMBOLS ** (depth + 1) + truncate_context(ngrams, depth)
        )
        matched = pending[level.totals[pending] > 0]
        counts = level.grams.earlier[matched]
        num_symbols = level.symbols[matched]
        total = level.totals[matched] + num_symbols * (escape_weight - discount)
        if higher_order is not None:
            total -= (
                level.excluded_counts(higher_order, matched)
                - discount * higher_order.symbols[matched]
            )
        probabilities[matched] *= (
            np.where(counts > 0, counts - discount, num_symbols * escape_weight) / total
        )
        pending = pending[level.grams.earlier[pending] == 0]
        higher_order = level
    probabilities[pending] /= SYMBOLS - higher_order.symbols[pending]
    return np.log10(probabilities)
