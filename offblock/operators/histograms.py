"""Executor-side gradient boosting operations: residual histograms per node and bin.

Rows are stored in blocks of four arrays: bins (indexed by feature, then row), signs (1 if delayed,
else -1), weights and margins. A tree is stored as a routing table: each node's split feature, its
child for each bin of that feature (a leaf is its own child), and the tree depth.

This module is pickled by value for executors, so it must not import the rest of the library.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
RoutingTable = tuple[np.ndarray, np.ndarray, int]

# Per-bin sums of weights, weighted residuals and weighted squared residuals, plus the row count.
SUMS = WEIGHT, RESIDUAL, SQUARE, ROWS = range(4)

_JOINT_BINS = 2048


def binned(
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    edges: Sequence[np.ndarray],
) -> Block:
    """Bin feature values into a block with zero margins. Values on an edge go to the lower bin."""
    bins = [np.searchsorted(*feature) for feature in zip(edges, values.T)]
    dtype = np.min_scalar_type(max(map(len, edges)))
    return (
        np.array(bins, dtype),
        (2 * labels - 1).astype(np.int8),
        weights,
        np.zeros(len(labels)),
    )


def with_votes(block: Block, routes: RoutingTable, votes: np.ndarray) -> Block:
    """Return the block with each row's leaf prediction added to its margin."""
    bins, signs, weights, margins = block
    return bins, signs, weights, margins + votes.take(_find_leaf_nodes(routes, bins))


def level_sums(
    blocks: Iterable[Block],
    routes: RoutingTable,
    nodes: Sequence[int],
    sizes: Sequence[int],
    scale: float,
    unit: float,
) -> Iterator[np.ndarray]:
    """Yield one array of ``SUMS`` indexed by (leaf in ``nodes``, feature, bin).

    Weighted sums are fixed-point multiples of ``unit``, so summation order cannot affect them.
    """
    node_to_slot = np.full(len(routes[0]), -1)
    node_to_slot[nodes] = range(len(nodes))
    joint_histograms = {
        group: np.zeros(
            (len(SUMS), len(nodes), *(sizes[feature] for feature in group)), np.int64
        )
        for group in _group_features(sizes)
    }
    for block in blocks:
        slots = node_to_slot.take(_find_leaf_nodes(routes, block[0]))
        rows = np.flatnonzero(slots >= 0)
        slots, bins, signs, weights, margins = (
            array.take(rows, -1) for array in (slots, *block)
        )
        residuals = scale * signs / (1 + np.exp(2 * signs * margins))
        terms = [
            np.rint(weights / unit * residuals**power).astype(np.int64)
            for power in range(3)
        ]
        for group, sums in joint_histograms.items():
            flat_indices = slots
            for feature in group:
                flat_indices = flat_indices * sizes[feature] + bins[feature]
            for total, term in zip(sums, (*terms, 1)):
                np.add.at(total.reshape(-1), flat_indices, term)

    histograms = np.zeros((len(nodes), len(sizes), max(sizes), len(SUMS)), np.int64)
    for group, sums in joint_histograms.items():
        for axis, feature in enumerate(group, start=2):
            other_axes = tuple(other for other in range(2, sums.ndim) if other != axis)
            histograms[:, feature, : sizes[feature]] = np.moveaxis(
                sums.sum(other_axes), 0, -1
            )
    yield histograms


def _find_leaf_nodes(routes: RoutingTable, bins: np.ndarray) -> np.ndarray:
    features, children, depth = routes
    rows = np.arange(bins.shape[1])
    offsets = features * len(rows)
    nodes = np.zeros_like(rows)
    for _ in range(depth):
        nodes = children.take(
            nodes * children.shape[1] + bins.take(offsets.take(nodes) + rows)
        )
    return nodes


def _group_features(sizes: Sequence[int]) -> list[tuple[int, ...]]:
    """Group features with few enough bin combinations to share one joint histogram."""
    groups = []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__):
        if (
            groups
            and math.prod(sizes[i] for i in (*groups[-1], feature)) <= _JOINT_BINS
        ):
            groups[-1] += (feature,)
        else:
            groups.append((feature,))
    return groups
