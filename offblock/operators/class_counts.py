"""Executor-side random forest operations: class histograms, split selection and scoring."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Row

# Small enough for the arrays used in one tree traversal to stay in the CPU cache.
_ROWS_PER_BLOCK = 40_000

# Bin indices by (row, feature), labels by row, and bootstrap counts by (tree, row).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Tree depth, followed by each node's split feature, left child and mask of bins routed to the
# right child. A leaf is its own left child.
RoutingTable = tuple[int, np.ndarray, np.ndarray, np.ndarray]

# Per-tree input to a training pass: routing table, leaves to split and their candidate features.
SplitRequest = tuple[RoutingTable, np.ndarray, np.ndarray]


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows of ``bins``, ``label`` and ``draws`` into pickled blocks."""
    for first_batch in batches:
        buffered = [first_batch]
        num_rows = len(first_batch)
        while num_rows < _ROWS_PER_BLOCK and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_rows += len(batch)
        table = pa.Table.from_batches(buffered).combine_chunks()
        for chunk in filter(len, table.to_batches(_ROWS_PER_BLOCK)):
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(_block(chunk))]})


def _block(rows: pa.RecordBatch) -> Block:
    """Build a block, merging consecutive duplicate rows and summing their bootstrap counts."""
    bins, draws = (
        _downcast_counts(_as_matrix(rows[name])) for name in ("bins", "draws")
    )
    labels = rows["label"].to_numpy().astype(np.uint8)
    is_run_end = (bins[1:] != bins[:-1]).any(axis=1) | (labels[1:] != labels[:-1])
    run_ends = np.flatnonzero(np.r_[is_run_end, True])
    totals = (
        tree_draws.cumsum(dtype=np.int64).take(run_ends)
        for tree_draws in draws.T.copy()
    )
    return (
        bins[run_ends],
        labels[run_ends],
        np.array([_downcast_counts(np.diff(t, prepend=0)) for t in totals]),
    )


def _as_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def by_tree(
    stored: Iterable[Row], requests: Broadcast
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested tree's bootstrap counts by (candidate feature, class, leaf, bin)."""
    blocks = [pickle.loads(row.block) for row in stored]
    for tree_id, request in requests.value.items():
        yield tree_id, _downcast_counts(_count(blocks, tree_id, request))


def _count(blocks: Sequence[Block], tree_id: int, request: SplitRequest) -> np.ndarray:
    routes, leaves, candidates = request
    find_leaves, (num_nodes, num_bins) = _make_leaf_finder(routes), routes[-1].shape
    node_candidates = np.zeros((candidates.shape[1], num_nodes), np.intp)
    node_candidates[:, leaves] = candidates.T
    counts = np.zeros((len(node_candidates), 2, num_nodes, num_bins), np.int64)
    for bins, labels, draws in blocks:
        rows = np.flatnonzero(draws[tree_id] > 0)
        weights = _take_unchecked(draws[tree_id], rows).astype(np.int64)
        row_offsets = rows * bins.shape[1]
        leaf_ids = find_leaves(bins, row_offsets)
        hist_offsets = (
            _take_unchecked(labels, rows).astype(np.intp) * num_nodes + leaf_ids
        ) * num_bins
        for hist, features in zip(
            counts.reshape(len(node_candidates), -1), node_candidates
        ):
            np.add.at(
                hist,
                hist_offsets
                + _split_feature_bins(bins, row_offsets, features, leaf_ids),
                weights,
            )
    return counts.take(leaves, axis=2)


def _make_leaf_finder(
    routes: RoutingTable,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that finds each row's leaf, given its offset in the flattened ``bins``."""
    depth, features, left_children, goes_right = routes
    children = left_children[:, None] + goes_right

    def find_leaves(bins: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        nodes = _take_unchecked(
            children, _take_unchecked(bins, row_offsets + features[0])
        )
        for _ in range(depth - 1):
            split_bins = _split_feature_bins(bins, row_offsets, features, nodes)
            nodes *= children.shape[1]
            nodes += split_bins
            nodes = _take_unchecked(children, nodes)
        return nodes

    return find_leaves


def _split_feature_bins(
    bins: np.ndarray, row_offsets: np.ndarray, features: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each row's bin index for the split feature of its node."""
    indices = _take_unchecked(features, nodes)
    indices += row_offsets
    return _take_unchecked(bins, indices)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid; bounds checking would double the run time."""
    return values.take(indices, mode="clip")


def scores(vectors: pa.ListArray, forest: Broadcast) -> pa.ListArray:
    """Return each row's delay probabilities, one for each depth that the forest has votes for."""
    edges, trees = forest.value
    bins = _downcast_counts(
        np.column_stack(list(map(np.searchsorted, edges, _as_matrix(vectors).T)))
    )
    row_offsets = np.arange(0, bins.size, len(edges))
    total_votes = 0.0
    for routes, votes in trees:
        total_votes += votes.take(
            _make_leaf_finder(routes)(bins, row_offsets), axis=0, mode="clip"
        )
    probs = total_votes[..., 1] / total_votes.sum(axis=-1)
    return pa.ListArray.from_arrays(
        np.arange(0, probs.size + 1, probs.shape[1]), probs.ravel()
    )


def gini(on_time, delayed):
    """Compute the Gini impurity of two class counts, given as scalars or arrays."""
    p_on_time = on_time / (on_time + delayed)
    p_delayed = delayed / (on_time + delayed)
    return 1.0 - p_on_time * p_on_time - p_delayed * p_delayed


def best_splits(
    counted: tuple[int, np.ndarray], requests: Broadcast, categorical: np.ndarray
) -> tuple[int, tuple]:
    """Find the best split for each requested leaf of one tree.

    Returns the tree ID and, per leaf, the gain, feature, mask of bins routed right, and left and
    right class counts. As in MLlib, categories are sorted by their bootstrap count of delayed rows,
    and ties go to the first split.
    """
    tree_id, counts = counted
    _, leaves, candidates = requests.value[tree_id]
    by_class = counts.astype(float).transpose(1, 2, 0, 3)
    delayed = np.where(by_class.any(axis=0), by_class[1], np.inf)
    bin_order = np.argsort(
        np.where(categorical[candidates, None], delayed, 0), kind="stable"
    )
    left = np.take_along_axis(by_class, bin_order[None], axis=-1).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    with np.errstate(invalid="ignore"):
        left_weight, right_weight = (
            side.sum(axis=0) / parent.sum(axis=0) for side in (left, right)
        )
        gains = gini(*parent) - left_weight * gini(*left) - right_weight * gini(*right)
    gains[np.isnan(gains)] = -1.0
    candidate, split_idx = np.divmod(
        gains.reshape(len(leaves), -1).argmax(axis=1), gains.shape[-1]
    )
    leaf_idx = np.arange(len(leaves))
    goes_right = bin_order[leaf_idx, candidate].argsort() > split_idx[:, None]
    child_counts = (
        side[:, leaf_idx, candidate, split_idx].T.tolist() for side in (left, right)
    )
    gain = gains[leaf_idx, candidate, split_idx]
    feature = candidates[leaf_idx, candidate]
    return tree_id, (gain.tolist(), feature.tolist(), goes_right, *child_counts)
