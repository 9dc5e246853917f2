"""Random forest training for large tables, with one aggregation over binned row blocks per level.

``RandomForestClassifier.fit`` updates every tree for each row, and the combined histograms do not
fit in CPU cache. Aggregating one tree at a time, with the same thresholds and random samples,
produces the same forest.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from offblock.operators import class_counts
from offblock.operators.class_counts import SplitRequest, RoutingTable, gini
from offblock.operators.forests import prune_tree
from offblock.operators.mllib_trees import Binning, TreeInput, build_mllib_model

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(class_counts)

_BYTES_PER_BIN = 16
_ROWS_PER_TASK = 1_500_000


@dataclass(slots=True)
class _Node:
    """A tree node with children at indices ``left`` and ``left + 1``; a leaf if ``left`` is None."""

    counts: Sequence[float] = ()
    depth: int = 0
    left: int | None = None
    feature: int = 0
    goes_right: np.ndarray | None = None
    gain: float = -1.0


@dataclass(frozen=True)
class BinnedForest:
    """Unpruned trees over binned features. The first ``whole_levels`` levels took one pass each."""

    estimator: RandomForestClassifier
    binning: Binning
    trees: Sequence[Sequence[_Node]]
    whole_levels: int

    @classmethod
    def fit(cls, estimator: RandomForestClassifier, df: DataFrame) -> "BinnedForest":
        """Fit like ``estimator.fit(df)``, for unweighted binary data and the default split rule."""
        tree_input = TreeInput(estimator, df)
        blocks = _blocks(tree_input).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            return cls(
                estimator,
                tree_input.binning,
                *_grow_forest(blocks, tree_input, estimator),
            )
        finally:
            blocks.unpersist()

    def contains(self, depth: int) -> bool:
        """Return whether truncating this forest to ``depth`` matches a fit with that max depth."""
        return depth <= self.whole_levels or depth == self.estimator.getMaxDepth()

    def model(self, spark: SparkSession) -> RandomForestClassificationModel:
        """Convert the forest to the equivalent MLlib model."""
        serialized_trees = [
            prune_tree(
                {
                    node_id: _serialize_node(node, self.binning)
                    for node_id, node in enumerate(tree)
                }
            )
            for tree in self.trees
        ]
        model_classes = RandomForestClassificationModel, DecisionTreeClassificationModel
        metadata = {"numFeatures": len(self.binning.edges), "numClasses": 2}
        return build_mllib_model(
            spark,
            self.estimator,
            model_classes,
            serialized_trees,
            [1.0] * len(serialized_trees),
            **metadata,
        )

    def with_scores(
        self, features_df: DataFrame, cols_by_depth: Mapping[int, str]
    ) -> DataFrame:
        """Add a delay probability column per depth, using the forest truncated to that depth.

        A single traversal scores all depths. All categories must have been seen in training.
        """
        max_bins = max(self.binning.sizes)
        trees = [
            (
                _build_routing_table(tree, max_bins),
                np.stack(
                    [
                        _class_probabilities_at_depth(tree, depth)
                        for depth in cols_by_depth
                    ],
                    axis=1,
                ),
            )
            for tree in self.trees
        ]
        broadcast_forest = features_df.sparkSession.sparkContext.broadcast(
            (self.binning.edges, trees)
        )

        @arrow_udf("array<double>")
        def score_by_depth(features: pa.Array) -> pa.Array:
            return class_counts.scores(features, broadcast_forest)

        scores = score_by_depth(vector_to_array(self.estimator.getFeaturesCol()))
        return features_df.withColumns(
            {name: scores[i] for i, name in enumerate(cols_by_depth.values())}
        )


def _blocks(tree_input: TreeInput) -> RDD:
    """Pack bootstrap samples into blocks, minimizing task waves as each task emits full histograms."""
    samples = tree_input.bootstrap_samples()
    num_cores = samples.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        tree_input.total_weight / _ROWS_PER_TASK / num_cores
    )
    return (
        samples.coalesce(num_partitions)
        .mapInArrow(class_counts.packed, "block binary")
        .rdd
    )


def _grow_forest(
    blocks: RDD, tree_input: TreeInput, estimator: RandomForestClassifier
) -> tuple[list[list[_Node]], int]:
    """Return all trees (parents first) and the number of levels grown before any leaf was deferred.

    A leaf's position in the pending stack determines which candidate features are sampled for it.
    """
    trees = [[_Node()] for _ in range(estimator.getNumTrees())]
    pending = [(tree_id, 0) for tree_id in range(len(trees))]
    feature_subsets = tree_input.candidate_features()
    num_bins = tree_input.binning.sizes
    max_depth = estimator.getMaxDepth()
    max_bytes = estimator.getMaxMemoryInMB() * 2**20
    whole_levels = max_depth
    while pending:
        leaves = _next_leaf_batch(pending, feature_subsets, num_bins, max_bytes)
        whole_levels = min(
            [
                whole_levels,
                *(trees[tree_id][node_id].depth for tree_id, node_id in pending),
            ]
        )
        requests = {
            tree_id: _build_split_request(
                trees[tree_id], leaves[tree_id], max(num_bins)
            )
            for tree_id in leaves
        }
        splits = _find_best_splits(blocks, requests, tree_input.binning)
        for tree_id in tree_input.in_visiting_order(leaves):
            tree = trees[tree_id]
            for node_id, *split in zip(leaves[tree_id], *splits[tree_id]):
                pending += [
                    (tree_id, child)
                    for child in _split_leaf(tree, tree[node_id], split, max_depth)
                ]
    return trees, whole_levels


def _next_leaf_batch(
    pending: list[tuple[int, int]],
    feature_subsets: Iterator[Sequence[int]],
    num_bins: list[int],
    max_bytes: int,
) -> dict[int, dict[int, Sequence[int]]]:
    """Pop the newest leaves that fit in one pass and return candidate features by tree and leaf."""
    leaves, required_bytes = {}, 0
    while pending:
        candidates = next(feature_subsets)
        required_bytes += _BYTES_PER_BIN * sum(
            num_bins[feature] for feature in candidates
        )
        if leaves and required_bytes > max_bytes:
            break
        tree_id, node_id = pending.pop()
        leaves.setdefault(tree_id, {})[node_id] = candidates
    return leaves


def _build_split_request(
    tree: Sequence[_Node], leaves: Mapping[int, Sequence[int]], max_bins: int
) -> SplitRequest:
    return (
        _build_routing_table(tree, max_bins),
        np.array(list(leaves)),
        np.array(list(leaves.values())),
    )


def _build_routing_table(tree: Sequence[_Node], max_bins: int) -> RoutingTable:
    left = np.arange(len(tree))
    goes_right = np.zeros((len(tree), max_bins), bool)
    for node_id, node in enumerate(tree):
        if node.left is not None:
            left[node_id], goes_right[node_id] = node.left, node.goes_right
    features = np.array([node.feature for node in tree])
    return max(node.depth for node in tree), features, left, goes_right


def _find_best_splits(
    blocks: RDD, requests: dict[int, SplitRequest], binning: Binning
) -> dict[int, tuple]:
    """Find the best splits in one pass, reducing counts by tree and collecting only the splits."""
    broadcast_requests = blocks.context.broadcast(requests)
    count_classes = partial(class_counts.by_tree, requests=broadcast_requests)
    categorical = np.array(binning.categorical)
    select_splits = partial(
        class_counts.best_splits, requests=broadcast_requests, categorical=categorical
    )
    num_partitions = min(len(requests), blocks.context.defaultParallelism)
    try:
        counts = blocks.mapPartitions(count_classes).reduceByKey(
            partial(np.add, dtype=np.int64), num_partitions
        )
        return counts.map(select_splits).collectAsMap()
    finally:
        broadcast_requests.destroy()


def _split_leaf(
    tree: list[_Node], node: _Node, split: Sequence, max_depth: int
) -> list[int]:
    """Split a leaf if the gain is positive and return the children that can be split further."""
    gain, feature, goes_right, left_counts, right_counts = split
    node.counts = [left_counts[0] + right_counts[0], left_counts[1] + right_counts[1]]
    if gain <= 0 or node.depth == max_depth:
        return []
    node.left, node.feature, node.goes_right, node.gain = (
        len(tree),
        feature,
        goes_right,
        gain,
    )
    tree += [_Node(left_counts, node.depth + 1), _Node(right_counts, node.depth + 1)]
    children = (node.left, node.left + 1) if node.depth + 1 < max_depth else ()
    return [child for child in children if all(tree[child].counts)]


def _class_probabilities_at_depth(tree: Sequence[_Node], depth: int) -> np.ndarray:
    """Return, per node, the class probabilities of its leaf in the tree truncated to ``depth``.

    As in training, a node is pruned to a leaf if all leaves below it predict the same class.
    """
    parents = [
        (node_id, node.left)
        for node_id, node in enumerate(tree)
        if node.left is not None
    ]
    subtree_class: list[bool | None] = [
        node.counts[1] > node.counts[0] for node in tree
    ]
    for node_id, left in reversed(parents):
        if tree[node_id].depth < depth:
            subtree_class[node_id] = (
                subtree_class[left]
                if subtree_class[left] == subtree_class[left + 1]
                else None
            )
    leaf_ids = list(range(len(tree)))
    for node_id, left in parents:
        if subtree_class[node_id] is not None:
            leaf_ids[left] = leaf_ids[left + 1] = leaf_ids[node_id]
    counts = np.array([node.counts for node in tree])[leaf_ids]
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _serialize_node(node: _Node, binning: Binning) -> dict:
    on_time, delayed = node.counts
    node_data = {
        "prediction": float(delayed > on_time),
        "impurity": gini(on_time, delayed) if on_time or delayed else 0.0,
        "impurityStats": node.counts,
        "rawCount": int(on_time + delayed),
        "gain": node.gain,
        "leftChild": node.left,
    }
    if node.left is None:
        return node_data
    split = binning.saved_split(node.feature, (~node.goes_right).nonzero()[0].tolist())
    return node_data | {"rightChild": node.left + 1, "split": split}
