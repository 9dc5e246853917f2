"""Gradient-boosted trees for large tables, with one aggregation over binned row blocks per level.

``GBTClassifier.fit`` allocates several objects per row in each of its hundreds of passes.
Vectorized sums with the same candidate thresholds and split criterion produce the same trees.
"""

import math
import pickle
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame

from offblock.filesystem import remove_temp_folder
from offblock.operators import histograms
from offblock.operators.histograms import RESIDUAL, ROWS, SQUARE, WEIGHT, RoutingTable
from offblock.operators.mllib_trees import Binning, TreeInput, build_mllib_model
from offblock.scratch import get_scratch_dir

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(histograms)

_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
_TREES_PER_CHECKPOINT = 25
_MOST_SUMS_PER_MERGE = 64

# Upper bound on the magnitude of logistic loss residuals. The first tree fits the signed labels
# directly, which equal half of their residuals.
_RESIDUAL_SCALE = 4.0


@dataclass(frozen=True)
class _Binning(Binning):
    """Bin edges for each feature, plus the fixed-point ``unit`` of the histogram sums."""

    unit: float


@dataclass
class _Node:
    """A tree node with children at indices ``left`` and ``left + 1``; a leaf if ``left`` is None."""

    sums: np.ndarray
    depth: int = 0
    left: int | None = None
    feature: int = 0
    left_bins: Sequence[int] = ()
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return float(self.sums[RESIDUAL] / self.sums[WEIGHT])


def fit_in_blocks(estimator: GBTClassifier, rows: DataFrame) -> GBTClassificationModel:
    """Fit like ``estimator.fit(rows)``, for weighted rows without row or feature subsampling.

    Ties between splits go to the first feature; in MLlib they depend on floating-point rounding.
    """
    spark = rows.sparkSession
    get_scratch_dir(spark)
    binning = _fit_binning(estimator, rows)
    tree_weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    cached_rdds = [_blocks(estimator, rows, binning.edges).persist(_STORAGE)]
    checkpoints = []
    try:
        trees = [
            _grow_tree(
                cached_rdds[0], binning, estimator.getMaxDepth(), _RESIDUAL_SCALE / 2
            )
        ]
        for tree_weight in tree_weights[:-1]:
            predictions = tree_weight * np.array([node.mean for node in trees[-1]])
            add_predictions = partial(
                histograms.with_votes,
                routes=_build_routing_table(trees[-1], binning),
                votes=predictions,
            )
            cached_rdds.append(cached_rdds[0].map(add_predictions).persist(_STORAGE))
            if len(trees) % _TREES_PER_CHECKPOINT == 0:
                cached_rdds[1].checkpoint()
            trees.append(
                _grow_tree(
                    cached_rdds[1], binning, estimator.getMaxDepth(), _RESIDUAL_SCALE
                )
            )
            cached_rdds.pop(0).unpersist()
            if cached_rdds[0].isCheckpointed():
                checkpoints.append(cached_rdds[0].getCheckpointFile())
            if len(checkpoints) > 1:
                remove_temp_folder(spark, checkpoints.pop(0))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
        for folder in checkpoints:
            remove_temp_folder(spark, folder)
    serialized_trees = [
        [_serialize_node(node_id, node, binning) for node_id, node in enumerate(tree)]
        for tree in trees
    ]
    model_classes = GBTClassificationModel, DecisionTreeRegressionModel
    return build_mllib_model(
        spark,
        estimator,
        model_classes,
        serialized_trees,
        tree_weights,
        numFeatures=len(binning.edges),
    )


def _fit_binning(estimator: GBTClassifier, rows: DataFrame) -> _Binning:
    """Build one bin per category, and use MLlib's candidate thresholds for continuous features."""
    tree_input = TreeInput(estimator, rows)
    # Use the smallest fixed-point unit for which no sum can overflow 64 bits.
    _, exponent = math.frexp(tree_input.total_weight * _RESIDUAL_SCALE**2)
    return _Binning(
        tree_input.binning.edges, tree_input.binning.categorical, 2.0 ** (exponent - 62)
    )


def _blocks(
    estimator: GBTClassifier, rows: DataFrame, edges: Sequence[np.ndarray]
) -> RDD:
    """Pack binned rows into blocks, one partition per core. Partitioning does not affect the sums."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors, labels, weights in (batch.columns for batch in batches):
            values = vectors.flatten().to_numpy().reshape(-1, len(edges))
            block = histograms.binned(
                values, labels.to_numpy(), weights.to_numpy(), edges
            )
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    training_df = rows.select(
        vector_to_array(estimator.getFeaturesCol()),
        estimator.getLabelCol(),
        estimator.getWeightCol(),
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    blocks_df = training_df.mapInArrow(pack_batches, "block binary").repartition(
        num_partitions
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _grow_tree(
    blocks: RDD, binning: _Binning, max_depth: int, scale: float
) -> list[_Node]:
    """Grow the next tree (parents first), using histogram subtraction for the larger sibling."""
    reduce_depth = 1 if blocks.getNumPartitions() <= _MOST_SUMS_PER_MERGE else 2
    tree = [_Node(np.zeros(len(histograms.SUMS)))]

    def compute_histograms(node_ids: list[int]) -> np.ndarray:
        level_kwargs = {
            "routes": _build_routing_table(tree, binning),
            "nodes": node_ids,
            "sizes": binning.sizes,
        }
        aggregate_partition = partial(
            histograms.level_sums, **level_kwargs, scale=scale, unit=binning.unit
        )
        return blocks.mapPartitions(aggregate_partition).treeReduce(
            np.add, reduce_depth
        )

    leaf_histograms = {0: compute_histograms([0])[0]}
    tree[0].sums = leaf_histograms[0][0].sum(axis=0)
    for depth in range(1, max_depth + 1):
        splits = []
        for node_id, histogram in leaf_histograms.items():
            if children := _split_leaf(tree, tree[node_id], histogram, binning):
                splits.append(
                    (histogram, *sorted(children, key=lambda c: tree[c].sums[ROWS]))
                )
        if depth == max_depth or not splits:
            break
        leaf_histograms = {}
        smaller_histograms = compute_histograms(
            [smaller_id for _, smaller_id, _ in splits]
        )
        for (parent_histogram, smaller_id, larger_id), histogram in zip(
            splits, smaller_histograms
        ):
            leaf_histograms |= {
                smaller_id: histogram,
                larger_id: parent_histogram - histogram,
            }
    return tree


def _split_leaf(
    tree: list[_Node], node: _Node, histogram: np.ndarray, binning: _Binning
) -> Sequence[int]:
    """Apply the split that most reduces the leaf's residual variance and return the child indices.

    The best subset of categories is always a prefix of the categories sorted by mean residual.
    """
    weights = histogram[..., WEIGHT]
    with np.errstate(divide="ignore", invalid="ignore"):
        means = np.where(weights > 0, histogram[..., RESIDUAL] / weights, np.inf)
        bin_order = np.argsort(
            np.where(np.c_[binning.categorical], means, 0), kind="stable"
        )
        left = np.take_along_axis(histogram, bin_order[..., None], axis=1).cumsum(
            axis=1
        )
        right = node.sums - left
        mean_diff = (
            left[..., RESIDUAL] / left[..., WEIGHT]
            - right[..., RESIDUAL] / right[..., WEIGHT]
        )
        weight_product = (left[..., WEIGHT] / node.sums[WEIGHT]) * (
            right[..., WEIGHT] / node.sums[WEIGHT]
        )
        gains = np.where(weight_product > 0, weight_product * mean_diff**2, 0)
    best_split = feature, split_index = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_split] <= sys.float_info.epsilon:
        return ()
    node.feature, node.left_bins = int(feature), sorted(
        bin_order[feature, : split_index + 1].tolist()
    )
    node.left, node.gain = len(tree), float(gains[best_split])
    tree += [
        _Node(child_sums[best_split].copy(), node.depth + 1)
        for child_sums in (left, right)
    ]
    return node.left, node.left + 1


def _build_routing_table(tree: Sequence[_Node], binning: _Binning) -> RoutingTable:
    children = np.empty((len(tree), max(binning.sizes)), np.intp)
    for node_id, node in enumerate(tree):
        if node.left is None:
            children[node_id] = node_id
        else:
            children[node_id] = node.left + 1
            children[node_id, node.left_bins] = node.left
    return np.array([node.feature for node in tree]), children, tree[-1].depth


def _serialize_node(node_id: int, node: _Node, binning: _Binning) -> tuple:
    variance = max(0.0, float(node.sums[SQUARE] / node.sums[WEIGHT]) - node.mean**2)
    impurity_stats = (node.sums[:ROWS] * binning.unit).tolist()
    node_data = (
        node_id,
        node.mean,
        variance,
        impurity_stats,
        int(node.sums[ROWS]),
        node.gain,
    )
    if node.left is None:
        return *node_data, -1, -1, (-1, [], -1)
    return (
        *node_data,
        node.left,
        node.left + 1,
        binning.saved_split(node.feature, node.left_bins),
    )
