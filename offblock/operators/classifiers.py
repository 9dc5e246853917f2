"""Train classifiers, all returned as MLlib models, and score data with them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from offblock.operators.bagging import BinnedForest
from offblock.operators.boosting import fit_in_blocks
from offblock.operators.forests import truncate_forest
from offblock.operators.row_features import LABEL
from offblock.operators.sampling import explode_copies

BASELINE_ITERATIONS = 20
GRID_ITERATIONS = 100
RIDGE_PENALTY = 0.01

_DEFAULT_TREE_BINS = 32
_BYTES_PER_CLASS_COUNT = 8

# A forest checkpoint stores one node ID per row and tree, so it only pays off when wide levels
# need many passes and build a long lineage. At one pass per level, even depth 30 stays below this.
_PASSES_PER_CHECKPOINT = 32

# Block-based training needs this many rows to offset its Python task overhead. It aggregates a
# whole level at once, so levels with many leaves and categories use MLlib, which batches them.
_FEWEST_ROWS_IN_BLOCKS = 200_000
_MOST_LEAF_BINS_IN_BLOCKS = 2**15
_MOST_FOREST_LEAF_BINS_IN_BLOCKS = 2**18


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``features``, ``delayed``, ``copies``) and settings for tree estimators."""

    rows: DataFrame
    most_categories: int
    seed: int

    @property
    def tree_options(self) -> dict:
        """Return tree estimator params. ``maxBins`` must cover the highest-cardinality feature."""
        max_bins = max(_DEFAULT_TREE_BINS, self.most_categories)
        return {"labelCol": LABEL, "maxBins": max_bins, "seed": self.seed}


def fit_baseline_logistic(train: DataFrame) -> LogisticRegressionModel:
    """Fit the baseline logistic regression with no regularization and few iterations."""
    return LogisticRegression(labelCol=LABEL, maxIter=BASELINE_ITERATIONS).fit(train)


def fit_ridge_logistic(
    train: DataFrame, reg_param: float = RIDGE_PENALTY
) -> LogisticRegressionModel:
    """Fit a ridge logistic regression to convergence for reliable coefficients and scores."""
    return LogisticRegression(
        labelCol=LABEL, regParam=reg_param, maxIter=500, tol=1e-7
    ).fit(train)


def fit_logistic(
    training: TrainingSet, reg_param: float, elastic_net_param: float
) -> LogisticRegressionModel:
    """Fit a logistic regression with elastic net regularization.

    Copies are exploded into rows because weights can give a constant feature spurious variance.
    """
    estimator = LogisticRegression(
        labelCol=LABEL,
        maxIter=GRID_ITERATIONS,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
    )
    return estimator.fit(explode_copies(training.rows))


def fit_forest(
    training: TrainingSet, num_trees: int, max_depth: int
) -> RandomForestClassificationModel:
    """Fit a random forest, exploding copies so that each is bootstrap-sampled independently."""
    estimator = _build_forest_estimator(training, num_trees, max_depth)
    exploded_df = explode_copies(training.rows)
    if _should_fit_in_blocks(estimator, training):
        return BinnedForest.fit(estimator, exploded_df).model(exploded_df.sparkSession)
    return estimator.fit(exploded_df)


def _build_forest_estimator(
    training: TrainingSet, num_trees: int, max_depth: int
) -> RandomForestClassifier:
    # Cache node IDs to avoid sending the partially trained forest to every task.
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        cacheNodeIds=True,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
        **training.tree_options,
    )


def _should_fit_in_blocks(
    forest: RandomForestClassifier, training: TrainingSet
) -> bool:
    within_bin_limit = (
        2 ** forest.getMaxDepth() * forest.getMaxBins()
        <= _MOST_FOREST_LEAF_BINS_IN_BLOCKS
    )
    return within_bin_limit and training.rows.count() >= _FEWEST_ROWS_IN_BLOCKS


def fit_forests(
    training: TrainingSet, num_trees: int, max_depths: Sequence[int]
) -> dict[int, RandomForestClassificationModel]:
    """Return the ``fit_forest`` result for each depth, usually from a single fit.

    Trees grow level by level, so with the same seed a shallow forest equals a truncated deep one.
    """
    max_depth, *shallower_depths = sorted(set(max_depths), reverse=True)
    forests = {max_depth: fit_forest(training, num_trees, max_depth)}
    for depth in shallower_depths:
        if _grew_level_by_level(forests[max_depth], depth):
            forests[depth] = truncate_forest(
                training.rows.sparkSession, forests[max_depth], depth
            )
        else:
            forests[depth] = fit_forest(training, num_trees, depth)
    return forests


def _grew_level_by_level(forest: RandomForestClassificationModel, depth: int) -> bool:
    """Return whether each level above ``depth`` is guaranteed to have been split in one pass.

    If a level's class counts exceed ``maxMemoryInMB``, some of its nodes are deferred until after
    deeper ones. They then sample different candidate features than in a shallower forest.
    """
    bins_per_node = math.ceil(math.sqrt(forest.numFeatures)) * forest.getMaxBins()
    num_class_counts = (
        forest.getNumTrees * 2 ** (depth - 1) * bins_per_node * forest.numClasses
    )
    return (
        num_class_counts * _BYTES_PER_CLASS_COUNT <= forest.getMaxMemoryInMB() * 2**20
    )


def fit_boosted(
    training: TrainingSet, max_iter: int, max_depth: int
) -> GBTClassificationModel:
    """Fit gradient-boosted trees, weighting rows by ``copies`` since every tree uses all rows."""
    estimator = GBTClassifier(
        maxIter=max_iter,
        maxDepth=max_depth,
        weightCol="copies",
        **training.tree_options,
    )
    within_bin_limit = (
        2**max_depth * estimator.getMaxBins() <= _MOST_LEAF_BINS_IN_BLOCKS
    )
    if within_bin_limit and training.rows.count() >= _FEWEST_ROWS_IN_BLOCKS:
        return fit_in_blocks(estimator, training.rows)
    return estimator.fit(training.rows)


def with_score(model: Model, features_df: DataFrame, name: str = "score") -> DataFrame:
    """Add the predicted delay probability as column ``name``. Supports streaming DataFrames."""
    probability = vector_to_array("probability")[1]
    return model.transform(features_df).select(
        *features_df.columns, probability.alias(name)
    )


def with_forest_scores(
    training: TrainingSet,
    num_trees: int,
    cols_by_depth: Mapping[int, str],
    features_df: DataFrame,
) -> DataFrame:
    """Fit a forest for each depth in ``cols_by_depth`` and add its delay probability column."""
    estimator = _build_forest_estimator(training, num_trees, max(cols_by_depth))
    if _should_fit_in_blocks(estimator, training):
        forest = BinnedForest.fit(estimator, explode_copies(training.rows))
        covered_cols = {
            depth: name
            for depth, name in cols_by_depth.items()
            if forest.contains(depth)
        }
        remaining_cols = {
            depth: name
            for depth, name in cols_by_depth.items()
            if depth not in covered_cols
        }
        scored_df = forest.with_scores(features_df, covered_cols)
        return (
            with_forest_scores(training, num_trees, remaining_cols, scored_df)
            if remaining_cols
            else scored_df
        )
    for depth, model in fit_forests(training, num_trees, list(cols_by_depth)).items():
        features_df = with_score(model, features_df, cols_by_depth[depth])
    return features_df


def with_score_of_first_trees(
    model: GBTClassificationModel,
    num_trees: int,
    features_df: DataFrame,
    name: str = "score",
) -> DataFrame:
    """Add the delay probability predicted by the first ``num_trees`` trees of a boosted model."""
    if num_trees >= model.getNumTrees:
        return with_score(model, features_df, name)
    predictions_df = features_df
    weighted_predictions = []
    for i, (tree, weight) in enumerate(zip(model.trees[:num_trees], model.treeWeights)):
        predictions_df = tree.setPredictionCol(f"_vote_{i}").transform(predictions_df)
        weighted_predictions.append(col(f"_vote_{i}") * weight)
    # The weighted tree predictions sum to half the log odds.
    return predictions_df.select(
        *features_df.columns,
        (1 / (1 + exp(-2 * sum(weighted_predictions)))).alias(name),
    )
