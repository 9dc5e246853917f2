"""Test block-based random forest training against direct MLlib fits on synthetic data."""

from dataclasses import replace
from functools import partial
from unittest import mock

import pytest
from pyspark.ml.classification import RandomForestClassifier

from offblock.operators import bagging, classifiers
from offblock.operators.sampling import explode_copies
from tests.test_forests import assert_same_forest
from tests.test_large_boosting import make_training_set


def make_deterministic_training_set(
    spark, n_rows: int, codes: int
) -> classifiers.TrainingSet:
    """Build a training set with ``copies`` cast to int32, matching class balancing output."""
    training = make_training_set(spark, n_rows, codes)
    df = training.rows.withColumn("copies", training.rows.copies.cast("int"))
    return replace(training, rows=df)


def assert_matches_mllib_fit(
    forest, training: classifiers.TrainingSet, **options
) -> None:
    estimator = RandomForestClassifier(**training.tree_options | options)
    expected = estimator.fit(explode_copies(training.rows))
    assert_same_forest(forest, expected, training.rows.limit(5000))
    assert forest.featureImportances == expected.featureImportances


def assert_matches_mllib_scores(
    df, score_cols, training: classifiers.TrainingSet, **options
) -> None:
    for depth, score_col in score_cols.items():
        estimator = RandomForestClassifier(
            maxDepth=depth, **training.tree_options | options
        )
        comparison_df = classifiers.with_score(
            estimator.fit(explode_copies(training.rows)), df
        )
        actual, expected = comparison_df.select(score_col, "score").toArrow().columns
        assert actual.equals(expected)


def fit_forest_in_blocks(training: classifiers.TrainingSet, **options):
    estimator = RandomForestClassifier(**training.tree_options | options)
    forest = bagging.BinnedForest.fit(estimator, explode_copies(training.rows))
    return forest.model(training.rows.sparkSession)


@pytest.fixture(scope="module")
def small(spark):
    """Build a training set with too many categories for a one-byte index.

    The row count is low enough to produce ties and pure leaves.
    """
    return make_deterministic_training_set(spark, 2000, codes=300)


def test_large_dataset_uses_block_training_and_matches_mllib(spark):
    training = make_deterministic_training_set(spark, 200_000, codes=40)
    score_cols = {2: "shallow", 4: "deep"}
    unexpected_fit_error = AssertionError("fitted row by row")
    with mock.patch.object(
        RandomForestClassifier, "fit", side_effect=unexpected_fit_error
    ):
        scored_df = classifiers.with_forest_scores(
            training, 6, score_cols, training.rows
        )
        forest = classifiers.fit_forest(training, 2, 2)
    assert_matches_mllib_scores(scored_df, score_cols, training, numTrees=6)
    assert_matches_mllib_fit(forest, training, numTrees=2, maxDepth=2)


def test_depth_is_fitted_separately_when_levels_need_multiple_passes(
    small, monkeypatch
):
    make_low_memory_classifier = partial(RandomForestClassifier, maxMemoryInMB=1)
    monkeypatch.setattr(
        classifiers, "RandomForestClassifier", make_low_memory_classifier
    )
    monkeypatch.setattr(classifiers, "_FEWEST_ROWS_IN_BLOCKS", 0)
    score_cols = {0: "roots", 3: "top", 4: "own", 6: "deep"}
    with mock.patch.object(
        bagging.BinnedForest, "fit", wraps=bagging.BinnedForest.fit
    ) as spy:
        scored_df = classifiers.with_forest_scores(small, 30, score_cols, small.rows)
    assert [call.args[0].getMaxDepth() for call in spy.call_args_list] == [6, 4]
    assert_matches_mllib_scores(
        scored_df, score_cols, small, numTrees=30, maxMemoryInMB=1
    )


@pytest.mark.parametrize(
    "options",
    [
        pytest.param({"numTrees": 40, "maxDepth": 8}, id="deep"),
        pytest.param({"numTrees": 1, "maxDepth": 3}, id="one tree tries all features"),
        pytest.param({"numTrees": 3, "maxDepth": 0}, id="roots only"),
        pytest.param(
            {"numTrees": 4, "maxDepth": 3, "seed": -(2**40)}, id="another seed"
        ),
    ],
)
def test_splits_scores_and_importances_match_mllib(small, options):
    assert_matches_mllib_fit(fit_forest_in_blocks(small, **options), small, **options)


def test_forest_is_independent_of_cluster_size_and_arrow_batch_size(small, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    with mock.patch("pyspark.SparkContext.defaultParallelism", 1):
        forest = fit_forest_in_blocks(small, numTrees=5, maxDepth=3)
    assert_matches_mllib_fit(forest, small, numTrees=5, maxDepth=3)
