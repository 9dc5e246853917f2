"""Test hyperparameter grid searches on holdout data and against direct MLlib fits."""

import math
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from offblock.errors import MissingClassError
from offblock.functions.departure import RADIANS_PER_HOUR
from offblock.operators import classifiers
from offblock.operators.grids import BoostedGrid, ForestGrid, LogisticGrid
from offblock.operators.sampling import explode_copies
from offblock.plans import diagnostics
from offblock.plans.comparison import compare_models, run_comparison, search_grids
from offblock.plans.features import FULL_SLOTS
from offblock.plans.holdout import prepare_holdout, split_and_balance
from offblock.queries import models
from offblock.queries.inputs import stage_records
from offblock.settings import Settings
from tests.support.brute_force import pairwise_auc, sigmoid
from tests.support.made_up import HEADER, csv_line, make_learnable_lines

SMALL_GRIDS = [
    LogisticGrid((0.01,), (0.5,)),
    ForestGrid((5,), (4,)),
    BoostedGrid((2, 5), (3,)),
]


@pytest.fixture(scope="module")
def holdout(make_records):
    """Build a holdout split whose airline cardinality exceeds the default ``maxBins``."""
    return prepare_holdout(make_records(make_learnable_lines(4000, airlines=50)))


def collect_scores(scored_df) -> np.ndarray:
    return scored_df.select("score").toArrow()["score"].to_numpy()


def collect_labels(df) -> np.ndarray:
    return df.select("delayed").toArrow()["delayed"].to_numpy()


def log_loss(scores: np.ndarray, labels: np.ndarray, delayed_fraction: float) -> float:
    """Return the class-weighted log loss, giving the delayed class ``delayed_fraction`` weight."""
    delayed = np.log(scores[labels == 1])
    on_time = np.log(1 - scores[labels == 0])
    return -delayed_fraction * delayed.mean() - (1 - delayed_fraction) * on_time.mean()


def test_all_twelve_models_outperform_departure_time_and_route_baselines(
    spark, large_sample_dir
):
    results = models.model_comparison(spark, large_sample_dir).toArrow().to_pandas()
    param_grids = {
        "logistic": product((0.01, 0.1), (0, 0.5)),
        "forest": product((50, 100), (5, 10)),
        "boosted": product((50, 100), (3, 5)),
    }
    assert set(results.model_family) == set(param_grids)
    for family, group in results.groupby("model_family"):
        assert set(zip(group.setting_a, group.setting_b)) == set(param_grids[family])
        assert group.family_rank.tolist() == [1, 2, 3, 4]
        assert group.auc.is_monotonic_decreasing
    assert (
        (results.tn + results.fp).nunique() == (results.fn + results.tp).nunique() == 1
    )

    test_pdf = (
        split_and_balance(stage_records(spark, large_sample_dir))
        .test()
        .toArrow()
        .to_pandas()
    )
    assert len(test_pdf) >= 15_000
    assert results.auc.min() > pairwise_auc(test_pdf.hist_route_delay, test_pdf.delayed)
    assert results.auc.min() > pairwise_auc(test_pdf.crs_dep_time, test_pdf.delayed)


def test_leaderboard_metrics_match_direct_fit(holdout):
    leaderboard = search_grids(holdout, SMALL_GRIDS).leaderboard("forest")
    assert leaderboard.dtypes[:2] == [("num_trees", "int"), ("max_depth", "int")]

    forest = classifiers.fit_forest(holdout.training, 5, 4)
    scores = collect_scores(classifiers.with_score(forest, holdout.test))
    labels = collect_labels(holdout.test)
    row = leaderboard.first()
    assert row.auc == pytest.approx(pairwise_auc(scores, labels))
    assert row.auc > 0.7
    assert row.fp == ((scores > 0.5) & (labels == 0)).sum()
    assert row.accuracy == pytest.approx(((scores > 0.5) == labels).mean())


def test_forest_grid_matches_direct_fits_with_seed_42(spark, awkward_dir):
    split = prepare_holdout(stage_records(spark, awkward_dir))
    exploded_df = explode_copies(split.training.rows)
    labels = collect_labels(split.test)
    leaderboard = {
        row[:2]: row for row in models.random_forest_grid(spark, awkward_dir).collect()
    }
    assert leaderboard.keys() == set(product((50, 100), (5, 10)))
    options = {
        "labelCol": "delayed",
        "maxBins": max(32, split.training.most_categories),
    }
    for (num_trees, depth), row in sorted(leaderboard.items()):
        estimator = RandomForestClassifier(
            numTrees=num_trees, maxDepth=depth, seed=42, **options
        )
        forest = estimator.fit(exploded_df)
        scores = collect_scores(classifiers.with_score(forest, split.test))
        assert row.auc == pytest.approx(pairwise_auc(scores, labels))
        assert (row.fp, row.tp) == tuple(
            (scores[labels == label] > 0.5).sum() for label in (0, 1)
        )

    ranking = (
        models.forest_feature_importance(spark, awkward_dir).orderBy("slot").collect()
    )
    assert [row.importance for row in ranking] == pytest.approx(
        forest.featureImportances.toArray()
    )


def test_leaderboard_is_independent_of_cluster_size(make_records):
    records = make_records(make_learnable_lines(40_000))

    def search_with_parallelism(num_cores: int) -> tuple:
        with mock.patch("pyspark.SparkContext.defaultParallelism", num_cores):
            split = prepare_holdout(records.repartition(num_cores))
            results = search_grids(split, SMALL_GRIDS[1:]).results.collect()
        return split.training.rows.rdd.getNumPartitions(), results

    num_partitions, results = search_with_parallelism(1)
    assert num_partitions > 1
    assert search_with_parallelism(4) == (num_partitions, results)


def test_truncated_gbt_grid_model_matches_direct_fit_with_seed_42(spark, awkward_dir):
    split = prepare_holdout(stage_records(spark, awkward_dir))
    leaderboard = {
        row[:2]: row for row in models.gbt_grid(spark, awkward_dir).collect()
    }
    assert leaderboard.keys() == set(product((50, 100), (3, 5)))
    options = {
        "labelCol": "delayed",
        "maxBins": max(32, split.training.most_categories),
    }
    estimator = GBTClassifier(
        maxIter=50, maxDepth=3, seed=42, weightCol="copies", **options
    )
    scores = collect_scores(
        classifiers.with_score(estimator.fit(split.training.rows), split.test)
    )
    assert leaderboard[50, 3].auc == pytest.approx(
        pairwise_auc(scores, collect_labels(split.test))
    )


def test_trees_use_categorical_splits_for_airline(holdout):
    stumps = classifiers.fit_boosted(holdout.training, max_iter=2, max_depth=1)
    assert "feature 0 in {" in stumps.toDebugString


def test_truncated_ensemble_matches_fit_with_fewer_iterations(holdout):
    long_run, short_run = (
        classifiers.fit_boosted(holdout.training, n, 3) for n in (6, 3)
    )
    actual_df = classifiers.with_score_of_first_trees(long_run, 3, holdout.test)
    expected_scores = collect_scores(classifiers.with_score(short_run, holdout.test))
    assert collect_scores(actual_df) == pytest.approx(expected_scores, abs=1e-12)


def test_weighted_gbt_matches_fit_on_duplicated_rows(holdout):
    gbt = GBTClassifier(maxIter=3, maxDepth=2, **holdout.training.tree_options)
    expected_df = classifiers.with_score(
        gbt.fit(explode_copies(holdout.training.rows)), holdout.test
    )
    actual_df = classifiers.with_score(
        classifiers.fit_boosted(holdout.training, 3, 2), holdout.test
    )
    assert collect_scores(actual_df) == pytest.approx(
        collect_scores(expected_df), abs=1e-3
    )


def test_constant_feature_has_zero_logistic_coefficient_with_uneven_row_weights(spark):
    constant = math.sin(4 * RADIANS_PER_HOUR)
    rows = [
        (Vectors.dense(constant, n), float(n % 3 == 0), 3 - n % 3) for n in range(100)
    ]
    df = spark.createDataFrame(rows, ["features", "delayed", "copies"]).coalesce(1)
    training = classifiers.TrainingSet(
        df.withColumn("copies", df.copies.cast("int")), 1, 0
    )
    assert classifiers.fit_logistic(training, 0.01, 0.0).coefficients[0] == 0


def test_results_on_edge_case_data_are_independent_of_partitioning(spark, awkward_dir):
    records = stage_records(spark, awkward_dir)
    original_results, repartitioned_results = (
        compare_models(df, SMALL_GRIDS).results.collect()
        for df in (records, records.repartition(5))
    )
    assert original_results == repartitioned_results


def test_holdout_skips_test_rows_with_unseen_airlines(make_records):
    lines = [
        *make_learnable_lines(300),
        *(csv_line(airline=f"once {n}") for n in range(30)),
    ]
    records = make_records(lines)
    test_df = split_and_balance(records).test()
    known_count = test_df.where("airline NOT LIKE 'once%'").count()
    assert prepare_holdout(records).test.count() == known_count < test_df.count()


def test_models_are_reported_when_test_set_is_empty(make_records):
    train_only = prepare_holdout(
        make_records(make_learnable_lines(200)), Settings(train_fraction=1)
    )
    row = search_grids(train_only, SMALL_GRIDS[:1]).leaderboard("logistic").first()
    assert tuple(row) == (0.01, 0.5, 0, 0, 0, 0, None, 0, 0, 0, 0)
    assert diagnostics.boosting_curve(train_only, max_iter=1).first()[2:] == (
        None,
        False,
    )


def test_delayed_only_input_raises_missing_class_error(spark, make_csv):
    with pytest.raises(MissingClassError, match="0 on-time"):
        run_comparison(spark, make_csv([HEADER, *[csv_line(dep_delay=60)] * 20]))


def test_forest_importance_ranks_informative_features_first(holdout):
    ranking = diagnostics.forest_importance(
        holdout, num_trees=20, max_depth=4
    ).collect()
    assert [row.rank for row in ranking] == list(range(1, 20))
    assert all(FULL_SLOTS[row.slot] == row.feature for row in ranking)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert {row.feature for row in ranking[:2]} == {"airline_idx", "crs_dep_time"}


def test_boosting_curve_matches_log_loss_of_fit_with_fewer_iterations(holdout):
    curve = (
        diagnostics.boosting_curve(holdout, max_iter=5, max_depth=2)
        .toArrow()
        .to_pandas()
    )
    assert curve.trees.tolist() == [1, 2, 3, 4, 5]
    assert curve.train_log_loss.is_monotonic_decreasing
    assert curve.test_log_loss[curve.is_best].tolist() == [curve.test_log_loss.min()]

    three_tree_model = classifiers.fit_boosted(holdout.training, 3, 2)
    exploded_df = explode_copies(holdout.training.rows)
    delayed_fraction = collect_labels(exploded_df).mean()
    for column, df in (
        ("train_log_loss", exploded_df),
        ("test_log_loss", holdout.test),
    ):
        scores = collect_scores(classifiers.with_score(three_tree_model, df))
        assert curve[column][2] == pytest.approx(
            log_loss(scores, collect_labels(df), delayed_fraction)
        )


def test_best_iteration_has_lowest_class_weighted_test_loss(spark, awkward_dir):
    fitted_models = []

    def fit_and_capture(*args):
        fitted_models.append(classifiers.fit_boosted(*args))
        return fitted_models[0]

    with mock.patch.object(diagnostics, "fit_boosted", fit_and_capture):
        curve = models.gbt_round_curve(spark, awkward_dir).toArrow().to_pandas()

    split = prepare_holdout(stage_records(spark, awkward_dir))
    labels = collect_labels(split.test)
    delayed_fraction = collect_labels(explode_copies(split.training.rows)).mean()
    weighted_predictions = [
        weight * tree.transform(split.test).select("prediction").toArrow()[0].to_numpy()
        for tree, weight in zip(fitted_models[0].trees, fitted_models[0].treeWeights)
    ]
    staged_scores = sigmoid(2 * np.cumsum(weighted_predictions, axis=0))
    losses = [log_loss(scores, labels, delayed_fraction) for scores in staged_scores]
    assert curve.test_log_loss.tolist() == pytest.approx(losses)
    assert curve.trees[curve.is_best].tolist() == [np.argmin(losses) + 1]
