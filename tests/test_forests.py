"""Test that random forest training minimizes data passes and matches direct MLlib fits."""

from unittest import mock

import pytest
from pyspark.ml.classification import RandomForestClassifier

from offblock.operators import classifiers
from offblock.operators.grids import ForestGrid
from offblock.operators.sampling import explode_copies
from offblock.plans.comparison import search_grids
from offblock.plans.holdout import prepare_holdout
from tests.support.made_up import make_learnable_lines


@pytest.fixture(scope="module")
def holdout(make_records):
    return prepare_holdout(make_records(make_learnable_lines(2000, airlines=50)))


@pytest.fixture
def fits():
    """Spy on ``fit_forest`` and yield a callable listing the tree count and depth of each call."""
    with mock.patch.object(
        classifiers, "fit_forest", wraps=classifiers.fit_forest
    ) as spy:
        yield lambda: sorted(call.args[1:] for call in spy.call_args_list)


def assert_same_forest(actual, expected, df) -> None:
    def get_splits(forest) -> list[str]:
        return forest.toDebugString.splitlines()[1:]

    def collect_scores(forest) -> list:
        return classifiers.with_score(forest, df).select("score").collect()

    assert actual.getMaxDepth() == expected.getMaxDepth()
    assert get_splits(actual) == get_splits(expected)
    assert collect_scores(actual) == collect_scores(expected)


def test_single_fit_produces_forests_for_all_depths(holdout, fits):
    forests = classifiers.fit_forests(holdout.training, 12, (4, 0, 8, 1))
    assert fits() == [(12, 8)]
    assert forests.keys() == {0, 1, 4, 8}
    exploded_df = explode_copies(holdout.training.rows)
    options = holdout.training.tree_options
    for depth, forest in forests.items():
        expected = RandomForestClassifier(numTrees=12, maxDepth=depth, **options).fit(
            exploded_df
        )
        assert_same_forest(forest, expected, holdout.test)


def test_depth_is_fitted_separately_when_last_level_may_need_multiple_passes(
    holdout, fits
):
    def make_low_memory_classifier(**options) -> RandomForestClassifier:
        return RandomForestClassifier(maxMemoryInMB=1, **options)

    with mock.patch.object(
        classifiers, "RandomForestClassifier", make_low_memory_classifier
    ):
        forests = classifiers.fit_forests(holdout.training, 60, (3, 5, 6))
        assert fits() == [(60, 5), (60, 6)]
        for depth in (3, 5):
            expected = classifiers.fit_forest(holdout.training, 60, depth)
            assert_same_forest(forests[depth], expected, holdout.test)


def test_grid_reports_all_depths_from_one_fit_per_tree_count(holdout, fits):
    grid = ForestGrid((3, 6), (2, 4))
    leaderboard = search_grids(holdout, [grid]).leaderboard("forest").collect()
    assert sorted(row[:2] for row in leaderboard) == grid.points
    assert fits() == [(3, 4), (6, 4)]


def test_tenth_level_adds_one_job_and_no_checkpoint(spark, holdout):
    sc = spark.sparkContext

    def count_fit_jobs(depth: int) -> int:
        job_group = f"forest of depth {depth}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            classifiers.fit_forest(holdout.training, 3, depth)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_fit_jobs(10) == count_fit_jobs(9) + 1
