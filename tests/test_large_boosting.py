"""Test block-based gradient boosting against direct MLlib fits on synthetic data."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from offblock import scratch
from offblock.operators import boosting, classifiers
from tests.support.brute_force import sigmoid


def make_training_set(spark, n_rows: int, codes: int) -> classifiers.TrainingSet:
    """Build a synthetic training set with ``codes`` categories, the last of which never occurs."""
    rng = np.random.default_rng(5)
    code = rng.integers(codes - 1, size=n_rows)
    time = rng.normal(size=n_rows)
    flag = rng.random(n_rows) < 0.05
    month = rng.integers(12, size=n_rows)
    features = {
        "code": code,
        "time": time,
        "flag": flag,
        "month": month,
        "constant": np.zeros(n_rows),
    }
    delayed = rng.random(n_rows) < sigmoid(
        rng.normal(size=codes)[code] / 2 + time / 2 + flag
    )
    columns = {
        name: value.astype(float)
        for name, value in (features | {"delayed": delayed}).items()
    }
    df = spark.createDataFrame(
        pa.table(columns | {"copies": rng.integers(1, 5, size=n_rows)})
    )
    annotated_df = df.withMetadata(
        "code", {"ml_attr": {"type": "nominal", "num_vals": codes}}
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(annotated_df.repartition(3))
    return classifiers.TrainingSet(
        scratch.checkpoint(assembled_df.drop(*features)), codes, 42
    )


def make_gbt_classifier(
    training: classifiers.TrainingSet, max_iter: int, depth: int
) -> GBTClassifier:
    return GBTClassifier(
        maxIter=max_iter, maxDepth=depth, weightCol="copies", **training.tree_options
    )


def assert_same_model(actual, expected, df) -> None:
    def get_splits(model) -> list[str]:
        return [
            line
            for line in model.toDebugString.splitlines()[1:]
            if "Predict" not in line
        ]

    def collect_scores(model) -> np.ndarray:
        return classifiers.with_score(model, df).select("score").toArrow()[0].to_numpy()

    assert get_splits(actual) == get_splits(expected)
    assert abs(collect_scores(actual) - collect_scores(expected)).max() < 1e-10
    assert actual.evaluateEachIteration(df) == pytest.approx(
        expected.evaluateEachIteration(df)
    )
    expected_importances = expected.featureImportances.toArray()
    assert actual.featureImportances.toArray() == pytest.approx(expected_importances)


@pytest.fixture(scope="module")
def small(spark):
    """Build a small training set with too many categories for a one-byte index."""
    return make_training_set(spark, 6000, codes=300)


def test_large_dataset_uses_block_training_and_matches_mllib(spark):
    training = make_training_set(spark, 200_000, codes=40)
    with mock.patch.object(
        GBTClassifier, "fit", side_effect=AssertionError("fitted row by row")
    ):
        model = classifiers.fit_boosted(training, 3, 4)
    assert_same_model(
        model, make_gbt_classifier(training, 3, 4).fit(training.rows), training.rows
    )


def test_checkpoints_do_not_change_model_and_are_cleaned_up(spark, small):
    scratch_dir = Path(urlparse(scratch.get_scratch_dir(spark)).path)
    existing_checkpoints = set(scratch_dir.glob("rdd-*"))
    with mock.patch.object(boosting, "_TREES_PER_CHECKPOINT", 2):
        model = boosting.fit_in_blocks(make_gbt_classifier(small, 6, 2), small.rows)
    assert set(scratch_dir.glob("rdd-*")) <= existing_checkpoints
    assert_same_model(
        model, make_gbt_classifier(small, 6, 2).fit(small.rows), small.rows
    )


def test_trees_are_independent_of_cluster_size(small):
    def fit_with_parallelism(num_cores: int) -> list[str]:
        with mock.patch("pyspark.SparkContext.defaultParallelism", num_cores):
            model = boosting.fit_in_blocks(make_gbt_classifier(small, 2, 2), small.rows)
        return model.toDebugString.splitlines()[1:]

    with mock.patch.object(boosting, "_MOST_SUMS_PER_MERGE", 4):
        assert fit_with_parallelism(1) == fit_with_parallelism(9)
