"""Tests for ridge fits above the sample size and backtest materialization, on synthetic data."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from offblock import scratch
from offblock.operators import ridge, roc
from offblock.plans import scoring
from offblock.plans.backtest import yearly_backtest
from tests.support.brute_force import pairwise_auc, fit_ridge_logistic, sigmoid
from tests.support.made_up import flight

FEATURE_NAMES = ["time", "twin", "flag", "constant"]


def examples(num_rows: int, intercept: float = -1.5) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    time = rng.normal(size=num_rows)
    flag = rng.random(num_rows) < 0.02
    correlated = time + rng.normal(size=num_rows) / 10
    features = np.column_stack(
        [1200 + 400 * time, correlated, flag, np.full(num_rows, 0.25)]
    )
    return features, (
        rng.random(num_rows) < sigmoid(intercept + time + 3 * flag)
    ).astype(int)


def assert_fits_exactly(spark, features, labels, keys, **options) -> None:
    table = pa.table(
        {"key": keys, "delayed": labels, **dict(zip(FEATURE_NAMES, features.T))}
    )
    train_df = scratch.stage(spark.createDataFrame(table), "examples")
    class_counts = dict(enumerate(np.bincount(labels).tolist()))
    model = ridge.fit_ridge(train_df, FEATURE_NAMES, "key", class_counts, **options)

    intercept, ref_coefs = fit_ridge_logistic(features, labels)
    stddevs = features.std(axis=0)
    assert model.coefficients * stddevs == pytest.approx(ref_coefs * stddevs, abs=1e-3)
    assert model.coefficients[-1] == 0
    scores = train_df.select(model.probability(FEATURE_NAMES)).toArrow()[0].to_numpy()
    assert (
        abs(np.sort(scores) - np.sort(sigmoid(intercept + features @ ref_coefs))).mean()
        < 1e-4
    )


def test_large_table_converges_to_reference_fit_in_few_passes(spark):
    num_rows = 2 * ridge.SAMPLE_ROWS
    loss_cls = ridge._LogLoss
    with mock.patch.object(
        loss_cls, "at", autospec=True, side_effect=loss_cls.at
    ) as loss_spy:
        assert_fits_exactly(spark, *examples(num_rows), np.arange(num_rows))
    scanned_dfs = [call.args[0].rows for call in loss_spy.call_args_list]
    assert scanned_dfs[-1].count() == num_rows
    assert sum(df is scanned_dfs[-1] for df in scanned_dfs) <= 3


@pytest.mark.parametrize(
    "oddity", ["extreme value", "rare flag", "rare class", "one key"]
)
def test_fit_is_robust_to_unrepresentative_sample(spark, oddity):
    features, labels = examples(5000, intercept=-8 if oddity == "rare class" else -1.5)
    if oddity == "extreme value":
        features[7, 0] = 1e30
    if oddity == "rare flag":
        features[:, 2] = np.arange(5000) == 0
    keys = np.arange(5000) * (oddity != "one key")
    assert_fits_exactly(spark, features, labels, keys, sample_rows=200)


def test_backtest_materializes_yearly_features_only_when_shuffled(
    make_table, configure
):
    history = [
        flight(flight_id=n, fl_date=f"{2020 + n % 2}-1-1", dep_delay=10.0 * (n % 3))
        for n in range(12)
    ]
    with mock.patch.object(scratch, "new_path", wraps=scratch.new_path) as new_path_spy:
        report = yearly_backtest(make_table("flights", history)).collect()
    assert [row[:4] for row in report] == [(2021, 6, 6, 0)]
    assert [call.args[1] for call in new_path_spy.call_args_list] == [
        "history",
        "scores",
    ]

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert yearly_backtest(make_table("flights", history)).first() == pytest.approx(
        report[0]
    )


def test_range_partitioned_auc_is_exact_without_checkpointing(spark, nothing_is_small):
    features, labels = examples(2000)
    scores = sigmoid(features[:, 1]).round(2)
    scored_df = spark.createDataFrame(pa.table({"score": scores, "delayed": labels}))
    with mock.patch.object(type(scored_df), "checkpoint", side_effect=AssertionError):
        metrics = roc.compute_model_metrics(roc.score_counts(scored_df)).first()
    assert metrics.auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)
    assert (metrics.rows_scored, metrics.tp) == (2000, labels[scores > 0.5].sum())


def test_loads_classifier_saved_by_mllib(spark, tmp_path):
    rows = [(Vectors.dense(n), float(n % 3 == 0)) for n in range(9)]
    model = LogisticRegression(maxIter=2).fit(
        spark.createDataFrame(rows, ["features", "label"])
    )
    model.save(str(tmp_path / "classifier"))
    loaded = scoring._load_classifier(spark, str(tmp_path))
    assert (loaded.intercept, loaded.coefficients) == (
        model.intercept,
        [model.coefficients[0]],
    )
