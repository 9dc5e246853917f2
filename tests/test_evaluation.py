"""Test evaluation metrics against hand-computed values and MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from offblock.operators import outcomes, roc
from offblock.queries.inputs import read_scored_flights


def scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "delayed int, score double")


def test_metrics_match_hand_computed_values(spark):
    labels = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
    scores = [0.9, 0.8, 0.7, 0.4, 0.4, 0.3, 0.2, 0.2, 0.1, 0.1]
    metrics = roc.compute_model_metrics(
        roc.score_counts(scored(spark, labels, scores))
    ).first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (5, 1, 2, 2)
    assert (metrics.precision_on_time, metrics.recall_on_time) == (5 / 7, 5 / 6)
    assert (metrics.precision_delayed, metrics.recall_delayed) == (2 / 3, 1 / 2)
    assert (metrics.accuracy, metrics.auc) == (0.7, 41 / 48)
    assert metrics.weighted_f1 == pytest.approx(0.690110, abs=1e-6)


def test_metrics_match_mllib_evaluators(spark, sample_dir):
    df = read_scored_flights(spark, sample_dir).filter("model_id = 6")
    df = df.withColumn("prediction", outcomes.prediction(col("score")))
    metrics = roc.compute_model_metrics(roc.score_counts(df)).first()

    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="delayed", numBins=0
    )
    assert metrics.auc == pytest.approx(auc_evaluator.evaluate(df))
    for column, mllib_metric in {
        "accuracy": "accuracy",
        "precision_on_time": "precisionByLabel",
        "recall_on_time": "recallByLabel",
        "weighted_f1": "f1",
    }.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="delayed", metricName=mllib_metric
        )
        assert metrics[column] == pytest.approx(evaluator.evaluate(df))


def test_single_class_returns_null_auc_and_zero_for_undefined_ratios(spark):
    metrics = roc.compute_model_metrics(
        roc.score_counts(scored(spark, [0, 0], [0.2, 0.5]))
    ).first()
    assert metrics.auc is None
    assert (metrics.precision_delayed, metrics.recall_delayed, metrics.weighted_f1) == (
        0,
        0,
        1,
    )


def test_trillions_of_rows_do_not_overflow(spark):
    counts = [(0.9, 3 * 10**12, 10**12), (0.1, 10**12, 3 * 10**12)]
    counts_df = spark.createDataFrame(
        counts, "score double, positives bigint, negatives bigint"
    )
    assert roc.compute_model_metrics(counts_df).first().auc == pytest.approx(0.75)


def test_prediction_uses_unrounded_score(spark):
    formatted_df = outcomes.format_predictions(
        scored(spark, [0] * 3, [0.285, 0.5, 0.504]), []
    )
    assert [row[:2] for row in formatted_df.collect()] == [
        (0.29, 0),
        (0.5, 0),
        (0.5, 1),
    ]
