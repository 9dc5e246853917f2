"""Model diagnostics for the main job: feature importance, loss curves and data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from offblock.operators import roc, sampling
from offblock.operators.classifiers import fit_boosted, fit_forest
from offblock.operators.ingest import filter_usable_records
from offblock.operators.row_features import LABEL, WEATHER_FLAGS
from offblock.parallel import run_in_parallel
from offblock.plans.features import (
    FULL_NUMERIC_FEATURES,
    FULL_SLOTS,
    build_full_feature_table,
    compute_full_statistics,
    stage_model_input,
)
from offblock.plans.holdout import Holdout
from offblock.plans.scoring import RidgeModel
from offblock.settings import DEFAULTS, Settings


def label_correlation(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's per-class mean and Pearson correlation with the label."""
    numeric_cols = [col(name).cast("double") for name in FULL_NUMERIC_FEATURES]
    unpivoted = features.select(LABEL, *numeric_cols).unpivot(
        LABEL, FULL_NUMERIC_FEATURES, "feature", "value"
    )
    value, label = col("value"), col(LABEL)

    def stddev_or_null(column: Column) -> Column:
        return when(F.min(column) < F.max(column), stddev_pop(column))

    summary = unpivoted.groupBy("feature").agg(
        avg(when(label == 0, value)).alias("mean_on_time"),
        avg(when(label == 1, value)).alias("mean_delayed"),
        try_divide(
            covar_pop(value, label), stddev_or_null(value) * stddev_or_null(label)
        ).alias("correlation"),
    )
    # Return a row for every feature, even if the input is empty.
    feature_col = explode(lit(list(FULL_NUMERIC_FEATURES))).alias("feature")
    return (
        features.sparkSession.range(1)
        .select(feature_col)
        .join(summary, "feature", "left")
    )


def logistic_coefficients(features: DataFrame) -> DataFrame:
    """Return the ridge model's unstandardised coefficient per slot. Slot -1 is the intercept.

    Use ``coefficient * sd`` to compare coefficients across features.
    """
    model = RidgeModel.fit(features)
    stddevs = model.vectors(features).agg(*map(stddev_samp, FULL_SLOTS)).first()
    coefficients = model.classifier.coefficients
    rows = [
        (-1, "intercept", None, model.classifier.intercept),
        *zip(range(len(FULL_SLOTS)), FULL_SLOTS, stddevs, coefficients),
    ]
    schema = "slot int, feature string, sd double, coefficient double"
    return features.sparkSession.createDataFrame(rows, schema)


def forest_importance(
    holdout: Holdout, num_trees: int = 100, max_depth: int = 10
) -> DataFrame:
    """Fit a random forest and rank the features by impurity-based importance."""
    forest = fit_forest(holdout.training, num_trees, max_depth)
    importance = forest.featureImportances.toArray().tolist()
    slots = sorted(range(len(FULL_SLOTS)), key=lambda slot: -importance[slot])
    rows = [
        (rank, slot, FULL_SLOTS[slot], importance[slot])
        for rank, slot in enumerate(slots, start=1)
    ]
    schema = "rank int, slot int, feature string, importance double"
    return holdout.test.sparkSession.createDataFrame(rows, schema)


def boosting_curve(
    holdout: Holdout, max_iter: int = 100, max_depth: int = 5
) -> DataFrame:
    """Compute the mean log-loss per boosting iteration, with one fit and one pass over each set.

    Test rows are weighted to match the class distribution of the balanced training set. Otherwise
    a model could lower its loss just by favouring "on time". ``is_best`` marks the lowest test loss.
    """
    model = fit_boosted(holdout.training, max_iter, max_depth)

    def compute_log_losses(df: DataFrame) -> list[float]:
        # MLlib reports the deviance, which is twice the log-loss.
        return [deviance / 2 for deviance in model.evaluateEachIteration(df)]

    train_loss, test_loss, best_iter = (
        compute_log_losses(holdout.training.rows),
        [None] * max_iter,
        None,
    )
    if not holdout.test.isEmpty():
        test_loss = compute_log_losses(holdout.balanced_test())
        best_iter = test_loss.index(min(test_loss))
    rows = [
        (i + 1, train_loss[i], test_loss[i], i == best_iter) for i in range(max_iter)
    ]
    schema = "trees int, train_log_loss double, test_log_loss double, is_best boolean"
    return holdout.test.sparkSession.createDataFrame(rows, schema)


def leakage_report(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the ridge model's test AUC with and without data unavailable at prediction time.

    ``whole_file`` uses the main job's features, whose mean delays include the test rows.
    ``train_only`` computes all statistics from the training rows, and ``train_only_no_weather``
    also excludes the weather flags, which may be known only after the flight.
    """
    spark = records.sparkSession
    in_training = sampling.in_training(
        "line_no", settings.train_fraction, settings.seed
    )
    training_records = filter_usable_records(records).filter(in_training)

    def build_features(statistics_source: DataFrame) -> DataFrame:
        statistics = compute_full_statistics(statistics_source, settings)
        return stage_model_input(
            build_full_feature_table(records, settings, statistics)
        )

    whole_file, train_only = run_in_parallel(
        spark, build_features, [records, training_records]
    )
    non_weather_cols = tuple(
        name for name in FULL_NUMERIC_FEATURES if name not in WEATHER_FLAGS
    )
    variants = {
        "whole_file": (whole_file, FULL_NUMERIC_FEATURES),
        "train_only": (train_only, FULL_NUMERIC_FEATURES),
        "train_only_no_weather": (train_only, non_weather_cols),
    }
    train_rows = training_records.count()

    def evaluate(variant: str) -> tuple:
        features, numeric_cols = variants[variant]
        model = RidgeModel.fit(features.filter(in_training), numeric_cols)
        scored = model.score(features.filter(~in_training))
        metrics = roc.compute_model_metrics(roc.score_counts(scored)).first()
        return variant, train_rows, metrics.rows_scored, metrics.auc

    rows = run_in_parallel(spark, evaluate, variants, settings.parallel_fits)
    schema = "variant string, train_rows bigint, test_rows bigint, auc double"
    return spark.createDataFrame(rows, schema)
