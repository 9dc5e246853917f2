"""Models trained from raw lines. See ``offblock.plans`` for equivalents that take a CSV path."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.grids import BoostedGrid, ForestGrid, Grid, LogisticGrid
from offblock.operators.ingest import get_header, parse_records, drop_header
from offblock.plans import backtest, diagnostics
from offblock.plans.baseline import BaselineRun, fit_baseline
from offblock.plans.comparison import compare_models
from offblock.plans.features import build_full_feature_table, stage_model_input
from offblock.plans.holdout import prepare_holdout
from offblock.plans.scoring import DelayScorer
from offblock.queries.inputs import stage_records
from offblock.sources.tables import read_table


def baseline_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights from the baseline job, with delay probabilities for the test set."""
    return _run_baseline(spark, data_dir).all_flights()


def baseline_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the baseline job in one row: sample sizes, confusion counts and AUC."""
    return _run_baseline(spark, data_dir).report()


def baseline_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's first 20 test predictions for inspection."""
    return _run_baseline(spark, data_dir).preview()


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix on the test set."""
    return _run_baseline(spark, data_dir).confusion_matrix()


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: evaluate twelve models on one balanced holdout, ranked per family."""
    return compare_models(stage_records(spark, data_dir)).results


def logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main job's four logistic regressions by descending AUC."""
    return _build_leaderboard(spark, data_dir, LogisticGrid())


def random_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main job's four random forests by descending AUC."""
    return _build_leaderboard(spark, data_dir, ForestGrid())


def gbt_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main job's four gradient-boosted models by descending AUC."""
    return _build_leaderboard(spark, data_dir, BoostedGrid())


def score_planned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay risk for planned flights with a ridge model trained on the full dataset."""
    scorer = DelayScorer.train(stage_records(spark, data_dir))
    return scorer.score(read_table(spark, data_dir, "planned_flights"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of the ridge model used by ``score_planned_flights``."""
    features = stage_model_input(
        build_full_feature_table(stage_records(spark, data_dir))
    )
    return diagnostics.logistic_coefficients(features)


def leak_free_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much test AUC comes from full-dataset mean delays and from the weather flags."""
    return diagnostics.leakage_report(stage_records(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a ridge model on each year of flights, retraining at the start of every year."""
    return backtest.yearly_backtest(read_table(spark, data_dir, "flights"))


def gbt_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss for each of 100 boosting rounds, to tune the tree count."""
    return diagnostics.boosting_curve(prepare_holdout(stage_records(spark, data_dir)))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 features by importance in the main job's largest random forest."""
    return diagnostics.forest_importance(
        prepare_holdout(stage_records(spark, data_dir))
    )


def _run_baseline(spark: SparkSession, data_dir: str) -> BaselineRun:
    # Skip staging so that sampling precedes parsing and training parses only 20% of the lines.
    lines = read_table(spark, data_dir, "flight_lines")
    header = get_header(lines)
    return fit_baseline(
        parse_records(lines, header), line_numbers=drop_header(lines, header)
    )


def _build_leaderboard(spark: SparkSession, data_dir: str, grid: Grid) -> DataFrame:
    return compare_models(stage_records(spark, data_dir), [grid]).leaderboard(
        grid.family
    )
