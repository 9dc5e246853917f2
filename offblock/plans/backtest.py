"""Expanding-window backtest over the flight history, with yearly retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from offblock.operators import roc
from offblock.operators.categories import CODES_AND_TIME_BIN, Dictionaries
from offblock.operators.cleaning import clean
from offblock.operators.delay_means import ROUTE, delay_totals, roll_up
from offblock.operators.row_features import LABEL, with_label
from offblock.parallel import run_in_parallel
from offblock.plans.features import (
    FlightStatistics,
    build_historical_feature_table,
    require_float_range,
    with_full_calendar,
)
from offblock.plans.scoring import RidgeModel
from offblock.scratch import checkpoint, checkpoint_and_measure, stage
from offblock.settings import DEFAULTS, Settings

_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, skipped_rows bigint, "
    "delayed_share double, mean_prob double, auc double"
)


def yearly_backtest(flights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate each year after the first with a ridge model trained on all earlier years.

    Lookups and dictionaries are also fitted on the earlier years to prevent data leakage. Flights
    with an unseen category are counted as skipped. Flights with an invalid date or numeric value
    are excluded. No model is fitted for a year whose training data has only one class.
    """
    spark, year = flights.sparkSession, col("year")
    dated = with_full_calendar(with_label(clean(flights), settings.delay_threshold))
    by_year = dated.withColumn("year", F.year("flight_date")).drop(
        "fl_date", "flight_date"
    )
    history = stage(by_year, "history", partition_by=["year"]).filter(year.isNotNull())
    # Aggregate once and reuse the totals for every year's lookups.
    totals = checkpoint(delay_totals(history, ["year", *ROUTE]))
    yearly_counts = sorted(
        history.groupBy("year").agg(count("*"), F.sum(LABEL)).collect()
    )

    def run_fold(year_index: int) -> tuple:
        test_year, year_rows, _ = yearly_counts[year_index]
        _, train_rows, delayed_rows = map(sum, zip(*yearly_counts[:year_index]))
        train_routes = roll_up(totals.filter(year < test_year), ROUTE)
        statistics = FlightStatistics.from_totals(
            checkpoint_and_measure(train_routes), "flights", settings
        )
        in_fold = year <= test_year
        fold_routes = roll_up(totals.filter(in_fold), ROUTE)
        features = build_historical_feature_table(
            history.filter(in_fold), fold_routes, statistics, ["year"]
        )
        train = features.filter(year < test_year)
        test = features.filter(year == test_year)
        if 0 < delayed_rows < train_rows:
            require_float_range(features, "flight_id")
            test_rows, *metrics = _evaluate_fold(train, test)
        else:
            scorable = Dictionaries.fit(train, CODES_AND_TIME_BIN).encode(
                test, unseen="skip"
            )
            test_rows, *metrics = (
                *scorable.agg(count("*"), avg(LABEL)).first(),
                None,
                None,
            )
        return test_year, train_rows, test_rows, year_rows - test_rows, *metrics

    folds_largest_first = reversed(range(1, len(yearly_counts)))
    rows = run_in_parallel(spark, run_fold, folds_largest_first, settings.parallel_fits)
    return spark.createDataFrame(sorted(rows), _SCHEMA)


def _evaluate_fold(train: DataFrame, test: DataFrame) -> tuple:
    """Fit a ridge model and return the scored test row count, delay rate, mean score and AUC."""
    model = RidgeModel.fit(train, key="flight_id")
    scored = stage(model.score(test).select(LABEL, "score"), "scores")
    summary = scored.agg(count("*"), avg(LABEL), avg("score")).first()
    return *summary, roc.compute_model_metrics(roc.score_counts(scored)).first().auc
