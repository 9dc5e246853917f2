"""Tests for ridge coefficients, scores and the leakage report against a Newton's method fit."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import year

from offblock.errors import MissingClassError, TableStateError
from offblock.functions.holidays import FEDERAL_HOLIDAYS
from offblock.operators.categories import CODES_AND_TIME_BIN
from offblock.operators.row_features import (
    with_calendar,
    with_label,
    with_time_of_day,
    with_weather_flags,
)
from offblock.operators.sampling import in_training
from offblock.plans.backtest import yearly_backtest
from offblock.plans.features import FULL_NUMERIC_FEATURES, FULL_SLOTS
from offblock.plans.scoring import DelayScorer
from offblock.queries import models, streams
from offblock.queries.feature_tables import (
    FULL_FEATURE_TABLE_SQL,
    PLANNED_FLIGHT_FEATURES_SQL,
)
from offblock.queries.ingest import typed_flight_lines
from offblock.queries.inputs import stage_records, read_usable_flights
from offblock.queries.sampling import balanced_training_set
from offblock.sources.tables import read_table
from tests.support.brute_force import (
    fit_elastic_net_logistic,
    pairwise_auc,
    fit_ridge_logistic,
    sigmoid,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import HEADER, csv_line, flight


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sort_by_frequency(values: pd.Series) -> list:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def slots(
    pdf: pd.DataFrame, train: pd.DataFrame, numeric_cols=FULL_NUMERIC_FEATURES
) -> pd.DataFrame:
    """Build the feature matrix, dropping rows with nulls or categories unseen in ``train``."""
    indexed_cols = {}
    for feature in CODES_AND_TIME_BIN:
        category_index = {
            value: i for i, value in enumerate(sort_by_frequency(train[feature]))
        }
        indexed_cols[feature] = pdf[feature].map(category_index)
    return (
        pd.DataFrame(indexed_cols).join(pdf[list(numeric_cols)]).dropna().astype(float)
    )


def reference_scores(pdf, train, numeric_cols=FULL_NUMERIC_FEATURES) -> pd.Series:
    intercept, coefficients = fit_ridge_logistic(
        slots(train, train, numeric_cols), train.delayed
    )
    return sigmoid(intercept + slots(pdf, train, numeric_cols) @ coefficients)


def with_training_statistics(
    train_mask: pd.Series, raw: pd.DataFrame, features: pd.DataFrame
) -> pd.DataFrame:
    """Recompute mean delays, top airports and congestion from training rows to avoid leakage."""
    leak_free = features.copy()
    train_delay = raw.dep_delay.where(train_mask)
    for level, keys in (("origin", [raw.origin]), ("route", [raw.origin, raw.dest])):
        leak_free[f"hist_{level}_delay"] = (
            train_delay.groupby(keys).transform("mean").fillna(0)
        )
    for role in ("origin", "dest"):
        top_airports = sort_by_frequency(raw[role][train_mask])[:30]
        leak_free[role] = raw[role].where(raw[role].isin(top_airports), "other")
        leak_free[f"{role}_congestion"] = train_mask.groupby(leak_free[role]).transform(
            "sum"
        )
    return leak_free


def test_coefficients_minimise_ridge_objective(spark, data_dir):
    train = run_sql(data_dir, FULL_FEATURE_TABLE_SQL).to_pandas()
    features = slots(train, train).to_numpy()
    stddevs = features.std(axis=0, ddof=1)

    def objective(intercept, coefficients) -> float:
        log_odds = intercept + features @ coefficients
        loss = np.logaddexp(0, log_odds) - train.delayed * log_odds
        return loss.mean() + 0.005 * np.sum((coefficients * stddevs) ** 2)

    intercept_row, *coef_rows = (
        models.logistic_coefficients(spark, data_dir).orderBy("slot").collect()
    )
    assert intercept_row[:3] == (-1, "intercept", None)
    assert [row[:2] for row in coef_rows] == list(enumerate(FULL_SLOTS))
    assert [row.sd for row in coef_rows] == pytest.approx(stddevs)

    coefs = np.array([row.coefficient for row in coef_rows])
    intercept, ref_coefs = fit_ridge_logistic(features, train.delayed)
    assert (
        objective(intercept_row.coefficient, coefs) - objective(intercept, ref_coefs)
        < 1e-6
    )
    assert coefs * stddevs == pytest.approx(ref_coefs * stddevs, abs=0.005)


@pytest.mark.parametrize(
    "query", [models.score_planned_flights, streams.stream_score_flights]
)
def test_planned_flight_scores_match_reference_fit(spark, data_dir, query):
    train = run_sql(data_dir, FULL_FEATURE_TABLE_SQL).to_pandas()
    planned = (
        run_sql(data_dir, PLANNED_FLIGHT_FEATURES_SQL)
        .to_pandas()
        .set_index("flight_id")
    )
    expected = reference_scores(planned, train)

    scores = query(spark, data_dir).toArrow().to_pandas().set_index("flight_id")
    assert len(scores) == len(expected) < len(planned)
    assert scores.prob_delay.to_dict() == pytest.approx(expected.to_dict(), rel=0.01)
    assert (scores.prediction == (scores.prob_delay > 0.5)).all()
    code_cols = ["airline", "origin", "dest"]
    assert scores[code_cols].equals(planned.loc[scores.index, code_cols])


def test_leakage_report_matches_pandas_reference(spark, data_dir):
    split_df = typed_flight_lines(spark, data_dir).withColumn(
        "trains", in_training("line_no")
    )
    raw = split_df.toArrow().to_pandas().set_index("line_no").sort_index()
    full = (
        run_sql(data_dir, FULL_FEATURE_TABLE_SQL)
        .to_pandas()
        .set_index("line_no")
        .sort_index()
    )

    leak_free = with_training_statistics(raw.trains, raw, full)
    non_weather_cols = [
        name for name in FULL_NUMERIC_FEATURES if not name.startswith("is_")
    ]
    variants = {
        "whole_file": (full, FULL_NUMERIC_FEATURES),
        "train_only": (leak_free, FULL_NUMERIC_FEATURES),
        "train_only_no_weather": (leak_free, non_weather_cols),
    }
    report = models.leak_free_evaluation(spark, data_dir).collect()
    assert sorted(row.variant for row in report) == sorted(variants)
    for row in report:
        features, numeric_cols = variants[row.variant]
        scores = reference_scores(
            features[~raw.trains], features[raw.trains], numeric_cols
        )
        assert (row.train_rows, row.test_rows) == (raw.trains.sum(), len(scores))
        expected_auc = pairwise_auc(scores, full.delayed[scores.index])
        assert row.auc == pytest.approx(expected_auc, abs=0.001)


def test_logistic_grid_matches_reference_fits_on_oversampled_data(spark, awkward_dir):
    splits = (
        balanced_training_set(spark, awkward_dir).drop("delayed").toArrow().to_pandas()
    )
    pdf = (
        run_sql(awkward_dir, FULL_FEATURE_TABLE_SQL)
        .to_pandas()
        .merge(splits, on="line_no")
    )
    train = pdf[pdf.part == "train"]
    test = pdf[pdf.part == "test"]
    balanced = train.loc[train.index.repeat(train.copies)].reset_index(drop=True)

    results = models.logistic_grid(spark, awkward_dir).collect()
    assert [row.auc for row in results] == sorted(
        (row.auc for row in results), reverse=True
    )
    assert sorted(row[:2] for row in results) == [
        (0.01, 0),
        (0.01, 0.5),
        (0.1, 0),
        (0.1, 0.5),
    ]
    for row in results:
        intercept, coefs = fit_elastic_net_logistic(
            slots(balanced, balanced), balanced.delayed, *row[:2]
        )
        # Sum per row so identical inputs tie exactly; rounding in a matrix product can break ties.
        scores = sigmoid(
            intercept + (slots(test, balanced) * coefs).apply(math.fsum, axis=1)
        )
        labels = test.delayed[scores.index]
        assert (row.tn + row.fp, row.fn + row.tp) == (
            (labels == 0).sum(),
            (labels == 1).sum(),
        )
        assert row.fp + row.tp == (scores > 0.5).sum()
        assert row.auc == pytest.approx(pairwise_auc(scores, labels), abs=0.002)


def test_backtest_matches_reference_fits_on_prior_years(spark, sample_dir):
    flights_df = with_calendar(
        read_usable_flights(spark, sample_dir), {"holiday_flag": FEDERAL_HOLIDAYS}
    )
    labelled_df = with_label(with_time_of_day(with_weather_flags(flights_df)))
    dated_df = labelled_df.withColumn("year", year("flight_date")).dropna(subset="year")
    raw = dated_df.drop("flight_date").toArrow().to_pandas()

    report = models.yearly_backtest(spark, sample_dir).collect()
    assert [row.test_year for row in report] == sorted(set(raw.year))[1:]
    for row in report:
        train_mask = raw.year < row.test_year
        test_mask = raw.year == row.test_year
        features = with_training_statistics(train_mask, raw, raw)
        scores = reference_scores(features[test_mask], features[train_mask])
        labels = raw.delayed[scores.index]
        assert row[1:4] == (
            train_mask.sum(),
            len(scores),
            test_mask.sum() - len(scores),
        )
        expected = labels.mean(), scores.mean(), pairwise_auc(scores, labels)
        assert row[4:] == pytest.approx(expected, abs=0.001)


def test_backtest_includes_years_without_model_or_test_rows(
    spark, make_table, empty_dir
):
    history = [
        flight(fl_date="2020-1-1"),
        flight(fl_date="2021-1-1", dep_delay=30.0),
        flight(fl_date="2021-1-2", airline="NEW"),
        flight(fl_date="2022-1-1", airline="NEWER"),
        flight(fl_date="2023-2-30"),
        flight(fl_date="2024-1-1", distance=float("nan")),
    ]
    flights_df = make_table(
        "flights", [{**row, "flight_id": n} for n, row in enumerate(history)]
    )
    assert list(map(tuple, yearly_backtest(flights_df).collect())) == [
        (2021, 1, 1, 1, 1.0, None, None),
        (2022, 3, 0, 1, None, None, None),
    ]
    assert models.yearly_backtest(spark, empty_dir).isEmpty()


def test_save_and_load_preserves_scores(spark, awkward_dir, tmp_path):
    scorer = DelayScorer.train(stage_records(spark, awkward_dir))
    scorer.save(str(tmp_path))
    planned_df = read_table(spark, awkward_dir, "planned_flights")
    assert_same_rows(
        DelayScorer.load(spark, str(tmp_path)).score(planned_df),
        scorer.score(planned_df),
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(TableStateError, match="No model"):
        DelayScorer.load(spark, str(tmp_path))


def test_training_on_single_class_raises(make_records):
    with pytest.raises(MissingClassError):
        DelayScorer.train(make_records([HEADER, csv_line()]))
