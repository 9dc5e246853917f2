"""Tests for the baseline job, evaluated on its held-out test set."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from offblock.errors import MissingClassError
from offblock.operators.sampling import in_training
from offblock.plans.baseline import fit_baseline, run_baseline
from offblock.plans.features import (
    BASELINE_NUMERIC_FEATURES,
    build_baseline_feature_table,
)
from offblock.queries import models
from offblock.queries.feature_tables import BASELINE_FEATURE_TABLE_SQL
from offblock.queries.inputs import stage_records
from offblock.queries.sampling import dev_main_sizes, dev_main_split
from tests.support.brute_force import assert_binomial, pairwise_auc
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import HEADER, csv_line
from tests.support.mllib import build_one_hot_stages


@pytest.fixture(scope="module")
def run(spark, large_sample_dir):
    return fit_baseline(stage_records(spark, large_sample_dir))


def test_held_out_probabilities_are_calibrated_and_outperform_departure_time(run):
    dep_times = run.lines.select("line_no", "crs_dep_time")
    test_pdf = run.predictions().join(dep_times, "line_no").toArrow().to_pandas()
    assert len(test_pdf) > 2000
    assert test_pdf.prob_delay.mean() == pytest.approx(
        test_pdf.delayed.mean(), abs=0.05
    )
    dep_time_auc = pairwise_auc(test_pdf.crs_dep_time, test_pdf.delayed)
    assert pairwise_auc(test_pdf.prob_delay, test_pdf.delayed) > dep_time_auc


def test_scores_match_reference_mllib_pipeline(run):
    stages = [
        *build_one_hot_stages(BASELINE_NUMERIC_FEATURES),
        LogisticRegression(labelCol="delayed", maxIter=20),
    ]
    features = build_baseline_feature_table(run.lines.where("part = 'dev'"))
    model = Pipeline(stages=stages).fit(features.where(in_training("line_no")))
    held_out = model.transform(features.where(~in_training("line_no"))).collect()
    expected = {row.line_no: row.probability[1] for row in held_out}
    scores = dict(run.scored.select("line_no", "score").collect())
    assert scores == pytest.approx(expected, abs=1e-6)


def test_report_preview_and_confusion_matrix_are_consistent(run):
    test_pdf = run.scored.toArrow().to_pandas()
    report = run.report().first()
    assert report.auc == round(pairwise_auc(test_pdf.score, test_pdf.delayed), 4)
    confusion_counts = [report.tn, report.fp, report.fn, report.tp]
    assert [
        row["count"] for row in run.confusion_matrix().collect()
    ] == confusion_counts
    assert run.sample_sizes().collect() == [
        ("dev", report.dev_lines),
        ("main", report.main_lines),
    ]
    assert [row.line_no for row in run.preview().collect()] == sorted(test_pdf.line_no)[
        :20
    ]


def test_assigns_every_edge_case_flight_to_its_split(spark, awkward_dir):
    result = models.baseline_delay_prediction(spark, awkward_dir)
    common_cols = ["line_no", "airline", "delayed"]
    expected = run_sql(awkward_dir, BASELINE_FEATURE_TABLE_SQL).select(common_cols)
    assert_same_rows(result.select(common_cols), expected)

    result_pdf = result.toArrow().to_pandas()
    splits = result_pdf.line_no.map(dict(dev_main_split(spark, awkward_dir).collect()))
    assert ((result_pdf.part == "main") == (splits == "main")).all()
    assert_binomial((result_pdf.part == "train").sum(), (splits == "dev").sum(), 0.7)
    for column in ("origin", "dest", "prob_delay", "prediction"):
        assert (result_pdf[column].notna() == (result_pdf.part == "test")).all()

    report = models.baseline_evaluation_report(spark, awkward_dir).first()
    sizes = dict(dev_main_sizes(spark, awkward_dir).collect())
    assert report[:3] == (sizes["dev"] + sizes["main"], sizes["dev"], sizes["main"])
    assert report.test_rows == (result_pdf.part == "test").sum()
    assert report.tp == ((result_pdf.delayed == 1) & (result_pdf.prediction == 1)).sum()


def test_input_without_delays_raises_missing_class_error(spark, make_csv):
    with pytest.raises(MissingClassError, match="0 delayed"):
        run_baseline(spark, make_csv([HEADER, *[csv_line()] * 50]))
