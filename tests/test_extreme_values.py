"""Test that synthetic finite values outside the float32 range raise errors naming the column."""

import pytest

from offblock.errors import FeatureRangeError
from offblock.plans.baseline import fit_baseline
from offblock.plans.comparison import compare_models
from offblock.plans.diagnostics import leakage_report
from offblock.plans.scoring import DelayScorer
from offblock.settings import Settings
from tests.support.made_up import csv_line, flight, make_learnable_lines

KNOWN_CODES = {"airline": "C0", "origin": "A0", "dest": "A1"}


@pytest.fixture(scope="module")
def records(make_records):
    return make_records(
        [*make_learnable_lines(200), *[csv_line(**KNOWN_CODES, distance="1e39")] * 3]
    )


@pytest.mark.parametrize(
    "job", [fit_baseline, compare_models, DelayScorer.train, leakage_report]
)
def test_training_error_reports_column_and_first_invalid_line(records, job):
    with pytest.raises(FeatureRangeError, match=r"^distance .* line_no 202\.$"):
        job(records, settings=Settings(dev_fraction=1))


def test_extreme_delay_raises_range_error_on_mean_delay_feature(make_records):
    outlier_line = csv_line(origin="ONCE", dep_delay="1e300")
    with pytest.raises(
        FeatureRangeError, match=r"^hist_origin_delay .* line_no 202\.$"
    ):
        DelayScorer.train(make_records([*make_learnable_lines(200), outlier_line]))


def test_scoring_error_reports_column_and_first_invalid_flight(
    make_records, make_table
):
    times = {7: 900.0, 8: -1e300, 9: 1e39}
    planned = [
        flight(**KNOWN_CODES, flight_id=n, crs_dep_time=time)
        for n, time in times.items()
    ]
    scorer = DelayScorer.train(make_records(make_learnable_lines(200)))
    with pytest.raises(FeatureRangeError, match=r"^crs_dep_time .* flight_id 8\.$"):
        scorer.score(make_table("planned_flights", planned))
