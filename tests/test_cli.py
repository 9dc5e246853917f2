"""End-to-end tests for CLI commands, from CSV input to console and file output."""

import pytest

from offblock.cli import main
from offblock.plans.history import FlightHistory
from offblock.queries.upkeep import MERGE_FLIGHT_FEED_SQL
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import (
    HEADER,
    add_file,
    csv_line,
    flight,
    make_learnable_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def csv(make_csv) -> str:
    # The last line is intentionally malformed.
    return make_csv([*make_learnable_lines(1500), csv_line(dep_delay="NA")])


@pytest.fixture
def run(capsys):
    def run_command(*argv) -> str:
        assert main([str(arg) for arg in argv]) == 0
        return capsys.readouterr().out

    return run_command


def test_check_prints_first_lines_and_validation_errors(run, csv):
    stdout = run("check", csv)
    assert stdout.startswith(HEADER)
    assert "bad_delay" in stdout


def test_strict_mode_reports_malformed_file_on_stderr(capsys, csv):
    assert main(["compare", csv, "--strict"]) == 1
    assert "Line 1502" in capsys.readouterr().err


def test_explore_writes_one_table_per_chart(spark, run, csv, tmp_path):
    run("explore", csv, "--output", tmp_path)
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert row_counts == {
        "route": 20,
        "origin": 5,
        "airline": 6,
        "hour": 24,
        "month": 12,
    }


def test_baseline_prints_twenty_predictions_and_metrics(run, csv):
    stdout = run("baseline", csv)
    assert stdout.count("|C") == 20
    assert all(
        section in stdout for section in ("sample_sizes", "auc", "confusion_matrix")
    )


def test_baseline_writes_all_predictions(spark, run, csv, tmp_path):
    run("baseline", csv, "--dev-fraction", "1", "--output", tmp_path)
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert (report.dev_lines, report.main_lines) == (1501, 0)
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == report.test_rows
    assert report.auc > 0.7


def test_compare_runs_only_selected_families_and_hyperparameters(run, csv):
    stdout = run(
        "compare", csv, "--families", "logistic", "--logistic-reg-param", "0.03"
    )
    assert (stdout.count("\n|0.03 "), stdout.count("\n|0.1 ")) == (2, 0)
    assert "elastic_net_param" in stdout
    assert "max_depth" not in stdout


def test_train_then_score(spark, run, csv, tmp_path):
    planned = [
        flight(flight_id=1, airline="C0", origin="A0", dest="A1", crs_dep_time=600.0),
        flight(flight_id=2, airline="C0", origin="A0", dest="A1", crs_dep_time=2100.0),
    ]
    add_file(tmp_path, "planned_flights", planned)
    model_path = tmp_path / "model"
    run("train", csv, "--model", model_path)
    run(
        "score",
        tmp_path / "planned_flights.parquet",
        "--model",
        model_path,
        "--output",
        tmp_path,
    )
    morning, evening = (
        spark.read.parquet(str(tmp_path / "scores")).orderBy("flight_id").collect()
    )
    assert morning.prob_delay < evening.prob_delay


@pytest.mark.parametrize("command", ["load", "refresh-means"])
def test_duplicate_batch_is_reported_as_no_op(run, csv, tmp_path, command):
    assert "nothing changed" not in run(command, csv, "--table", tmp_path)
    assert "nothing changed" in run(command, csv, "--table", tmp_path)


def test_merge_feed(spark, run, awkward_dir, tmp_path):
    feed, flights = (
        f"{awkward_dir}/{name}.parquet" for name in ("flight_feed", "flights")
    )
    run("merge-feed", feed, "--table", tmp_path, "--start-from", flights)
    merged_df = FlightHistory(spark, str(tmp_path)).read()
    assert_same_rows(merged_df, run_sql(awkward_dir, MERGE_FLIGHT_FEED_SQL))


def test_rejects_out_of_range_setting(capsys, csv):
    assert main(["baseline", csv, "--train-fraction", "70"]) == 1
    assert "train_fraction" in capsys.readouterr().err


def test_query_runs_by_name(run, awkward_dir):
    assert "HUB" in run("query", "top_airports", awkward_dir)


def test_stream_ingests_only_new_files(run, tmp_path):
    for flight_id, delay in ((1, 10.0), (2, 25.0)):
        add_file(tmp_path, "flights", [flight(flight_id=flight_id, dep_delay=delay)])
        stdout = run(
            "stream", "stream_route_mean_delay", tmp_path, "--table", tmp_path / "means"
        )
    assert "|JFK|LAX|2|17.5|" in stdout.replace(" ", "")


def test_reports_missing_input_and_preserves_existing_output(capsys, csv, tmp_path):
    assert main(["explore", str(tmp_path / "absent.csv")]) == 1
    assert "PATH_NOT_FOUND" in capsys.readouterr().err
    existing_output = tmp_path / "route"
    existing_output.write_text("keep me")
    assert main(["explore", csv, "--output", str(tmp_path)]) == 1
    assert existing_output.read_text() == "keep me"
