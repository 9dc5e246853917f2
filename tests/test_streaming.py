"""Tests for streaming queries across micro-batches, crashes and restarts."""

import shutil
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from offblock.plans.history import FlightHistory
from offblock.plans.loading import LoadedFlights
from offblock.plans.scoring import DelayScorer
from offblock.queries.delay_history import (
    ATTACH_DELAY_HISTORY_SQL,
    ROUTE_MEAN_DELAY_SQL,
)
from offblock.queries.evaluation import CONFUSION_MATRIX_SQL
from offblock.queries.ingest import REJECTED_LINES_SQL, TYPED_FLIGHT_LINES_SQL
from offblock.queries.inputs import stage_records
from offblock.queries.streams import DAILY_ORIGIN_DELAY_SQL
from offblock.queries.upkeep import MERGE_FLIGHT_FEED_SQL
from offblock.sources.flight_file import stream_lines
from offblock.sources.tables import read_table, stream_table
from offblock.streaming import confusion, feed, ingest, planned, route_means
from offblock.streaming.destination import Destination
from tests.support.compare import (
    assert_same_rows,
    list_files,
    get_executed_plan,
    count_parquet_rows,
    run_sql,
)
from tests.support.made_up import HEADER, add_file, csv_line, flight
from tests.support.stops import SimulatedCrash, stop_before_commit


@pytest.fixture
def destination(tmp_path) -> Destination:
    return Destination.under(str(tmp_path / "stream"))


@pytest.fixture
def in_three_batches(spark, awkward_dir):
    return lambda table: stream_table(spark, awkward_dir, table, files_per_batch=1)


def crash_and_resume(start, commit: int) -> None:
    with stop_before_commit(commit), pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        start().awaitTermination()
    start().awaitTermination()


def crash_in_second_batch(start, stream_df) -> None:
    is_second_file = col("_metadata.file_name") == "part-001.parquet"
    failing_df = stream_df.filter(
        assert_true(~is_second_file, "stopped on purpose").isNull()
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        start(failing_df).awaitTermination()


def replay_last_batch(start, destination: Destination) -> None:
    """Replay the last batch, simulating a crash between the sink write and checkpoint commit."""
    commits_dir = Path(destination.checkpoint_path, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    start().awaitTermination()


def test_ingest_recovers_from_crash(spark, awkward_dir, in_three_batches, destination):
    def start():
        return ingest.start_ingest(
            in_three_batches("flight_lines"), HEADER, destination
        )

    crash_and_resume(start, commit=4)
    replay_last_batch(start, destination)
    loaded = LoadedFlights(spark, destination.table_path)
    typed = run_sql(awkward_dir, TYPED_FLIGHT_LINES_SQL)
    assert_same_rows(loaded.flights().drop("delivery"), typed)
    rejected = run_sql(awkward_dir, REJECTED_LINES_SQL).select(
        ["line_no", "reason", "line_text"]
    )
    assert_same_rows(loaded.quarantine().drop("delivery"), rejected)


def test_two_text_streams_can_write_to_same_table(spark, make_csv, tmp_path):
    table_path = str(tmp_path / "table")
    for airline in ("AA", "B6"):
        input_dir = Path(make_csv([HEADER, csv_line(airline=airline)])).parent
        destination = Destination(table_path, str(tmp_path / airline))
        ingest.start_ingest(
            stream_lines(spark, str(input_dir)), HEADER, destination
        ).awaitTermination()
    flights_df = LoadedFlights(spark, table_path).flights()
    assert sorted(row.airline for row in flights_df.collect()) == ["AA", "B6"]


def test_route_means_recover_from_crash(
    spark, awkward_dir, in_three_batches, destination
):
    def start():
        return route_means.start_route_means(in_three_batches("flights"), destination)

    crash_and_resume(start, commit=2)
    replay_last_batch(start, destination)
    means_df = route_means.route_means_table(spark, destination.table_path).read()
    assert_same_rows(means_df, run_sql(awkward_dir, ROUTE_MEAN_DELAY_SQL))


def test_confusion_matrix_recovers_from_crash(
    spark, awkward_dir, in_three_batches, destination
):
    def start():
        scores_df = in_three_batches("flight_scores")
        flights_df = read_table(spark, awkward_dir, "flights")
        return confusion.start_confusion_matrix(scores_df, flights_df, destination)

    crash_and_resume(start, commit=2)
    replay_last_batch(start, destination)
    matrix_df = confusion.confusion_table(spark, destination.table_path).read()
    assert_same_rows(matrix_df, run_sql(awkward_dir, CONFUSION_MATRIX_SQL))


def test_outcome_scan_prunes_partitions_despite_outlier_ids(spark, make_table):
    flights_df = make_table("flights", [flight(flight_id=n) for n in range(2000)])
    ids = [*range(1010, 1020), 70_000_000, -5]
    scores_df = make_table(
        "flight_scores", [{"flight_id": n, "model_id": 1} for n in ids]
    )
    outcomes_df = confusion.OutcomeRanges.of(flights_df, flights_per_range=100).around(
        scores_df
    )
    assert "PartitionFilters: [id_range" in get_executed_plan(outcomes_df)
    scanned_ids = {row.flight_id for row in outcomes_df.collect()}
    assert scanned_ids >= set(ids[:10])
    assert len(scanned_ids) <= 210


def test_feed_merge_recovers_from_crash(
    spark, awkward_dir, in_three_batches, destination
):
    def start(reports_df=None):
        return feed.start_feed_merge(
            reports_df or in_three_batches("flight_feed"), destination
        )

    path = destination.table_path
    FlightHistory(spark, path).import_flights(read_table(spark, awkward_dir, "flights"))
    crash_in_second_batch(start, in_three_batches("flight_feed"))
    start().awaitTermination()
    replay_last_batch(start, destination)
    assert_same_rows(
        FlightHistory(spark, path).read(), run_sql(awkward_dir, MERGE_FLIGHT_FEED_SQL)
    )


def test_daily_delays_recover_from_crash(
    spark, awkward_dir, in_three_batches, destination
):
    def start(reports_df=None):
        stream_df = reports_df or in_three_batches("flight_feed")
        return feed.start_daily_origin_delay(stream_df, destination)

    crash_in_second_batch(start, in_three_batches("flight_feed"))
    crash_between_writes = mock.patch.object(
        feed, "_daily_figures", side_effect=SimulatedCrash("on purpose")
    )
    with crash_between_writes, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        start().awaitTermination()
    start().awaitTermination()
    replay_last_batch(start, destination)
    daily_df = feed.read_daily_delays(spark, destination.table_path)
    assert_same_rows(daily_df, run_sql(awkward_dir, DAILY_ORIGIN_DELAY_SQL))


@pytest.mark.parametrize(
    ("start", "rows_written"),
    [(feed.start_feed_merge, 1), (feed.start_daily_origin_delay, 4)],
)
def test_single_correction_with_dense_ids_has_low_write_amplification(
    spark, tmp_path, destination, start, rows_written
):
    def process_reports(reports: list[dict]) -> set:
        add_file(tmp_path, "flight_feed", reports)
        start(
            stream_table(spark, str(tmp_path), "flight_feed"), destination
        ).awaitTermination()
        return list_files(destination.table_path)

    days = [f"2023-{1 + n % 12}-{1 + n % 25}" for n in range(3000)]
    files_before = process_reports(
        [flight(message_id=n, flight_id=n, fl_date=day) for n, day in enumerate(days)]
    )
    files_after = process_reports(
        [flight(message_id=3000, flight_id=1500, fl_date="2023-7-4")]
    )
    assert files_before <= files_after
    assert count_parquet_rows(files_after - files_before) == rows_written


def test_running_stream_fully_retracts_superseded_reports(spark, tmp_path):
    destination = Destination.under(
        str(tmp_path / "stream"), interval="100 milliseconds"
    )
    add_file(tmp_path, "flight_feed", [])
    reports_df = stream_table(spark, str(tmp_path), "flight_feed")
    query = feed.start_daily_origin_delay(reports_df, destination)

    def process_report(
        message_id: int, hour: int, flight_id: int = 1, **fields
    ) -> list[tuple]:
        reported_at = datetime(2025, 1, 1, hour)
        report = flight(
            message_id=message_id,
            flight_id=flight_id,
            reported_at=reported_at,
            **fields,
        )
        add_file(tmp_path, "flight_feed", [{**report, "received_at": reported_at}])
        query.processAllAvailable()
        daily_df = feed.read_daily_delays(spark, destination.table_path)
        return sorted(map(tuple, daily_df.collect()))

    try:
        jfk_row = (date(2023, 3, 5), "JFK", 1, 0, 0.1)
        assert process_report(1, hour=1, flight_id=2, dep_delay=0.1) == [jfk_row]
        assert process_report(2, hour=5, dep_delay=1e300) == [
            (*jfk_row[:2], 2, 1, 5e299)
        ]
        bos_row = (date(2023, 3, 6), "BOS", 1, 0, 0.0)
        assert process_report(3, hour=6, fl_date="2023-3-6", origin="BOS") == [
            jfk_row,
            bos_row,
        ]
        assert process_report(4, hour=2, dep_delay=99.0) == [jfk_row, bos_row]
        assert process_report(5, hour=7, fl_date="cancelled") == [jfk_row]
    finally:
        query.stop()


def test_daily_stream_resumes_from_compacted_table(spark, tmp_path):
    def process_report(
        sink: Destination, message_id: int, flight_id: int, **fields
    ) -> None:
        reported_at = datetime(2025, 1, 1, message_id)
        report = flight(
            message_id=message_id,
            flight_id=flight_id,
            reported_at=reported_at,
            **fields,
        )
        add_file(tmp_path, "flight_feed", [{**report, "received_at": reported_at}])
        reports_df = stream_table(spark, str(tmp_path), "flight_feed")
        feed.start_daily_origin_delay(reports_df, sink).awaitTermination()

    def read_aggregates(sink: Destination) -> list[tuple]:
        return sorted(
            row[1:] for row in feed.read_daily_delays(spark, sink.table_path).collect()
        )

    original_sink = Destination.under(str(tmp_path / "stream"))
    compacted_sink = Destination(
        str(tmp_path / "compacted"), original_sink.checkpoint_path
    )
    process_report(original_sink, 1, flight_id=1, dep_delay=30.0)
    process_report(original_sink, 2, flight_id=1, dep_delay=20.0, origin="BOS")
    feed.compact_daily_delays(
        spark, original_sink.table_path, compacted_sink.table_path
    )
    assert (
        read_aggregates(compacted_sink)
        == read_aggregates(original_sink)
        == [("BOS", 1, 1, 20.0)]
    )
    assert spark.read.parquet(f"{compacted_sink.table_path}/winners").count() == 1

    process_report(compacted_sink, 3, flight_id=2, dep_delay=4.0, origin="BOS")
    assert read_aggregates(compacted_sink) == [("BOS", 2, 1, 12.0)]
    process_report(compacted_sink, 4, flight_id=1, dep_delay=1.0)
    assert read_aggregates(compacted_sink) == [("BOS", 1, 0, 4.0), ("JFK", 1, 0, 1.0)]


def test_delay_history_recovers_from_crash(
    spark, awkward_dir, in_three_batches, destination
):
    def start():
        history_df = read_table(spark, awkward_dir, "flights")
        stream_df = in_three_batches("planned_flights")
        return planned.start_delay_history(stream_df, history_df, destination)

    crash_and_resume(start, commit=2)
    replay_last_batch(start, destination)
    expected = run_sql(awkward_dir, ATTACH_DELAY_HISTORY_SQL)
    enriched_df = planned.enriched_table(spark, destination.table_path).read()
    assert_same_rows(enriched_df.select(expected.column_names), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_is_distributed_across_tasks(
    spark, configure, make_table, tmp_path, destination
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.files.minPartitionNum", 16)
    for file_index in range(16):
        hub_flights = [
            flight(flight_id=1000 * file_index + n, origin="HUB") for n in range(1000)
        ]
        add_file(tmp_path, "planned_flights", hub_flights)
    history_df = make_table("flights", [flight(flight_id=1, origin="HUB")])
    stream_df = stream_table(spark, str(tmp_path), "planned_flights")
    planned.start_delay_history(stream_df, history_df, destination).awaitTermination()

    rows_per_task = [
        count_parquet_rows({file}) for file in list_files(destination.table_path)
    ]
    assert sum(rows_per_task) == 16_000
    assert max(rows_per_task) <= 5000


def test_scoring_reuses_saved_model_after_restart(
    spark, awkward_dir, tmp_path, destination
):
    scorer = DelayScorer.train(stage_records(spark, awkward_dir))
    single_use_scorer = iter([scorer])
    input_dir = tmp_path / "planned_flights.parquet"
    input_dir.mkdir()
    for file in sorted(Path(awkward_dir, input_dir.name).iterdir()):
        shutil.copy(file, input_dir)
        stream_df = stream_table(spark, str(tmp_path), "planned_flights")
        planned.start_scoring(
            stream_df,
            str(tmp_path / "model"),
            destination,
            train=lambda: next(single_use_scorer),
        ).awaitTermination()

    expected_df = scorer.score(read_table(spark, awkward_dir, "planned_flights"))
    assert_same_rows(
        planned.scored_table(spark, destination.table_path).read(), expected_df
    )
