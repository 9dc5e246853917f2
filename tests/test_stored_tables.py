"""Tests that loads, refreshes and merges are idempotent, including after a crash."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from offblock.errors import TableStateError
from offblock.filesystem import write_bytes
from offblock.plans.history import FlightHistory
from offblock.plans.loading import LoadedFlights
from offblock.plans.stored_means import DelayMeansTable
from offblock.queries.upkeep import MERGE_FLIGHT_FEED_SQL, merge_flight_feed
from offblock.sources.committed import RETAINED_VERSIONS, AppendTable, SnapshotTable
from offblock.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    list_files,
    count_parquet_rows,
    run_sql,
)
from tests.support.made_up import HEADER, csv_line, flight
from tests.support.stops import SimulatedCrash, stop_before_commit

# Synthetic input with a duplicate flight, a repeated header and two malformed lines.
LINES = [
    HEADER,
    csv_line(dep_delay=10),
    csv_line(dep_delay=10),
    HEADER,
    "",
    csv_line(width=13),
]


def test_file_is_loaded_once_regardless_of_name(spark, make_csv, tmp_path):
    assert LoadedFlights(spark, str(tmp_path)).load_file(make_csv(LINES))
    written_files = list_files(tmp_path)
    assert not LoadedFlights(spark, str(tmp_path)).load_file(make_csv(LINES))
    assert list_files(tmp_path) == written_files

    loaded = LoadedFlights(spark, str(tmp_path))
    assert loaded.load_file(make_csv([HEADER, csv_line(dep_delay=None)]))
    assert sorted(row.dep_delay for row in loaded.flights().collect()) == [0, 10, 10]
    rejected = loaded.quarantine().orderBy("line_no").collect()
    assert [row[1:] for row in rejected] == [
        (5, "no_delay_field", ""),
        (6, "too_short", LINES[5]),
    ]


@pytest.mark.parametrize("commit", [1, 2])
def test_rerun_completes_interrupted_load(spark, make_csv, tmp_path, commit):
    path = make_csv(LINES)
    with stop_before_commit(commit), pytest.raises(SimulatedCrash):
        LoadedFlights(spark, str(tmp_path)).load_file(path)
    loaded = LoadedFlights(spark, str(tmp_path))
    assert loaded.flights().isEmpty()
    assert loaded.load_file(path)
    assert (loaded.flights().count(), loaded.quarantine().count()) == (2, 2)


def test_delay_means_count_each_file_exactly_once(
    spark, make_csv, make_table, tmp_path
):
    history_df = make_table(
        "flights", [flight(flight_id=1, dep_delay=60.0, dest="BOS")]
    )
    DelayMeansTable(spark, str(tmp_path)).add_history(history_df)
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        DelayMeansTable(spark, str(tmp_path)).add_file(make_csv(LINES))

    means_table = DelayMeansTable(spark, str(tmp_path))
    assert means_table.add_file(make_csv(LINES))
    assert not means_table.add_file(make_csv(LINES))
    assert not means_table.add_history(history_df)
    assert sorted(map(tuple, means_table.read().collect())) == [
        ("origin", "JFK", "", 1, 3, 20.0),
        ("route", "JFK", "BOS", 1, 0, 60.0),
        ("route", "JFK", "LAX", 0, 3, 20 / 3),
    ]


def test_file_differing_only_in_ignored_field_is_not_a_duplicate(
    spark, make_csv, tmp_path
):
    loaded = LoadedFlights(spark, str(tmp_path))
    assert loaded.load_file(make_csv([HEADER, csv_line()]))
    assert loaded.load_file(make_csv([HEADER, f"{csv_line()}a remark"]))


@pytest.mark.parametrize("steps", ["mmm", "aaa", "ama"])
def test_history_is_independent_of_message_batching_order_and_duplicates(
    spark, awkward_dir, tmp_path, steps
):
    flights_df, feed_df = (
        read_table(spark, awkward_dir, name) for name in ("flights", "flight_feed")
    )
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        FlightHistory(spark, str(tmp_path)).merge_feed(feed_df, start_from=flights_df)

    history = FlightHistory(spark, str(tmp_path))
    history.import_flights(flights_df)
    for step, (min_id, max_id) in zip(steps, ((300, 400), (0, 150), (100, 350))):
        apply_feed = {"m": history.merge_feed, "a": history.append_feed}[step]
        apply_feed(feed_df.filter(col("message_id").between(min_id, max_id)))
    assert_same_rows(history.read(), run_sql(awkward_dir, MERGE_FLIGHT_FEED_SQL))


def test_batch_merge_writes_each_flight_once_and_rerun_is_noop(
    spark, awkward_dir, tmp_path
):
    flight_count = merge_flight_feed(spark, awkward_dir, str(tmp_path)).count()
    written_files = list_files(tmp_path)
    assert count_parquet_rows(written_files) == flight_count
    merge_flight_feed(spark, awkward_dir, str(tmp_path))
    assert list_files(tmp_path) == written_files


def test_compacted_history_preserves_rows_and_ignores_stale_reports(
    spark, awkward_dir, tmp_path
):
    flights_df, feed_df = (
        read_table(spark, awkward_dir, name) for name in ("flights", "flight_feed")
    )
    history = FlightHistory(spark, str(tmp_path / "live"))
    history.import_flights(flights_df)
    history.append_feed(feed_df)
    compacted = history.compact_into(str(tmp_path / "compact"))
    compacted.append_feed(feed_df.filter("message_id < 100"))
    assert_same_rows(compacted.read(), history.read())
    with pytest.raises(TableStateError, match="already holds"):
        history.compact_into(str(tmp_path / "compact"))


def test_import_after_feed_merge_raises(spark, awkward_dir, tmp_path):
    history = FlightHistory(spark, str(tmp_path))
    history.merge_feed(read_table(spark, awkward_dir, "flight_feed"))
    with pytest.raises(TableStateError, match="import comes first"):
        history.import_flights(read_table(spark, awkward_dir, "flights"))


def test_concurrent_write_conflict_raises_and_table_stays_readable(spark, tmp_path):
    slow_writer, quick_writer = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )

    def write_with_concurrent_commit(*args):
        write_bytes(*args)
        with mock.patch("offblock.filesystem.write_bytes", write_bytes):
            quick_writer.replace(spark.range(1), "quick")

    with mock.patch("offblock.filesystem.write_bytes", write_with_concurrent_commit):
        with pytest.raises(TableStateError, match="Another writer"):
            slow_writer.replace(spark.range(2), "slow")
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert (table.read().count(), table.has("quick"), table.has("slow")) == (
        1,
        True,
        False,
    )


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(0), "earlier")
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in range(RETAINED_VERSIONS + 2):
        table.replace(spark.range(version), str(version))
        assert table.ends_with(str(version))
    assert table.read().count() == RETAINED_VERSIONS + 1
    labels = {folder.stem.removeprefix("data-") for folder in tmp_path.glob("data-*")}
    assert labels == {"earlier", *map(str, range(2, RETAINED_VERSIONS + 2))}


def test_label_with_path_traversal_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )
