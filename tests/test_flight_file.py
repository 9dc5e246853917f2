"""Test CSV file ingestion and validation. The malformed lines are synthetic."""

import gzip

import pytest

from offblock.errors import MalformedFileError
from offblock.operators import file_checks
from offblock.operators.ingest import fingerprint, filter_usable_records
from offblock.sources import flight_file
from tests.support.compare import assert_same_rows
from tests.support.made_up import HEADER, csv_line

LINES = [
    HEADER,
    csv_line(airline='"Air, ""Österreich"""'),
    csv_line(width=28),
    HEADER,
    csv_line(dep_delay="NA"),
    "",
    csv_line(crs_dep_time="noon", distance="far"),
    csv_line(distance="inf"),
    csv_line(width=40, weather="fog"),
]


def test_file_and_table_sources_produce_same_records(spark, make_csv, make_records):
    assert_same_rows(
        flight_file.read_records(spark, make_csv(LINES)), make_records(LINES)
    )


def test_rejected_lines_report_first_validation_error(make_records):
    rejected_df = file_checks.rejected_lines(make_records(LINES)).orderBy("line_no")
    assert [tuple(row) for row in rejected_df.collect()] == [
        (3, "too_short", 28, True, LINES[2]),
        (5, "bad_delay", 32, False, LINES[4]),
        (6, "no_delay_field", 0, False, ""),
        (7, "bad_time", 32, True, LINES[6]),
        (8, "bad_distance", 32, True, LINES[7]),
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_lines_are_numbered_across_splits(
    spark, configure, monkeypatch, make_csv, broadcast_bytes
):
    monkeypatch.setattr(flight_file, "_MAX_BROADCAST_SHIFT_BYTES", broadcast_bytes)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    lines = [HEADER, *(csv_line(distance=line_no) for line_no in range(2, 401))]
    path = make_csv(lines)
    flights = filter_usable_records(flight_file.read_records(spark, path)).collect()
    assert sorted((row.line_no, row.distance) for row in flights) == [
        (n, n) for n in range(2, 401)
    ]
    assert flight_file.read_first_lines(spark, path, 100) == lines[:100]


def test_directory_is_read_in_filename_order_regardless_of_size_or_encoding(
    spark, tmp_path
):
    (tmp_path / "0 empty.csv").write_text("")
    (tmp_path / "0 empty.csv.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "1 small.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{csv_line(distance=2)}".encode()
    )
    large_file_lines = [
        HEADER,
        *(csv_line(distance=line_no) for line_no in range(4, 300)),
    ]
    (tmp_path / "2 large.csv.gz").write_bytes(
        gzip.compress("\n".join(large_file_lines).encode())
    )
    flights = filter_usable_records(
        flight_file.read_records(spark, str(tmp_path), strict=True)
    ).collect()
    assert sorted(row.line_no for row in flights) == [2, *range(4, 300)]
    assert all(row.line_no == row.distance for row in flights)
    assert (
        flight_file.read_first_lines(spark, str(tmp_path))[2:] == large_file_lines[:3]
    )


def test_empty_file_has_no_records(spark, make_csv):
    assert flight_file.read_records(spark, make_csv([]), strict=True).count() == 0


def test_first_line_is_always_treated_as_header(make_records):
    records = make_records([csv_line(), csv_line(dep_delay=5), csv_line()])
    assert [row.line_no for row in filter_usable_records(records).collect()] == [2]


def test_strict_mode_reports_line_of_first_fatal_error(spark, make_csv):
    with pytest.raises(MalformedFileError, match=r"Line 5 .*bad_delay"):
        flight_file.read_records(spark, make_csv(LINES), strict=True)


def test_strict_mode_allows_non_fatal_errors(make_records):
    summary = file_checks.file_summary(make_records(LINES[:4]), strict=True).first()
    assert tuple(summary) == (2, 1, 1, 0, None, True)


def test_field_quality_counts_every_data_line_once_per_field(spark, make_csv):
    report_df = file_checks.field_quality(
        flight_file.read_fields(spark, make_csv(LINES))
    )
    counts = {row.field: tuple(row)[2:] for row in report_df.collect()}
    assert counts["distance"] == (1, 0, 2, 4)
    assert counts["weather"] == (2, 0, 1, 4)
    assert {sum(field_counts) for field_counts in counts.values()} == {7}


def test_fingerprint_depends_on_content_not_partitioning(make_records):
    records = make_records(LINES)
    assert fingerprint(records) == fingerprint(records.repartition(5))
    assert fingerprint(records) != fingerprint(
        make_records([*LINES, LINES[1], LINES[1]])
    )
