import os
from pathlib import Path

import pytest

from offblock.operators.ingest import get_header, parse_records
from offblock.scratch import stage
from offblock.session import build_session
from offblock.sources.tables import SCHEMAS, read_table
from tests.support import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "offblock-tests",
        {
            # Retry a failed task once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure):
    """Force the large-table code paths by disabling auto-broadcast and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        made_up.add_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def make_table(spark, tmp_path_factory):
    """Return a factory that writes rows to the named flight table and reads it as a DataFrame."""

    def _make_table(table_name: str, rows: list[dict]):
        data_dir = tmp_path_factory.mktemp(table_name)
        made_up.add_file(data_dir, table_name, rows)
        return read_table(spark, str(data_dir), table_name)

    return _make_table


@pytest.fixture(scope="session")
def make_records(make_table):
    """Return a factory that parses CSV lines, treating the first line as the header."""

    def _make_records(lines: list[str]):
        rows = [
            {"line_no": n, "line_text": line} for n, line in enumerate(lines, start=1)
        ]
        lines_df = make_table("flight_lines", rows)
        return stage(parse_records(lines_df, get_header(lines_df)), "records")

    return _make_records


@pytest.fixture(scope="session")
def make_csv(tmp_path_factory):
    """Return a factory that writes lines to a temporary CSV file and returns its path."""

    def _make_csv(lines: list[str]) -> str:
        path = tmp_path_factory.mktemp("csv") / "flights.csv"
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return str(path)

    return _make_csv
