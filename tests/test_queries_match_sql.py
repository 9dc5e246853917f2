"""Tests that each query with reference SQL returns the same rows as that SQL."""

import inspect

import pytest

from offblock.queries import (
    delay_history,
    encoding,
    evaluation,
    feature_tables,
    ingest,
    reports,
    streams,
    upkeep,
)
from offblock.queries.catalog import TOPICS, discover_queries
from tests.support.compare import assert_same_rows, run_sql


def get_reference_sql(query) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


SQL = {
    **{
        query: get_reference_sql(query)
        for query in discover_queries(*TOPICS).values()
        if get_reference_sql(query)
    },
    streams.stream_csv_ingest: ingest.TYPED_FLIGHT_LINES_SQL,
    streams.stream_route_mean_delay: delay_history.ROUTE_MEAN_DELAY_SQL,
    streams.stream_merge_flight_feed: upkeep.MERGE_FLIGHT_FEED_SQL,
    streams.stream_daily_origin_delay: streams.DAILY_ORIGIN_DELAY_SQL,
    streams.stream_attach_delay_history: delay_history.ATTACH_DELAY_HISTORY_SQL,
    streams.stream_confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
}

SIZE_ADAPTIVE_QUERIES = [
    delay_history.attach_delay_history,
    delay_history.prior_delay_history,
    encoding.category_index,
    encoding.index_skip_unseen,
    encoding.one_hot_encode,
    evaluation.metrics_by_airline,
    evaluation.roc_curve,
    feature_tables.full_feature_table,
    reports.airline_delay_ranking,
    reports.delay_exploration_report,
    streams.stream_attach_delay_history,
    upkeep.merge_flight_feed,
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL[query]))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", SIZE_ADAPTIVE_QUERIES)
def test_strategy_for_large_tables_matches_sql(spark, awkward_dir, query):
    assert_same_rows(query(spark, awkward_dir), run_sql(awkward_dir, SQL[query]))
