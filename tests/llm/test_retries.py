"""Tests that results are unchanged when each Python task fails once after emitting its output."""

import pytest
from pyspark import TaskContext

from offblock.llm import queries
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_token_ids,
        queries.ppm_scores,
        queries.simhash_duplicates,
        queries.embedding_duplicates,
    ],
)
def test_task_retries_are_idempotent(spark, odd_corpus, monkeypatch, configure, query):
    configure("spark.sql.shuffle.partitions", 2)
    expected = query(spark, odd_corpus)
    map_in_arrow = type(expected).mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(expected), "mapInArrow", map_and_fail_once)
    assert_same_rows(query(spark, odd_corpus), expected)
