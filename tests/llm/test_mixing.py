"""Test that source mixing meets per-source targets and repeats documents at the sampling rate."""

import math
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from offblock.llm import queries
from offblock.llm.mixing import Mixture, cyclic_weights, named_weights
from offblock.llm.tables import read_corpus_table
from offblock.llm.text import word_count
from tests.llm.made_up import documents
from tests.support.compare import assert_same_rows, get_executed_plan


def test_targets_match_sql_and_repeat_counts_match_sampling_rate(spark, corpus_dir):
    actual_df = queries.source_mixture(spark, corpus_dir)
    with duckdb.connect() as conn:
        docs_df = read_corpus_table(spark, corpus_dir, "documents").select(
            "doc_id", "source", "text"
        )
        conn.register("documents", docs_df.toArrow())
        expected = conn.sql(queries.SOURCE_TARGETS_SQL).to_arrow_table()
    assert_same_rows(actual_df.drop("taken"), expected)
    assert not re.search("Python|Arrow", get_executed_plan(actual_df))
    for row in actual_df.collect():
        rate = row.target / max(row.source_size, 1)
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
        assert row.taken <= 3 * row.size


@pytest.mark.usefixtures("nothing_is_small")
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    n = col("id")
    source = when(n < 100, "a").when(n < 5100, "b").when(n < 15_100, "c")
    docs_df = spark.range(80_000).select(n.alias("doc_id"), source.alias("source"))
    mixture = Mixture.plan(docs_df, lit(1), cyclic_weights([5, 2, 1]), seeds=[7])
    # Source b only reaches its cap after the excess from source a is redistributed.
    targets = {"a": 300, "b": 15_000, "c": 64_700 / 6, None: 5 * 64_700 / 6}
    assert dict(
        mixture.sources.rows.select("source", "target").collect()
    ) == pytest.approx(targets)

    mixed_df = mixture.apply(docs_df)
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        targets, rel=0.01
    )
    assert mixed_df.exceptAll(mixture.apply(docs_df.repartition(5))).isEmpty()
    reseeded = Mixture.plan(docs_df, lit(1), cyclic_weights([5, 2, 1]), seeds=[8])
    assert not mixed_df.exceptAll(reseeded.apply(docs_df)).isEmpty()


def test_small_sources_with_varying_document_sizes_approximate_targets(
    spark, sample_dir
):
    sources = queries.source_mixture(spark, sample_dir).groupBy("source_size", "target")
    for _, target, sampled_size in sources.sum("taken").collect():
        assert sampled_size == pytest.approx(target, rel=0.03)


def test_upsamples_full_rows_and_drops_unweighted_or_empty_sources(make_docs):
    rows = documents(["hot one", "no source", "hot two", "unweighted", None])
    docs_df = make_docs(
        [*rows, rows[0], {"doc_id": None, "text": "no key", "source": "hot"}]
    )
    weights = named_weights({"hot": 1, None: 9, "\uff21": 1})
    mixed_df = Mixture.plan(
        docs_df, word_count("text"), weights, share=10, max_repeats=2
    ).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    weighted_df = docs_df.filter("source = 'hot' OR source IS NULL")
    assert Counter(mixed_df.collect()) == Counter(2 * weighted_df.collect())


def test_reseeds_only_sources_that_miss_their_target(spark):
    n = col("id")
    source = when(n < 40, "small").otherwise("large").alias("source")
    docs_df = spark.range(200_000).select(n.alias("doc_id"), source)
    size = col("doc_id") % 40 + 1
    weights = named_weights({"small": 1, "large": 5000})
    single_seed_plan, multi_seed_plan = (
        Mixture.plan(docs_df, size, weights, share=1.5, seeds=seeds)
        for seeds in ([9], range(9, 73))
    )
    by_source = {row.source: row for row in multi_seed_plan.sources.rows.collect()}
    initial_size, reseeded_size = (
        plan.apply(docs_df).filter("source = 'small'").agg(F.sum(size)).first()[0]
        for plan in (single_seed_plan, multi_seed_plan)
    )
    assert by_source["large"].seed == 9
    assert abs(reseeded_size - by_source["small"].target) < abs(
        initial_size - by_source["small"].target
    )
