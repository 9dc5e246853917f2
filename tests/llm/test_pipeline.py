"""Tests that each corpus pipeline stage operates on the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from offblock.errors import TableStateError
from offblock.llm import queries
from offblock.llm.tables import read_corpus_table, training_examples
from offblock.llm.toxicity import ToxicityModel
from offblock.scratch import stage
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.llm.test_packing import assert_valid_bins, count_tokens_per_copy
from tests.llm.test_simhash import reference_fingerprint, reference_groups


def collect_stage_results(spark, data_dir: str) -> list[list]:
    """Collect each stage's output, asserting that all but the last leave rows unmodified."""
    docs = read_corpus_table(spark, data_dir, "documents")
    results = [docs.collect()]
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, data_dir), name)
        results.append(docs.collect())
    for before, after in zip(results, results[1:-1]):
        assert set(after) <= set(before)
    return results[1:]


def test_pipeline_applies_every_stage(spark, sample_dir):
    quality, nontoxic, deduped, mixed, chunks = collect_stage_results(spark, sample_dir)
    quality_ids, nontoxic_ids = (
        {row.doc_id for row in rows} for rows in (quality, nontoxic)
    )
    accepted = queries.quality_scores(spark, sample_dir).filter("predicted = 1")
    assert quality_ids == {row.doc_id for row in accepted.collect()}
    docs = read_corpus_table(spark, sample_dir, "documents").join(
        accepted, "doc_id", "semi"
    )
    scored = ToxicityModel.fit(
        training_examples(spark, sample_dir, "toxic"), docs
    ).score(docs)
    assert nontoxic_ids == {
        row.doc_id for row in scored.filter("toxicity.score < 0.5").collect()
    }
    labels = read_corpus_table(spark, sample_dir, "labels")
    benign = labels.filter("quality = 1 AND toxic = 0").collect()
    assert sum(row.doc_id in nontoxic_ids for row in benign) >= 0.99 * len(benign)

    groups = reference_groups(
        {row.doc_id: reference_fingerprint(row.text) for row in nontoxic}
    )
    assert sorted(row.doc_id for row in deduped) == sorted(set(groups.values()))
    assert len(deduped) < len(nontoxic) < len(quality)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert 1 < max(copy_counts.values()) <= 3
    assert Counter(doc_id for doc_id, _ in count_tokens_per_copy(chunks)) == copy_counts
    assert_valid_bins(chunks, queries.SEQUENCE_TOKENS, queries.PIECES_PER_SOURCE)
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(chunks)


def test_handles_edge_cases_duplicates_and_null_keys_without_labels(spark, make_corpus):
    rows = documents(EDGE_CASE_TEXTS)
    data_dir = make_corpus(documents=[*rows, *rows, {"doc_id": None}])
    _, _, deduped, _, chunks = collect_stage_results(spark, data_dir)
    assert len({row.text for row in deduped}) == len(deduped) == len(rows) - 3
    assert_valid_bins(chunks, queries.SEQUENCE_TOKENS, queries.PIECES_PER_SOURCE)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus, tmp_path):
    corpus_pipeline.main([empty_corpus, str(tmp_path / "pieces")])
    assert spark.read.parquet(str(tmp_path / "pieces")).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, empty_corpus, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def keep_even_ids(_spark, docs, _data_dir):
        stage_calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def keep_low_ids(_spark, docs, _data_dir):
        stage_calls.append("low")
        should_fail = lit(stage_calls.count("low") == 1) & (col("doc_id") == 8)
        return docs.filter(
            assert_true(~should_fail, "stopped").isNull() & (col("doc_id") < 10)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("low", keep_low_ids)]
    )
    output = str(tmp_path / "output")
    stages_dir = str(tmp_path / "stages")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([odd_corpus, output, "--stages", stages_dir])
    corpus_pipeline.main([odd_corpus, output, "--stages", stages_dir])

    assert stage_calls == ["even", "low", "low"]
    assert sorted(row.doc_id for row in spark.read.parquet(output).collect()) == [
        *range(-2, 10, 2)
    ]
    assert "low: 6 rows" in capsys.readouterr().out
    with pytest.raises(TableStateError):
        corpus_pipeline.run_resumable(spark, empty_corpus, stages_dir)
