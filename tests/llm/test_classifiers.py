"""Test the quality and toxicity classifiers against reference calculations and held-out labels."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import queries
from offblock.llm.block_max import BlockMaxIndex, SparseRows
from offblock.llm.examples import labelled_examples
from offblock.llm.quality import QualityModel
from offblock.llm.statistics import STATISTICS, text_statistics
from offblock.llm.tables import read_corpus_table
from offblock.llm.terms import STEM_LENGTHS
from offblock.llm.toxicity import ToxicityModel
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.plain import assign_fold, split_words

CLASSIFIERS = [
    (queries.quality_scores, "quality", 3, 1),
    (queries.toxicity_scores, "toxic", 5, 0),
]
parametrize_classifiers = pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"), CLASSIFIERS
)

# Synthetic placeholders for toxic words.
MARKERS = ["grumbix", "grumbox", "Snarf!", "zlotter"]


def make_marked_texts(count: int) -> list[str]:
    """Generate random texts, appending toxicity markers to every fourth one."""
    rng = random.Random(4)
    return [
        " ".join(
            [
                generate_text(rng, rng.randint(10, 60)),
                *rng.choices(MARKERS, k=3 * (n % 4 == 0)),
            ]
        )
        for n in range(count)
    ]


def make_labels(count: int) -> list[dict]:
    return [
        {"doc_id": n, "quality": int(n % 4 > 0), "toxic": int(n % 4 == 0)}
        for n in range(count)
    ]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        (matrix > 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )


@pytest.fixture(scope="module")
def examples(spark, make_corpus):
    data_dir = make_corpus(
        documents=documents(make_marked_texts(200)), labels=make_labels(200)
    )
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return labelled_examples(docs_df, labels_df, "toxic")


@parametrize_classifiers
def test_returns_probability_per_document(
    spark, corpus_dir, texts, query, label, folds, held_out
):
    rows = query(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, assign_fold(n, folds) == held_out) for n in texts
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


@parametrize_classifiers
def test_accuracy_on_held_out_fold(
    spark, large_sample_dir, query, label, folds, held_out
):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    scored_df = (
        query(spark, large_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    y_true, y_score = np.array(scored_df.select(label, "score").collect()).T
    assert (y_score[y_true == 1] >= 0.5).mean() > 0.88
    assert (y_score[y_true == 0] < 0.5).mean() > 0.98
    assert np.square(y_score - y_true).mean() < 0.02


@parametrize_classifiers
def test_no_label_leakage_from_held_out_fold(
    spark, make_corpus, query, label, folds, held_out
):
    docs = documents(make_marked_texts(120))
    original = make_labels(120)
    flipped = make_labels(120)
    for row in flipped:
        row[label] ^= assign_fold(row["doc_id"], folds) == held_out
    data_dirs = [
        make_corpus(documents=docs, labels=labels) for labels in (original, flipped)
    ]
    expected, actual = (
        dict(query(spark, d).select("doc_id", "score").collect()) for d in data_dirs
    )
    assert expected == pytest.approx(actual)


@pytest.mark.parametrize(
    ("labels", "sides"),
    [("false", (0, -1)), ("label = 0", (-1, -1)), ("label = 1", (1, 1))],
)
def test_scores_with_single_class_or_empty_training_set(
    examples, make_docs, labels, sides
):
    rows = documents(EDGE_CASE_TEXTS)
    docs_df = make_docs([*rows, rows[3], {"doc_id": None}])
    train_df = examples.filter(labels)
    quality_df = QualityModel.fit(train_df).score(docs_df).select("score")
    toxicity_df = (
        ToxicityModel.fit(train_df, docs_df).score(docs_df).select("toxicity.score")
    )
    for scores_df, sign in zip((quality_df, toxicity_df), sides):
        assert [np.sign(row.score - 0.5) for row in scores_df.collect()] == [sign] * (
            len(rows) + 2
        )


def test_labelled_examples_caps_sample_and_drops_invalid_or_conflicting_labels(
    spark, make_docs
):
    rows = documents([f"text {n}" for n in range(50)])
    labels = [(n, n % 2) for n in range(10, 50)]
    labels += [(10, 0), (1, 0), (1, 1), (2, None), (3, 5), (None, 1)]
    docs_df = make_docs(rows + rows)
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    actual = labelled_examples(docs_df, labels_df, "toxic").collect()
    assert sorted(actual) == [(n, n % 2, f"text {n}") for n in range(10, 50)]
    assert labelled_examples(docs_df, labels_df, "toxic", max_examples=7).count() == 7


def test_text_statistics_are_computed_independently_per_text():
    texts = ["No no no, 12 | ok\nno no", *(text or "" for text in EDGE_CASE_TEXTS)]
    batch_stats = text_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        text_statistics(pa.array([text]))[0].tolist() for text in texts
    ]
    ratios = [1 / 23, 2 / 23, 1 / 23, 1 / 23, 1 / 23, 1 / 8, 3 / 8, 1 / 8, 2 / 8]
    assert batch_stats[0] == pytest.approx(
        [math.log(9), math.log(3), *np.arcsin(np.sqrt(ratios))]
    )
    assert not batch_stats[1].any()


def test_quality_scores_match_regularized_discriminant_analysis(examples):
    table = examples.orderBy("doc_id").toArrow()
    features = text_statistics(table["text"].combine_chunks())
    labels = table["label"].to_numpy()
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(len(x) * np.cov(x.T, bias=True) for x in features_by_class) / len(
        features
    )
    variances = np.maximum(features.var(axis=0), 0.05**2)
    prior_weight = len(STATISTICS)
    densities = []
    for x in features_by_class:
        smoothed_cov = (len(x) * np.cov(x.T, bias=True) + prior_weight * pooled_cov) / (
            len(x) + prior_weight
        )
        blended_cov = 0.7 * smoothed_cov + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + (
            0.2 * (np.diag(blended_cov) / variances).mean() + 1e-6
        ) * np.diag(variances)
        deviations = features - x.mean(axis=0)
        mahalanobis_sq = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        density = np.exp(-mahalanobis_sq / 2) / np.linalg.det(covariance) ** 0.5
        densities.append((len(x) + 1) * density)

    model = QualityModel.fit(examples, pooling=0.3, shrinkage=0.2)
    scored_df = model.score(examples).orderBy("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        densities[1] / sum(densities)
    )


@pytest.mark.parametrize(("k", "block_rows"), [(1, 4), (10, 16), (400, 64)])
def test_block_max_pruning_returns_exact_top_k_with_ties(k, block_rows):
    rng = np.random.default_rng(k)
    weights = rng.integers(1, 4, (380, 40)) * (rng.random((380, 40)) < 0.05) / 4
    doc_vectors = weights[:300]
    query_vectors = weights[300:]
    indices, scores = BlockMaxIndex(to_sparse_rows(doc_vectors), 40, block_rows).search(
        to_sparse_rows(query_vectors), k
    )
    for products, top_indices, top_scores in zip(
        query_vectors @ doc_vectors.T, indices, scores
    ):
        expected = [
            row for row in np.argsort(-products, kind="stable")[:k] if products[row] > 0
        ]
        assert top_indices.tolist() == expected + [-1] * (k - len(expected))
        assert top_scores[: len(expected)].tolist() == products[expected].tolist()


def test_toxicity_evidence_matches_reference_tf_idf_neighbours(examples, make_docs):
    texts = [*make_marked_texts(240), *EDGE_CASE_TEXTS]
    docs_df = make_docs(documents(texts))
    model = ToxicityModel.fit(examples, docs_df, neighbours=5)
    vocabulary = model.vocabulary.to_pylist()
    assert {"grumb*", "snarf", "zlotter"} <= set(vocabulary)

    def count_terms(text: str | None) -> list[int]:
        words = [
            word.decode().strip(string.punctuation).lower()
            for word in split_words(text)
        ]
        stems = [
            f"{word[:n]}*"
            for word in words
            for n in (0, *STEM_LENGTHS)
            if len(word) > n
        ]
        return list(map(Counter(words + stems).__getitem__, vocabulary))

    term_counts = np.array([count_terms(text) for text in texts])
    doc_frequencies = (term_counts > 0).sum(axis=0)
    idf = 1 + np.log((1 + term_counts.any(axis=1).sum()) / (1 + doc_frequencies))
    vectors = (term_counts > 0) * (1 + np.log(np.maximum(term_counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    unique_examples = np.unique(vectors[:200].round(12), axis=0)

    for doc_id, (score, evidence) in (
        model.score(docs_df).select("doc_id", "toxicity").collect()
    ):
        expected = [
            cosine
            for cosine in np.sort(unique_examples @ vectors[doc_id])[:-6:-1]
            if cosine > 0
        ]
        assert [entry.cosine for entry in evidence] == pytest.approx(expected)
        evidence_vectors = vectors[[entry.doc_id for entry in evidence]]
        assert evidence_vectors @ vectors[doc_id] == pytest.approx(expected)
        assert (score >= 0.5) == (doc_id < 240 and doc_id % 4 == 0)


@pytest.mark.parametrize("labels", ["label >= 0", "label = 1", "false"])
def test_model_save_and_load_preserves_scores(
    spark, examples, make_docs, tmp_path, labels
):
    docs_df = make_docs(documents([*EDGE_CASE_TEXTS, *make_marked_texts(12)])).select(
        "doc_id", "text"
    )
    train_df = examples.filter(labels)
    for model in (QualityModel.fit(train_df), ToxicityModel.fit(train_df, docs_df)):
        model.save(spark, str(tmp_path))
        loaded = type(model).load(spark, str(tmp_path))
        assert sorted(loaded.score(docs_df).collect()) == sorted(
            model.score(docs_df).collect()
        )
