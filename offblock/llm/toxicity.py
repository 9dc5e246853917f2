"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

The vocabulary is limited to discriminative terms, because rare harmless words would otherwise
outweigh the few toxic words in a text. Neighbour votes are weighted by distance and calibrated to
probabilities with Platt scaling, fitted on the examples' leave-one-out votes.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from offblock.errors import ConfigurationError
from offblock.filesystem import read_bytes, write_bytes
from offblock.llm.arrays import lengths_to_offsets, run_sums, sigmoid
from offblock.llm.block_max import BlockMaxIndex, SparseRows
from offblock.llm.terms import select_discriminative_terms, term_counts
from offblock.llm.text import apply_text_udf, text_slices, sanitize_text
from offblock.llm.workers import map_batches

NEIGHBOURS = 15
MAX_TERMS = 4096

_RESULT_TYPE = "struct<score: double, evidence: array<struct<doc_id: long, cosine: double, toxic: double>>>"
_MIN_DISTANCE = 1e-4
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ExampleSet:
    """Deduplicated unit vectors, each with its lowest example id and its toxic and total counts."""

    vectors: SparseRows
    terms: int
    doc_ids: np.ndarray
    toxic: np.ndarray
    totals: np.ndarray

    @cached_property
    def index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self.vectors, self.terms)

    def shares(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the fraction of toxic examples for each row index, or 0 for index -1."""
        return np.append(self.toxic / self.totals, 0.0)[row_indices]


@dataclass(frozen=True)
class ToxicityModel:
    """A self-contained k-NN scorer whose size is bounded by the examples and ``max_terms``."""

    vocabulary: pa.Array
    idf: np.ndarray
    examples: ExampleSet
    neighbours: int
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        corpus: DataFrame,
        neighbours: int = NEIGHBOURS,
        max_terms: int = MAX_TERMS,
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Fit on the output of ``labelled_examples``, computing IDF over the full ``corpus``.

        Examples with identical vectors are merged into one neighbour, so duplicates cannot dominate
        the vote. If only one label occurs, all scores favour it; without examples all scores are 0.
        """
        if neighbours < 1 or max_terms < 1:
            raise ConfigurationError("neighbours and max_terms must be at least 1.")
        vocabulary = pa.array(select_discriminative_terms(examples, max_terms))
        idf = _compute_idf(
            corpus.select(sanitize_text(text_col).alias("text")), vocabulary
        )
        example_set = _build_example_set(examples, vocabulary, idf)
        return cls(
            vocabulary,
            idf,
            example_set,
            neighbours,
            *_fit_platt_scaling(example_set, neighbours),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as plain NumPy arrays. ``path`` must not already contain a model."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            vocabulary=json.dumps(self.vocabulary.to_pylist()),
            idf=self.idf,
            lengths=self.examples.vectors.lengths,
            terms=self.examples.vectors.terms,
            weights=self.examples.vectors.weights,
            tallies=[self.examples.doc_ids, self.examples.toxic, self.examples.totals],
            neighbours=self.neighbours,
            curve=[self.slope, self.intercept],
        )
        write_bytes(spark, f"{path}/toxicity.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``, including the IDF weights of its training corpus."""
        arrays = np.load(io.BytesIO(read_bytes(spark, f"{path}/toxicity.npz")))
        vocabulary = pa.array(json.loads(arrays["vocabulary"].item()))
        vectors = SparseRows(arrays["lengths"], arrays["terms"], arrays["weights"])
        examples = ExampleSet(vectors, len(vocabulary), *arrays["tallies"])
        params = arrays["neighbours"].item(), *arrays["curve"].tolist()
        return cls(vocabulary, arrays["idf"], examples, *params)

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "toxicity"
    ) -> DataFrame:
        """Add a struct column with each text's ``score`` and ``evidence``, without a shuffle.

        The evidence lists the neighbours, nearest first, with their cosine similarity and toxic
        fraction. Ties are broken by vector order, never by id. A null or empty text has no evidence
        and gets the calibrated score for a vote of 0.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        result = apply_text_udf(
            docs,
            text_col,
            lambda texts: broadcast_model.value.judge(texts),
            _RESULT_TYPE,
        )
        return docs.withColumn(output_col, result)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Score an in-memory array of texts, returning the same structs as ``score``."""
        vectors = _tfidf_unit_vectors(term_counts(texts, self.vocabulary), self.idf)
        indices, cosines = self.examples.index.search(vectors, self.neighbours)
        toxic_fractions = self.examples.shares(indices)
        scores = sigmoid(
            self.slope * _weighted_vote(cosines, toxic_fractions) + self.intercept
        )
        found = indices >= 0
        matches = pa.StructArray.from_arrays(
            [
                self.examples.doc_ids[indices[found]],
                cosines[found],
                toxic_fractions[found],
            ],
            ["doc_id", "cosine", "toxic"],
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(found.sum(axis=1)), matches
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _tfidf_unit_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(run_sums(np.square(weights), counts.lengths))
    return SparseRows(
        counts.lengths, counts.terms, weights / np.repeat(norms, counts.lengths)
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over texts with at least one word, i.e. those containing term 0."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in text_slices(batches):
            terms = term_counts(batch["text"], vocabulary).terms
            totals += np.bincount(terms, minlength=len(vocabulary))
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    doc_frequencies = np.zeros(len(vocabulary))
    counts_df = (
        map_batches(texts, count_doc_frequencies, "term long, texts long")
        .groupBy("term")
        .sum("texts")
    )
    for term, total in counts_df.collect():
        doc_frequencies[term] = total
    return 1 + np.log((1 + doc_frequencies[0]) / (1 + doc_frequencies))


def _build_example_set(
    examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray
) -> ExampleSet:
    vectors_df = map_batches(
        examples,
        partial(_example_vectors, vocabulary, idf),
        "doc_id long, label int, terms array<long>, weights array<double>",
    )
    deduplicated_df = (
        vectors_df.filter(size("terms") > 0)
        .groupBy("terms", "weights")
        .agg(F.min("doc_id"), F.sum("label"), count("*"))
    )
    # Sort by terms so that similar vectors end up in the same index block.
    rows = sorted(deduplicated_df.collect())
    sparse_vectors = SparseRows(
        np.array([len(row.terms) for row in rows], np.int64),
        np.array([term for row in rows for term in row.terms], np.int64),
        np.array([weight for row in rows for weight in row.weights]),
    )
    aggregates = np.array([row[2:] for row in rows], np.int64).reshape(-1, 3)
    return ExampleSet(sparse_vectors, len(vocabulary), *aggregates.T)


def _example_vectors(
    vocabulary: pa.Array, idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        vectors = _tfidf_unit_vectors(term_counts(batch["text"], vocabulary), idf)
        offsets = lengths_to_offsets(vectors.lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "terms": pa.ListArray.from_arrays(offsets, vectors.terms),
                "weights": pa.ListArray.from_arrays(offsets, vectors.weights),
            }
        )


def _weighted_vote(cosines: np.ndarray, toxic_fractions: np.ndarray) -> np.ndarray:
    """Average the toxic fractions, weighted by inverse squared cosine distance; 0 if no neighbours."""
    weights = (cosines > 0) / np.square(1 - cosines + _MIN_DISTANCE)
    return (weights * toxic_fractions).sum(axis=1) / np.maximum(
        weights.sum(axis=1), _MIN_DISTANCE
    )


def _fit_platt_scaling(examples: ExampleSet, neighbours: int) -> tuple[float, float]:
    """Fit Platt scaling on the examples' leave-one-out votes and return the slope and intercept."""
    if not len(examples.vectors):
        return 0.0, -np.inf
    indices, cosines = examples.index.search(examples.vectors, neighbours + 1)
    is_self = indices == np.arange(len(indices))[:, None]
    is_eligible = ~is_self | (examples.totals > 1)[:, None]
    cosines = cosines * (is_eligible & (is_eligible.cumsum(axis=1) <= neighbours))
    votes, targets, weights = [], [], []
    for label, counts in enumerate([examples.totals - examples.toxic, examples.toxic]):
        self_fraction = (examples.toxic - label) / np.maximum(examples.totals - 1, 1)
        votes.append(
            _weighted_vote(
                cosines,
                np.where(is_self, self_fraction[:, None], examples.shares(indices)),
            )
        )
        targets.append(
            np.full(len(indices), (label * counts.sum() + 1) / (counts.sum() + 2))
        )
        weights.append(counts)
    return _fit_logistic_curve(*map(np.concatenate, (votes, targets, weights)))


def _fit_logistic_curve(
    x: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    design = np.column_stack([x, np.ones(len(x))])
    coefficients = np.zeros(2)
    ridge = np.diag([1e-2, 1e-6])
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (fitted - targets)) + ridge @ coefficients
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
