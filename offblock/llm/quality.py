"""A quality classifier using regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance, then
towards a multiple of the identity (J. Friedman, "Regularized Discriminant Analysis", 1989).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.errors import ConfigurationError
from offblock.filesystem import read_json, write_json
from offblock.llm.arrays import sigmoid
from offblock.llm.statistics import STATISTICS, text_statistics
from offblock.llm.text import apply_text_udf, text_slices, sanitize_text
from offblock.llm.workers import map_batches

POOLING = 0.6
SHRINKAGE = 0.05

# Pseudo-count for the pooled covariance prior, which stabilises classes with few examples.
_PRIOR_EXAMPLES = len(STATISTICS)
_MIN_SPREAD = 0.05
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with its inverse Cholesky factor precomputed for scoring."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), -np.log(np.diag(factor)).sum())

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        whitened = np.einsum("nj,ij->ni", features - self.mean, self.inverse_factor)
        return self.log_scale - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of label 1, and the Gaussians of labels 0 and 1 if both were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = POOLING, shrinkage: float = SHRINKAGE
    ) -> "QualityModel":
        """Fit on ``text`` and ``label``, collecting only aggregated moments to the driver.

        Labels other than 0 and 1 are ignored. If either class is missing, the model predicts the
        smoothed prior of label 1 for every text, which is 0.5 when there are no examples.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ConfigurationError("pooling and shrinkage must be from 0 to 1.")
        valid_examples = examples.filter(col("label").isin(0, 1))
        texts = valid_examples.select(sanitize_text("text").alias("text"), "label")
        partial_sums = map_batches(
            texts, _sum_moments, "cell long, value double"
        ).groupBy("cell")
        moments = _zero_moments()
        for flat_index, value in partial_sums.sum("value").collect():
            moments.flat[flat_index] = value
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build the model from each class's sum of ``outer([1, *x], [1, *x])``."""
        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior_log_odds, ())
        means, scatters = zip(*map(_mean_and_scatter, moments))
        pooled_cov = sum(scatters) / counts.sum()
        # Scale the identity shrinkage target by each feature's variance over all examples.
        total_variance = (
            np.diag(_mean_and_scatter(moments.sum(axis=0))[1]) / counts.sum()
        )
        scale = np.maximum(total_variance, _MIN_SPREAD**2)
        classes = []
        for count, mean, scatter in zip(counts, means, scatters):
            class_cov = (scatter + _PRIOR_EXAMPLES * pooled_cov) / (
                count + _PRIOR_EXAMPLES
            )
            covariance = (1 - pooling) * class_cov + pooling * pooled_cov
            ridge = shrinkage * np.mean(np.diag(covariance) / scale) + _MIN_VARIANCE
            classes.append(
                Gaussian.of(mean, (1 - shrinkage) * covariance + ridge * np.diag(scale))
            )
        return cls(prior_log_odds, tuple(classes))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its inverse Cholesky factors to a directory with no existing model."""
        payload = {
            "statistics": list(STATISTICS),
            "prior_log_odds": self.prior_log_odds,
            "classes": [
                [
                    gaussian.mean.tolist(),
                    gaussian.inverse_factor.tolist(),
                    gaussian.log_scale,
                ]
                for gaussian in self.classes
            ],
        }
        write_json(spark, f"{path}/quality.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``, raising if it was fitted on different statistics."""
        payload = read_json(spark, f"{path}/quality.json")
        if payload["statistics"] != list(STATISTICS):
            raise ConfigurationError(
                f"The model in {path} uses other statistics; fit it again."
            )
        classes = tuple(
            Gaussian(np.array(mean), np.array(inverse_factor), log_scale)
            for mean, inverse_factor, log_scale in payload["classes"]
        )
        return cls(payload["prior_log_odds"], classes)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of text statistics."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return sigmoid(log_odds)

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add a column with each text's probability of label 1, without a shuffle.

        A null or empty text is scored normally, with all its statistics equal to 0.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(text_statistics(texts)))

        return docs.withColumn(
            output_col, apply_text_udf(docs, text_col, score_texts, "double")
        )


def _zero_moments() -> np.ndarray:
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in text_slices(batches):
        features = np.column_stack(
            [np.ones(len(batch)), text_statistics(batch["text"])]
        )
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += np.einsum("ni,nj->ij", class_features, class_features)
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)
