"""Holdout split for the main job. Only the training set is class-balanced."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from offblock.operators import sampling
from offblock.operators.categories import CODES_AND_TIME_BIN, Dictionaries
from offblock.operators.classifiers import TrainingSet
from offblock.operators.row_features import LABEL
from offblock.operators.vectors import FEATURES, with_indexed_vectors
from offblock.plans.features import (
    FULL_NUMERIC_FEATURES,
    build_full_feature_table,
    require_float_range,
)
from offblock.scratch import checkpoint, stage
from offblock.settings import DEFAULTS, Settings

# Training scans its input hundreds of times. Below the minimum, task startup overhead
# dominates; above the maximum, a task's cached rows put pressure on executor memory.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BalancedSplit:
    """One feature row per record, with its split (``part``) and oversampling count (``copies``)."""

    rows: DataFrame

    def weighted_train(self) -> DataFrame:
        """Return the balanced training set as one row per record, weighted by ``copies``."""
        return self.rows.filter((col("part") == "train") & (col("copies") > 0)).drop(
            "part"
        )

    def train(self) -> DataFrame:
        """Return the balanced training set with each row repeated ``copies`` times."""
        return sampling.explode_copies(self.weighted_train())

    def test(self) -> DataFrame:
        """Return the test set with its original class distribution."""
        return self.rows.filter(col("part") == "test").drop("part", "copies")


@dataclass(frozen=True)
class Holdout:
    """Encoded training and test sets, checkpointed for reuse across fits."""

    training: TrainingSet
    test: DataFrame

    def balanced_test(self) -> DataFrame:
        """Return the test set, weighted by ``copies`` to match the training set's class totals."""
        train_counts = dict(self.training.rows.groupBy(LABEL).sum("copies").collect())
        test_counts = dict(self.test.groupBy(LABEL).count().collect())
        on_time_weight, delayed_weight = (
            train_counts.get(label, 0) / test_counts.get(label, 1) for label in (0, 1)
        )
        return self.test.withColumn(
            "copies", when(col(LABEL) == 1, delayed_weight).otherwise(on_time_weight)
        )


def split_and_balance(
    records: DataFrame, settings: Settings = DEFAULTS
) -> BalancedSplit:
    """Randomly split the feature table and oversample the minority class in the training set."""
    features = stage(build_full_feature_table(records, settings), "features")
    split_df = sampling.train_test_split(
        features, "line_no", settings.train_fraction, settings.seed
    )
    in_training = col("part") == "train"
    return BalancedSplit(
        sampling.with_oversampling_counts(
            split_df, "line_no", in_training, settings.seed
        )
    )


def prepare_holdout(records: DataFrame, settings: Settings = DEFAULTS) -> Holdout:
    """Split the records and encode both sets with dictionaries fitted on the balanced training set.

    Test rows with a category unseen in training are dropped.
    """
    split = split_and_balance(records, settings)
    require_float_range(split.rows, "line_no")
    train = split.weighted_train()
    dictionaries = Dictionaries.fit(train, CODES_AND_TIME_BIN, weight="copies")
    train_vectors, test_vectors = (
        with_indexed_vectors(df, dictionaries, FULL_NUMERIC_FEATURES)
        for df in (train, split.test())
    )
    # Tree learners sample by row position, so partition and sort by key for reproducibility.
    partitioned = (
        sampling.chunk_copies(train_vectors)
        .repartition(_task_count(train.count(), settings), "line_no", "first_copy")
        .sortWithinPartitions("line_no", "first_copy")
        .select(FEATURES, LABEL, "copies")
    )
    training = TrainingSet(
        checkpoint(partitioned), max(dictionaries.sizes.values()), settings.seed
    )
    return Holdout(training, checkpoint(test_vectors.select(FEATURES, LABEL)))


def _task_count(row_count: int, settings: Settings) -> int:
    """Return a partition count that is independent of cluster size, so trees are reproducible."""
    min_tasks = math.ceil(row_count / _MAX_ROWS_PER_TASK)
    max_tasks = math.ceil(row_count / _MIN_ROWS_PER_TASK)
    return max(min_tasks, min(settings.training_tasks, max_tasks))
