"""Deterministic splits and class balancing.

Sampling is based on a hash of the row's unique key. Unlike ``randomSplit`` and ``sample``, this
needs no sort, and a row stays in the same split when a lost partition is recomputed.
"""

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from offblock.errors import MissingClassError
from offblock.functions.draws import DEFAULT_SEED, uniform_draw
from offblock.operators.row_features import LABEL

# The fraction of rows in the development sample and in the training split.
DEV_FRACTION = 0.2
TRAIN_FRACTION = 0.7

_NEGLIGIBLE_PROBABILITY = 1e-15
_MAX_COPIES_PER_ROW = 1000


def in_dev_sample(
    key: str, fraction: float = DEV_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the row belongs to the development sample."""
    return uniform_draw(col(key), "dev", seed) < fraction


def in_training(
    key: str, fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the row belongs to the training split; independent of ``in_dev_sample``."""
    return uniform_draw(col(key), "split", seed) < fraction


def dev_main_split(
    df: DataFrame, key: str, fraction: float = DEV_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``part``: 'dev' with the given probability, else 'main'."""
    split_name = when(in_dev_sample(key, fraction, seed), "dev").otherwise("main")
    return df.withColumn("part", split_name)


def train_test_split(
    df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``part``: 'train' with the given probability, else 'test'. Not stratified."""
    split_name = when(in_training(key, fraction, seed), "train").otherwise("test")
    return df.withColumn("part", split_name)


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Count the ``rows`` in each ``part``."""
    return split_df.groupBy("part").agg(count("*").alias("rows"))


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return one row of class counts, ``minority`` label (0 on a tie) and imbalance ``ratio``."""
    on_time = col("count_0")
    delayed = col("count_1")
    count_exprs = [
        count_if(col(LABEL) == label).alias(f"count_{label}") for label in (0, 1)
    ]
    return labelled_df.agg(*count_exprs).withColumns(
        {
            "minority": (delayed < on_time).cast("int"),
            "ratio": try_divide(greatest(on_time, delayed), least(on_time, delayed)),
        }
    )


def require_both_classes(labelled_df: DataFrame) -> Row:
    """Return the ``class_balance`` row, or raise ``MissingClassError`` if a class is empty."""
    balance = class_balance(labelled_df).first()
    if balance.ratio is None:
        raise MissingClassError(
            "Training needs both classes, but the training rows hold "
            f"{balance.count_0} on-time and {balance.count_1} delayed flights."
        )
    return balance


def with_oversampling_counts(
    labelled_df: DataFrame,
    key: str,
    condition: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``copies``, the number of times each row appears in a class-balanced dataset.

    Minority rows are resampled with replacement to about the majority's size, so each gets a
    Poisson-distributed count, possibly 0. Majority rows get 1. If ``condition`` is given, only
    matching rows are counted and resampled, and all others get 1.
    """
    condition = lit(True) if condition is None else condition
    balance = require_both_classes(labelled_df.filter(condition))
    min_copies, cdf_values = build_poisson_cdf(balance.ratio)
    inverse_cdf = Bucketizer(
        splits=[-math.inf, *cdf_values, math.inf],
        inputCol="_draw",
        outputCol="_steps_passed",
    )
    draws_df = labelled_df.withColumn(
        "_draw", uniform_draw(col(key), "oversample", seed)
    )
    should_resample = condition & (col(LABEL) == balance.minority)
    copies = (
        when(should_resample, col("_steps_passed") + min_copies)
        .otherwise(1)
        .cast("int")
    )
    return inverse_cdf.transform(draws_df).select(
        *labelled_df.columns, copies.alias("copies")
    )


def build_poisson_cdf(mean: float) -> tuple[int, list[float]]:
    """Return the smallest non-negligible Poisson count and the CDF values at which it increments.

    Computed in log space over a range around the mean, so it is stable for any class ratio.
    """
    half_width = 10 * math.sqrt(mean) + 20
    counts = range(max(0, math.floor(mean - half_width)), math.ceil(mean + half_width))
    pmf = {k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts}
    support = [k for k in counts if pmf[k] > _NEGLIGIBLE_PROBABILITY]
    return support[0], list(accumulate(pmf[k] for k in support[:-1]))


def chunk_copies(df: DataFrame) -> DataFrame:
    """Split each row into chunks of at most 1,000 ``copies``, identified by ``first_copy``.

    If a class is very rare, one row accounts for a large part of the dataset; chunking lets its
    copies be distributed across tasks.
    """
    copies = col("copies")
    chunk_size = lit(_MAX_COPIES_PER_ROW)
    chunk_offsets = explode(sequence(lit(0), copies - 1, chunk_size))
    chunks_df = df.filter(copies > 0).withColumn("first_copy", chunk_offsets)
    return chunks_df.withColumn("copies", least(copies - col("first_copy"), chunk_size))


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times and drop that column."""
    explode_expr = explode(array_repeat(lit(True), col("copies")))
    exploded_df = chunk_copies(df).withColumn("_copy", explode_expr)
    return exploded_df.drop("_copy", "first_copy", "copies")


def balance_classes(
    labelled_df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the majority rows together with the oversampled minority rows."""
    return explode_copies(with_oversampling_counts(labelled_df, key, seed=seed))
