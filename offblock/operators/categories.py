"""Dictionary encoding that indexes categories by descending frequency.

Indices match MLlib's ``StringIndexer``, but the dictionaries stay distributed tables: dirty code
columns have unbounded cardinality, and oversampled rows can be counted by weight. Values must
not be null; cleaning has already replaced blank codes with ''.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, octet_length

from offblock.operators.lookups import join_lookup
from offblock.operators.ranking import with_rank
from offblock.scratch import Measured, checkpoint, checkpoint_and_measure

CODES = ("airline", "origin", "dest")
CODES_AND_TIME_BIN = (*CODES, "time_bin")


def index_column(feature: str) -> str:
    """Return the name of a feature's category index column."""
    return f"{feature}_idx"


def category_frequency(
    df: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count ``flights`` per ``feature`` and ``category`` (cast to string) in a single pass."""
    string_cols = [col(feature).cast("string").alias(feature) for feature in features]
    weighted_df = df.select(
        *string_cols, (col(weight) if weight else lit(1)).alias("flights")
    )
    unpivoted_df = weighted_df.unpivot("flights", list(features), "feature", "category")
    return unpivoted_df.groupBy("feature", "category").agg(
        F.sum("flights").alias("flights")
    )


def category_index(frequency: Measured) -> DataFrame:
    """Add a zero-based ``idx`` per feature, by descending frequency and then ascending category."""
    ranked_df = with_rank(frequency, [desc("flights"), "category"], by=["feature"])
    return ranked_df.select(
        "feature", "category", (col("rank") - 1).alias("idx"), "flights"
    )


def unseen_categories(
    df: DataFrame, history_df: DataFrame, features: Sequence[str] = CODES
) -> DataFrame:
    """Return the categories in ``df`` missing from ``history_df``, with their ``flights`` counts."""
    known_df = category_frequency(history_df, features)
    return category_frequency(df, features).join(
        known_df, ["feature", "category"], "anti"
    )


@dataclass(frozen=True)
class Dictionaries:
    """Per-feature lookup tables from ``category`` to ``idx``.

    Each is sized separately, so one high-cardinality column does not slow down the others.
    """

    index: DataFrame
    lookups: Mapping[str, Measured]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], weight: str | None = None
    ) -> "Dictionaries":
        frequency = checkpoint_and_measure(category_frequency(df, features, weight))
        return cls.from_index(checkpoint(category_index(frequency)), features)

    @classmethod
    def from_index(cls, index_df: DataFrame, features: Sequence[str]) -> "Dictionaries":
        """Build the lookups from a materialized result of ``category_index``."""
        sizes_df = index_df.groupBy("feature").agg(
            count("*"), F.sum(octet_length("category"))
        )
        rows_and_bytes = {
            feature: size_stats for feature, *size_stats in sizes_df.collect()
        }
        lookups = {
            feature: Measured(
                index_df.filter(col("feature") == feature),
                *rows_and_bytes.get(feature, (0, 0)),
            )
            for feature in features
        }
        return cls(index_df, lookups)

    @property
    def sizes(self) -> dict[str, int]:
        """The number of categories per feature."""
        return {feature: lookup.max_rows for feature, lookup in self.lookups.items()}

    def encode(self, df: DataFrame, unseen: Literal["keep", "skip"]) -> DataFrame:
        """Add an integer ``<feature>_idx`` column per feature.

        ``keep`` maps unseen values to the next unused index; ``skip`` drops their rows.
        """
        join_type = {"keep": "left", "skip": "inner"}[unseen]
        encoded_df, index_cols = df, []
        for feature, lookup in self.lookups.items():
            col_name = index_column(feature)
            category = col("category").try_cast(df.schema[feature].dataType)
            lookup_df = lookup.rows.select(
                category.alias(feature), col("idx").alias(col_name)
            )
            encoded_df = join_lookup(
                encoded_df, lookup.bounding(lookup_df), [feature], join_type
            )
            index_cols.append(coalesce(col_name, lit(lookup.max_rows)).alias(col_name))
        return encoded_df.select(*df.columns, *index_cols)
