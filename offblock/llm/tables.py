"""Readers for the corpus Parquet tables, each stored at ``<folder>/<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (1 is good), toxic (1 is toxic), for a subset of the documents
- ``embeddings``: vec_id, embedding, label
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from offblock.llm.examples import labelled_examples


@dataclass(frozen=True)
class Holdout:
    """A holdout split of the documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return whether the row's ``doc_id`` is in the holdout set; false for a null id."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


LABEL_HOLDOUTS = {
    "quality": Holdout(folds=3, remainder=1),
    "toxic": Holdout(folds=5, remainder=0),
}
TEXT_HOLDOUT = Holdout(folds=10, remainder=0)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_examples(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Load the labelled examples for ``quality`` or ``toxic``, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~LABEL_HOLDOUTS[label].contains()
    )
    return labelled_examples(
        read_corpus_table(spark, folder, "documents"), labels, label
    )
