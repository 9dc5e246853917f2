"""Labelled training examples for the text classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from offblock.errors import ConfigurationError
from offblock.functions.draws import DEFAULT_SEED, uniform_draw
from offblock.llm.text import sanitize_text
from offblock.scratch import stage

MAX_EXAMPLES = 40_000


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1, null keys, and keys with conflicting labels are dropped. If several
    documents share a key, the lexicographically smallest sanitized text is used.
    """
    if max_examples < 1:
        raise ConfigurationError("max_examples must be at least 1.")
    sampled_labels = (
        labels.filter(col(key).isNotNull() & col(label).cast("double").isin(0, 1))
        .groupBy(col(key).cast("long").alias("doc_id"))
        .agg(avg(col(label).cast("double")).alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(uniform_draw(col("doc_id"), "examples", seed), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(col(key).cast("long").alias("doc_id"), col(text).alias("text"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .repartition(num_partitions, "doc_id")
        .groupBy("doc_id", col("label").cast("int").alias("label"))
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
    return stage(examples, "examples")
