"""Score texts with byte-level prediction by partial matching (PPM), pretrained or adaptive.

The full corpus trie is never materialised on one node. Its top levels (contexts of up to two bytes)
hold at most 256^3 n-grams and are broadcast to every task. Deeper levels are partitioned into one
subtree per three-byte context, whose size is bounded by the alphabet regardless of the context's
frequency. N-grams are shuffled by subtree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright

from offblock.errors import ConfigurationError
from offblock.filesystem import read_json, write_json
from offblock.llm import adaptive_trie, context_trie
from offblock.llm.arrays import run_sums
from offblock.llm.context_trie import ESCAPES, SYMBOLS, truncate_context
from offblock.llm.tallies import IntegerKeys, most_frequent
from offblock.llm.text import Words, text_slices, utf8_bytes, sanitize_text
from offblock.llm.workers import map_batches, map_groups
from offblock.operators.lookups import salted_join

ORDER = 5
ESCAPE = "D"
BROADCAST_GRAMS = 1_000_000

_MAX_ORDER = 5
_SHARED_ORDER = 2
# Pads the context at the start of a text and marks its end. UTF-8 never uses this byte.
_BOUNDARY = b"\xff"
_WINDOW_BYTES = 8


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model: highest-order n-gram counts and the broadcast top of the trie.

    A text is modelled as its lower-cased words joined by single spaces, followed by an end marker.
    This makes its probability comparable to that from a word-level model.
    """

    counts: DataFrame
    top: Broadcast
    order: int
    escape: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        escape: str = ESCAPE,
        text_col: str = "text",
    ) -> "PpmModel":
        """Fit by counting n-grams. Empty input gives a uniform model over all 256 symbols."""
        _validate_settings(order, escape)
        return cls._from_counts(_ngram_keys(order).count(docs, text_col), order, escape)

    def save(self, path: str) -> None:
        """Save to a new directory. Settings are written last so a partial save cannot be loaded."""
        self.counts.write.parquet(f"{path}/counts")
        settings = {"order": self.order, "escape": self.escape}
        write_json(self.counts.sparkSession, f"{path}/ppm.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PpmModel":
        """Load a model written by ``save``."""
        settings = read_json(spark, f"{path}/ppm.json")
        return cls._from_counts(spark.read.parquet(f"{path}/counts"), **settings)

    @classmethod
    def _from_counts(cls, counts: DataFrame, order: int, escape: str) -> "PpmModel":
        top_order = min(order, _SHARED_ORDER)
        top_counts = (
            counts.groupBy(truncate_context(col("key"), top_order))
            .sum("count")
            .toArrow()
        )
        ngrams, totals = (column.to_numpy() for column in top_counts.columns)
        top = context_trie.build_levels([], ngrams, totals, top_order, escape)
        return cls(
            counts, counts.sparkSession.sparkContext.broadcast(top), order, escape
        )

    def score(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text_col: str = "text",
        broadcast_grams: int = BROADCAST_GRAMS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_symbols``, ``log10_probability`` and ``bits_per_symbol`` per row.

        A null or empty text is scored as just the end marker. Probabilities are always positive.
        """

        def score_tail(df: DataFrame) -> DataFrame:
            return salted_join(
                df, self._predict(df.select("key").distinct()), ["key"], "inner"
            )

        head = self._predict(most_frequent(self.counts, broadcast_grams).select("key"))
        return _code_lengths(
            _ngram_keys(self.order).sum_weights(docs, head, score_tail, key, text_col)
        )

    def _predict(self, ngrams: DataFrame) -> DataFrame:
        """Return ``key`` and ``log`` (log10 probability) for distinct n-grams, scored by subtree."""
        queries = ngrams.withColumn("count", lit(0).cast("long"))
        subtree = shiftright("key", 8) % SYMBOLS ** (_SHARED_ORDER + 1)
        combined = self.counts.unionByName(queries).withColumn("subtree", subtree)
        score_batch = partial(_score_subtrees, self.top, self.order, self.escape)
        return map_groups(combined, ["subtree"], score_batch, "key long, log double")


def adaptive_scores(
    docs: DataFrame,
    order: int = ORDER,
    escape: str = ESCAPE,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each text with a fresh adaptive model; the output schema matches ``PpmModel.score``.

    This measures how well a text compresses on its own: boilerplate and repetition take few bits
    per symbol, while noise takes many. No training or shuffle is needed. A null or empty text is
    scored as just the end marker (8 bits). Duplicate rows and null keys are scored normally.
    """
    _validate_settings(order, escape)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ngrams, lengths = _extract_ngrams(order, batch["text"])
            log_probs = adaptive_trie.log10_probabilities(
                ngrams.to_numpy(), lengths, order, escape
            )
            totals = run_sums(log_probs, lengths)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_keys": lengths, "log": totals}
            )

    texts = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return _code_lengths(
        map_batches(texts, score_batches, "doc_id long, n_keys long, log double")
    )


def _validate_settings(order: int, escape: str) -> None:
    if not 0 <= order <= _MAX_ORDER or escape not in ESCAPES:
        raise ConfigurationError(
            f"The order is 0 to {_MAX_ORDER}, the escape method C or D."
        )


def _code_lengths(doc_totals: DataFrame) -> DataFrame:
    return doc_totals.select(
        "doc_id",
        col("n_keys").alias("n_symbols"),
        col("log").alias("log10_probability"),
        (-col("log") / math.log10(2) / col("n_keys")).alias("bits_per_symbol"),
    )


def _score_subtrees(
    top: Broadcast, order: int, escape: str, subtrees: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ngrams = subtrees["key"].to_numpy()
    counts = subtrees["count"].to_numpy()
    is_train = counts > 0
    levels = context_trie.build_levels(
        top.value, ngrams[is_train], counts[is_train], order, escape
    )
    queries = np.sort(ngrams[~is_train])
    yield pa.record_batch(
        {"key": queries, "log": context_trie.log10_probabilities(levels, queries)}
    )


def _ngram_keys(order: int) -> IntegerKeys:
    return IntegerKeys(partial(_extract_ngrams, order))


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all n-grams (a symbol and its ``order`` preceding symbols) and the count per text."""
    normalised = (
        pc.binary_join(Words.of(texts).lists, " ").fill_null("").cast(pa.binary())
    )
    padding = _WINDOW_BYTES - 1
    padded = pc.binary_join_element_wise(
        _BOUNDARY * padding, normalised, _BOUNDARY, b""
    )
    content, offsets = utf8_bytes(padded)
    windows = np.ndarray(len(content) - padding, ">i8", content, strides=1)
    ngrams = windows & (SYMBOLS ** (order + 1) - 1)
    within_text = np.ones(len(ngrams), bool)
    within_text[offsets[1:-1, None] - np.arange(1, _WINDOW_BYTES)] = False
    return pa.array(ngrams[within_text]), np.diff(offsets) - padding
