"""A smoothed word unigram model, used as the baseline for a stronger model's scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10, octet_length

from offblock.llm.tallies import StringKeys, most_frequent
from offblock.llm.text import Words
from offblock.operators.lookups import salted_join

SMOOTHING = 0.1
BROADCAST_WORDS = 500_000

_BROADCAST_WORD_BYTES = 32
# Words never contain whitespace, so this token cannot collide with one.
_END_TOKEN = " "


def _tokenize_with_end_token(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts)
    tokens = pa.concat_arrays([words.flat, pa.array([_END_TOKEN], words.flat.type)])
    indices = np.insert(
        np.arange(len(words.flat)), np.cumsum(words.counts), len(words.flat)
    )
    return tokens.take(indices), words.counts + 1


_TOKENS = StringKeys(_tokenize_with_end_token)


@dataclass(frozen=True)
class UnigramModel:
    """Counts of each lower-cased word and the end-of-text token in the training texts."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text") -> "UnigramModel":
        """Count the tokens in all texts. A null or empty text contributes only the end token."""
        counts = _TOKENS.count(docs, text_col)
        num_tokens, vocabulary_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, num_tokens or 0, vocabulary_size)

    def score(
        self,
        docs: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
        smoothing: float = SMOOTHING,
        broadcast_words: int = BROADCAST_WORDS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``log10_probability`` for each row."""
        smoothed_total = self.tokens + smoothing * (self.distinct + 1)

        def with_token_scores(df: DataFrame, count: Column) -> DataFrame:
            is_known = (count > 0).cast("double")
            log_prob = log10((count + smoothing) / smoothed_total)
            return df.withColumns({"known": is_known, "log": log_prob}).drop("count")

        def score_remaining_tokens(df: DataFrame) -> DataFrame:
            joined_df = salted_join(df, self.counts, ["key"], "left")
            return with_token_scores(joined_df, coalesce("count", lit(0)))

        short_tokens_df = self.counts.filter(
            octet_length("key") <= _BROADCAST_WORD_BYTES
        )
        top_tokens_df = with_token_scores(
            most_frequent(short_tokens_df, broadcast_words), col("count")
        )
        return _TOKENS.sum_weights(
            docs, top_tokens_df, score_remaining_tokens, key_col, text_col
        ).select(
            "doc_id",
            col("n_keys").alias("n_tokens"),
            col("known").cast("long").alias("n_known"),
            col("log").alias("log10_probability"),
        )
