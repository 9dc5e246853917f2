"""Term extraction and feature selection for binary text classification.

A term is either a lower-cased word stripped of surrounding punctuation, or a prefix of that word
followed by an asterisk. Prefixes provide language-agnostic stemming.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, octet_length, when

from offblock.llm.arrays import lengths_to_run_ids
from offblock.llm.block_max import SparseRows
from offblock.llm.text import Words, text_slices
from offblock.llm.workers import map_batches

STEM_LENGTHS = (3, 4, 5, 6, 7)

# The empty stem matches every word, so a vector also captures the density of its other terms.
ANY_WORD = "*"

# G-test critical value at p = 0.01.
_MIN_G_STATISTIC = 6.63
_MIN_LIFT = 20
_MAX_TERM_BYTES = 256
_PASSAGE_WORDS = 150
# Fixed-point scale: fractional document counts are summed as integers to be order-independent.
_PARTS = 1000


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return up to ``max_terms`` terms: ``ANY_WORD``, then those most predictive of label 1.

    A term qualifies if its relative document frequency is much higher in the positive class and
    the difference is significant under a G-test. Long texts contain many rare words by chance, so
    a text gets full weight only if the term occurs at least once per 150 words. Terms longer than
    256 bytes are excluded.
    """
    class_sizes = dict(examples.groupBy("label").count().collect())
    n_positive = class_sizes.get(1, 0)
    n_negative = class_sizes.get(0, 0)
    if not n_positive or not n_negative:
        return [ANY_WORD]
    counts = (
        map_batches(examples, _count_by_label, "term string, marked long, others long")
        .groupBy("term")
        .agg(*((F.sum(name) / _PARTS).alias(name) for name in ("marked", "others")))
    )
    doc_freqs = col("marked"), col("others")
    g_statistic = 2 * (
        _log_likelihood(*doc_freqs)
        + _log_likelihood(n_positive - doc_freqs[0], n_negative - doc_freqs[1])
        - _log_likelihood(lit(n_positive), lit(n_negative))
    )
    ranked_terms = (
        counts.filter(
            doc_freqs[0] * n_negative >= _MIN_LIFT * n_positive * doc_freqs[1]
        )
        .select("term", g_statistic.alias("evidence"))
        .filter(
            (col("evidence") >= _MIN_G_STATISTIC)
            & (octet_length("term") <= _MAX_TERM_BYTES)
        )
        .orderBy(desc("evidence"), "term")
    )
    return [ANY_WORD, *(row.term for row in ranked_terms.take(max_terms - 1))]


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Return sparse term frequencies per text. ``vocabulary`` must start with ``ANY_WORD``."""
    words = Words.of(texts)
    encoded = words.flat.dictionary_encode()
    form_ids = (
        pc.index_in(_words_and_stems(encoded.dictionary), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    form_ids = form_ids.reshape(len(STEM_LENGTHS) + 1, -1)
    codes = encoded.indices.to_numpy()
    matches = np.flatnonzero((form_ids >= 0).any(axis=0)[codes])
    term_ids = form_ids[:, codes[matches]]
    keys = (lengths_to_run_ids(words.counts)[matches] * len(vocabulary) + term_ids)[
        term_ids >= 0
    ]
    non_empty = np.flatnonzero(words.counts)
    keys, counts = np.unique(
        np.append(keys, non_empty * len(vocabulary)), return_counts=True
    )
    text_ids, term_ids = np.divmod(keys, len(vocabulary))
    counts[term_ids == 0] = words.counts[non_empty]
    return SparseRows(np.bincount(text_ids, minlength=len(texts)), term_ids, counts)


def _words_and_stems(words: pa.Array) -> pa.Array:
    """Return all normalized words, then their stems of each length, with null for missing forms."""
    normalized = pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
    lengths = pc.utf8_length(normalized)
    forms = [pc.if_else(pc.greater(lengths, 0), normalized, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), ANY_WORD, ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return pa.concat_arrays(forms)


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_slices(batches):
        words = Words.of(chunk["text"])
        encoded = words.flat.dictionary_encode()
        forms = _words_and_stems(encoded.dictionary).dictionary_encode()
        vocab_size = len(forms.dictionary)
        term_ids = (
            forms.indices.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
        )
        term_ids = term_ids[:, encoded.indices.to_numpy()]
        keys = (lengths_to_run_ids(words.counts) * vocab_size + term_ids)[term_ids >= 0]
        keys, term_freqs = np.unique(keys, return_counts=True)
        text_ids, term_ids = np.divmod(keys, max(vocab_size, 1))
        weights = np.minimum(
            _PARTS * _PASSAGE_WORDS * term_freqs // words.counts[text_ids], _PARTS
        )
        is_positive = chunk["label"].to_numpy()[text_ids] == 1
        positives, negatives = (
            np.bincount(term_ids, weights * mask, vocab_size).astype(np.int64)
            for mask in (is_positive, ~is_positive)
        )
        yield pa.record_batch(
            {"term": forms.dictionary, "marked": positives, "others": negatives}
        )


def _log_likelihood(first: Column, second: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    parts = [
        when(n > 0, n * log(n / (first + second))).otherwise(0.0)
        for n in (first, second)
    ]
    return parts[0] + parts[1]
