"""Language-agnostic text statistics, transformed to be approximately normally distributed."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.arrays import lengths_to_run_ids, run_sums
from offblock.llm.text import Words, utf8_bytes

_PROSE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "prose_mark_share": _PROSE_MARKS,
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PROSE_MARKS))),
    "line_break_share": "\n",
}

STATISTICS = (
    "log_words",
    "log_word_length",
    *_CHARACTER_CLASSES,
    "wordless_share",
    "repeated_word_share",
    "repeated_pair_share",
    "stutter_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Empty texts produce all zeros.

    Counts are log-transformed. Proportions use the arcsine square root transform, which stabilizes
    their variance whether they are near 0 or near 0.5.
    """
    data, offsets = utf8_bytes(texts)
    byte_lengths = np.diff(offsets)
    words = Words.of(texts)
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    word_bytes = run_sums(pc.binary_length(words.flat).to_numpy(), words.counts)
    proportions = np.column_stack(
        [
            _character_counts(data, byte_lengths)
            / np.maximum(byte_lengths, 1)[:, None],
            _word_counts(words) * inv_word_counts[:, None],
        ]
    )
    log_counts = [np.log1p(words.counts), np.log1p(word_bytes * inv_word_counts)]
    return np.column_stack(
        [*log_counts, np.arcsin(np.sqrt(np.minimum(proportions, 1.0)))]
    )


def _character_counts(data: np.ndarray, byte_lengths: np.ndarray) -> np.ndarray:
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        byte_to_class[list(characters.encode())] = class_id
    bins = np.repeat(np.arange(len(byte_lengths)) * n_classes, byte_lengths)
    bins += byte_to_class[data]
    return np.bincount(bins, minlength=len(byte_lengths) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]


def _word_counts(words: Words) -> np.ndarray:
    """Count punctuation-only words, duplicate words and bigrams, and adjacent repeats per text."""
    n_texts = len(words.counts)
    encoded = words.flat.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = max(len(encoded.dictionary), 1)
    text_ids = lengths_to_run_ids(words.counts)
    stripped = pc.ascii_trim(encoded.dictionary, string.punctuation)
    is_punctuation = pc.binary_length(stripped).to_numpy() == 0
    pair_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    current = codes[pair_ends]
    previous = codes[pair_ends - 1]
    pair_text_ids = text_ids[pair_ends]

    def count_duplicates(
        item_text_ids: np.ndarray, items: np.ndarray, stride: int
    ) -> np.ndarray:
        keys = np.sort(item_text_ids * stride + items)
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] // stride, minlength=n_texts)

    return np.column_stack(
        [
            run_sums(is_punctuation[codes], words.counts),
            count_duplicates(text_ids, codes, vocab_size),
            count_duplicates(
                pair_text_ids, previous * vocab_size + current, vocab_size * vocab_size
            ),
            np.bincount(pair_text_ids[current == previous], minlength=n_texts),
        ]
    )
