"""Text and word-splitting utilities for Spark columns and Arrow arrays.

A word is a sequence of characters other than ASCII whitespace. Lower-casing only affects A to Z.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from offblock.llm.arrays import bounded_slices
from offblock.llm.workers import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays can be up to 50 times the size of the input text.
SLICE_BYTES = 2**21
_BYTES_PER_ROW = 256


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Lower-cased words for a batch of texts: per-text lists, a flat array and per-text counts."""

    lists: pa.Array
    flat: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
        # Convert empty strings to null, since splitting them would yield one empty word.
        non_empty = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        word_lists = pc.ascii_split_whitespace(non_empty)
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(word_lists, word_lists.flatten(), counts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets (each text's start, then the total size)."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the byte size of their ``text`` column."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        for row_slice in bounded_slices(row_sizes, SLICE_BYTES):
            yield batch[row_slice]


def apply_text_udf(
    docs: DataFrame, text: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in size-bounded chunks of whole texts."""
    ship_package(docs.sparkSession)

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return text_udf(sanitize_text(text))
