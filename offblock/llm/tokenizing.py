"""Tokenize text with a ``tokenizers`` vocabulary file, which must be readable on every executor."""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from offblock.errors import ConfigurationError
from offblock.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from offblock.llm.text import apply_text_udf, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CACHE_BYTES = 2**25
_BYTES_PER_CALL = 2**15


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Return the number of tokens in each text of ``docs``, or 0 for null."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(tokenizer_file).encode(texts)[1])

    return apply_text_udf(docs, text, count_tokens, "long")


class Encoder:
    """Caching encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a visible character with the following space, so texts are
    split into pieces at those boundaries and each piece's token ids are cached. With any other
    tokenizer, each text is treated as a single piece.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _ends_tokens_before_spaces(json.loads(self._tokenizer.to_str()))
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._pieces = pa.array([], pa.large_string())
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        pieces, pieces_per_text = self._cut(texts)
        encoded = pieces.dictionary_encode()
        slots = self._slots(encoded.dictionary)
        starts = self._bounds[slots]
        codes = encoded.indices.to_numpy()
        lengths = (self._bounds[slots + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        self._shrink_cache()
        return ids, run_sums(lengths, pieces_per_text, np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            lead = data[:-2]
            last = data[1:-1]
            following = data[2:]
            # Printable ASCII, or U+00C0 to U+07FF, which contains no whitespace.
            is_visible = ((last > 0x20) & (last < 0x7F)) | (
                (lead >= 0xC3) & (lead <= 0xDF)
            )
            is_boundary[2:-1] = is_visible & (
                (following == ord(" ")) | (following == ord("\n"))
            )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        )
        return pieces, np.diff(np.searchsorted(piece_offsets, text_offsets))

    def _slots(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each piece, tokenizing and caching any misses."""
        matches = pc.index_in(self._pieces, value_set=unique_pieces)
        slots = np.full(len(unique_pieces), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = slots < 0
        slots[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        self._remember(unique_pieces.filter(is_miss))
        return slots

    def _remember(self, pieces: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for piece_slice in bounded_slices(
            pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL
        ):
            words = pieces[piece_slice].to_pylist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            ids.append(np.array(encoding.ids, np.uint32))
            offsets.append(offsets[-1][-1] + lengths_to_offsets(lengths)[1:])
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)

    def _shrink_cache(self) -> None:
        """Evict the newest pieces first, since frequent pieces tend to be cached early."""
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            new_size = len(self._pieces) * 3 // 4
            self._pieces, self._bounds = (
                self._pieces[:new_size],
                self._bounds[: new_size + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return Encoder(tokenizer_file)


def _ends_tokens_before_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
