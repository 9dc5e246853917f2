"""Count keys extracted from texts, such as words or byte n-grams, and sum their weights per text.

The key table grows with the corpus, so only a bounded number of the most frequent keys (the head)
is broadcast. These resolve nearly all lookups map-side. The remaining keys (the tail) are resolved
with a join, so the sums do not depend on the broadcast limit.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, monotonically_increasing_id

from offblock.llm.arrays import lengths_to_offsets, run_sums
from offblock.llm.text import text_slices, sanitize_text
from offblock.llm.workers import map_batches
from offblock.scratch import stage

_KEYS_PER_MERGE = 2**20
# Fibonacci hashing: the fractional part of the golden ratio spreads consecutive integers evenly.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Returns the index of each key in a lookup table, or -1 if it is missing.
KeyLookup = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Keys(ABC):
    """Base class for key types. ``extract`` returns the flattened keys and key count per text."""

    sql_type: ClassVar[str]
    extract: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

    def count(self, docs: DataFrame, text: str) -> DataFrame:
        """Count keys across all texts and return a staged table of ``key`` and ``count``."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for chunk in text_slices(batches):
                buffer.append(self._distinct(self.extract(chunk["text"])[0]))
                if sum(map(len, buffer)) >= _KEYS_PER_MERGE:
                    yield _merged(buffer)
                    buffer = []
            if buffer:
                yield _merged(buffer)

        texts = docs.select(sanitize_text(text).alias("text"))
        partial_counts = map_batches(
            texts, count_partition, f"key {self.sql_type}, count long"
        )
        return stage(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "counts"
        )

    def sum_weights(
        self,
        docs: DataFrame,
        head: DataFrame,
        add_tail_weights: Callable[[DataFrame], DataFrame],
        key: str,
        text: str,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_keys`` and the summed key weights for each row of ``docs``.

        ``head`` is a bounded-size table with a ``key`` column and weight columns of type double.
        ``add_tail_weights`` adds the same weight columns to rows whose ``key`` is not in ``head``.
        """
        weight_cols = [name for name in head.columns if name != "key"]
        broadcast_head = docs.sparkSession.sparkContext.broadcast(
            head.toArrow().combine_chunks()
        )

        def sum_head_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = self._finder(broadcast_head.value["key"].combine_chunks())
            # Append a zero weight for missing keys, which have index -1.
            weights = {
                name: np.append(broadcast_head.value[name], 0.0) for name in weight_cols
            }
            for chunk in text_slices(batches):
                keys, counts = self.extract(chunk["text"])
                sums = _head_sums(keys, counts, lookup(keys), weights)
                yield pa.record_batch({"doc_id": chunk["doc_id"], **sums})

        texts = docs.select(
            col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
        )
        weight_fields = ", ".join(f"{name} double" for name in weight_cols)
        schema = (
            f"doc_id long, n_keys long, rest array<{self.sql_type}>, {weight_fields}"
        )
        head_sums = map_batches(texts, sum_head_weights, schema)
        staged = stage(
            head_sums.withColumn("row", monotonically_increasing_id()), "head-sums"
        )
        tail = add_tail_weights(staged.select("row", explode("rest").alias("key")))
        return (
            staged.drop("rest")
            .unionByName(tail.select("row", *weight_cols), allowMissingColumns=True)
            .groupBy("row")
            .agg(
                *(F.max(name).alias(name) for name in ("doc_id", "n_keys")),
                *(F.sum(name).alias(name) for name in weight_cols),
            )
            .drop("row")
        )

    @abstractmethod
    def _distinct(self, keys: pa.Array) -> pa.StructArray:
        """Return the distinct keys with their counts."""

    @abstractmethod
    def _finder(self, table: pa.Array) -> KeyLookup:
        """Build a reusable lookup function for the keys in ``table``."""


class StringKeys(Keys):
    """String keys, such as words."""

    sql_type = "string"

    def _distinct(self, keys: pa.Array) -> pa.StructArray:
        return pc.value_counts(keys)

    def _finder(self, table: pa.Array) -> KeyLookup:
        def lookup(keys: pa.Array) -> np.ndarray:
            encoded = keys.dictionary_encode()
            # Arrow rehashes the value set on every call, so pass the smaller side as the value set.
            matches = pc.index_in(table, value_set=encoded.dictionary)
            indices = np.full(len(encoded.dictionary), -1)
            indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
                matches.is_valid()
            )
            return indices[encoded.indices.to_numpy()]

        return lookup


class IntegerKeys(Keys):
    """Integer keys, such as byte n-grams, which far outnumber the words in a text."""

    sql_type = "long"

    def _distinct(self, keys: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            np.unique(keys, return_counts=True), ["key", "count"]
        )

    def _finder(self, table: pa.Array) -> KeyLookup:
        return _build_hash_table(
            table.to_numpy(), np.arange(len(table), dtype=np.int32), _HASH_MULTIPLIER
        )


def _build_hash_table(
    table: np.ndarray, indices: np.ndarray, multiplier: int
) -> KeyLookup:
    """Build a hash lookup, recursively rehashing collisions into smaller overflow tables."""
    if not len(indices):
        return lambda keys: np.full(len(keys), -1)
    bits = len(indices).bit_length() + 1

    def hash_keys(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * multiplier >> 64 - bits).view(np.int64)

    slots = np.zeros(2**bits, np.int32)
    hashes = hash_keys(table[indices])
    slots[hashes] = indices
    lookup_overflow = _build_hash_table(
        table, indices[slots[hashes] != indices], multiplier**3 % 2**64
    )

    def lookup(keys: pa.Array) -> np.ndarray:
        probe_keys = np.asarray(keys)
        matches = slots.take(hash_keys(probe_keys))
        misses = np.flatnonzero(table.take(matches) != probe_keys)
        matches[misses] = lookup_overflow(probe_keys[misses])
        return matches

    return lookup


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, using a histogram to avoid a sort."""
    log_bin = floor(8 * log2("count"))
    total_keys = 0
    for bin_id, n_keys in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        total_keys += n_keys
        if total_keys > limit:
            return counts.filter(log_bin > bin_id)
    return counts


def _merged(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
    keys, counts = pa.concat_arrays(partial_counts).flatten()
    encoded = keys.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    return pa.record_batch({"key": encoded.dictionary, "count": totals})


def _head_sums(
    keys: pa.Array,
    counts: np.ndarray,
    indices: np.ndarray,
    weights: dict[str, np.ndarray],
) -> dict[str, pa.Array]:
    misses = np.flatnonzero(indices < 0)
    tail_keys = pa.ListArray.from_arrays(
        np.searchsorted(misses, lengths_to_offsets(counts)), keys.take(misses)
    )
    sums = {
        name: run_sums(column.take(indices), counts) for name, column in weights.items()
    }
    return {"n_keys": counts, "rest": tail_keys, **sums}
