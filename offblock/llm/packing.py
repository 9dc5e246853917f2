"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Pieces are hash-partitioned into groups of a few thousand, so each group is a representative sample
of the corpus even when sources or duplicate clusters are skewed. Groups are packed independently.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from offblock.errors import ConfigurationError
from offblock.llm.workers import group_starts, map_groups
from offblock.scratch import stage

GROUP_PIECES = 4096

_PIECE_SCHEMA = (
    "doc_id long, copy long, piece long, source string, cluster string, token_start long, "
    "n_tokens long, bin_id long, bin_offset long"
)
_BIN_NUMBER_BITS = 24
_COPIES_PER_RUN = 1000
_BYTES_PER_ID = 4


def pack_documents(
    docs: DataFrame,
    size: Column,
    cluster: Column,
    capacity: int,
    max_per_source: int | None = None,
    key: str = "doc_id",
    source_col: str = "source",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Split documents into pieces and assign each piece a ``bin_id`` and ``bin_offset``.

    A document of ``size`` tokens is split into pieces of ``capacity`` tokens plus a remainder,
    without truncation; ``token_start`` and ``n_tokens`` give each piece's token range. A bin holds
    at most ``capacity`` tokens, one piece per duplicate ``cluster``, and ``max_per_source`` pieces
    per source.

    A null source or cluster never conflicts. A null or negative size yields one empty piece.
    Duplicate rows get a zero-based ``copy`` index, and null keys are kept. Ties are broken by the
    smaller key and the earlier bin, so the result is deterministic. Bin ids are unique but not
    contiguous.
    """
    if capacity < 1 or (max_per_source is not None and max_per_source < 1):
        raise ConfigurationError("capacity and max_per_source must be at least 1.")
    if not 1 <= group_pieces <= 2 ** (_BIN_NUMBER_BITS - 1):
        raise ConfigurationError(
            f"group_pieces must be from 1 to {2 ** (_BIN_NUMBER_BITS - 1)}."
        )
    items = docs.select(
        col(key).cast("long").alias("doc_id"),
        col(source_col).cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    last_piece = expr(f"greatest(size - 1, 0) div {capacity}")
    items = stage(items.withColumn("last_piece", last_piece), "packing-items")
    num_pieces = items.agg(F.sum(col("last_piece") + 1)).first()[0] or 1
    num_groups = -(-num_pieces // group_pieces)
    pieces = _split_into_pieces(items, capacity).withColumns(
        {
            "group": pmod(xxhash64("doc_id", "copy", "piece"), lit(num_groups)),
            "room_left": capacity - col("n_tokens"),
        }
    )
    largest_first = ["room_left", "doc_id", "copy", "piece", "cluster", "source"]
    pack = partial(_pack_groups, capacity, max_per_source)
    return map_groups(pieces, ["group"], pack, _PIECE_SCHEMA, largest_first)


def assemble_sequences(pieces: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` per ``bin_id``, with piece ``starts`` for masking.

    ``pieces`` comes from ``pack_documents`` and ``tokens`` from ``TokenStore.read``. Empty pieces
    and pieces whose key is missing from the store are dropped.
    """
    byte_offset, num_bytes = (
        _BYTES_PER_ID * col(name) for name in ("token_start", "n_tokens")
    )
    span = substring("ids", byte_offset + 1, num_bytes)
    sorted_spans = sort_array(collect_list(struct("bin_offset", span.alias("ids"))))
    bins = (
        pieces.filter(col("n_tokens") > 0)
        .join(tokens.select("doc_id", "ids").dropDuplicates(["doc_id"]), "doc_id")
        .groupBy("bin_id")
        .agg(sorted_spans.alias("spans"))
    )
    token_ids = aggregate("spans.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return bins.select(
        "bin_id", token_ids.alias("ids"), col("spans.bin_offset").alias("starts")
    )


@dataclass
class _Bin:
    """A bin's conflict state: bitmaps of its clusters and of the sources at their limit."""

    clusters: int = 0
    full_sources: int = 0
    source_counts: Counter = field(default_factory=Counter)


def best_fit(
    sizes: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
    max_per_source: int | None,
) -> list[tuple[int, int]]:
    """Assign items in order to the tightest compatible bin; return (bin index, offset) pairs."""
    bins: list[_Bin] = []
    by_free_space: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, source_bits, cluster_bits):
        for position in range(
            bisect.bisect_left(by_free_space, (size, 0)), len(by_free_space)
        ):
            free_space, bin_index = by_free_space[position]
            if not (
                bins[bin_index].clusters & cluster
                or bins[bin_index].full_sources & source
            ):
                del by_free_space[position]
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(_Bin())
        target_bin = bins[bin_index]
        target_bin.clusters |= cluster
        target_bin.source_counts[source] += 1
        if target_bin.source_counts[source] == max_per_source:
            target_bin.full_sources |= source
        bisect.insort(by_free_space, (free_space - size, bin_index))
        placements.append((bin_index, capacity - free_space))
    return placements


def _split_into_pieces(items: DataFrame, capacity: int) -> DataFrame:
    """Explode items into pieces. Duplicates are counted, then expanded in batches to avoid skew."""
    first_copy = col("first_copy")
    last_copy = col("count") - 1
    batch_starts = sequence(lit(0), last_copy, lit(_COPIES_PER_RUN))
    copy_indices = sequence(
        first_copy, least(first_copy + _COPIES_PER_RUN - 1, last_copy)
    )
    token_start = col("piece") * capacity
    return (
        items.groupBy(*items.columns)
        .count()
        .withColumn("first_copy", explode(batch_starts))
        .hint("rebalance", *items.columns, "first_copy")
        .withColumn("copy", explode(copy_indices))
        .withColumn("piece", explode(sequence(lit(0), "last_piece")))
        .withColumn("token_start", token_start)
        .withColumn("n_tokens", least(col("size") - token_start, lit(capacity)))
        .select(
            "doc_id", "copy", "piece", "source", "cluster", "token_start", "n_tokens"
        )
    )


def _pack_groups(
    capacity: int, max_per_source: int | None, groups: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    starts = group_starts(groups, ["group"]).tolist()
    for start, end in zip(starts, [*starts[1:], len(groups)]):
        pieces = groups[start:end]
        bitmasks = _bits(pieces["source"]), _bits(pieces["cluster"])
        placements = best_fit(
            pieces["n_tokens"].to_pylist(), *bitmasks, capacity, max_per_source
        )
        bin_indices, offsets = np.array(placements).T
        bin_ids = pieces["group"].to_numpy() << _BIN_NUMBER_BITS | bin_indices
        yield (
            pieces.drop_columns(["group", "room_left"])
            .append_column("bin_id", pa.array(bin_ids))
            .append_column("bin_offset", pa.array(offsets))
        )


def _bits(values: pa.Array) -> list[int]:
    """Encode each value as a one-hot bitmask, with 0 for null."""
    codes = values.dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
