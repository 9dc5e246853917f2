"""Detect near-duplicate texts by SimHash Hamming distance, using anchors as blocking keys."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    posexplode,
    row_number,
    struct,
)

from offblock.errors import ConfigurationError
from offblock.llm.anchors import (
    FINGERPRINT_BITS,
    Segment,
    cheapest_covering,
    split_into_segments,
)
from offblock.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from offblock.llm.components import connected_components, merge_roots
from offblock.llm.text import Words, text_slices, utf8_bytes, sanitize_text
from offblock.llm.tiles import Tiles, compare_in_tiles
from offblock.llm.workers import map_batches
from offblock.operators.lookups import join_lookup
from offblock.scratch import checkpoint_and_measure, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIDE = 2048

_PAIRS_PER_STEP = 2**20
# Maximum count a one-byte accumulator can hold without overflowing into the adjacent byte.
_HASHES_PER_ACCUMULATOR = 255
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text_col: str = "text",
    num_segments: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row with a non-null key.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest key in the connected component. A text without words has
    fingerprint 0 and is linked normally. Different texts must not share a key.
    """
    if shingle_words < 1:
        raise ConfigurationError("A shingle must have at least one word.")
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = fingerprints(batch["text"], shingle_words)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    keyed = texts.filter(col("doc_id").isNotNull())
    simhashes = stage(
        map_batches(keyed, hash_texts, "doc_id long, fingerprint long"), "fingerprints"
    )
    return fingerprint_groups(simhashes, max_distance, num_segments, tile_side)


def fingerprint_groups(
    simhashes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute ``simhash_groups`` from materialised, non-null ``doc_id`` and ``fingerprint`` rows."""
    uniques = stage(
        simhashes.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("rows")
        ),
        "fingerprint-classes",
    )
    if num_segments:
        covering = split_into_segments(max_distance, num_segments)
    else:
        covering = cheapest_covering(max_distance, uniques.count())
    edges = compare_in_tiles(
        _explode_to_anchors(uniques, covering),
        partial(_link_similar_fingerprints, max_distance),
        "a long, b long",
        tile_side,
    )
    components = connected_components(edges)
    duplicate_groups = (
        join_lookup(uniques.withColumnRenamed("id", "node"), components, ["node"])
        .filter((col("rows") > 1) | col("component").isNotNull())
        .select("fingerprint", coalesce("component", "node").alias("component_id"))
    )
    return join_lookup(
        simhashes, checkpoint_and_measure(duplicate_groups), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest key per SimHash group, even if that key is duplicated."""
    groups = simhash_groups(docs, shingle_words, max_distance, key, text_col)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    keyed = docs.select(struct("*").alias("doc"), col(key).cast("long").alias("doc_id"))
    dedup_window = Window.partitionBy("doc_id").orderBy(col("doc")[text_col])
    return (
        keyed.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("doc.*")
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Return each text's int64 SimHash: the bits set in over half of its XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive lower-cased words joined by spaces. A shorter text
    forms a single shingle.
    """
    words = Words.of(texts)
    content, word_offsets = utf8_bytes(pc.binary_join_element_wise(words.flat, "", " "))
    width = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - width + 1, 0)
    first_word_indices = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    starts = word_offsets[first_word_indices]
    ends = word_offsets[first_word_indices + np.repeat(width, counts)] - 1
    shingles = map(content.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    is_set = (
        2 * _bit_counts(np.fromiter(hashes, "<u8", len(starts)), counts)
        > counts[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _bit_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count set bits per position over each text's hashes, eight positions per addition."""
    num_chunks = -(-counts // _HASHES_PER_ACCUMULATOR)
    starts = np.repeat(lengths_to_offsets(counts)[:-1], num_chunks)
    starts += _HASHES_PER_ACCUMULATOR * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    sums = [
        np.add.reduceat(hashes >> bit & _LOWEST_BIT_OF_EACH_BYTE, starts)
        for bit in range(8)
    ]
    unpacked = [packed.astype("<u8").view(np.uint8) for packed in sums]
    totals = np.zeros((len(counts), FINGERPRINT_BITS), np.int64)
    np.add.at(
        totals,
        lengths_to_run_ids(num_chunks),
        np.column_stack(unpacked).reshape(-1, FINGERPRINT_BITS),
    )
    return totals


def _explode_to_anchors(
    unique_fingerprints: DataFrame, covering: list[Segment]
) -> DataFrame:
    """Explode each fingerprint to its home anchors (``resident``) and all anchors in range."""
    fingerprint = col("fingerprint")
    home_anchors = array(*(segment.home(fingerprint) for segment in covering))
    anchors = concat(
        home_anchors, *(segment.in_reach(fingerprint) for segment in covering)
    )
    num_partitions = int(
        unique_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded = unique_fingerprints.repartition(num_partitions, "id").select(
        "id", fingerprint, posexplode(anchors).alias("position", "bucket")
    )
    is_home_anchor = col("position") < len(covering)
    return exploded.select(
        "id", fingerprint, "bucket", is_home_anchor.alias("resident")
    )


def _link_similar_fingerprints(
    max_distance: int, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Union pairs within ``max_distance``; yield at most one edge per fingerprint, to its root."""
    values = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
    ids, nodes = np.unique(tiles.rows["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    probe_counts = tiles.splits - tiles.starts
    probe_rows = concat_ranges(tiles.starts, probe_counts)
    build_starts = np.repeat(tiles.splits, probe_counts)
    build_counts = np.repeat(tiles.ends - tiles.splits, probe_counts)
    for chunk in bounded_slices(build_counts, _PAIRS_PER_STEP):
        left = np.repeat(probe_rows[chunk], build_counts[chunk])
        right = concat_ranges(build_starts[chunk], build_counts[chunk])
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        roots = merge_roots(roots, nodes[left[is_match]], nodes[right[is_match]])
    has_parent = roots != np.arange(len(ids))
    yield pa.record_batch({"a": ids[roots[has_parent]], "b": ids[has_parent]})
