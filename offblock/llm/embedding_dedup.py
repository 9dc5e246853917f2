"""Near-duplicate embedding detection: E8 LSH candidates, verified by exact cosine similarity.

Vectors are hashed map-side. Exact deduplication and cell matching use only keys, so a vector is
shuffled only to cells with candidate pairs. Pairs are never materialized as rows: a tile emits each
vector's link count and one edge per vector to preserve the connected components.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from offblock.errors import ConfigurationError
from offblock.llm.components import connected_components, merge_roots
from offblock.llm.e8 import LatticeHash
from offblock.llm.tiles import Tiles, compare_in_tiles
from offblock.llm.vectors import (
    as_lists,
    as_matrix,
    is_valid_vector,
    uniform_slices,
    normalize_rows,
)
from offblock.llm.workers import extend_batches, map_batches
from offblock.operators.lookups import join_lookup
from offblock.scratch import checkpoint_and_measure, stage

MIN_COSINE = 0.98
TILE_SIDE = 4096

_PROBE_ROWS_PER_BLOCK = 256
_HASH_BATCH_ROWS = 256
_MIN_RADIUS = 1e-6
# Two hashes of the label and vector. Their combined width makes collisions negligible.
_CONTENT_HASH_COLUMNS = ["content_a", "content_b"]
_HASHED_SCHEMA = (
    "id long, content_a long, content_b long, homes array<long>, faces array<int>"
)


def embedding_groups(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    hashing: LatticeHash | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for every row with a non-null key.

    Two rows are linked if they are LSH candidates with a cosine similarity of at least
    ``min_cosine``. They must have the same vector dimension and, if ``within`` names a column, the
    same non-null value in it. The component id is the smallest key reachable through links. Vectors
    that are null or zero, or contain a null or non-finite value, are never linked. Duplicate rows
    link to each other; different vectors must not share a key.
    """
    if not -1 <= min_cosine <= 1:
        raise ConfigurationError("min_cosine must be from -1 to 1.")
    hashing = hashing or LatticeHash.sized_for(df.count())
    label = lit("") if within is None else col(within).cast("string")
    embeddings = df.select(
        col(key).cast("long").alias("id"),
        label.alias("label"),
        col(vector).alias("vector"),
    ).filter(col("id").isNotNull())
    is_valid = col("label").isNotNull() & is_valid_vector("vector")
    content_hashes = {
        name: xxhash64(lit(name), "label", "vector") for name in _CONTENT_HASH_COLUMNS
    }
    all_rows = embeddings.withColumns(
        {name: when(is_valid, value) for name, value in content_hashes.items()}
    )
    valid_rows = embeddings.filter(is_valid).withColumns(content_hashes)
    deduplicated = stage(
        _hash_distinct_vectors(valid_rows, hashing, min_cosine), "vector-classes"
    )
    cell_entries = stage(
        _candidate_cell_entries(deduplicated, hashing), "cell-meetings"
    )
    candidate_ids = checkpoint_and_measure(cell_entries.select("id").distinct())
    hashes, vectors = (
        join_lookup(table.drop(*_CONTENT_HASH_COLUMNS), candidate_ids, ["id"], "semi")
        for table in (deduplicated, valid_rows)
    )
    tile_links = compare_in_tiles(
        cell_entries.join(hashes.join(vectors.dropDuplicates(["id"]), "id"), "id"),
        partial(_link_similar_vectors, min_cosine, hashing),
        "id long, links long, root long",
        tile_side,
        share_above=_PROBE_ROWS_PER_BLOCK,
        outline=cell_entries,
    )
    tile_links = stage(tile_links, "vector-links")
    components = connected_components(tile_links.select("root", "id").toDF("a", "b"))
    link_counts = deduplicated.join(
        tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    linked = (
        join_lookup(link_counts.withColumnRenamed("id", "node"), components, ["node"])
        .withColumn("n_links", coalesce("links", lit(0)) + col("rows") - 1)
        .filter(col("n_links") > 0)
        .select(
            *_CONTENT_HASH_COLUMNS,
            "n_links",
            coalesce("component", "node").alias("component_id"),
        )
    )
    return join_lookup(
        all_rows.select("id", *_CONTENT_HASH_COLUMNS),
        checkpoint_and_measure(linked),
        _CONTENT_HASH_COLUMNS,
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )


def _hash_distinct_vectors(
    df: DataFrame, hashing: LatticeHash, min_cosine: float
) -> DataFrame:
    """Return the minimum ``id``, row count and LSH cells of each distinct label and vector."""
    radius = max(math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in uniform_slices(batches, _HASH_BATCH_ROWS):
            home_keys, faces = hashing.locate(
                normalize_rows(as_matrix(batch["vector"])), radius
            )
            home_keys += batch["label_key"].to_numpy()[:, None]
            hashed = batch.select(["id", *_CONTENT_HASH_COLUMNS]).append_column(
                "homes", as_lists(home_keys)
            )
            yield hashed.append_column("faces", as_lists(faces.astype(np.int32)))

    keyed = df.select(
        "id", *_CONTENT_HASH_COLUMNS, "vector", xxhash64("label").alias("label_key")
    )
    representative = F.min(struct("id", "homes", "faces")).alias("first")
    return (
        map_batches(keyed, hash_batches, _HASHED_SCHEMA)
        .groupBy(*_CONTENT_HASH_COLUMNS)
        .agg(representative, count("*").alias("rows"))
        .select(*_CONTENT_HASH_COLUMNS, "first.*", "rows")
    )


def _expand_cells(batch: pa.RecordBatch, hashing: LatticeHash) -> np.ndarray:
    home_keys = as_matrix(batch["homes"], np.int64)
    faces = as_matrix(batch["faces"], np.int32)
    return hashing.spelled_out(home_keys, faces)


def _candidate_cell_entries(deduplicated: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return the indexed and probe entries of cells where a probe id is less than an indexed id."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], "cells": as_lists(_expand_cells(batch, hashing))}
            )

    cells_per_table = hashing.probes + 1
    hashes = deduplicated.select("id", "homes", "faces")
    cells = map_batches(hashes, expand_batches, "id long, cells array<long>")
    probes = cells.select("id", posexplode("cells").alias("position", "bucket"))
    is_home_cell = col("position") % cells_per_table == 0
    buckets = probes.groupBy("bucket").agg(
        (F.min("id") < F.max(when(is_home_cell, col("id")))).alias("has_pair")
    )
    candidates = join_lookup(
        probes,
        checkpoint_and_measure(buckets.filter("has_pair").select("bucket")),
        ["bucket"],
        "left_semi",
    )
    indexed_flags = when(is_home_cell, lit([False, True])).otherwise(lit([False]))
    table = expr(f"position div {cells_per_table}").alias("table")
    return candidates.select(
        "id", "bucket", table, explode(indexed_flags).alias("resident")
    )


def _link_similar_vectors(
    min_cosine: float, hashing: LatticeHash, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    ids, nodes = np.unique(tiles.rows["id"].to_numpy(), return_inverse=True)
    row_counts = tiles.rows["rows"].to_numpy()
    table_idx = tiles.rows["table"].to_numpy()
    cells = _expand_cells(tiles.rows, hashing)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right, matches in _similar_blocks(tiles, min_cosine):
        # Count each pair only in the first hash table where it collides.
        for table in range(table_idx[right[0]]):
            home_keys, home_idx = np.unique(cells[right, table, 0], return_inverse=True)
            matches &= (
                (cells[left, table, :, None] != home_keys)
                .all(axis=1)
                .take(home_idx, axis=1)
            )
            if not matches.any():
                break
        else:
            link_counts[nodes[left]] += np.einsum("ij,j->i", matches, row_counts[right])
            link_counts[nodes[right]] += np.einsum("ij,i->j", matches, row_counts[left])
            roots = _merge_matches(roots, nodes[left], nodes[right], matches)
    linked = link_counts > 0
    yield pa.record_batch(
        {"id": ids[linked], "links": link_counts[linked], "root": ids[roots[linked]]}
    )


def _merge_matches(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Union one unmerged match per node each round, at least halving the sets left to merge."""
    while (unmerged := matches & (roots[left, None] != roots[right])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        roots = merge_roots(
            roots, left[row_mask], right[unmerged.argmax(axis=1)[row_mask]]
        )
        roots = merge_roots(
            roots, right[column_mask], left[unmerged.argmax(axis=0)[column_mask]]
        )
    return roots


def _similar_blocks(
    tiles: Tiles, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe and indexed row positions, and a mask of matches with probe id < indexed id."""
    numbered = tiles.rows.select(["vector"]).append_column(
        "row", np.arange(len(tiles.rows))
    )
    ids = tiles.rows["id"].to_numpy()
    labels = tiles.rows["label"].dictionary_encode().indices.to_numpy()
    # Cell keys hash the label and dimension too, but keys can collide, so check both explicitly.
    for batch in uniform_slices([numbered], len(numbered)):
        row_idx = batch["row"].to_numpy()
        unit_vectors = normalize_rows(as_matrix(batch["vector"]))
        bounds = np.searchsorted(row_idx, [tiles.starts, tiles.splits, tiles.ends])
        for start, split, end in bounds.T.tolist():
            for block_start in range(start, split, _PROBE_ROWS_PER_BLOCK):
                block = slice(
                    block_start, min(block_start + _PROBE_ROWS_PER_BLOCK, split)
                )
                left, right = row_idx[block], row_idx[split:end]
                matches = unit_vectors[block] @ unit_vectors[split:end].T >= min_cosine
                matches &= (ids[left, None] < ids[right]) & (
                    labels[left, None] == labels[right]
                )
                if matches.any():
                    yield left, right, matches
