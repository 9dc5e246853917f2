"""Pairwise row comparison within buckets, using bounded-size tiles to handle skew.

The ``resident`` flag divides each ``bucket`` into a build side (residents) and a probe side
(visitors). Every probe row is compared with every build row. In a skewed bucket, both sides are
split into slices by a hash of ``id``, and each pair of slices forms a tile, so each pair of rows
is compared in exactly one tile.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from offblock.errors import ConfigurationError
from offblock.llm.workers import group_starts, map_groups
from offblock.operators.lookups import join_lookup
from offblock.scratch import checkpoint_and_measure

_KEYS = ("bucket", "tile")
_MAX_SHARES = 4


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles: probe rows in ``starts:splits``, build rows in ``splits:ends``."""

    rows: pa.RecordBatch
    starts: np.ndarray
    splits: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Tiles":
        starts = group_starts(rows, _KEYS)
        ends = np.append(starts[1:], len(rows))
        is_build = rows["resident"].to_numpy(zero_copy_only=False)
        splits = ends - np.add.reduceat(is_build, starts, dtype=np.int64)
        has_both_sides = (starts < splits) & (splits < ends)
        return cls(
            rows, starts[has_both_sides], splits[has_both_sides], ends[has_both_sides]
        )

    def __iter__(self) -> Iterator[tuple[slice, slice]]:
        """Yield the probe-side and build-side row slices of each tile."""
        for start, split, end in np.column_stack(
            [self.starts, self.splits, self.ends]
        ).tolist():
            yield slice(start, split), slice(split, end)


def compare_in_tiles(
    entries: DataFrame,
    compare: Callable[[Tiles], Iterable[pa.RecordBatch]],
    schema: str,
    tile_side: int,
    share_above: int | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compare`` to tiles of up to roughly ``tile_side`` rows per side.

    Each slice replicates the other side, so slices are as large as allowed. A side with more than
    ``share_above`` rows is still split into up to four slices for parallelism. Bucket sizes are
    computed from ``outline`` if given, which may be a cheaper version of ``entries``.
    """
    if tile_side < 1:
        raise ConfigurationError("tile_side must be at least 1.")

    def count_slices(side_filter: Column) -> Column:
        n_rows = count_if(side_filter)
        min_slices = least(ceil(n_rows / (share_above or tile_side)), lit(_MAX_SHARES))
        return greatest(ceil(n_rows / tile_side), min_slices)

    is_build = col("resident")
    buckets = (entries if outline is None else outline).groupBy("bucket")
    slice_counts = buckets.agg(
        count_slices(is_build).alias("resident_slices"),
        count_slices(~is_build).alias("visitor_slices"),
    )
    skewed_buckets = checkpoint_and_measure(
        slice_counts.filter(greatest("resident_slices", "visitor_slices") > 1)
    )
    build_slices, probe_slices = (
        greatest(name, lit(1)) for name in ("resident_slices", "visitor_slices")
    )
    salt = pmod(xxhash64("id"), when(is_build, build_slices).otherwise(probe_slices))
    other_salts = sequence(
        lit(0), when(is_build, probe_slices).otherwise(build_slices) - 1
    )
    other_salt = col("opposite")
    tile_id = when(is_build, salt * probe_slices + other_salt).otherwise(
        other_salt * probe_slices + salt
    )
    tiled = (
        join_lookup(entries, skewed_buckets, ["bucket"])
        .withColumn("opposite", explode(other_salts))
        .select(*entries.columns, tile_id.alias("tile"))
    )
    return map_groups(
        tiled, _KEYS, lambda rows: compare(Tiles.of(rows)), schema, ["resident"]
    )
