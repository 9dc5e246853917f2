"""Approximate nearest neighbours by Euclidean distance: multi-probe LSH, then exact reranking.

Each table's buckets are partitioned into segments of about one tile. A query is shuffled only to
the segments in which it probes a bucket. Each returns its top ``k``, and the results are merged.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, pmod, posexplode

from offblock.errors import ConfigurationError
from offblock.filesystem import read_json, write_json
from offblock.functions.draws import DEFAULT_SEED, uniform_draw
from offblock.llm.arrays import lengths_to_offsets, concat_ranges
from offblock.llm.p_stable import ProbePlan, PStableHash, fit_probe_plan
from offblock.llm.tiles import Tiles, compare_in_tiles
from offblock.llm.vectors import (
    as_lists,
    as_matrix,
    uniform_slices,
    select_valid_vectors,
)
from offblock.llm.workers import extend_batches, map_batches
from offblock.operators.ranking import top_n_per_group
from offblock.scratch import stage

TABLES = 5
TARGET_RECALL = 0.98
SAMPLE_ROWS = 2000
SAMPLE_QUERIES = 128
TILE_SIDE = 16384

_HASH_BATCH_ROWS = 4096
_HASH_BATCH_QUERIES = 64
_SEGMENTS_PER_TABLE = 2**40
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double"


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index holding every valid row, its bucket in each hash table, and the probe plan.

    Rows with a null key, and vectors that are null or zero or contain a null or non-finite value,
    are excluded from both the index and the queries. Only vectors of equal dimension are compared.
    """

    hashed: DataFrame
    size: int
    plan: ProbePlan
    k: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        tables: int = TABLES,
        target_recall: float = TARGET_RECALL,
        sample_rows: int = SAMPLE_ROWS,
        sample_queries: int = SAMPLE_QUERIES,
        seed: int = DEFAULT_SEED,
    ) -> "NeighbourIndex":
        """Build an index for ``k``-nearest-neighbour search.

        The hash is fitted to ``sample_rows`` rows. For ``sample_queries`` of them, exact neighbours
        are computed over all rows, and the cheapest plan that meets ``target_recall`` is selected.
        Rows are hashed on read rather than materialized; ``save`` the index for repeated use.
        """
        if (
            min(k, tables, sample_rows, sample_queries) < 1
            or not 0 < target_recall <= 1
        ):
            raise ConfigurationError(
                "Counts and recall must be positive, the recall at most 1."
            )
        valid_rows = select_valid_vectors(df, key, vector)
        size = valid_rows.count()
        sample_order = uniform_draw(col("id"), "index-sample", seed)
        sample = valid_rows.orderBy(sample_order).take(sample_rows)
        pairs = _ground_truth_pairs(valid_rows, dict(sample[:sample_queries]), k)
        sample_vectors = [row.vector for row in sample]
        plan = fit_probe_plan(pairs, sample_vectors, size, tables, target_recall, seed)

        def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in uniform_slices(batches, _HASH_BATCH_ROWS):
                keys = plan.hashing.buckets(as_matrix(batch["vector"]))
                yield batch.append_column("keys", as_lists(keys))

        return cls(
            extend_batches(valid_rows, add_keys, "keys array<long>"), size, plan, k
        )

    def save(self, path: str) -> None:
        """Save to a new directory. The plan is written last, so a partial index cannot load."""
        self.hashed.write.parquet(f"{path}/rows")
        metadata = {"size": self.size, "k": self.k, "plan": asdict(self.plan)}
        write_json(self.hashed.sparkSession, f"{path}/index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an index written by ``save``."""
        metadata = read_json(spark, f"{path}/index.json")
        hash_params = metadata["plan"].pop("hashing")
        hashing = PStableHash(**hash_params | {"centre": tuple(hash_params["centre"])})
        plan = ProbePlan(hashing, **metadata["plan"])
        return cls(
            spark.read.parquet(f"{path}/rows"), metadata["size"], plan, metadata["k"]
        )

    def search(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        tile_side: int = TILE_SIDE,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance`` of the top ``k`` hits.

        A query never matches its own key, results are deduplicated by key, and ties go to the
        smaller key. A query with fewer than ``k`` candidates falls back to brute-force search.
        """
        valid_queries = select_valid_vectors(queries, key, vector)
        segments = max(1, -(-2 * self.size // tile_side))
        routed = extend_batches(
            valid_queries,
            partial(_route_queries, self.plan, segments),
            "routes array<struct<bucket: long, probes: array<long>>>",
        )
        query_rows = stage(routed, "neighbour-queries").select(
            "id", "vector", inline("routes")
        )
        segment = col("table").cast("long") * _SEGMENTS_PER_TABLE + pmod(
            "key", segments
        )
        index_rows = self.hashed.select(
            "id", "vector", posexplode("keys").alias("table", "key")
        )
        index_rows = index_rows.withColumn("bucket", segment).drop("table")
        neighbours = stage(
            _find_nearest(index_rows, query_rows, self.k, tile_side), "neighbours"
        )

        complete_ids = neighbours.filter(col("rank") == self.k).select(
            col("query_id").alias("id")
        )
        fallback_queries = stage(
            valid_queries.join(complete_ids, "id", "left_anti"), "short-queries"
        )
        if fallback_queries.isEmpty():
            return neighbours
        complete = neighbours.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return complete.union(
            _brute_force_search(
                self.hashed.drop("keys"), fallback_queries, self.k, tile_side
            )
        )


def exact_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find exact neighbours by blocked brute-force search, as ground truth for measuring recall."""
    candidates, valid_queries = (
        select_valid_vectors(table, key, vector) for table in (df, queries)
    )
    return _brute_force_search(candidates, valid_queries, k, TILE_SIDE)


def _brute_force_search(
    df: DataFrame, queries: DataFrame, k: int, tile_side: int
) -> DataFrame:
    single_bucket = lit(0).cast("long")
    index_rows = df.withColumns({"bucket": single_bucket, "key": single_bucket})
    query_rows = queries.withColumns(
        {"bucket": single_bucket, "probes": array(single_bucket)}
    )
    return _find_nearest(index_rows, query_rows, k, tile_side)


def _ground_truth_pairs(
    df: DataFrame, query_vectors: dict[int, list], k: int
) -> list[tuple[list, list]]:
    """Pair a small set of query vectors with their exact neighbours, without shuffling ``df``."""
    probes = [[0]] * len(query_vectors)
    queries = pa.record_batch(
        {
            "id": list(query_vectors),
            "vector": list(query_vectors.values()),
            "probes": probes,
        }
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_tile(
                queries, batch.append_column("key", np.zeros(len(batch), int)), k
            )

    nearest = _merged(map_batches(df, search_batches, _NEIGHBOUR_SCHEMA), k)
    neighbour_ids = broadcast(nearest.select("query_id", col("vec_id").alias("id")))
    neighbours = df.join(neighbour_ids, "id").dropDuplicates(["query_id", "id"])
    return [(query_vectors[row.query_id], row.vector) for row in neighbours.collect()]


def _find_nearest(
    index_rows: DataFrame, query_rows: DataFrame, k: int, tile_side: int
) -> DataFrame:
    entries = index_rows.withColumn("resident", lit(True)).unionByName(
        query_rows.withColumn("resident", lit(False)), allowMissingColumns=True
    )
    return _merged(
        compare_in_tiles(entries, partial(_rerank, k), _NEIGHBOUR_SCHEMA, tile_side), k
    )


def _merged(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates across hash tables and return the top ``k`` for each query."""
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    distinct = pairs.agg(F.min("distance").alias("distance"))
    top_k = top_n_per_group(distinct, ["distance", "vec_id"], k, by=["query_id"])
    return top_k.select("query_id", "rank", "vec_id", "distance")


def _route_queries(
    plan: ProbePlan, segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``routes`` column with each query's target segments and their buckets to probe."""
    for batch in uniform_slices(batches, _HASH_BATCH_QUERIES):
        probes = plan.hashing.probes(as_matrix(batch["vector"]), plan.probes)
        targets = (
            np.arange(plan.hashing.tables)[:, None] * _SEGMENTS_PER_TABLE
            + probes % segments
        )
        probes, targets = probes.reshape(len(batch), -1), targets.reshape(
            len(batch), -1
        )
        order = np.argsort(targets, axis=1, kind="stable")
        probes, targets = (
            np.take_along_axis(keys, order, axis=1) for keys in (probes, targets)
        )
        is_first = np.diff(targets, axis=1, prepend=-1) != 0
        offsets = np.append(np.flatnonzero(is_first), probes.size)
        routes = pa.StructArray.from_arrays(
            [targets[is_first], pa.ListArray.from_arrays(offsets, probes.ravel())],
            ["bucket", "probes"],
        )
        query_routes = pa.ListArray.from_arrays(
            lengths_to_offsets(is_first.sum(axis=1)), routes
        )
        yield batch.append_column("routes", query_routes)


def _rerank(k: int, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    for query_slice, index_slice in tiles:
        yield from _search_tile(
            tiles.rows[query_slice], tiles.rows[index_slice].sort_by("key"), k
        )


def _search_tile(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    for index_batch in uniform_slices([rows], len(rows)):
        for query_batch in uniform_slices([queries], len(queries)):
            if len(query_batch["vector"][0]) == len(index_batch["vector"][0]):
                yield _top_k_in_probed_buckets(query_batch, index_batch, k)


def _top_k_in_probed_buckets(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    keys = rows["key"].to_numpy()
    ids = rows["id"].to_numpy()
    vectors = as_matrix(rows["vector"])
    num_duplicates = len(ids) - len(np.unique(ids))
    query_ids = queries["id"].to_numpy()
    results = []
    for query_id, query_vector, probes in zip(
        query_ids, as_matrix(queries["vector"]), queries["probes"]
    ):
        starts, ends = (
            np.searchsorted(keys, probes.values, side) for side in ("left", "right")
        )
        candidates = concat_ranges(starts, ends - starts)
        candidates = candidates[ids[candidates] != query_id]
        diffs = vectors[candidates]
        diffs -= query_vector
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        results.append(_top_k_distinct(ids[candidates], distances, k, num_duplicates))
    neighbour_ids, distances = zip(*results)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, [len(hits) for hits in neighbour_ids]),
            "vec_id": np.concatenate(neighbour_ids),
            "distance": np.concatenate(distances),
        }
    )


def _top_k_distinct(
    ids: np.ndarray, distances: np.ndarray, k: int, max_duplicates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids and their distances, given a bound on duplicate ids."""
    if len(ids) > k + max_duplicates:
        within_cutoff = (
            distances <= np.partition(distances, k + max_duplicates)[k + max_duplicates]
        )
        ids = ids[within_cutoff]
        distances = distances[within_cutoff]
    order = np.lexsort((ids, distances))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], distances[order]
