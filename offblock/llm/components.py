"""Connected components by iterative graph contraction.

Each task runs union-find on a bounded subset of the edges. Every node is then replaced by one of
the roots that the tasks assigned to it, which leaves a smaller graph for the next iteration.
Each iteration selects roots with a new hash seed, so that even a long chain shrinks geometrically.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from offblock.llm.workers import map_batches
from offblock.operators.lookups import join_lookup
from offblock.scratch import Measured, stage

EDGES_PER_TASK = 500_000

_SORT_COLUMNS = ("rank", "spoke")


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> Measured:
    """Return each ``node`` with its ``component``, the smallest node id reachable from it.

    Edges have the endpoints ``a`` and ``b``. Self-loops and edges with a null endpoint are ignored.
    """
    graph = stage(_distinct_edges(edges, "a", "b"), "links")
    root_mappings = []
    while edge_count := graph.count():
        # Reduce the number of tasks and output files as the graph shrinks.
        num_partitions = -(-edge_count // links_per_task)
        assignments = _contract(
            graph, num_partitions, links_per_task, seed=len(root_mappings)
        )
        assignments = stage(assignments.coalesce(num_partitions), "components")
        node_roots = assignments.filter("is_first").select(
            "node", col("parent").alias("root")
        )
        root_mappings.append(Measured(node_roots, 2 * edge_count, 0))
        remaining = _distinct_edges(
            _resolve_roots(assignments, root_mappings[-1]), "root", "parent"
        )
        graph = stage(remaining.coalesce(num_partitions), "links")
    if not root_mappings:
        return Measured(graph.toDF("node", "component"), 0, 0)

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = mapping.bounding(_resolve_roots(mapping.rows, roots))
    roots_df = stage(roots.rows, "roots")
    min_nodes = roots.reduced_to(
        roots_df.groupBy("root").agg(F.min("node").alias("component"))
    )
    return roots.bounding(
        join_lookup(roots_df, min_nodes, ["root"]).select("node", "component")
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply edges ``a``-``b`` to a union-find array, rooting each set at its smallest index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _distinct_edges(df: DataFrame, a: str, b: str) -> DataFrame:
    endpoints = [func(a, b).cast("long") for func in (least, greatest)]
    return df.filter(col(a) != col(b)).select(endpoints).toDF("a", "b").distinct()


def _resolve_roots(df: DataFrame, roots: Measured) -> DataFrame:
    """Replace each ``root`` that appears as a ``node`` in ``roots`` with that node's root."""
    joined = join_lookup(
        df, roots.bounding(roots.rows.toDF("root", "onward")), ["root"]
    )
    return joined.withColumn("root", coalesce("onward", "root")).select(df.columns)


def _contract(
    graph: DataFrame, num_partitions: int, links_per_task: int, seed: int
) -> DataFrame:
    """Return every task-local ``root`` of each ``node``, with one selected as its ``parent``."""
    ranks = [xxhash64(lit(seed), endpoint) for endpoint in "ab"]
    a_is_hub = ranks[0] < ranks[1]
    directed = graph.select(
        least(*ranks).alias("rank"),
        when(a_is_hub, col("a")).otherwise(col("b")).alias("hub"),
        when(a_is_hub, col("b")).otherwise(col("a")).alias("spoke"),
    )
    # Range partitioning colocates a hub's edges, but splits them if they are too many for one task.
    # Sorting ensures that a retried task selects the same roots.
    partitioned = directed.repartitionByRange(
        num_partitions, *_SORT_COLUMNS
    ).sortWithinPartitions(*_SORT_COLUMNS)
    assignments = map_batches(
        partitioned, partial(_local_roots, 2 * links_per_task), "node long, root long"
    )
    window = Window.partitionBy("node").orderBy(xxhash64(lit(seed), "root"), "root")
    return assignments.withColumns(
        {
            "parent": first("root").over(window),
            "is_first": row_number().over(window) == 1,
        }
    )


def _local_roots(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_links:
            yield _compute_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _compute_roots(pa.concat_batches(buffer))


def _compute_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the first hub of its connected component within this batch."""
    hubs = edges["hub"].to_numpy()
    nodes, endpoints = np.unique(
        np.append(hubs, edges["spoke"].to_numpy()), return_inverse=True
    )
    labels = merge_roots(np.arange(len(nodes)), *np.split(endpoints, 2))
    unique_labels, first_idx = np.unique(
        labels[endpoints[: len(hubs)]], return_index=True
    )
    return pa.record_batch(
        {"node": nodes, "root": hubs[first_idx][np.searchsorted(unique_labels, labels)]}
    )
