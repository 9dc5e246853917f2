"""Locality-sensitive hashing (LSH) for Euclidean distance, with query-directed probing.

A bucket is defined by one slot on each of several random Gaussian projections. A neighbour outside
the query's bucket is most likely just across the slot boundaries nearest to the query, so other
buckets are probed in order of the sum of squared distances to the boundaries crossed (Q. Lv et al.,
"Multi-Probe LSH", 2007).
"""

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from offblock.functions.draws import DEFAULT_SEED

MAX_PROBES = 512

Vector = Sequence[float]

_MAX_SLOT_INDEX = 2.0**52
_PROJECTION_CHOICES = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32)
_WIDTH_PER_DISTANCE = 4
# Cost of probing one bucket, measured in distance computations.
_PROBE_COST = 2


@dataclass(frozen=True)
class PStableHash:
    """LSH with ``tables`` hash tables of ``projections`` projections each, quantised by ``width``.

    Projections are orthogonalised as far as the dimensionality allows, to avoid redundancy. If the
    ``centre`` of the data is given, each projection has a slot boundary there, so that none maps
    all rows to the same slot.
    """

    tables: int
    projections: int
    width: float
    seed: int = DEFAULT_SEED
    centre: tuple[float, ...] = ()

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray, limit: int) -> np.ndarray:
        """Return up to ``limit`` bucket keys to probe per vector and table, lowest cost first.

        Costs are additive, so pruning to the best ``limit`` after each projection is exact.
        """
        base_keys, fractions, multipliers = self._locate(vectors)
        keys, costs = base_keys[:, :, None], np.zeros((*base_keys.shape, 1))
        for projection in range(self.projections):
            offset = fractions[:, :, projection, None]
            step = multipliers[:, projection, None]
            keys = np.concatenate([keys, keys - step, keys + step], axis=2)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            if costs.shape[2] > limit:
                best = np.argpartition(costs, limit, axis=2)[:, :, :limit]
                keys, costs = (
                    np.take_along_axis(array, best, axis=2) for array in (keys, costs)
                )
        return np.take_along_axis(keys, np.argsort(costs, axis=2), axis=2)

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket keys, fractional slot positions and each projection's key multiplier."""
        num_vectors, dim = vectors.shape
        rng = np.random.default_rng([self.seed, dim])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((dim, np.prod(shape))) / self.width
        for start in range(0, directions.shape[1], dim):
            block = directions[:, start : start + dim]
            block[:] = np.linalg.qr(block).Q * np.linalg.norm(block, axis=0)
        origin, shifts = 0.0, rng.uniform(size=shape)
        if len(self.centre) == dim:
            origin, shifts = self.centre, 0.0
        with np.errstate(over="ignore", invalid="ignore"):
            positions = ((vectors - origin) @ directions).reshape(
                num_vectors, *shape
            ) + shifts
        positions = np.nan_to_num(positions).clip(-_MAX_SLOT_INDEX, _MAX_SLOT_INDEX)
        slots = np.floor(positions)
        multipliers = rng.integers(-(2**63), 2**63, shape)
        table_keys = rng.integers(-(2**63), 2**63, self.tables)
        keys = (slots.astype(np.int64) * multipliers).sum(axis=2) + table_keys
        return keys, positions - slots, multipliers


@dataclass(frozen=True)
class ProbePlan:
    """An LSH configuration and probe count per table, with recall and cost measured on a sample."""

    hashing: PStableHash
    probes: int
    recall: float
    distances_per_row: float

    def cost(self, num_rows: int) -> float:
        """Estimate the cost of one query against ``num_rows`` rows."""
        return (
            _PROBE_COST * self.hashing.tables * self.probes
            + self.distances_per_row * num_rows
        )


def fit_probe_plan(
    true_pairs: Sequence[tuple[Vector, Vector]],
    sample_vectors: Sequence[Vector],
    num_rows: int,
    num_tables: int,
    target_recall: float,
    seed: int = DEFAULT_SEED,
) -> ProbePlan:
    """Return the cheapest plan that reaches ``target_recall`` on the (query, neighbour) pairs.

    ``sample_vectors`` is a random sample of the ``num_rows`` rows. Only vectors with the most
    common query dimension are used. If ``true_pairs`` is empty, all rows share one bucket, which
    makes the search exhaustive.
    """
    best_plan = ProbePlan(PStableHash(num_tables, 0, 1.0, seed), 1, 1.0, num_tables)
    if not true_pairs:
        return best_plan
    dim = statistics.mode(sorted(len(query) for query, _ in true_pairs))
    pairs = np.array([pair for pair in true_pairs if len(pair[0]) == dim])
    sample = np.array([vector for vector in sample_vectors if len(vector) == dim])
    queries, query_indices = np.unique(pairs[:, 0], axis=0, return_inverse=True)
    distances = sorted(math.dist(*pair) for pair in pairs)
    quantile_index = math.ceil(target_recall * len(pairs)) - 1
    width = _WIDTH_PER_DISTANCE * (distances[quantile_index] or distances[-1] or 1e-6)
    centre = tuple(np.median(sample, axis=0).tolist())

    for num_projections in _PROJECTION_CHOICES:
        lsh = PStableHash(num_tables, num_projections, width, seed, centre)
        probe_keys = lsh.probes(queries, MAX_PROBES)
        hits = (probe_keys[query_indices] == lsh.buckets(pairs[:, 1])[:, :, None]).any(
            axis=1
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] < target_recall:
            break
        num_probes = int(np.searchsorted(recalls, target_recall)) + 1
        keys = np.sort(lsh.buckets(sample), axis=None)
        probed = probe_keys[:, :, :num_probes]
        collisions = np.searchsorted(keys, probed, "right") - np.searchsorted(
            keys, probed, "left"
        )
        distances_per_row = float(collisions.sum()) / len(queries) / len(sample)
        plan = ProbePlan(
            lsh, num_probes, float(recalls[num_probes - 1]), distances_per_row
        )
        best_plan = min(best_plan, plan, key=lambda candidate: candidate.cost(num_rows))
    return best_plan
