"""Locality-sensitive hashing with E8, the best known lattice quantizer in eight dimensions.

E8 consists of the vectors with an even sum whose coordinates are all integers or all
half-integers (J. Conway and N. Sloane, "Fast Quantizing and Decoding Algorithms for Lattice
Quantizers", 1982).
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from offblock.errors import ConfigurationError
from offblock.functions.draws import DEFAULT_SEED

RANK = 8

# Measured on unrelated unit vectors: each extra lattice per key cuts random collisions by a factor
# of 25, and needs _TABLES_PER_LATTICE times as many tables to maintain recall.
_VECTORS_FOR_DEFAULTS = 100_000
_CANDIDATE_REDUCTION_PER_LATTICE = 25
_TABLES_PER_LATTICE = 1.35

# The 240 shortest lattice vectors. Each points to a cell that shares a face with the origin's cell.
NEIGHBOURS = np.array(
    [
        point
        for values in ((-1.0, 0.0, 1.0), (-0.5, 0.5))
        for point in itertools.product(values, repeat=RANK)
        if sum(point) % 2 == 0 and sum(value * value for value in point) == 2
    ]
)


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    sq_distances = [
        np.square(points - candidate).sum(axis=1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(sq_distances[0] <= sq_distances[1], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_axis = np.abs(points[odd] - rounded[odd]).argmax(axis=1)
    rounded[odd, worst_axis] += np.where(
        points[odd, worst_axis] >= rounded[odd, worst_axis], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """LSH with ``tables`` independent tables, each a product of ``lattices`` shifted copies of E8.

    ``spread`` is the distance between two vectors at the similarity threshold, per projected
    coordinate and in lattice units. A lookup probes the vector's home cell and ``probes`` more.
    With the defaults, recall is about 99.9% at the threshold and higher for closer pairs.
    """

    tables: int = 8
    lattices: int = 4
    probes: int = 5
    spread: float = 0.07
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.tables, self.lattices) < 1 or self.spread <= 0:
            raise ConfigurationError("tables, lattices and spread must be positive.")
        if not 0 <= self.probes < len(NEIGHBOURS):
            raise ConfigurationError(f"probes must be from 0 to {len(NEIGHBOURS) - 1}.")

    @classmethod
    def sized_for(cls, num_vectors: int) -> "LatticeHash":
        """Size the hash to keep the default recall with few false candidates per vector."""
        scale = max(num_vectors / _VECTORS_FOR_DEFAULTS, 1)
        extra_lattices = math.ceil(math.log(scale, _CANDIDATE_REDUCTION_PER_LATTICE))
        return cls(
            math.ceil(cls.tables * _TABLES_PER_LATTICE**extra_lattices),
            cls.lattices + extra_lattices,
        )

    def cells(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return the keys of the home cell and its nearest adjacent cells, per vector and table."""
        return self.spelled_out(*self.locate(unit_vectors, radius))

    def locate(
        self, unit_vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return home cell keys and face indices, encoding ``cells`` in a third of the bytes."""
        num_vectors, dim = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dim])
        shape = (self.tables, self.lattices, RANK)
        projection = rng.standard_normal((dim, np.prod(shape))) * self.spread / radius
        shifts = rng.uniform(0, 2, np.prod(shape))
        table_keys = rng.integers(-(2**63), 2**63, self.tables)

        points = (unit_vectors @ projection + shifts).reshape(-1, RANK)
        centres = nearest_point(points)
        doubled = (2 * centres).astype(np.int64).reshape(num_vectors, *shape)
        home_keys = (doubled * self._factors).sum(axis=(2, 3)) + table_keys
        face_distances = ((centres - points) @ NEIGHBOURS.T).reshape(
            num_vectors, self.tables, -1
        )
        return (
            home_keys,
            np.argpartition(face_distances, self.probes, axis=2)[:, :, : self.probes],
        )

    def spelled_out(self, home_keys: np.ndarray, faces: np.ndarray) -> np.ndarray:
        """Expand the compact output of ``locate`` into the keys that ``cells`` returns."""
        key_offsets = (self._factors @ (2 * NEIGHBOURS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        base_keys = home_keys[:, :, None]
        face_idx = faces.reshape(*home_keys.shape, self.probes)
        return np.concatenate(
            [base_keys, base_keys + np.take_along_axis(key_offsets, face_idx, axis=2)],
            axis=2,
        )

    @property
    def _factors(self) -> np.ndarray:
        """Hash coefficients. The hash is linear, so a neighbour's key takes just one addition."""
        shape = (self.tables, self.lattices, RANK)
        return np.random.default_rng(self.seed).integers(-(2**63), 2**63, shape)
