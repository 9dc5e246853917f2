"""Anchor-point join keys for matching all 64-bit fingerprints within a Hamming distance.

The anchors are the codewords of a covering code: every bit string has a home anchor within the
covering radius. A string at distance ``t`` from it lies within the radius plus ``t`` of that
anchor, so probing all anchors in that range finds the pair (F. Afrati et al., "Fuzzy Joins Using
MapReduce", 2012).

A code over all 64 bits would require probing thousands of anchors. The fingerprint is therefore
split into segments, each with its own code and distance threshold. Two fingerprints that exceed
the threshold in every segment also exceed the overall distance, so there are no false negatives.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce
from operator import xor

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, expr, shiftrightunsigned, transform

from offblock.errors import ConfigurationError

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1

_MAX_SEGMENT_DISTANCE = 2
# Shuffling one copy of a fingerprint takes about as long as this many comparisons.
_REPLICATION_COST = 200


@dataclass(frozen=True)
class Segment:
    """A bit range of the fingerprint, covered by a Hamming code lengthened to fit it.

    The syndrome of a string is the XOR of the parity-check columns of its set bits. Codewords have
    syndrome 0.
    """

    first_bit: int
    length: int
    distance: int

    def home(self, fingerprint: Column) -> Column:
        """Return the home anchor for this segment of the fingerprint."""
        masks = [candidates[0] for candidates in self._flips(COVERING_RADIUS)]
        return self._anchor(
            fingerprint, expr(_sql_array(masks))[self._syndrome(fingerprint)]
        )

    def in_reach(self, fingerprint: Column) -> Column:
        """Return an array of all anchors within the covering radius plus the segment's distance."""
        mask_arrays = map(_sql_array, self._flips(COVERING_RADIUS + self.distance))
        masks = expr(f"array({', '.join(mask_arrays)})")[self._syndrome(fingerprint)]
        return transform(masks, lambda mask: self._anchor(fingerprint, mask))

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming unrelated fingerprints."""
        num_syndromes = max(self._columns) + 1
        distances = range(COVERING_RADIUS + self.distance + 1)
        replication = (
            sum(math.comb(self.length, distance) for distance in distances)
            / num_syndromes
        )
        return replication * (
            _REPLICATION_COST + num_fingerprints * num_syndromes / 2**self.length
        )

    @property
    def _columns(self) -> list[int]:
        """Parity-check columns. All nonzero values occur, so one bit flip zeroes any syndrome."""
        num_syndromes = 2 ** ((self.length + 1).bit_length() - 1)
        return [bit % (num_syndromes - 1) + 1 for bit in range(self.length)]

    def _flips(self, radius: int) -> list[list[int]]:
        """Return, per syndrome, all XOR masks of at most ``radius`` bits that yield a codeword."""
        columns = self._columns
        masks = [[] for _ in range(max(columns) + 1)]
        for num_flips in range(radius + 1):
            for bits in itertools.combinations(range(self.length), num_flips):
                syndrome = reduce(xor, (columns[bit] for bit in bits), 0)
                masks[syndrome].append(sum(2**bit for bit in bits))
        return masks

    def _bits(self, fingerprint: Column) -> Column:
        return shiftrightunsigned(fingerprint, self.first_bit).bitwiseAND(
            2**self.length - 1
        )

    def _syndrome(self, fingerprint: Column) -> Column:
        masks = [
            sum(
                (column >> check & 1) << bit for bit, column in enumerate(self._columns)
            )
            for check in range(max(self._columns).bit_length())
        ]
        parities = [
            bit_count(self._bits(fingerprint).bitwiseAND(mask)) % 2 for mask in masks
        ]
        return sum(parity * 2**check for check, parity in enumerate(parities))

    def _anchor(self, fingerprint: Column, mask: Column) -> Column:
        return (
            self._bits(fingerprint).bitwiseXOR(mask) * FINGERPRINT_BITS + self.first_bit
        )


def cheapest_covering(max_distance: int, num_fingerprints: int) -> list[Segment]:
    """Return the segmentation with the lowest estimated cost.

    Fewer segments mean more anchors: more shuffle volume, but fewer false positives to compare.
    """
    segment_counts = range(
        max(2, max_distance // 3 + 1), max(2, max_distance // 2 + 1) + 1
    )
    coverings = [split_into_segments(max_distance, count) for count in segment_counts]
    return min(
        coverings,
        key=lambda covering: sum(
            segment.cost(num_fingerprints) for segment in covering
        ),
    )


def split_into_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Return segments of nearly equal length whose ``distance + 1`` sum to over ``max_distance``."""
    if max_distance < 0 or not 2 <= num_segments <= FINGERPRINT_BITS // 2:
        raise ConfigurationError(
            "The distance must not be negative, and segments number 2 to 32."
        )
    if max_distance // num_segments > _MAX_SEGMENT_DISTANCE:
        raise ConfigurationError(
            f"{num_segments} segments are too few for a distance of {max_distance}."
        )
    bounds = [-(-FINGERPRINT_BITS * i // num_segments) for i in range(num_segments + 1)]
    return [
        Segment(start, end - start, max(0, (max_distance - i) // num_segments))
        for i, (start, end) in enumerate(itertools.pairwise(bounds))
    ]


def _sql_array(numbers: list[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"
