"""Hilbert curve index of a grid cell, computed with built-in Spark expressions.

A state machine traverses the curve, consuming one bit of every coordinate per step (C. Hamilton,
"Compact Hilbert Indices", 2006). A state encodes the corner where the curve enters a cube and the
axis along which its exit lies.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
)

from offblock.errors import ConfigurationError

# The transition table has ``dimensions * 4 ** dimensions`` entries.
MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates``, each from 0 to ``2 ** bits - 1``."""
    ndim = len(coordinates)
    if not 1 <= ndim <= MAX_DIMENSIONS or not 1 <= bits * ndim <= 62:
        raise ConfigurationError(
            f"A curve has 1 to {MAX_DIMENSIONS} axes and 1 to 62 bits in all."
        )
    transitions = expr(f"array({', '.join(map(str, _build_transition_table(ndim)))})")

    def apply_transition(acc: Column, level: Column) -> Column:
        orthant = sum(
            getbit(acc["cells"][axis], level).cast("int") * 2**axis
            for axis in range(ndim)
        )
        transition = transitions[acc["state"] * 2**ndim + orthant]
        index = acc["index"] * 2**ndim + transition % 2**ndim
        return _traversal_struct(acc["cells"], index, shiftright(transition, ndim))

    initial = _traversal_struct(array(*coordinates), lit(0).cast("long"), lit(0))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial, apply_transition)[
        "index"
    ]


def _traversal_struct(coordinates: Column, index: Column, state: Column) -> Column:
    return struct(
        coordinates.alias("cells"), index.alias("index"), state.alias("state")
    )


def _build_transition_table(ndim: int) -> list[int]:
    """Map each state and orthant to the next state, with the orthant's rank in the low bits."""
    num_corners = 2**ndim
    table = [0] * (ndim * num_corners * num_corners)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (ndim - shift)) % num_corners

    for state in range(ndim * num_corners):
        axis, entry = divmod(state, num_corners)
        for rank in range(num_corners):
            orthant = entry ^ rotate_left(_gray_code(rank), axis + 1)
            inner_entry = _gray_code((rank - 1) // 2 * 2) if rank else 0
            inner_axis = _trailing_ones((rank - 1) | 1) if rank else 0
            next_entry = entry ^ rotate_left(inner_entry, axis + 1)
            next_state = (axis + inner_axis + 1) % ndim * num_corners + next_entry
            table[state * num_corners + orthant] = next_state * num_corners + rank
    return table


def _gray_code(number: int) -> int:
    return number ^ number >> 1


def _trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1
