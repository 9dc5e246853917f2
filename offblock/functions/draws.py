"""Deterministic per-row random numbers that are independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_FRACTION_BITS = 53


def uniform_draw(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) derived from a hash of the row's unique key.

    The value is stable across reruns, task retries and file layouts. Draws with different salts
    are independent, so subsampling a sample is unbiased.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)
