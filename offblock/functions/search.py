"""Binary search over a sorted array column."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements below ``value`` by binary search; 0 if the array or value is null.

    The array must be sorted in ascending order.
    """
    steps = lit([2**bit for bit in reversed(range(max(1, max_length.bit_length())))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
