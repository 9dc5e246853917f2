"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 4


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and scheduler pool. A model fit runs many short jobs
    and leaves executors idle between them, so concurrent fits improve utilisation. After a
    failure, items that have not started are cancelled.
    """
    calls = [partial(inheritable_thread_target(spark)(func), item) for item in items]
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(lambda call: call(), calls))
