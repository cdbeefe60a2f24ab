"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Call ``action`` on each item in a thread pool and return the results in input order.

    The threads only block on Spark jobs, so one action's short stages can use cores that another
    leaves idle. They inherit the caller's job group, so cancelling it also cancels their jobs.
    The first failure is re-raised, and any actions still pending at that point are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
