"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], at_once: int = 32
) -> list[T]:
    """Run actions concurrently so that small jobs can use otherwise idle cores.

    Actions inherit the caller's job group. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
