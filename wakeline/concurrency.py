"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run actions in a thread pool, so that small ones don't leave the cluster idle, and return their results.

    Waits for all actions before returning or raising, so a retry never races with an earlier attempt.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
