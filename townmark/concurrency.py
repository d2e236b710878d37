"""Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_in_parallel(spark: SparkSession, *tasks: Callable) -> list:
    """Run tasks under the caller's job group and return their results in order.

    Waits for all tasks to finish before raising the first exception.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
