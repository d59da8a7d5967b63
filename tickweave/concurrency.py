"""Run independent Spark actions concurrently to improve core utilization."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

HELPER_THREADS = 3


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run all actions and return their results in order, or raise the first exception after all have finished.

    The first action runs on the calling thread, the only one that can resolve data sources registered on the
    session. The others inherit the caller's job group, so stopping a stream also cancels them.
    """
    with ThreadPoolExecutor(HELPER_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        caller_results = [action() for action in actions[:1]]
    return caller_results + [future.result() for future in futures]
