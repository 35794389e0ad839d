"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run `action` on all items concurrently, so straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and tags. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
