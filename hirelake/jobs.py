"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently to make use of idle cores, and return their results.

    Jobs inherit the caller's job group and scratch directory. All jobs finish before the first
    exception is raised, so none is still writing when the caller cleans up or retries.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
