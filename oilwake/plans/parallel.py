"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run ``jobs`` and return their results in order. All finish before any error is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
