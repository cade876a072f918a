"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_SETTING = "spark.returnscope.concurrentJobs"

_DEFAULT_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``tasks`` in a thread pool and return their results in order.

    Tasks inherit the caller's job group and scheduler pool. Running a few jobs at once uses
    executors that would otherwise be idle between stages.
    """
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(_DEFAULT_CONCURRENT_JOBS))
    )
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
