"""Submit independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run the steps in threads that inherit the caller's job group, and return their results in order.

    Exceptions propagate only after all steps have finished, so no writes are still in progress.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
    return [future.result() for future in futures]
