"""Concurrent submission of independent Spark jobs, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run the steps concurrently under the caller's job group and return their results by key."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = {
            key: pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}
