"""Run independent Spark actions concurrently."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to each item in a thread pool, so small stages don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable(action), item) for item in items
        ]
    return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action. The first caller runs it; other threads block and get the same result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
