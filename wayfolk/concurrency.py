"""Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions to completion in threads. Return their results, or raise the first error, in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that caches the result of ``func``. Other callers block while the first runs it."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper
