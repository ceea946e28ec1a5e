"""Concurrent submission of independent Spark jobs, so that small stages do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``, which runs calls concurrently in a thread pool.

    On exit, wait for all calls to finish and re-raise the first exception in submission order.
    """
    futures = []
    with ThreadPoolExecutor(_MAX_THREADS) as pool:

        def submit(func: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
