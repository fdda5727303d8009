"""Run independent Spark actions concurrently, so small jobs use capacity left idle by large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

_MAX_CONCURRENT_ACTIONS = 8


def map_in_parallel(
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run ``action`` on each item concurrently in the caller's job group and return results by item."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_in_parallel(spark: SparkSession, *actions: Callable[[], V]) -> list[V]:
    """Run distinct actions concurrently using ``map_in_parallel`` and return their results in order."""
    return list(map_in_parallel(spark, lambda action: action(), actions).values())
