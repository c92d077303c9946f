"""Run independent Spark actions concurrently to improve executor utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4

Case = TypeVar("Case")
Outcome = TypeVar("Outcome")


def run_concurrently(
    spark: SparkSession, action: Callable[[Case], Outcome], inputs: Iterable[Case]
) -> list[Outcome]:
    """Run ``action`` on each input in a thread pool and return the results in input order.

    Errors are raised only after all actions have finished. The actions inherit the caller's job
    group and tags, so they can be cancelled together.
    """

    def run_action(item: Case) -> Outcome:
        # Python data sources are looked up in the session that is active in the calling thread.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), x) for x in inputs
        ]
    return [future.result() for future in futures]
