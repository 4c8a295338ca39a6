"""Run independent job steps concurrently so that they share cluster resources."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def try_run_concurrently(
    spark: SparkSession, **steps: Callable[[], Any]
) -> dict[str, Future]:
    """Run all steps to completion, even if some fail, and return their futures by name."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }


def run_concurrently(spark: SparkSession, **steps: Callable[[], Any]) -> dict[str, Any]:
    """Run all steps and return their results by name. Errors are raised after all steps finish."""
    return {
        name: future.result()
        for name, future in try_run_concurrently(spark, **steps).items()
    }
