"""Helpers for task serialization, Arrow batch sizing and concurrent Spark actions."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_OPTION, _ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks.

    Returns the results in argument order. A failure is raised only after all actions have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
