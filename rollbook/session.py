"""SparkSession defaults and helpers. Every job also runs on an externally created session."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 4
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each column expression takes seconds on 54-column plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates more classes than the default cache size of 100, forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "rollbook", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing come from spark-submit or `conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when Spark cannot size partitions by bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_python_task_count(
    spark: SparkSession, row_count: int, rows_per_task: float
) -> int:
    """Cap `get_task_count` at the full task waves needed for `row_count`, since Python tasks start slowly."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            row_count,
            get_task_count(spark),
            cores * math.ceil(row_count / rows_per_task / cores),
        ),
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Returns the results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a size.

    Spark's default is 64 MB, and the JVM and the worker each hold several off-heap copies of a batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
