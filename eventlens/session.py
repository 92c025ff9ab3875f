"""SparkSession helpers for session setup, parallelism, size estimation and concurrent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_UNKNOWN_SIZE = 2**63 - 1


def build_session(
    name: str = "eventlens", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Master, memory and cores come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, capped at the default parallelism in local mode."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` from plan statistics, ignoring sources of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
