"""Helpers for creating Spark sessions and running jobs in them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults applied while jobs publish tables, unless already set on the session.
JOB_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which codegen produces for wide tables unless this limit is set.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Without this, Spark tracks only average block sizes above 2000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans over wide tables slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("emberlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that settings can be changed without affecting other jobs."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def transfer_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark``, planning it with its original session's settings. Does not trigger a job."""
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    # Apply the settings around the whole pool; otherwise the first job to finish would unset them for the rest.
    with default_settings(spark, JOB_SETTINGS), ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
