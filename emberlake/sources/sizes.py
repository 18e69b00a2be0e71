"""Size estimates from query plan statistics, available without running a job. PySpark has no public API for them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``. One of unknown size is not."""
    threshold_bytes = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )


def inputs_fit_one_task(df: DataFrame) -> bool:
    """Whether all that the DataFrame reads is within ``spark.sql.adaptive.advisoryPartitionSizeInBytes``."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    threshold_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return (
        sum(leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size()))
        <= threshold_bytes
    )


def get_file_count_and_size(df: DataFrame) -> tuple[int, int]:
    """Return the number of files listed by a file source and their total size in bytes."""
    return (
        len(df._jdf.inputFiles()),
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes(),
    )
