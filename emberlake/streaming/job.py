"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.names import unique_column_name
from emberlake.session import default_settings
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder

# Late data is never dropped, so there are no watermarks and state must be able to exceed executor memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one folder and resumes from it on restart."""

    output_mode = "update"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch, which may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        with default_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return :meth:`result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation combines duplicates
    before the shuffle, and a row is new as long as its minimum and maximum batch timestamps are equal.
    """
    time_col = unique_column_name(df.columns, "batch_time")
    is_new_col = unique_column_name(df.columns, "is_new")
    timestamped_df = df.withColumn(time_col, F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min(time_col) == F.max(time_col)).alias(is_new_col)
    )
    return flagged_df.filter(is_new_col).drop(is_new_col)


def increment_counters(
    table: BatchTable, batch_id: int, increments_df: DataFrame, keys: Sequence[str]
) -> None:
    """Add a batch's increments to a small table of running totals. Null increments count as 0."""
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in table.schema.names
        if name not in keys
    ]
    table.replace(
        batch_id,
        table.read(before=batch_id)
        .unionByName(increments_df)
        .groupBy(*keys)
        .agg(*sums),
    )
