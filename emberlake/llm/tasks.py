"""Helpers for running NumPy code inside Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.arrays import changes
from emberlake.sources.scratch import scratch_folder

Result = TypeVar("Result")

# Working arrays use tens of bytes per byte of text, so this keeps task memory within a few hundred megabytes.
BLOCK_BYTES = 2 << 20

# Groups are hash-partitioned, so the load is balanced only if each task gets several of them.
_GROUPS_PER_TASK = 4
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the SHA-256 digest of the ``text`` column. Null and empty texts have the same digest."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def id_sort_key(id_col: str) -> Column:
    """Convert an id column to a null-safe sort and join key, with nulls sorting last."""
    return F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1))


def with_computed_column(
    df: DataFrame,
    name: str,
    func: Callable[[pa.Array], pa.Array],
    input_col: Column,
    data_type: str,
) -> DataFrame:
    """Add or replace a column by applying ``func`` to batches of ``input_col``. All other columns stay in the JVM."""
    _prepare_session(df.sparkSession)

    def process_batch(batch: pa.Array) -> pa.Array:
        return _release_arrow_memory(func(batch))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return df.withColumn(
        name, F.arrow_udf(process_batch, data_type).asNondeterministic()(input_col)
    )


def with_computed_fields(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], input_col: Column, fields: str
) -> DataFrame:
    """Apply :func:`with_computed_column` with a function that returns structs, and expand each field into a column."""
    names = [field.split()[0] for field in fields.split(", ")]
    struct_df = with_computed_column(df, names[0], func, input_col, fields)
    return struct_df.withColumns({name: F.col(names[0])[name] for name in names})


def map_blocks(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of Arrow batches."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(_release_arrow_memory, work(batches)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by an integer key and call ``work`` on batches of complete groups, sorted by that key.

    Small groups are batched into a single call. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield from work(batch)

    return map_blocks(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def max_group_load(df: DataFrame, load: Column) -> int:
    """Return the maximum load one group in :func:`map_groups` can have without causing a straggler task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.agg(F.sum(load)).first()[0] or 0) // (
        _GROUPS_PER_TASK * num_partitions
    ) + 1


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(np.flatnonzero(changes(batch[key].to_numpy()))[-1])
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _release_arrow_memory(result: Result) -> Result:
    """Release unused Arrow memory to the OS. A reused worker would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    return result


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this package to executors when run from a source tree."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BLOCK_BYTES)
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark, _PACKAGE.name)
    folder.add_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{folder.name}.zip")
    _contexts_with_package.add(spark.sparkContext)
