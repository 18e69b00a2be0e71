"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emberlake.sources.folder import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder accessible to all executors."""
    return Folder(spark, f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    _get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that the optimizer has accurate size statistics.

    Use this for a join side that is usually small but grows with the data. Spark broadcasts it only if its files are
    below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides and splits skewed partitions.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, "staged"))


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Context manager version of :func:`stage` that deletes its staging folder on exit.

    Pass ``spark`` to read the result in another session; a stateful stream's session has adaptive execution disabled.
    """
    staging_folder = scratch_folder(spark or df.sparkSession, "staged")
    staged_df = _write_and_read_back(df, staging_folder)
    try:
        yield staged_df
    finally:
        staging_folder.remove()


def _write_and_read_back(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.uri)
    return folder.spark.read.schema(df.schema).parquet(escape_glob(folder))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="emberlake-"))
    return configured_dir or sc.getCheckpointDir()
