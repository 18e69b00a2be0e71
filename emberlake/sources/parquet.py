"""Helpers for efficient layout and listing of partitioned Parquet, for both small and large partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberlake.functions.names import quoted
from emberlake.session import default_settings
from emberlake.sources.folder import Folder, escape_glob
from emberlake.sources.sizes import inputs_fit_one_task


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle rows by partition columns; adaptive execution splits large partitions and coalesces small ones."""
    if inputs_fit_one_task(df):
        # Coalescing into one task would serialize the writes: opening a small file costs more than writing its data.
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
    return df.hint("rebalance", *columns)


def read_folders(
    spark: SparkSession, table_root: Folder, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given folders of a partitioned table, with the schema's column order and types."""
    if not folders:
        return create_empty_df(spark, schema)
    # By default Spark launches one listing task per folder, and the task overhead far exceeds the listing time.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with default_settings(spark, listing_settings):
        reader = spark.read.schema(schema).option("basePath", table_root.uri)
        df = reader.parquet(
            *(escape_glob(f"{table_root}/{folder}") for folder in folders)
        )
    return df.select(*map(quoted, schema.names))


def sort_by_file_order(df: DataFrame) -> DataFrame:
    """Sort rows in the order they were written. The input must come directly from :func:`read_folders`."""
    return df.orderBy("_metadata.file_path", "_metadata.row_index")


def write_schema_file(
    df: DataFrame, folder: Folder, partition_by: Sequence[str]
) -> None:
    """Write an empty Parquet file so that readers can infer the schema from the folder alone."""
    target = "/".join(
        [folder.uri, *(f"{name}=__HIVE_DEFAULT_PARTITION__" for name in partition_by)]
    )
    create_empty_df(folder.spark, df.drop(*partition_by).schema).write.mode(
        "append"
    ).parquet(target)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
