"""A data lake with Bronze, Silver and Gold layers under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.model import DATASET, SNAPSHOT
from emberlake.sources.bronze import BronzeStore
from emberlake.sources.folder import Folder
from emberlake.sources.scratch import scratch_folder
from emberlake.sources.snapshots import RELEASES, SnapshotStore


class Lake:
    """Raw files in ``bronze``, cleaned tables in ``silver`` and the star schema with its aggregates in ``gold``.

    With ``live_readers``, in-flight queries on a Gold view are unaffected when a rerun publishes. This requires a
    second copy of the Gold tables.
    """

    def __init__(self, spark: SparkSession, root: object, live_readers: bool = True):
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = BronzeStore(self.root)
        self.silver = SnapshotStore(self.root / "silver")
        self.gold = SnapshotStore(self.root / "gold", live_readers)

    @classmethod
    def fresh(cls, spark: SparkSession, live_readers: bool = False) -> Lake:
        """Create an empty lake in the cluster's shared scratch space. Assumes no concurrent readers by default."""
        return cls(spark, scratch_folder(spark, "lake"), live_readers)

    def finish_moves(self) -> None:
        """Complete any moves to the serving paths left pending by an interrupted publish."""
        self.silver.finish_moves()
        self.gold.finish_moves()

    def objects(self, dataset: str = DATASET, table_files: bool = True) -> DataFrame:
        """List the dataset's Bronze files and all tables' success markers and data files for inventory reports.

        Files of releases outside the serving path are reported as if they were under it.
        """
        listing_df = self.bronze.listing(dataset)
        listing_df = listing_df.unionByName(
            self.root.hidden_files(f"{{silver,gold}}/*/{SNAPSHOT}=*/_SUCCESS")
        )
        if table_files:
            for table_glob in ("[!_]*", f"{RELEASES}/*"):
                listing_df = listing_df.unionByName(
                    self.root.data_files(f"{{silver,gold}}/{table_glob}")
                )
        path_parts = F.split(
            F.substr("path", F.lit(len(self.root.uri) + 2)), f"/({RELEASES}/)?", 2
        )
        return listing_df.select(
            F.lit(self.root.uri).alias("lake_id"),
            path_parts[0].alias("container"),
            path_parts[1].alias("object_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
