"""Incremental, file-level ingestion of downloads into Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.cells import text
from emberlake.model import DATASET, REQUIRED_COLUMNS, SNAPSHOT
from emberlake.operators.joins import join_skewed
from emberlake.operators.quality import first_failure, no_rows_matching
from emberlake.plans import gate
from emberlake.plans.bronze import FILE_KEY, download_sort_key, successful_downloads
from emberlake.plans.silver import (
    ColumnTypes,
    clean,
    get_stored_column_names,
    cast_columns,
)
from emberlake.sources import csv_text
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder
from emberlake.sources.scratch import staged
from emberlake.streaming.job import StreamJob

# All datasets share one table. These columns are typed; the rest are stored as strings in ``other_cells``.
TYPED_COLUMNS = ("country", "year", "iso_code", "continent", "co2")

_DOWNLOAD_COLUMNS = (*FILE_KEY, "fetched_at", "file_id", "arrived_in")


class FilesToSilver(StreamJob):
    """Validates each downloaded CSV file independently and stores the rows of its latest version if it passes.

    ``files`` holds each current file's validation outcome and ``rows`` the cleaned records. New files are appended.
    When a later download replaces a file, only its ``arrived_in`` partition is rewritten, not the whole snapshot.
    """

    def __init__(self, folder: Folder, current_year: int | None = None):
        super().__init__(folder)
        self._current_year = current_year
        self.files = BatchTable(
            folder / "files",
            "dataset string, snapshot_date date, file_name string, fetched_at timestamp_ntz, file_id bigint, "
            "outcome string, arrived_in bigint",
            partition_by=["dataset", SNAPSHOT],
        )
        self.rows = BatchTable(
            folder / "silver",
            "dataset string, snapshot_date date, file_id bigint, country string, year bigint, iso_code string, "
            "continent string, co2 double, other_cells map<string, string>, arrived_in bigint",
            partition_by=["dataset", SNAPSHOT, "arrived_in"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return successful_downloads(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            _parse_records(batch_df.withColumn("arrived_in", F.lit(batch_id))),
            self.spark,
        ) as records_df:
            snapshots = self.files.partitions_of(records_df)
            existing_df = self.files.read(batch_id, snapshots)
            latest = F.max_by(
                F.struct("fetched_at", "file_id", "outcome", "arrived_in"),
                download_sort_key(),
            )
            outcomes_df = (
                existing_df.unionByName(self._judge(records_df))
                .groupBy(*FILE_KEY)
                .agg(latest.alias("last"))
            )
            self.files.replace(
                batch_id, outcomes_df.select(*FILE_KEY, "last.*"), snapshots
            )

            before_df = _published(existing_df)
            after_df = _published(self.files.read(partitions=snapshots))
            current_df = join_skewed(
                records_df, after_df.select("file_id"), ["file_id"], "left_semi"
            )
            added_df = join_skewed(
                current_df, before_df.select("file_id"), ["file_id"], "left_anti"
            )
            stale_partitions = self.rows.partitions_of(
                before_df.join(after_df, "file_id", "left_anti")
            )
            retained_df = join_skewed(
                self.rows.read(batch_id, stale_partitions),
                after_df.select("file_id"),
                ["file_id"],
                "left_semi",
            )
            self.rows.replace(
                batch_id,
                retained_df.unionByName(_to_silver_rows(added_df)),
                stale_partitions,
            )

    def result(self) -> DataFrame:
        """Return each current file with its ``outcome`` and its row count in Silver."""
        row_counts_df = self.rows.read().groupBy("file_id").count()
        files = self.files.read().join(row_counts_df, "file_id", "left")
        return files.select(
            *FILE_KEY,
            "file_id",
            "outcome",
            F.coalesce("count", F.lit(0)).alias("rows_written"),
        )

    def snapshots(
        self, dataset: str = DATASET, types: ColumnTypes | None = None
    ) -> DataFrame:
        """Return a dataset's rows with all source columns, as the Silver input for the Gold jobs and reports.

        For columns not listed in ``types``, the type is inferred from all values ingested so far.
        """
        df = self.rows.read().filter(F.col("dataset") == dataset)
        positions_df = (
            df.select(F.posexplode(F.map_keys("other_cells")))
            .groupBy("col")
            .agg(F.min("pos").alias("pos"))
        )
        extra_columns = [
            row.col for row in positions_df.orderBy("pos", "col").collect()
        ]
        raw_df = df.select(
            SNAPSHOT,
            *TYPED_COLUMNS,
            *(F.col("other_cells")[name] for name in extra_columns),
        )
        return cast_columns(
            raw_df.toDF(
                SNAPSHOT, *TYPED_COLUMNS, *get_stored_column_names(extra_columns)
            ),
            types,
        )

    def _judge(self, records_df: DataFrame) -> DataFrame:
        rules = [
            no_rows_matching(
                "bad_header",
                F.col("bad_header"),
                "a required column is absent, or a name is repeated",
            ),
            no_rows_matching(
                "long_record",
                F.col("too_long"),
                "a record has more cells than the header",
            ),
            *gate.raw_rules(self._current_year),
        ]
        outcome = F.coalesce(first_failure(rules), F.lit(gate.PUBLISHED))
        by_download = gate.parse_checked_columns(records_df).groupBy(*_DOWNLOAD_COLUMNS)
        outcomes_df = by_download.agg(outcome.alias("outcome"))
        return outcomes_df.replace(
            ["text_co2", "negative_co2"], "bad_co2", subset=["outcome"]
        )


def _published(files: DataFrame) -> DataFrame:
    return files.filter(F.col("outcome") == gate.PUBLISHED)


def _parse_records(downloads_df: DataFrame) -> DataFrame:
    """Parse raw CSV records and flag structural errors. A file without records yields one row of nulls."""
    has_missing_columns = (
        F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")) > 0
    )
    has_duplicate_names = F.size(F.array_distinct("names")) < F.size("names")
    files_df = csv_text.with_header(downloads_df).withColumn(
        "bad_header", has_missing_columns | has_duplicate_names
    )
    cells_by_name = F.map_from_entries(
        F.slice(F.arrays_zip("names", "cells"), 1, F.col("width"))
    )
    untyped_cells = F.map_filter(
        cells_by_name, lambda name, _: ~name.isin(*TYPED_COLUMNS)
    )
    other_cells = F.when(
        ~F.col("bad_header"),
        F.transform_values(untyped_cells, lambda _, cell: text(cell)),
    )
    too_long = csv_text.extra_cell_count() > 0
    return csv_text.parse_file_records(
        files_df, TYPED_COLUMNS, keep_empty_files=True
    ).select(
        *_DOWNLOAD_COLUMNS,
        "bad_header",
        too_long.alias("too_long"),
        *TYPED_COLUMNS,
        other_cells.alias("other_cells"),
    )


def _to_silver_rows(records_df: DataFrame) -> DataFrame:
    lineage = F.struct("dataset", SNAPSHOT, "file_id", "arrived_in").alias("origin")
    cleaned_df = clean(records_df.select(lineage, *TYPED_COLUMNS, "other_cells"))
    return cleaned_df.select("origin.*", *TYPED_COLUMNS, "other_cells")
