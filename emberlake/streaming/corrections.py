"""Streaming jobs for the corrections feed, which contains duplicate, late and out-of-order records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import nan_to_null
from emberlake.operators.star import lookup_surrogate_key
from emberlake.plans.corrections import (
    KEY,
    LATEST_CORRECTIONS_SCHEMA,
    is_upsert,
    get_latest_corrections,
)
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder
from emberlake.sources.scratch import staged
from emberlake.sources.tables import STREAM_SCHEMAS
from emberlake.streaming.job import StreamJob, increment_counters, deduplicate_stream


class LatestCorrectedMeasures(StreamJob):
    """Maintains the latest corrected measures for each country-year.

    Streaming state holds the latest correction per key, including deletes, so a late-arriving older upsert cannot
    restore a deleted key. Each batch only appends its latest corrections, and readers deduplicate by key. Every
    ``compact_every`` batches, compaction removes superseded and deleted records from the files.
    """

    def __init__(
        self, folder: Folder, current_year: int | None = None, compact_every: int = 256
    ):
        super().__init__(folder)
        self._current_year = current_year
        self._compact_every = compact_every
        self.changes = BatchTable(folder / "changes", LATEST_CORRECTIONS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_corrections(stream_df, self._current_year)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, self.spark) as latest_df:
            self.changes.append(
                batch_id, latest_df.hint("rebalance").sortWithinPartitions("year")
            )
        if batch_id and batch_id % self._compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Compact the table's finalized batches, keeping only active records."""
        self.changes.compact(self._live)

    def result(self) -> DataFrame:
        return self._live(self.changes.read()).select(
            *KEY, "correction_id", "country", "population", "co2"
        )

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_corrections(changes_df, self._current_year).filter(
            is_upsert()
        )


class DailyCorrectionCounts(StreamJob):
    """Counts deduplicated corrections by issue date and writes late arrivals to the ``late`` table.

    Lateness is the delay between ``issued_at`` and ``received_at``. A watermark would make it depend on batching.
    """

    def __init__(self, folder: Folder, allowed_lateness_hours: int = 72):
        super().__init__(folder)
        self._allowed_hours = allowed_lateness_hours
        self.late = BatchTable(folder / "late", STREAM_SCHEMAS["emission_corrections"])
        self.counts = BatchTable(
            folder / "counts",
            "issue_day date, on_time_count bigint, late_count bigint, upsert_count bigint, delete_count bigint, "
            "code_count bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit deduplicated corrections, plus a row with null ``correction_id`` per distinct on-time day and code."""
        dated_df = stream_df.withColumn("issue_day", F.col("issued_at").cast("date"))
        codes_df = dated_df.filter(
            ~self._is_late() & F.col("iso_code").isNotNull()
        ).select("issue_day", "iso_code")
        return deduplicate_stream(
            dated_df.unionByName(codes_df, allowMissingColumns=True)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = ~self._is_late()
        count_conditions = {
            "on_time_count": is_on_time,
            "late_count": self._is_late(),
            "upsert_count": is_on_time & is_upsert(),
            "delete_count": is_on_time & (F.col("change_kind") == "delete"),
            "code_count": F.col("correction_id").isNull(),
        }
        increments = [
            condition.cast("int").alias(name)
            for name, condition in count_conditions.items()
        ]
        with staged(batch_df, self.spark) as staged_df:
            self.late.append(batch_id, staged_df.filter(self._is_late()))
            increment_counters(
                self.counts,
                batch_id,
                staged_df.select("issue_day", *increments),
                keys=["issue_day"],
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _is_late(self) -> Column:
        return F.col("received_at") > F.col("issued_at") + F.make_dt_interval(
            hours=F.lit(self._allowed_hours)
        )


class KeyedChangeLog(StreamJob):
    """Appends deduplicated corrections to the fact table's change log, with surrogate keys from a static dimension."""

    def __init__(self, folder: Folder, dimension_df: DataFrame):
        super().__init__(folder)
        self._dimension = dimension_df
        self.changes = BatchTable(
            folder / "changes",
            "correction_id bigint, country_sk bigint, change_kind string, year bigint, population double, co2 double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            nan_to_null(
                stream_df.select(
                    "correction_id", "change_kind", *KEY, "population", "co2"
                )
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, self.spark) as staged_df:
            self.changes.append(
                batch_id, lookup_surrogate_key(staged_df, self._dimension)
            )

    def result(self) -> DataFrame:
        return self.changes.read()
