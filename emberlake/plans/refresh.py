"""Incremental refresh of yearly totals from batches of corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import total, nan_to_null
from emberlake.plans.corrections import (
    KEY,
    apply_corrections,
    split_by_month,
    get_latest_corrections,
)
from emberlake.session import run_concurrently
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder
from emberlake.sources.parquet import create_empty_df
from emberlake.sources.scratch import materialize, staged

_ROWS_SCHEMA = (
    "country string, year bigint, iso_code string, population double, co2 double"
)
_TOTALS_SCHEMA = "year bigint, total_co2 double, code_count bigint"
_APPLIED_LOG_SCHEMA = (
    "iso_code string, year bigint, issued_at timestamp_ntz, correction_id bigint"
)


class YearlyTotalsStore:
    """Stores a snapshot's rows partitioned by year, their yearly totals, and a log of applied corrections."""

    def __init__(self, folder: Folder, current_year: int | None = None):
        self.rows = BatchTable(folder / "rows", _ROWS_SCHEMA, partition_by=["year"])
        self.totals = BatchTable(folder / "totals", _TOTALS_SCHEMA)
        self._applied = BatchTable(folder / "applied", _APPLIED_LOG_SCHEMA)
        self._current_year = current_year

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the store from a Silver snapshot, as batch 0."""
        df = nan_to_null(snapshot)
        initial_data = {
            self.rows: df,
            self.totals: _aggregate_yearly_totals(df),
            self._applied: self._applied.read(before=0),
        }
        run_concurrently(
            df.sparkSession,
            lambda table: table.replace(0, initial_data[table]),
            initial_data,
        )

    def merge(self, batch_id: int, corrections: DataFrame) -> None:
        """Merge the next batch (IDs start at 1), reading and rewriting only the affected year partitions.

        A late-arriving correction is ignored if a newer one has already been applied to its country-year.
        """
        with staged(
            self._not_outdated(
                get_latest_corrections(corrections, self._current_year), batch_id
            )
        ) as new_corrections:
            affected_years = self.rows.partitions_of(new_corrections)
            self._applied.append(batch_id, new_corrections)
            self.rows.replace(
                batch_id,
                apply_corrections(
                    self.rows.read(batch_id, affected_years), new_corrections
                ),
                affected_years,
            )
        unchanged_totals = self.totals.read(batch_id).filter(
            ~F.col("year").isin([int(year) for (year,) in affected_years])
        )
        self.totals.replace(
            batch_id,
            unchanged_totals.union(
                _aggregate_yearly_totals(self.rows.read(partitions=affected_years))
            ),
        )

    def _not_outdated(self, latest_corrections: DataFrame, batch_id: int) -> DataFrame:
        def sort_key(alias: str) -> Column:
            return F.struct(f"{alias}.issued_at", f"{alias}.correction_id")

        key_conditions = [F.col(f"new.{name}") == F.col(f"old.{name}") for name in KEY]
        outdated_conditions = [*key_conditions, sort_key("old") >= sort_key("new")]
        return latest_corrections.alias("new").join(
            self._applied.read(batch_id).alias("old"), outdated_conditions, "left_anti"
        )


def refresh_monthly(
    store: YearlyTotalsStore, snapshot: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Load a snapshot, merge the corrections in batches by month received, and return the totals after each month."""
    store.load(snapshot)
    totals_history = [
        create_empty_df(snapshot.sparkSession, f"batch_month date, {_TOTALS_SCHEMA}")
    ]
    for batch_id, (month_start, batch) in enumerate(
        split_by_month(corrections, "received_at"), start=1
    ):
        store.merge(batch_id, batch)
        totals_history.append(
            materialize(store.totals.read().select(F.lit(month_start), "*"))
        )
    return reduce(DataFrame.union, totals_history)


def _aggregate_yearly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("year").agg(
        total("co2").alias("total_co2"),
        F.count_distinct("iso_code").alias("code_count"),
    )
